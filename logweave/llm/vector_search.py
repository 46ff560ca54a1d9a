"""Exact top-k search by inner product with vector approximations.

Components are cut to integers. Beside the exact vectors, each slice of the
table holds an approximation: every component's cell on a coarse grid. A scan of
the cells gives an upper and a lower bound for every inner product. Exact
vectors are then read in the order of their upper bounds, until the bound of the
next one falls below the k-th best exact score; nothing behind it can matter.

The queries are a stated part of the table. Slices of candidates and blocks of
queries have a fixed size, and each pair of them is one small task, so more rows
mean more tasks, not larger ones. A task returns the k best of its slice; those
are merged per query.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import ship_package

HIT = "query_id long, vec_id long, score long"


def top_of_slice(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, cells: int) -> list[tuple[int, int, int]]:
    """(query row, vec_id, score) of the k best vectors for each query; ties go to
    the smaller id. ``own`` are the queries' ids, which don't answer themselves."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0))
    # Doubles hold these products exactly up to 2**53; larger ones stay integers.
    kind = np.float64 if int(largest) ** 2 * vectors.shape[1] < 2**53 else np.int64
    low = vectors.min(0)
    width = max(1, ceil((int((vectors.max(0) - low).max()) + 1) / cells))
    cell = (vectors - low) // width  # the approximation
    middle = (cell * width + low + (width - 1) / 2).astype(np.float32)
    exact = vectors.astype(kind)
    slack = np.abs(queries).sum(1) * ((width - 1) / 2 + 1e-3) + np.abs(queries).max(initial=0) * 1e-3
    found = []
    for at in range(0, len(queries), 256):
        guesses = queries[at : at + 256].astype(np.float32) @ middle.T
        for i, guess in enumerate(guesses, at):
            error = slack[i] + 1e-5 * np.abs(guess).max(initial=0)
            keep = min(k + 1, len(guess))  # one more, as the query itself may be among them
            least = np.partition(guess, len(guess) - keep)[len(guess) - keep] - error
            rows = np.flatnonzero(guess + error >= least)
            rows = rows[np.argsort(-guess[rows], kind="stable")]
            query, best = queries[i].astype(kind), []
            for step in range(0, len(rows), 4 * k):
                if len(best) >= k and guess[rows[step]] + error < best[k - 1][0] * -1:
                    break
                part = rows[step : step + 4 * k]
                scores = exact[part] @ query
                best += [(-int(s), int(v)) for s, v in zip(scores, ids[part]) if v != own[i]]
                best = sorted(best)[:k]
            found += [(i, v, -s) for s, v in best]
    return found


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    slice_rows: int = 8192,
    query_rows: int = 2048,
    cells: int = 32,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner product
    for each row where ``is_query`` holds, over all rows but those with its own id.

    A component x counts as floor(scale * x). Ties go to the smaller id; with fewer
    than k other rows, all are returned. Vectors that are null, empty or hold null
    or non-finite components take no part, nor do rows without an id, and vectors
    only meet vectors of their own length. Repeated rows are candidates each; a
    repeated query is asked once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    count, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    slices, blocks = max(1, ceil(count / slice_rows)), max(1, ceil(asking / query_rows))
    part = F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sized = usable.withColumn("size", F.size("v"))
    candidates = sized.select("id", "v", "size", part.alias("slice"), every(blocks).alias("block"))
    queries = sized.where("asks").dropDuplicates(["id"]).select("id", "v", "size", every(slices).alias("slice"), block.alias("block"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame([], columns=["query_id", "vec_id", "score"])
        own, ids = asked.id.to_numpy(), rows.id.to_numpy()
        hits = top_of_slice(np.stack(asked.v), own, np.stack(rows.v), ids, k, cells)
        return pd.DataFrame([(own[i], v, s) for i, v, s in hits], columns=["query_id", "vec_id", "score"])

    keys = ["slice", "block", "size"]
    hits = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, HIT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
