"""Exact ranked search for words, with ball trees over sparse vectors.

A document's score for a query is an inner product: the weights of the query's terms
times what each term counts in the document. Documents are held in ball trees. A node
knows the centroid of its documents and the largest distance of one from it, so no
document below it can score more than

    query . centroid + |query| * radius.

A query goes through a tree from the node with the highest bound down, scores the
documents of the leaves that it reaches in whole numbers, and stops once no bound is
left that could change its best results. Bounds are rounded up.

Queries are few beside the corpus. They are taken in blocks of bounded size that are
sent to the tasks; more queries mean more passes, not more memory. Documents are read
once per block to count their terms and are never shuffled. Each task keeps the best
results of the trees it has searched, which prunes the next ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from logweave.session import ship_package, small_batches, stored

# Letters, digits and everything beyond ASCII; in UTF-8 that is a range of bytes.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
LEAF = 32  # documents in a leaf at most
CELLS = 4_000_000  # numbers in the matrix of one tree


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order. Only A to Z are lower-cased."""
    return TERM.findall((text or "").encode("utf-8", "replace").lower())


def term_weight(documents: int, holding: int) -> int:
    """What a term counts that ``holding`` of all documents have."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


class BallTree:
    """A tree over the rows of a matrix of whole numbers. Node k has the children
    2k + 1 and 2k + 2; the leaves are the nodes of the last level."""

    def __init__(self, rows: np.ndarray):
        self.order = np.arange(len(rows))
        depth = max(0, int(np.ceil(np.log2(max(1, len(rows) / LEAF)))))
        self.first_leaf = (1 << depth) - 1
        self.spans = [(0, len(rows))]
        self.centroids = np.zeros((2 * self.first_leaf + 1, rows.shape[1]), np.float32)
        self.radii = np.zeros(len(self.centroids))
        for node in range(len(self.centroids)):
            low, high = self.spans[node]
            own = rows[self.order[low:high]].astype(np.float64)
            if high > low:
                self.centroids[node] = own.mean(0)
                away = np.sqrt(((own - self.centroids[node]) ** 2).sum(1))
                self.radii[node] = away.max() * (1 + 1e-9)
            if node < self.first_leaf:
                if high > low:  # split across the line between two far documents
                    far = own[away.argmax()]
                    farthest = own[((own - far) ** 2).sum(1).argmax()]
                    self.order[low:high] = self.order[low:high][np.argsort(own @ (farthest - far), kind="stable")]
                middle = (low + high) // 2
                self.spans += [(low, middle), (middle, high)]

    def search(self, columns: np.ndarray, weights: np.ndarray, rows: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Update ``best``, the (-score, id) of the ``k`` best so far in order."""
        reach = np.sqrt(float((weights.astype(np.float64) ** 2).sum())) * self.radii
        bounds = self.centroids[:, columns].astype(np.float64) @ weights + reach
        bounds = (bounds * (1 + 1e-6) + 1).tolist()  # more than any rounding takes away
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heappop(waiting)
            if len(best) == k and -bound < -best[-1][0]:
                return
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heappush(waiting, (-bounds[child], child))
                continue
            own = self.order[slice(*self.spans[node])]
            scores = rows[np.ix_(own, columns)].astype(np.int64) @ weights
            least = -best[-1][0] if len(best) == k else 1
            hits = np.flatnonzero(scores >= max(1, least))
            if len(hits):
                best[:] = sorted(best + list(zip((-scores[hits]).tolist(), ids[own[hits]].tolist())))[:k]


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_chars: int = 200_000,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score above 0
    for each item, equal scores by ascending id.

    A term's weight falls with the share of documents that hold it. In a document it
    counts more the more often it occurs, with falling increments, and less the longer
    the document is. All of that is in whole numbers, so the order is the same everywhere.

    An item's terms count once each. Rows of items that share an id are one item with the
    terms of all of them; a null id is an id like others. Items without terms, or whose
    terms no document holds, have no rows. Null and empty texts have no terms. Documents
    without an id take no part; repeated ones are ranked each. Other columns are ignored.
    ``block_chars`` bounds the item text sent to the tasks at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = items.where(F.col(item_text_col).isNotNull()).select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    kind = asked.schema["item_id"].dataType
    result = StructType([StructField("item_id", kind), *StructType.fromDDL("doc_id long, score long")])
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = []
    for block in range(blocks):
        sought: dict = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            sought.setdefault(item, set()).update(terms(text))
        found.append(_rank_block(texts, {item: own for item, own in sought.items() if own}, k, result))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _rank_block(texts: DataFrame, sought: dict, k: int, result: StructType) -> DataFrame:
    """The best documents of each task for some items."""
    spark = texts.sparkSession
    place = {term: i for i, term in enumerate(sorted(set().union(*sought.values())))}
    if not place:
        return spark.createDataFrame([], result)
    known = spark.sparkContext.broadcast(place)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                sizes, which, times = [], [], []
                for text in part.column(1).to_pylist():
                    counts = Counter(terms(text))
                    sizes.append(counts.total())
                    held = known.value.keys() & counts.keys()
                    which.append([known.value[t] for t in held])
                    times.append([counts[t] for t in held])
                arrays = pa.array(sizes, pa.int64()), pa.array(which, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], ["doc_id", "size", "terms", "times"])

    with small_batches(spark, 8 << 20):
        counted = stored(texts.mapInArrow(count, "doc_id long, size long, terms array<int>, times array<long>"), "term-counts")
    documents, length = counted.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    # At most a row for each term of the block.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(place))], np.int64)
    queries = [(item, np.array(sorted(place[t] for t in own if place[t] in holding), int)) for item, own in sought.items()]
    shared = spark.sparkContext.broadcast((weights, [q for q in queries if len(q[1])]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        step = max(LEAF, min(1024, CELLS // len(weights)))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids, sizes = part.column(0).to_numpy(), part.column(1).to_numpy()
                held = np.diff(part.column(2).offsets.to_numpy())
                which, times = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                longer = 10 + 90 * sizes * documents // length
                rows = np.zeros((len(part), len(weights)), np.int32)
                of = np.repeat(np.arange(len(part)), held)
                rows[of, which] = 1_000_000_000 * times // (1000 * times + 8 * longer[of])
                tree = BallTree(rows)
                for (_, columns), own in zip(queries, best):
                    tree.search(columns, weights[columns], rows, ids, own, k)
        hits = [(item, doc, -score) for (item, _), own in zip(queries, best) for score, doc in own]
        columns = zip(*hits) if hits else ([], [], [])
        kinds = to_arrow_schema(result).types
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], result.names)

    return counted.where("size > 0").mapInArrow(search, result)
