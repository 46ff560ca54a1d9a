"""Connected groups of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import stored


def connected_groups(edges: DataFrame, most_rounds: int = 100) -> DataFrame:
    """(id, root) for every vertex that has an edge (a, b) to another one; the root is the
    smallest vertex that can be reached from it over any number of edges.

    Each round links the larger neighbours of every vertex to its smallest neighbour, then
    does the same for the smaller ones. This keeps what is connected and ends with every
    vertex linked to its root alone. The number of rounds grows with the logarithm of the
    number of vertices. Neighbours are never gathered in a list, and every round is
    written, so none is computed again.
    """
    links = edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id <> root").distinct()
    links = stored(links, "links")
    state = lambda pairs: pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first()
    before = state(links)
    for _ in range(most_rounds):
        both = links.union(links.select("root", "id"))
        least = both.groupBy("id").agg(F.least(F.min("root"), "id").alias("least"))
        larger = both.where("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).where("id <> root")
        links = stored(smaller.union(least).distinct(), "links")
        now = state(links)
        if now == before:
            return links
        before = now
    raise RuntimeError(f"groups still change after {most_rounds} rounds")
