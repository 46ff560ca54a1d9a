"""Importance of the vertices of a weighted graph, by following its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import stored


def rank_vertices(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, error: float = 1e-3, most_rounds: int = 300) -> DataFrame:
    """(id, score): how often a walker is at each vertex who follows edges (src, dst, n) in
    proportion to n, and starts anew at any vertex with probability 1 - ``damping`` or
    where no edge leads on. Scores sum to 1.

    Each round is a join and a grouped sum over the edges, and its result is written, so
    that no round repeats an earlier one. The total change of a round shrinks at least
    by ``damping`` each time. That bounds what all further rounds could add, and the walk
    ends once this is below ``error`` of the smallest possible score.
    """
    count = vertices.count()
    if not count:
        return vertices.select("id", F.lit(0.0).alias("score"))
    total = edges.groupBy("src").agg(F.sum("n").alias("total"))
    links = stored(edges.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share")), "links")
    ends = vertices.join(total.select(F.col("src").alias("id"), "total"), "id", "left").select("id", F.isnull("total").alias("is_end"))
    scores = stored(ends.withColumn("score", F.lit(1.0 / count)).withColumn("change", F.lit(1.0)), "scores")
    for _ in range(most_rounds):
        change, stuck = scores.agg(F.sum("change"), F.coalesce(F.sum(F.when(F.col("is_end"), F.col("score"))), F.lit(0.0))).first()
        if change * damping / (1 - damping) <= error * (1 - damping) / count:
            return scores.select("id", "score")
        flow = scores.join(links, F.col("id") == F.col("src")).groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("score") * F.col("share")).alias("flow"))
        base = (1 - damping) / count + damping * stuck / count
        score = F.lit(base) + damping * F.coalesce("flow", F.lit(0.0))
        scores = stored(scores.join(flow, "id", "left").select("id", "is_end", score.alias("score"), F.abs(score - F.col("score")).alias("change")), "scores")
    raise RuntimeError(f"scores still change by {change} after {most_rounds} rounds")
