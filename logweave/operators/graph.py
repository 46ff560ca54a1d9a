"""Property graphs as two DataFrames: vertices(id, attr) and edges(src, dst, label).

Spark has no graph engine in Python, and none is needed here: building a graph
is a grouping of vertex rows, triplets are two equi-joins, and every count is an
aggregation. Edges stay as given, parallel edges included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.joins import lookup_join
from logweave.session import stored


def build_vertices(nodes: DataFrame, links: DataFrame, id_col: str = "node_id") -> DataFrame:
    """One vertex per distinct id among the vertex rows and both edge ends.

    Its attr is the smallest non-null name of that id in code-point order, null
    for ids seen only on edges. Edge ends are deduplicated map-side, so a
    much-linked vertex costs one row per task before the shuffle."""
    named = nodes.select(F.col(id_col).alias("id"), F.col("attr"))
    ends = links.select(F.col("src").alias("id")).unionByName(
        links.select(F.col("dst").alias("id"))
    ).select("id", F.lit(None).cast("string").alias("attr"))
    return named.unionByName(ends).groupBy("id").agg(F.min("attr").alias("attr"))


def missing_endpoints(nodes: DataFrame, links: DataFrame, id_col: str = "node_id") -> DataFrame:
    """Edge ends that have no vertex row; the graph adds them with a null name."""
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    known = nodes.select(F.col(id_col).alias("id"))
    return ends.distinct().join(known, on="id", how="left_anti")


def graph_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: n_vertices and n_edges, from a tagged union counted once."""
    tagged = vertices.select(F.lit(1).alias("_v"), F.lit(0).alias("_e")).unionByName(
        edges.select(F.lit(0).alias("_v"), F.lit(1).alias("_e"))
    )
    return tagged.agg(
        F.sum("_v").cast("bigint").alias("n_vertices"), F.sum("_e").cast("bigint").alias("n_edges")
    ).fillna(0)


def _names(vertices: DataFrame, key: str, name: str) -> DataFrame:
    return vertices.select(F.col("id").alias(key), F.col("attr").alias(name))


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every edge with src_attr and dst_attr (null when the end has no name).

    Destinations are few and heavily shared (every enrolment points at one of a
    handful of subjects), so their names are looked up from the vertices that
    really are destinations, broadcast after a size check. Sources are many and
    evenly spread, so they take a shuffle join."""
    dst_ids = edges.select(F.col("dst").alias("id")).distinct()
    dst_names = _names(vertices.join(dst_ids, on="id", how="left_semi"), "dst", "dst_attr")
    with_dst = lookup_join(edges, dst_names, on="dst", how="left")
    with_src = with_dst.join(_names(vertices, "src", "src_attr"), on="src", how="left")
    return with_src.select("src", "dst", "label", "src_attr", "dst_attr")


def same_ignoring_case(a, b):
    return F.lower(a) == F.lower(b)


def in_neighbors(vertices: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Triplets whose destination name equals ``name`` ignoring case; a null name
    never matches. The matching destinations are found first (a small set), so
    only their edges are joined with source names."""
    targets = vertices.where(same_ignoring_case(F.col("attr"), F.lit(name))).select(
        F.col("id").alias("dst"), F.col("attr").alias("dst_attr")
    )
    hits = lookup_join(edges, targets, on="dst", how="inner")
    with_src = hits.join(_names(vertices, "src", "src_attr"), on="src", how="left")
    return with_src.select("src", "dst", "label", "src_attr", "dst_attr")


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate two edge (or vertex) sets, duplicates kept."""
    return first.unionByName(second)


def split_by_label(edges: DataFrame, label: str = "teaches") -> tuple[DataFrame, DataFrame]:
    """The edges with exactly ``label`` and all others."""
    return edges.where(F.col("label") == label), edges.where(F.col("label") != label)


def subject_enrollment_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per destination vertex: distinct enrolled sources and distinct teaching
    sources (labels compared ignoring case; parallel edges count once).

    Deduplicating (dst, src, kind) first spreads the work over the many sources;
    the per-subject count that follows is combined map-side, so a subject
    holding a third of all edges still costs one partial row per task."""
    kinds = edges.select("dst", "src", F.lower("label").alias("_kind")).distinct()
    counts = kinds.groupBy("dst").agg(
        F.count_if(F.col("_kind") == "enrolled").alias("n_students"),
        F.count_if(F.col("_kind") == "teaches").alias("n_teachers"),
    )
    subjects = vertices.join(counts.select(F.col("dst").alias("id")), on="id", how="left_semi")
    named = lookup_join(counts, _names(subjects, "dst", "subject"), on="dst", how="left")
    return named.select(
        F.col("dst").alias("subject_id"), "subject", "n_students", "n_teachers"
    )


def shared_members(vertices: DataFrame, edges: DataFrame, label: str = "enrolled", parts: int = 16, many: int = 256) -> DataFrame:
    """How many sources each pair of destinations has in common by edges with ``label``,
    ignoring case: subject_a, subject_b (the smaller id first), name_a, name_b, n_students.

    Destinations meet through their common members, so pairs without any never arise.
    A member of more than ``many`` destinations has very many pairs; its edges are dealt
    into ``parts`` that meet all of them in tasks of their own. Pairs are counted before
    they are shuffled."""
    links = edges.where(F.lower("label") == label.lower()).select("src", "dst").distinct()
    wide = links.groupBy("src").agg((F.count("*") > many).alias("wide"))
    links = stored(links.join(wide, "src"), "members")
    part = F.when(F.col("wide"), F.pmod(F.xxhash64("dst"), F.lit(parts)).cast("int")).otherwise(0)
    every = F.explode(F.when(F.col("wide"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))
    left = links.select("src", F.col("dst").alias("subject_a"), part.alias("part"))
    right = links.select("src", F.col("dst").alias("subject_b"), every.alias("part"))
    counts = left.join(right, ["src", "part"]).where("subject_a < subject_b").groupBy("subject_a", "subject_b").agg(F.count("*").alias("n_students"))
    named = counts
    for end in ("a", "b"):
        named = named.join(_names(vertices, f"subject_{end}", f"name_{end}"), on=f"subject_{end}", how="left")
    return named.select("subject_a", "subject_b", "name_a", "name_b", "n_students")
