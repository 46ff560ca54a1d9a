"""Graph queries over the campus tables and over the access log.

The campus graph comes from ``campus_nodes`` (vertex rows) and ``campus_links``
(edges); the client-activity graph is built per sliding window from
``log_events``. Each function takes a session and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import graph, loggraph, logs
from logweave.session import stored
from logweave.sources.tables import read_table


def campus(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) of the campus graph. The vertices are built once and stored,
    since queries join them several times."""
    links = read_table(spark, folder, "campus_links")
    return stored(graph_build(spark, folder), "campus-vertices"), links


def graph_build(spark: SparkSession, folder: str) -> DataFrame:
    return graph.build_vertices(read_table(spark, folder, "campus_nodes"), read_table(spark, folder, "campus_links"))


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    v, e = campus(spark, folder)
    return graph.graph_counts(v, e)


def graph_triplets(spark: SparkSession, folder: str) -> DataFrame:
    v, e = campus(spark, folder)
    return graph.triplets(v, e)


def graph_in_neighbors(spark: SparkSession, folder: str, name: str = "Math") -> DataFrame:
    v, e = campus(spark, folder)
    return graph.in_neighbors(v, e, name)


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    links = read_table(spark, folder, "campus_links")
    teaching, other = graph.split_by_label(links, "teaches")
    return graph.union_all(teaching, other)


def subject_enrollment_counts(spark: SparkSession, folder: str) -> DataFrame:
    v, e = campus(spark, folder)
    return graph.subject_enrollment_counts(v, e)


def subject_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Students that each pair of subjects has in common."""
    v, e = campus(spark, folder)
    return graph.shared_members(v, e)


def _parsed_with_uid(spark: SparkSession, folder: str) -> DataFrame:
    events = read_table(spark, folder, "log_events", with_row_uid=True)
    return logs.log_parse(events, keep=("record_id", "arrival_ts", "row_uid"))


def log_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices of the client-activity graph; its edges are stored beside them."""
    return loggraph.stored_graph(_parsed_with_uid(spark, folder))[0]


def log_graph_triplets(spark: SparkSession, folder: str) -> DataFrame:
    return loggraph.triplets(logs.log_parse(read_table(spark, folder, "log_events")))


def log_graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    return loggraph.counts(logs.log_parse(read_table(spark, folder, "log_events")))


def graph_vertices(spark: SparkSession, folder: str, prefix: str = "IP") -> DataFrame:
    return loggraph.vertices_with_prefix(_parsed_with_uid(spark, folder), prefix)


def graph_ip_count(spark: SparkSession, folder: str) -> DataFrame:
    from logweave.operators.windows import window_ip_counts

    parsed = logs.log_parse(read_table(spark, folder, "log_events"))
    return window_ip_counts(parsed).select("window_start", "window_end", "n_ips")


def graph_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    return loggraph.url_counts(logs.log_parse(read_table(spark, folder, "log_events")))


def campus_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole static graph job; its outputs are written under a fresh folder
    in the shared work area and summarised as (output, rows)."""
    from logweave.plans import jobs
    from logweave.session import ensure_checkpoint_dir, work_dir

    ensure_checkpoint_dir(spark)
    return jobs.summary(jobs.campus_graph_job(spark, folder, work_dir(spark, "campus_graph_job")))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB dialect) over the raw tables; the tests compare the
# queries above with it.

_VERTICES_CTE = """
ids AS (SELECT node_id AS id, attr FROM campus_nodes
        UNION ALL SELECT src, NULL FROM campus_links
        UNION ALL SELECT dst, NULL FROM campus_links),
v AS (SELECT id, min(attr) AS attr FROM ids GROUP BY id)"""
GRAPH_BUILD_SQL = "WITH" + _VERTICES_CTE + "\nSELECT id, attr FROM v"
GRAPH_COUNTS_SQL = (
    "WITH" + _VERTICES_CTE
    + "\nSELECT (SELECT count(*) FROM v) AS n_vertices, (SELECT count(*) FROM campus_links) AS n_edges"
)
GRAPH_TRIPLETS_SQL = (
    "WITH" + _VERTICES_CTE
    + "\nSELECT e.src, e.dst, e.label, s.attr AS src_attr, d.attr AS dst_attr FROM campus_links e "
    "JOIN v s ON s.id = e.src JOIN v d ON d.id = e.dst"
)
GRAPH_IN_NEIGHBORS_SQL = GRAPH_TRIPLETS_SQL + " WHERE lower(d.attr) = lower('Math')"
UNION_ALL_SQL = (
    "SELECT src, dst, label FROM campus_links WHERE label = 'teaches' "
    "UNION ALL SELECT src, dst, label FROM campus_links WHERE label <> 'teaches'"
)
SUBJECT_ENROLLMENT_COUNTS_SQL = (
    "WITH" + _VERTICES_CTE
    + "\nSELECT e.dst AS subject_id, v.attr AS subject, "
    "count(DISTINCT e.src) FILTER (WHERE lower(e.label) = 'enrolled') AS n_students, "
    "count(DISTINCT e.src) FILTER (WHERE lower(e.label) = 'teaches') AS n_teachers "
    "FROM campus_links e JOIN v ON v.id = e.dst GROUP BY e.dst, v.attr"
)
SUBJECT_OVERLAP_SQL = """
WITH links AS (SELECT DISTINCT src, dst FROM campus_links WHERE lower(label) = 'enrolled'),
names AS (SELECT node_id, min(attr) AS attr FROM campus_nodes GROUP BY node_id)
SELECT a.dst AS subject_a, b.dst AS subject_b, any_value(x.attr) AS name_a, any_value(y.attr) AS name_b, count(*) AS n_students
FROM links a JOIN links b ON a.src = b.src AND a.dst < b.dst
LEFT JOIN names x ON x.node_id = a.dst LEFT JOIN names y ON y.node_id = b.dst
GROUP BY a.dst, b.dst
"""
