"""A property graph of client activity for every sliding window.

Each window's graph has one hub vertex per distinct client address and, for
every parsed record in the window, four leaf vertices (request, date, method,
response code), each linked from the record's hub. Leaves are never merged by
value. All windows are built at once as one set of DataFrames keyed by
window_start; nothing is collected per window.

Leaf ids use the record's row identity (``row_uid``), so repeated deliveries
of one event get their own leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.timebuckets import sliding
from logweave.operators.windows import LENGTH_S, SLIDE_S, window_ip_counts
from logweave.session import stored

HUB_PREFIX = "IP="
# Leaf kinds: parsed field, vertex name prefix, edge label, vertex id tag.
LEAVES = (
    ("request", "Request=", "Request", "request"),
    ("date", "Date=", "date", "date"),
    ("method", "Method=", "methodType", "method"),
    ("resp_code", "ResponseCode=", "responseCode", "code"),
)


def windowed_records(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    w = sliding(F.col("arrival_ts"), length_s, slide_s)
    uid = ["row_uid"] if "row_uid" in parsed.columns else []
    return parsed.select(
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        *uid,
        "ip",
        *[f for f, _, _, _ in LEAVES],
    )


def _hub_id(ip):
    return F.concat(F.lit("ip:"), ip)


def _leaf_id(tag: str):
    return F.concat(F.lit(tag + ":"), F.col("row_uid"))


def hubs(win: DataFrame) -> DataFrame:
    return win.select("window_start", "window_end", "ip").distinct()


def vertices(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """window_start, window_end, vertex_id, attr for every vertex of every window."""
    win = windowed_records(parsed, length_s, slide_s)
    hub_rows = hubs(win).select(
        "window_start",
        "window_end",
        _hub_id(F.col("ip")).alias("vertex_id"),
        F.concat(F.lit(HUB_PREFIX), F.col("ip")).alias("attr"),
    )
    leaf = F.explode(
        F.array(
            *[
                F.struct(_leaf_id(tag).alias("vertex_id"), F.concat(F.lit(prefix), F.col(field)).alias("attr"))
                for field, prefix, _, tag in LEAVES
            ]
        )
    )
    leaf_rows = win.select("window_start", "window_end", leaf.alias("_l")).select(
        "window_start", "window_end", "_l.vertex_id", "_l.attr"
    )
    return hub_rows.unionByName(leaf_rows)


def edges(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """window_start, window_end, src (hub id), dst (leaf id), label."""
    win = windowed_records(parsed, length_s, slide_s)
    e = F.explode(
        F.array(
            *[
                F.struct(_leaf_id(tag).alias("dst"), F.lit(label).alias("label"))
                for _, _, label, tag in LEAVES
            ]
        )
    )
    return win.select("window_start", "window_end", _hub_id(F.col("ip")).alias("src"), e.alias("_e")).select(
        "window_start", "window_end", "src", "_e.dst", "_e.label"
    )


def stored_graph(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) of every window, read from one table in the shared work folder.

    Every leaf has exactly one edge, so the table has a row per leaf with its name, its hub
    and the label of the edge. A leaf looks the same in each window that holds it, so it is
    written once with its arrival time and put into its windows when it is read. Hubs are
    the distinct sources of the edges."""
    leaf = F.explode(
        F.array(
            *[
                F.struct(_leaf_id(tag).alias("dst"), F.lit(label).alias("label"), F.concat(F.lit(prefix), F.col(field)).alias("attr"))
                for field, prefix, label, tag in LEAVES
            ]
        )
    )
    leaves = stored(parsed.select("arrival_ts", _hub_id(F.col("ip")).alias("src"), leaf.alias("_l")).select("arrival_ts", "src", "_l.*"), "graph-leaves")
    w = sliding(F.col("arrival_ts"), length_s, slide_s)
    leaves = leaves.select(w.start.alias("window_start"), w.end.alias("window_end"), "src", "dst", "label", "attr")
    hub_rows = leaves.where(F.col("label") == LEAVES[0][2]).select("window_start", "window_end", F.col("src").alias("vertex_id")).distinct()
    hub_rows = hub_rows.withColumn("attr", F.concat(F.lit(HUB_PREFIX), F.expr("substring(vertex_id, 4)")))
    return hub_rows.union(leaves.select("window_start", "window_end", "dst", "attr")), leaves.drop("attr")


def triplets(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """Every edge with its hub and leaf names. Both names are functions of the
    record the edge comes from, so no join with the vertex set is needed."""
    win = windowed_records(parsed, length_s, slide_s)
    t = F.explode(
        F.array(
            *[
                F.struct(F.lit(label).alias("label"), F.concat(F.lit(prefix), F.col(field)).alias("dst_attr"))
                for field, prefix, label, _ in LEAVES
            ]
        )
    )
    return win.select(
        "window_start",
        "window_end",
        F.concat(F.lit(HUB_PREFIX), F.col("ip")).alias("src_attr"),
        t.alias("_t"),
    ).select("window_start", "window_end", "_t.label", "src_attr", "_t.dst_attr")


def counts(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """n_vertices = d + 4n and n_edges = 4n per window, n records from d addresses."""
    return graph_sizes(window_ip_counts(parsed, length_s, slide_s))


def graph_sizes(clients: DataFrame) -> DataFrame:
    """:func:`counts` from the number of records and addresses per window (n, n_ips)."""
    k = len(LEAVES)
    return clients.select(
        "window_start",
        "window_end",
        (F.col("n_ips") + F.lit(k) * F.col("n")).cast("bigint").alias("n_vertices"),
        (F.lit(k) * F.col("n")).cast("bigint").alias("n_edges"),
    )


def vertices_with_prefix(parsed: DataFrame, prefix: str, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """window_start, window_end, attr of the vertices whose name starts with
    ``prefix`` (case-sensitive; empty lists all).

    Names are a fixed kind prefix plus a field value, so the prefix test is
    decided per kind before any row is built: a kind whose names cannot match
    is left out of the plan, and a kind whose names all match is not tested."""
    win = windowed_records(parsed, length_s, slide_s)
    parts = []
    kinds = [("ip", HUB_PREFIX)] + [(f, p) for f, p, _, _ in LEAVES]
    for field, const in kinds:
        if const.startswith(prefix):
            cond = None
        elif prefix.startswith(const):
            cond = F.col(field).startswith(prefix[len(const):])
        else:
            continue
        src = hubs(win) if field == "ip" else win
        if cond is not None:
            src = src.where(cond)
        parts.append(
            src.select("window_start", "window_end", F.concat(F.lit(const), F.col(field)).alias("attr"))
        )
    if not parts:
        return win.where(F.lit(False)).select("window_start", "window_end", F.lit("").alias("attr"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def url_counts(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """Request leaves per window and name: window_start, window_end, attr, n."""
    w = sliding(F.col("arrival_ts"), length_s, slide_s)
    return parsed.groupBy(w.alias("_w"), "request").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.concat(F.lit("Request="), F.col("request")).alias("attr"),
        "n",
    )
