"""Per-batch and sliding-window statistics on a five-event timeline (epoch seconds)."""

import datetime as dt

from pyspark.sql import functions as F

from logweave.operators import batches, loggraph, windows

EPOCH = dt.datetime(1970, 1, 1)
# time, ip, method, url, code: made up for the test.
TIMELINE = [
    (1, "A", "GET", "/a", "200"),
    (9, "A", "GET", "/a", "200"),
    (10, "B", "POST", "/b", "500"),
    (20, "A", "MGET", "/a", "404"),
    (45, "C", "GET", "/c", "200"),
]


def _parsed(spark):
    rows = [
        (i, EPOCH + dt.timedelta(seconds=t), ip, "-", "-", "01/Jan/1970:00:00:00 +0000", m, u, "HTTP/1.1", c, "1", f"f:{i}")
        for i, (t, ip, m, u, c) in enumerate(TIMELINE)
    ]
    schema = "record_id long, arrival_ts timestamp, ip string, client string, user string, date string, method string, request string, protocol string, resp_code string, size string, row_uid string"
    return spark.createDataFrame(rows, schema)


def _sec(ts):
    return int((ts - EPOCH).total_seconds())


def test_requests_and_gets_zero_filled(spark):
    out = sorted((_sec(r.batch_start), r.n_requests, r.n_get) for r in batches.request_counts_per_batch(_parsed(spark)).collect())
    assert out == [(0, 2, 2), (10, 1, 0), (20, 1, 1), (30, 0, 0), (40, 1, 1)]


def test_running_totals(spark):
    out = {(_sec(r.batch_start), r.method): r.total for r in batches.running_method_totals(_parsed(spark)).collect()}
    assert out[(30, "GET")] == 2 and out[(40, "GET")] == 3
    assert out[(10, "POST")] == 1 and out[(40, "POST")] == 1
    assert out[(20, "MGET")] == 1 and (10, "MGET") not in out
    assert len(out) == 5 + 4 + 3


def test_window_counts_and_graph_shape(spark):
    p = _parsed(spark)
    codes = {(_sec(r.window_start), r.resp_code): r.n for r in windows.window_status_counts(p).collect()}
    assert codes == {
        (-20, "200"): 2, (-20, "500"): 1,
        (0, "200"): 2, (0, "404"): 1, (0, "500"): 1,
        (20, "200"): 1, (20, "404"): 1,
        (40, "200"): 1,
    }
    counts = {_sec(r.window_start): (r.n_vertices, r.n_edges) for r in loggraph.counts(p).collect()}
    assert counts == {-20: (14, 12), 0: (18, 16), 20: (10, 8), 40: (5, 4)}
    verts = loggraph.vertices(p)
    per_window = {_sec(r.window_start): r["count"] for r in verts.groupBy("window_start").count().collect()}
    assert per_window == {w: v for w, (v, _) in counts.items()}
    assert verts.select("window_start", "vertex_id").distinct().count() == verts.count()
    hubs = {(_sec(r.window_start), r.attr) for r in loggraph.vertices_with_prefix(p, "IP").collect()}
    assert hubs == {(-20, "IP=A"), (-20, "IP=B"), (0, "IP=A"), (0, "IP=B"), (20, "IP=A"), (20, "IP=C"), (40, "IP=C")}
    assert loggraph.vertices_with_prefix(p, "IP=A").count() == 3
    assert loggraph.vertices_with_prefix(p, "Method=M").count() == 2
    assert loggraph.vertices_with_prefix(p, "").count() == verts.count()


def test_stored_graph_keeps_edges_with_their_vertices(spark):
    verts, links = loggraph.stored_graph(_parsed(spark))
    ids = {(r.window_start, r.vertex_id) for r in verts.collect()}
    ends = links.collect()
    assert len(ids) == 14 + 18 + 10 + 5 and len(ends) == 12 + 16 + 8 + 4
    assert all({(e.window_start, e.src), (e.window_start, e.dst)} <= ids for e in ends)
    # A leaf is written once, however many windows hold it.
    assert spark.read.parquet(*links.inputFiles()).count() == 4 * _parsed(spark).count()


def test_reduce_group_and_top(spark):
    p = _parsed(spark)
    n = {(_sec(r.window_start), r.resp_code): r.n for r in windows.window_status_counts(p).collect()}
    t = {(_sec(r.window_start), r.resp_code): r.total for r in windows.window_reduce_by_key(p).collect()}
    g = {(_sec(r.window_start), r.resp_code): r.ones for r in windows.window_group_by_key(p).collect()}
    assert n == t == {k: len(v) for k, v in g.items()}
    assert all(set(v) == {1} for v in g.values())
    top = [(r.rank, r.request, r.n) for r in windows.top_urls_per_window(p, 2).where(F.col("window_start") == EPOCH).orderBy("rank").collect()]
    assert top == [(1, "/a", 3), (2, "/b", 1)]


def test_event_time_skips_unreal_dates(spark):
    rows = [
        (1, EPOCH, "01/Jun/2025:09:00:12 +0900", "GET"),
        (2, EPOCH, "99/Foo/2025:99:99:99 +0000", "GET"),
        (3, EPOCH, "31/Jun/2025:00:00:00 +0000", "GET"),
    ]
    df = spark.createDataFrame(rows, "record_id long, arrival_ts timestamp, date string, method string")
    out = windows.event_time_window_counts(df).collect()
    assert sorted(r.window_start for r in out) == [dt.datetime(2025, 5, 31, 23, 59, 40), dt.datetime(2025, 6, 1, 0, 0, 0)]
