"""Visits, last writes, navigation and the collector source. All events are made up."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from logweave.operators import graph, ranking
from logweave.streaming import jobs, sinks
from logweave.streaming.collector import CollectorReader, collector_stream

START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
EVENTS = "record_id long, arrival_ts timestamp, source string, body binary"


def event(record_id, minute, ip="10.0.0.1", request="/a", code=200):
    line = f'{ip} - - [01/Jun/2025:00:00:00 +0000] "GET {request} HTTP/1.1" {code} 5'
    return record_id, START + dt.timedelta(minutes=minute), "agent-a", line.encode()


def test_late_event_joins_two_visits(spark, tmp_path):
    """The event between two visits is read last, from a stream that was restarted, and
    then delivered again."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    visits = []
    for rows in ([event(1, 0), event(2, 50, request="/b?x", code=404)], [event(3, 25, request="/a")], [event(3, 60), event(2, 50, request="/b?x", code=404)]):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(EVENTS).parquet(landing)
        table = jobs.write_sessions(stream, out, str(tmp_path / "checkpoint"))
        visits.append([(r.n_requests, r.n_urls, r.entry_request, r.exit_request, r.n_errors) for r in table.orderBy("session_start").collect()])
    assert visits == [[(1, 1, "/a", "/a", 0), (1, 1, "/b?x", "/b?x", 1)], [(3, 2, "/a", "/b?x", 1)], [(3, 2, "/a", "/b?x", 1)]]


def test_first_hour_of_a_client_is_corrected(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    reports = []
    for rows in ([event(1, 130)], [event(2, 5), (3, START, "agent-a", b"not a request")], [event(1, 140)]):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(landing)
        report = jobs.write_traffic_report(spark.readStream.schema(EVENTS).parquet(landing), out, str(tmp_path / "checkpoint"))
        reports.append([(r.hour_start.hour, r.n_requests, r.n_new_clients, int(r.bytes_served)) for r in report.orderBy("hour_start").collect()])
    assert [[r[1:] for r in report] for report in reports] == [[(1, 1, 5)], [(1, 1, 5), (0, 0, 0), (1, 0, 5)], [(1, 1, 5), (0, 0, 0), (1, 0, 5)]]
    assert sinks.read_published(spark, f"{out}/quarantine").count() == 1


def test_page_scores_equal_the_dense_solution(spark):
    rng = random.Random(1)
    pages = [f"/p{i}" for i in range(40)]
    steps = {(rng.choice(pages[:30]), rng.choice(pages)): rng.randint(1, 50) for _ in range(150)}
    steps = {k: n for k, n in steps.items() if k[0] != k[1]}
    weight = np.zeros((40, 40))
    for (a, b), n in steps.items():
        weight[pages.index(b), pages.index(a)] = n
    total = weight.sum(0)
    follow = np.where(total > 0, weight / np.maximum(total, 1), 1 / 40)
    want = np.linalg.solve(np.eye(40) - 0.85 * follow, np.full(40, 0.15 / 40))
    edges = spark.createDataFrame([(*k, n) for k, n in steps.items()], "src string, dst string, n long")
    found = dict(ranking.rank_vertices(spark.createDataFrame([(p,) for p in pages], "id string"), edges).collect())
    assert all(abs(found[p] - s) <= 1e-3 * s for p, s in zip(pages, want))
    assert ranking.rank_vertices(spark.createDataFrame([], "id string"), edges.limit(0)).count() == 0


def test_member_of_many_sets_is_dealt_over_tasks(spark):
    links = [(0, d, "Enrolled") for d in range(100, 140)] + [(1, 100, "enrolled"), (1, 101, "enrolled"), (2, 100, "teaches"), (2, 101, "enrolled")]
    edges = spark.createDataFrame(links, "src long, dst long, label string")
    vertices = spark.createDataFrame([(100, "Math")], "id long, attr string")
    plain = sorted(map(str, graph.shared_members(vertices, edges).collect()))
    assert plain == sorted(map(str, graph.shared_members(vertices, edges, parts=3, many=10).collect()))
    assert len(plain) == 40 * 39 // 2 and "Row(subject_a=100, subject_b=101, name_a='Math', name_b=None, n_students=2)" in plain


def test_collector_asks_for_each_event_once(spark, tmp_path):
    """Two agents spool more events between runs; a segment grows in two steps."""
    spool, out = tmp_path / "spool", str(tmp_path / "out")

    def add(agent, first, last):
        for n in range(first, last):
            folder = spool / f"agent={agent}" / f"segment={n // 10}"
            folder.mkdir(parents=True, exist_ok=True)
            table = pa.table({"n": [n], "record_id": [n], "arrival_ts": pa.array([START], pa.timestamp("us", "UTC")), "source": [agent], "body": pa.array([None if n % 5 else b"x"], pa.binary())})
            pq.write_table(table, folder / f"{n}.parquet")

    for first, last in ((0, 13), (13, 13), (13, 31)):
        add("agent-a", first, last)
        add("agent-b", first // 2, last // 2)
        stream = collector_stream(spark, path=str(spool), segment_events="10", request_events="4")
        jobs.land(stream, out, str(tmp_path / "checkpoint"))
    rows = jobs.read_landed(spark, out)
    assert dict(rows.dtypes) == {"record_id": "bigint", "arrival_ts": "timestamp", "source": "string", "body": "binary"}
    assert sorted((r.source, r.record_id) for r in rows.collect()) == [("agent-a", n) for n in range(31)] + [("agent-b", n) for n in range(15)]
    assert rows.where("body IS NULL").count() == 24 + 12


def test_collector_task_makes_many_small_requests(tmp_path):
    reader = CollectorReader({"path": str(tmp_path)})
    asked = []

    def fetch(agent, first, count):
        asked.append((first, count))
        return pa.table({"record_id": range(first, first + count), "arrival_ts": [START] * count, "source": [agent] * count, "body": [b""] * count})

    reader.client.fetch = fetch
    runs = reader.partitions({"a": 500}, {"a": 120_250})
    assert len(runs) == 3
    ids = [n for run in runs for batch in reader.read(run) for n in batch["record_id"].to_pylist()]
    assert ids == list(range(500, 120_250))
    assert len(asked) == 120 and max(count for _, count in asked) == 1000


def test_event_time_windows_count_late_rows_after_a_restart(spark, tmp_path):
    """The second run brings a request dated eleven hours before those of the first."""
    line = lambda hour, method: f'10.0.0.1 - - [01/Jun/2025:{hour:02d}:00:05 +0000] "{method} / HTTP/1.1" 200 5'.encode()
    landing = str(tmp_path / "landing")
    for rows in ([(1, START, "a", line(12, "GET")), (2, START, "a", line(12, "GET"))], [(3, START, "a", line(1, "PUT"))]):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(EVENTS).parquet(landing)
        jobs.watermarked_counts_job(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"), 40, "12 hours", slide_s=20, keys=("method",))
    counts = jobs.read_watermarked_counts(spark, str(tmp_path / "out"), ("method",)).collect()
    assert sorted((r.method, r.n) for r in counts) == [("GET", 2), ("GET", 2), ("PUT", 1), ("PUT", 1)]
