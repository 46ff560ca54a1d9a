"""Linked, automated and renamed clients, outages and store history. All events are made up."""

import random

import pytest

from logweave.operators import clients, components
from logweave.streaming import jobs
from test_traffic import EVENTS, event

REQUEST = "record_id long, arrival_ts timestamp, ip string, user string, date string, method string, request string, protocol string, resp_code string, size string"


def seen(spark, pairs):
    """One request for each (ip, user)."""
    rows = [(i, None, ip, user, "d", "GET", "/a?who=me", "HTTP/1.1", "200", "1") for i, (ip, user) in enumerate(pairs)]
    return spark.createDataFrame(rows, REQUEST)


def test_groups_of_a_long_chain_and_a_star(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]
    star = [("hub", f"s{i}") for i in range(300)]
    edges = chain + star + [("hub", "hub"), ("alone", "alone")]
    random.Random(1).shuffle(edges)
    found = dict(components.connected_groups(spark.createDataFrame(edges, "a string, b string")).collect())
    assert found == {f"c{i:03d}": "c000" for i in range(1, 201)} | {f"s{i}": "hub" for i in range(300)}


def test_shared_address_links_nobody(spark):
    proxy = [("proxy", f"u{i}") for i in range(4)]
    rows = clients.linked_clients(seen(spark, proxy + [("home", "u1"), ("home", "u3"), ("work", "u3"), ("work", "-"), ("idle", "-")]), most_users=3)
    found = {(r.kind, r.name): (r.group_name, r.n_users, r.n_ips) for r in rows.collect()}
    both = {k: ("u1", 2, 2) for k in [("user", "u1"), ("user", "u3"), ("ip", "home"), ("ip", "work")]}
    assert found == both | {("user", "u0"): ("u0", 1, 0), ("user", "u2"): ("u2", 1, 0)}


def test_aliases_depend_on_the_secret_alone(spark):
    requests = seen(spark, [("10.0.0.1", "-"), ("10.0.0.2", "10.0.0.1"), ("10.0.0.1", "eve")])
    aliases = lambda secret: [(r.client_alias, r.user_alias) for r in clients.anonymized(requests, secret).orderBy("record_id").collect()]
    first = aliases(b"one")
    assert first == aliases(b"one") and not {a for pair in first for a in pair} & {a for pair in aliases(b"two") for a in pair} - {"-"}
    assert first[0][0] == first[2][0] and first[0][1] == "-" and len({a for pair in first for a in pair}) == 5
    shared = clients.anonymized(requests, b"one-secret")
    assert "ip" not in shared.columns and {r.endpoint for r in shared.collect()} == {"/a"}
    assert "one-secret" not in shared._jdf.queryExecution().toString()


def test_late_events_join_and_split_outages(spark, tmp_path):
    """Errors 0 to 2 and 200 to 202 minutes; then an error between them, then a success."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    errors = [event(i, m, f"10.0.0.{i % 2}", f"/a?{i}", 503) for i, m in enumerate((0, 1, 2, 200, 201, 202))]
    reports = []
    for rows in (errors, [event(10, 100, "10.0.0.9", "/a", 500)], [event(11, 99)], [event(11, 99), event(12, 300)]):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(landing)
        table = jobs.write_outages(spark.readStream.schema(EVENTS).parquet(landing), out, str(tmp_path / "checkpoint"))
        reports.append([(r.first_record_id, r.n_errors, r.n_clients, r.recovered_at is None) for r in table.orderBy("outage_start").collect()])
    split = [(0, 3, 2, False), (10, 4, 3, True)]
    assert reports == [[(0, 6, 2, True)], [(0, 7, 3, True)], split, [split[0], (10, 4, 3, False)]]


def test_late_write_goes_between_versions(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    histories = []
    for rows in ([event(1, 0), event(2, 30), event(3, 60, request="/b")], [event(4, 15, request="/late")], [event(4, 15, request="/late")]):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(EVENTS).parquet(landing)
        table = jobs.write_history(stream, f"{out}/store", f"{out}/history", str(tmp_path / "checkpoint")).orderBy("valid_from").collect()
        assert [r.valid_to for r in table] == [r.valid_from for r in table[1:]] + [None]
        histories.append([(r.request, r.valid_from.minute) for r in table])
    late = [("/a", 0), ("/late", 15), ("/a", 30), ("/b", 0)]
    assert histories == [[("/a", 0), ("/b", 0)], late, late]
