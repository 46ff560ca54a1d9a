"""Parsing and decoding of access-log events on hand-made lines."""

import datetime as dt
import re

from logweave.operators import logs
from logweave.sources.tables import EVENT_SCHEMA

H = "192.0.2.1 - - [01/Jan/2024:00:00:01 +0000]"
T0 = dt.datetime(2024, 1, 1)

# Lines made up for the test, covering accepted and rejected shapes.
ACCEPTED = [
    f'{H} "GET /a HTTP/1.1" 200 10',
    f'{H} "GET /a HTTP/1.1" 304 -',
    f'{H} "GET /a HTTP/1.1" 200 10 "-" "agent/1.0"',
    f'{H} "MGET /a HTTP/1.1" 200 10',
    f'{H} "get /a HTTP/1.1" 200 10',
    '192.0.2.1 - - [99/Foo/2024:99:99:99 +0000] "GET /a HTTP/1.1" 200 10',
    'host.example.org - u1 [01/Jan/2024:00:00:01 -0800] "GET /a?x=1 HTTP/1.1" 200 10',
    "192.0.2.1 - - [01/Jan/2024:00:00:01\t+0000] \"GET /a HTTP/1.1\" 200 10",
    f'{H} "GET /café/\U0001F600 HTTP/1.1" 200 10',
]
REJECTED = [
    f'{H} "-" 408 -',
    f'{H} "GET /a b HTTP/1.1" 200 10',
    f'{H} "GET /a" 200 10',
    f'{H} "GET /a HTTP/1.1" 2000 10',
    " " + f'{H} "GET /a HTTP/1.1" 200 10',
    "",
    '{"json": "line"}',
    f'{H} "GET /a HTTP/1.1" 20',
]

PY_PATTERN = re.compile(
    r'([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) \[([A-Za-z0-9_:/]+[ \t\n\x0B\f\r][+\-][0-9]{4})\] '
    r'"([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+)" ([0-9]{3}) ([^ \t\n\x0B\f\r]+)'
)


def _events(spark, bodies):
    rows = [(i, T0, "agent-a", None if b is None else bytearray(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_accepts_and_rejects(spark):
    bodies = [s.encode() for s in ACCEPTED + REJECTED] + [None]
    ev = _events(spark, bodies)
    parsed = {r.record_id: r for r in logs.log_parse(ev).collect()}
    rejected = {r.record_id for r in logs.log_rejects(ev).collect()}
    assert set(parsed) == set(range(len(ACCEPTED)))
    assert rejected == set(range(len(ACCEPTED), len(bodies)))
    for i, line in enumerate(ACCEPTED):
        want = PY_PATTERN.match(line).groups()
        got = parsed[i]
        assert (got.ip, got.client, got.user, got.date, got.method, got.request, got.protocol, got.resp_code, got.size) == want


def test_invalid_utf8_is_replaced(spark):
    ev = _events(spark, [b"a\xff\xfeb", b"x\xc3", b"\xe2\x82z", b"\xf0\x90\x80", None])
    lines = [r.line for r in logs.events_to_lines(ev).orderBy("record_id").collect()]
    assert lines == ["a��b", "x�", "�z", "�", None]


def test_parse_matches_python_regex_on_odd_rows(spark, data_root):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_root}/odd/log_events.parquet", columns=["record_id", "body"]).to_pydict()
    want = {}
    for rid, body in zip(table["record_id"], table["body"]):
        if body is None:
            continue
        m = PY_PATTERN.match(body.decode("utf-8", "replace"))
        if m:
            want.setdefault(rid, []).append(m.groups())
    ev = spark.read.parquet(f"{data_root}/odd/log_events.parquet")
    got = {}
    for r in logs.log_parse(ev).collect():
        got.setdefault(r.record_id, []).append(tuple(r)[2:])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_parsed_plus_rejected_is_input(spark, data_root):
    ev = spark.read.parquet(f"{data_root}/odd/log_events.parquet")
    assert logs.log_parse(ev).count() + logs.log_rejects(ev).count() == ev.count()


def test_pairs_and_json_round_trip(spark):
    ev = _events(spark, [s.encode() for s in ACCEPTED])
    parsed = logs.log_parse(ev)
    pairs = logs.log_to_pairs(parsed)
    assert pairs.count() == 9 * parsed.count()
    assert {r.key for r in pairs.select("key").distinct().collect()} == {
        "IP", "client", "user", "date", "method", "request", "protocol", "respCode", "size"
    }
    back = logs.json_records_to_table(logs.log_to_json(parsed))
    a = sorted(tuple(r)[2:] for r in parsed.collect())
    b = sorted(tuple(r)[2:] for r in back.collect())
    assert a == b
    gets = logs.pair_filter(pairs, "method", "GET").select("value").collect()
    assert sorted(r.value for r in gets).count("get") == 0
    assert {r.value for r in gets} == {"GET", "MGET"}


def test_not_json_gives_nulls(spark):
    df = spark.createDataFrame([(1, T0, "not json"), (2, T0, '{"IP": "x"}')], "record_id long, arrival_ts timestamp, json string")
    rows = {r.record_id: r for r in logs.json_records_to_table(df).collect()}
    assert rows[1].IP is None and rows[1].size is None
    assert rows[2].IP == "x" and rows[2].method is None


def test_redelivery_dedup_rule(spark):
    t1, t2 = T0, T0 + dt.timedelta(seconds=5)
    rows = [
        (1, t2, "agent-a", bytearray(b"x")),
        (1, t1, "agent-b", bytearray(b"y")),
        (1, t1, "agent-b", None),
        (1, t1, "agent-b", bytearray(b"\x80")),
        (2, t1, "agent-a", None),
    ]
    out = {r.record_id: r for r in logs.redelivery_dedup(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert out[1].source == "agent-b" and bytes(out[1].body) == b"y" and out[1].n_deliveries == 4
    assert out[2].body is None and out[2].n_deliveries == 1
