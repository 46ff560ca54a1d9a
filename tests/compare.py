"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("log_events", "text_lines", "log_store", "dept_docs", "campus_nodes", "campus_links")
EPOCH = dt.datetime(1970, 1, 1)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def spark_rows(df: DataFrame) -> collections.Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    ts = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.TimestampType)}
    out = collections.Counter()
    for r in rows:
        out[tuple(("ts", v) if i in ts and v is not None else _norm(v) for i, v in enumerate(r))] += 1
    return out


def duck_rows(con, sql: str) -> collections.Counter:
    out = collections.Counter()
    for r in con.execute(sql).fetchall():
        out[tuple(_norm(v) for v in r)] += 1
    return out


def diff(a: collections.Counter, b: collections.Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
