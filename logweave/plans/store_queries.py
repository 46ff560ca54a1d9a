"""Queries over the keyed request store table ``log_store`` (one row per write)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import keyed
from logweave.plans.log_queries import _PARSED_CTES, parsed
from logweave.sources.tables import read_table


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.resolve(read_table(spark, folder, "log_store"))


def store_scan(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(spark, folder)


def store_scan_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.current_gets(current_rows(spark, folder))


def store_write_time(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.write_times(current_rows(spark, folder))


def latest_requests(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return keyed.latest_requests(current_rows(spark, folder), n)


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the store's records once all log events are upserted into it."""
    stored = read_table(spark, folder, "log_store").select(*keyed.STORE_COLUMNS)
    return keyed.versions(stored.union(keyed.writes_from_parsed(parsed(spark, folder))))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB dialect) over the raw tables; the tests compare the
# queries above with it.

_CURRENT_CTE = """
current AS (
  SELECT ip, date, record_id, write_time_us, client, "user", method, request, protocol, respcode, size
  FROM (SELECT *, row_number() OVER (PARTITION BY ip, date ORDER BY write_time_us DESC, record_id DESC) AS rn
        FROM log_store)
  WHERE rn = 1)"""
STORE_SCAN_SQL = "WITH" + _CURRENT_CTE + "\nSELECT * FROM current"
STORE_COMPACTION_SQL = STORE_SCAN_SQL
STORE_SCAN_FILTERED_SQL = "WITH" + _CURRENT_CTE + "\nSELECT ip FROM current WHERE method = 'GET'"
STORE_WRITE_TIME_SQL = (
    "WITH" + _CURRENT_CTE
    + "\nSELECT ip, date, method, write_time_us, make_timestamp((write_time_us // 1000) * 1000) AS time FROM current"
)
LATEST_REQUESTS_SQL = (
    "WITH" + _CURRENT_CTE + ",\n"
    "ranked AS (SELECT ip, date, method, make_timestamp((write_time_us // 1000) * 1000) AS time, "
    "row_number() OVER (ORDER BY (write_time_us // 1000) DESC, ip, date) AS rank FROM current WHERE method = 'GET')\n"
    "SELECT CAST(rank AS INTEGER) AS rank, ip, date, method, time FROM ranked WHERE rank <= 10"
)
_FIELDS = ["client", '"user"', "method", "request", "protocol", "respcode", "size"]
STORE_HISTORY_SQL = (
    "WITH " + _PARSED_CTES + f""",
writes AS (SELECT ip, date, record_id, write_time_us AS us, {", ".join(_FIELDS)} FROM log_store
           UNION ALL SELECT ip, date, record_id, epoch_us(arrival_ts), client, "user", method, request, protocol, resp_code, size FROM parsed),
counted AS (SELECT *, row({", ".join(_FIELDS)}) AS now FROM writes
            QUALIFY row_number() OVER (PARTITION BY ip, date, us ORDER BY record_id DESC, {", ".join(f + " DESC NULLS LAST" for f in _FIELDS)}) = 1),
neighbours AS (SELECT *, lag(now) OVER w AS before, row_number() OVER w AS place FROM counted WINDOW w AS (PARTITION BY ip, date ORDER BY us))
SELECT ip, date, make_timestamp(us) AS valid_from, make_timestamp(lead(us) OVER (PARTITION BY ip, date ORDER BY us)) AS valid_to,
       {", ".join(_FIELDS)}
FROM neighbours WHERE place = 1 OR now IS DISTINCT FROM before"""
)
