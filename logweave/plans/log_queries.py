"""Log-statistics queries over a folder of tables.

Each function takes a session and the folder holding ``log_events.parquet`` and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import batches, logs, windows
from logweave.sources.tables import read_table


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_events")


def parsed(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    return logs.log_parse(events(spark, folder), keep)


def events_to_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.events_to_lines(events(spark, folder))


def log_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parsed(spark, folder)


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_rejects(events(spark, folder))


def redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return logs.redelivery_dedup(events(spark, folder))


def log_to_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_to_pairs(parsed(spark, folder))


def pair_filter(spark: SparkSession, folder: str) -> DataFrame:
    return logs.pair_filter(log_to_pairs(spark, folder), key_equals="method", value_contains="GET")


def log_to_json(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_to_json(parsed(spark, folder))


def json_records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    return logs.json_records_to_table(log_to_json(spark, folder))


def tumbling_batches(spark: SparkSession, folder: str) -> DataFrame:
    return batches.tumbling_batches(parsed(spark, folder), 10)


def events_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return batches.events_per_batch(events(spark, folder), 2)


def requests_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return batches.requests_per_batch(parsed(spark, folder), 10)


def get_requests_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return batches.get_requests_per_batch(parsed(spark, folder), 10)


def url_hits_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return batches.url_hits_per_batch(parsed(spark, folder), 10)


def method_counts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return batches.method_counts_per_batch(parsed(spark, folder), 10)


def batch_head(spark: SparkSession, folder: str) -> DataFrame:
    return batches.batch_head(url_hits_per_batch(spark, folder), 10)


def running_method_totals(spark: SparkSession, folder: str) -> DataFrame:
    return batches.running_method_totals(parsed(spark, folder), 10)


def stream_transform(spark: SparkSession, folder: str) -> DataFrame:
    return batches.stream_transform(parsed(spark, folder))


def sliding_window_rows(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sliding_window_rows(parsed(spark, folder))


def window_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_status_counts(parsed(spark, folder))


def bytes_served_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return windows.bytes_served_per_window(parsed(spark, folder))


def status_class_ratio_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return batches.status_class_ratio_per_batch(parsed(spark, folder), 10)


def window_reduce_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_reduce_by_key(parsed(spark, folder))


def window_group_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_group_by_key(parsed(spark, folder))


def window_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_distinct_ips(parsed(spark, folder))


def window_distinct_ips_approx(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_distinct_ips_approx(parsed(spark, folder))


def window_sql(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_sql(spark, parsed(spark, folder, keep=("record_id", "arrival_ts")))


def event_time_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windows.event_time_window_counts(parsed(spark, folder))


def top_urls_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return windows.top_urls_per_window(parsed(spark, folder))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB dialect) over the raw tables, registered as views under
# their table names. Tests run it next to the Spark queries above and compare
# the results; it is written independently of the Spark code path.

# UTF-8 repair in SQL: the body's hex digits are cut into well-formed UTF-8
# sequences, maximal prefixes of well-formed sequences, or single bytes; every
# piece that is not well-formed becomes EF BF BD (U+FFFD).
_CONT = "[89AB][0-9A-F]"
_UTF8_VALID = (
    "(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])" + _CONT
    + "|E0[AB][0-9A-F]" + _CONT
    + "|E[1-9A-CEF]" + _CONT + _CONT
    + "|ED[89][0-9A-F]" + _CONT
    + "|F0(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT + _CONT
    + "|F[1-3]" + _CONT + _CONT + _CONT
    + "|F48[0-9A-F]" + _CONT + _CONT + ")"
)
_UTF8_PIECE = (
    _UTF8_VALID
    + "|F0(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT
    + "|F[1-3]" + _CONT + _CONT
    + "|F48[0-9A-F]" + _CONT
    + "|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3]" + _CONT
    + "|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF]" + _CONT
    + "|ED[89][0-9A-F]|[0-9A-F]{2}"
)
_DECODED_BODY = (
    "decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(body), '"
    + _UTF8_PIECE
    + "'), lambda t: CASE WHEN regexp_full_match(t, '"
    + _UTF8_VALID
    + "') THEN t ELSE 'EFBFBD' END), '')))"
)
_P = (
    "^([^ \\t\\n\\x0B\\f\\r]+) ([^ \\t\\n\\x0B\\f\\r]+) ([^ \\t\\n\\x0B\\f\\r]+) "
    "\\[([A-Za-z0-9_:/]+[ \\t\\n\\x0B\\f\\r][+\\-][0-9]{4})\\] "
    '"([^ \\t\\n\\x0B\\f\\r]+) ([^ \\t\\n\\x0B\\f\\r]+) ([^ \\t\\n\\x0B\\f\\r]+)" '
    "([0-9]{3}) ([^ \\t\\n\\x0B\\f\\r]+)"
)
_FIELDS = ("ip", "client", "user", "date", "method", "request", "protocol", "resp_code", "size")
_PARSED_CTES = (
    "lines AS (SELECT record_id, arrival_ts, source, " + _DECODED_BODY + " AS line FROM log_events),\n"
    "parsed AS (SELECT record_id, arrival_ts, "
    + ", ".join(f"regexp_extract(line, '{_P}', {i + 1}) AS {f}" for i, f in enumerate(_FIELDS))
    + f" FROM lines WHERE regexp_matches(line, '{_P}'))"
)
_TS = "make_timestamp(epoch_us(arrival_ts))"


def _bucket_us(width_s: int) -> str:
    return f"(epoch_us(arrival_ts) // {width_s * 1_000_000}) * {width_s * 1_000_000}"


# Sliding 40 s / 20 s windows: each row lies in the windows starting at its
# 20 s slot and the slot before.
_WINDOWED_CTE = (
    "win AS (SELECT *, (epoch_us(arrival_ts) // 20000000) * 20000000 - k * 20000000 AS ws "
    "FROM parsed, (VALUES (0), (1)) AS t(k))"
)
_WS = "make_timestamp(ws) AS window_start, make_timestamp(ws + 40000000) AS window_end"

EVENTS_TO_LINES_SQL = (
    "WITH " + _PARSED_CTES + "\nSELECT record_id, " + _TS + " AS arrival_ts, source, line FROM lines"
)
LOG_PARSE_SQL = (
    "WITH " + _PARSED_CTES + "\nSELECT record_id, " + _TS + " AS arrival_ts, "
    + ", ".join(_FIELDS) + " FROM parsed"
)
LOG_REJECTS_SQL = (
    "WITH " + _PARSED_CTES + "\nSELECT record_id, " + _TS + " AS arrival_ts, source, line FROM lines "
    f"WHERE line IS NULL OR NOT regexp_matches(line, '{_P}')"
)
REDELIVERY_DEDUP_SQL = """
SELECT record_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, source, body, n_deliveries
FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id
                               ORDER BY arrival_ts, source, body IS NULL, body) AS rn,
         count(*) OVER (PARTITION BY record_id) AS n_deliveries
  FROM log_events)
WHERE rn = 1
"""
_PAIR_KEYS = ("IP", "client", "user", "date", "method", "request", "protocol", "respCode", "size")
_PAIRS_CTE = "pairs AS (" + " UNION ALL ".join(
    f"SELECT record_id, arrival_ts, '{k}' AS key, {f} AS value FROM parsed"
    for f, k in zip(_FIELDS, _PAIR_KEYS)
) + ")"
LOG_TO_PAIRS_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _PAIRS_CTE
    + "\nSELECT record_id, " + _TS + " AS arrival_ts, key, value FROM pairs"
)
PAIR_FILTER_SQL = LOG_TO_PAIRS_SQL + " WHERE key = 'method' AND contains(value, 'GET')"
JSON_RECORDS_TO_TABLE_SQL = (
    "WITH " + _PARSED_CTES + "\nSELECT record_id, " + _TS + " AS arrival_ts, "
    + ", ".join(f"{f} AS {k}" for f, k in zip(_FIELDS, _PAIR_KEYS)) + " FROM parsed"
)
TUMBLING_BATCHES_SQL = (
    "WITH " + _PARSED_CTES + "\nSELECT record_id, " + _TS + " AS arrival_ts, "
    f"make_timestamp({_bucket_us(10)}) AS batch_start, "
    f"make_timestamp({_bucket_us(10)} + 10000000) AS batch_end FROM parsed"
)
EVENTS_PER_BATCH_SQL = f"""
WITH counts AS (SELECT epoch_us(arrival_ts) // 2000000 AS b, count(*) AS n FROM log_events GROUP BY 1),
grid AS (SELECT unnest(range(min(b), max(b) + 1)) AS b FROM counts)
SELECT make_timestamp(b * 2000000) AS batch_start, CAST(coalesce(n, 0) AS BIGINT) AS n_events
FROM grid LEFT JOIN counts USING (b)
"""
_BATCH_TOTALS = (
    "WITH " + _PARSED_CTES + ",\n"
    "counts AS (SELECT epoch_us(arrival_ts) // 10000000 AS b, count(*) AS n, "
    "count(*) FILTER (WHERE contains(method, 'GET')) AS g FROM parsed GROUP BY 1),\n"
    "grid AS (SELECT unnest(range(min(b), max(b) + 1)) AS b FROM counts)\n"
)
REQUESTS_PER_BATCH_SQL = (
    _BATCH_TOTALS + "SELECT make_timestamp(b * 10000000) AS batch_start, "
    "CAST(coalesce(n, 0) AS BIGINT) AS n_requests FROM grid LEFT JOIN counts USING (b)"
)
GET_REQUESTS_PER_BATCH_SQL = (
    _BATCH_TOTALS + "SELECT make_timestamp(b * 10000000) AS batch_start, "
    "CAST(coalesce(g, 0) AS BIGINT) AS n_get FROM grid LEFT JOIN counts USING (b)"
)
URL_HITS_PER_BATCH_SQL = (
    "WITH " + _PARSED_CTES + f"\nSELECT make_timestamp({_bucket_us(10)}) AS batch_start, request, "
    "count(*) AS n FROM parsed GROUP BY ALL"
)
METHOD_COUNTS_PER_BATCH_SQL = (
    "WITH " + _PARSED_CTES + f"\nSELECT make_timestamp({_bucket_us(10)}) AS batch_start, method, "
    "count(*) AS n FROM parsed GROUP BY ALL"
)
BATCH_HEAD_SQL = (
    "WITH " + _PARSED_CTES + ",\n"
    f"hits AS (SELECT {_bucket_us(10)} AS b, request, count(*) AS n FROM parsed GROUP BY ALL),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY b ORDER BY n DESC, request) AS rank FROM hits)\n"
    "SELECT make_timestamp(b) AS batch_start, CAST(rank AS INTEGER) AS rank, request, n AS hits "
    "FROM ranked WHERE rank <= 10"
)
RUNNING_METHOD_TOTALS_SQL = (
    "WITH " + _PARSED_CTES + ",\n"
    "mc AS (SELECT epoch_us(arrival_ts) // 10000000 AS b, method, count(*) AS n FROM parsed GROUP BY ALL),\n"
    "spans AS (SELECT method, min(b) AS f FROM mc GROUP BY method),\n"
    "last AS (SELECT max(b) AS l FROM mc),\n"
    "grid AS (SELECT method, unnest(range(f, l + 1)) AS b FROM spans, last)\n"
    "SELECT make_timestamp(b * 10000000) AS batch_start, method, "
    "CAST(sum(coalesce(n, 0)) OVER (PARTITION BY method ORDER BY b) AS BIGINT) AS total "
    "FROM grid LEFT JOIN mc USING (method, b)"
)
STREAM_TRANSFORM_SQL = (
    "WITH " + _PARSED_CTES + ",\n"
    f"mc AS (SELECT {_bucket_us(10)} AS b, method, count(*) AS n FROM parsed GROUP BY ALL)\n"
    "SELECT make_timestamp(b) AS batch_start, method, n, "
    "CAST(row_number() OVER (PARTITION BY b ORDER BY n DESC, method) AS INTEGER) AS rank FROM mc"
)
SLIDING_WINDOW_ROWS_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE
    + f"\nSELECT {_WS}, record_id, " + _TS + " AS arrival_ts FROM win"
)


def _window_count_sql(key: str, name: str) -> str:
    return (
        "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE
        + f"\nSELECT {_WS}, {key}, count(*) AS {name} FROM win GROUP BY ws, {key}"
    )


WINDOW_STATUS_COUNTS_SQL = _window_count_sql("resp_code", "n")
WINDOW_REDUCE_BY_KEY_SQL = _window_count_sql("resp_code", "total")
WINDOW_SQL_SQL = _window_count_sql("method", "total")
WINDOW_GROUP_BY_KEY_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE
    + f"\nSELECT {_WS}, resp_code, list(CAST(1 AS BIGINT)) AS ones FROM win GROUP BY ws, resp_code"
)
WINDOW_DISTINCT_IPS_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE
    + f"\nSELECT DISTINCT {_WS}, ip FROM win"
)
TOP_URLS_PER_WINDOW_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE + ",\n"
    "hits AS (SELECT ws, request, count(*) AS n FROM win GROUP BY ALL),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, request) AS rank FROM hits)\n"
    f"SELECT {_WS}, CAST(rank AS INTEGER) AS rank, request, n FROM ranked WHERE rank <= 10"
)
EVENT_TIME_WINDOW_COUNTS_SQL = (
    "WITH " + _PARSED_CTES + ",\n"
    "timed AS (SELECT method, epoch_us(try_strptime(date, '%d/%b/%Y:%H:%M:%S %z')) AS us FROM parsed),\n"
    "win AS (SELECT method, (us // 20000000) * 20000000 - k * 20000000 AS ws "
    "FROM timed, (VALUES (0), (1)) AS t(k) WHERE us IS NOT NULL)\n"
    f"SELECT {_WS}, method, count(*) AS n FROM win GROUP BY ws, method"
)
LOG_GRAPH_COUNTS_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE
    + f"\nSELECT {_WS}, CAST(count(DISTINCT ip) + 4 * count(*) AS BIGINT) AS n_vertices, "
    "CAST(4 * count(*) AS BIGINT) AS n_edges FROM win GROUP BY ws"
)
GRAPH_IP_COUNT_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE
    + f"\nSELECT {_WS}, count(DISTINCT ip) AS n_ips FROM win GROUP BY ws"
)
GRAPH_VERTICES_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE
    + f"\nSELECT DISTINCT {_WS}, 'IP=' || ip AS attr FROM win"
)
GRAPH_URL_COUNTS_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE
    + f"\nSELECT {_WS}, 'Request=' || request AS attr, count(*) AS n FROM win GROUP BY ws, request"
)
LOG_GRAPH_TRIPLETS_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE + "\n"
    + " UNION ALL ".join(
        f"SELECT {_WS}, '{label}' AS label, 'IP=' || ip AS src_attr, '{prefix}' || {field} AS dst_attr FROM win"
        for field, prefix, label in (
            ("request", "Request=", "Request"),
            ("date", "Date=", "date"),
            ("method", "Method=", "methodType"),
            ("resp_code", "ResponseCode=", "responseCode"),
        )
    )
)


def top_clients_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return windows.top_clients_per_window(parsed(spark, folder))


def late_arrivals_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return windows.late_arrivals_per_window(parsed(spark, folder, keep=("record_id", "arrival_ts", "source")))


TOP_CLIENTS_PER_WINDOW_SQL = (
    "WITH " + _PARSED_CTES + ",\n" + _WINDOWED_CTE + ",\n"
    "per_ip AS (SELECT ws, ip, count(*) AS n FROM win GROUP BY ALL),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, ip) AS rank, "
    "sum(n) OVER (PARTITION BY ws) AS total FROM per_ip)\n"
    f"SELECT {_WS}, CAST(rank AS INTEGER) AS rank, ip, n, n / total AS share FROM ranked WHERE rank <= 10"
)
LATE_ARRIVALS_PER_WINDOW_SQL = (
    "WITH lines AS (SELECT record_id, arrival_ts, source, " + _DECODED_BODY + " AS line FROM log_events),\n"
    f"parsed AS (SELECT arrival_ts, source, regexp_extract(line, '{_P}', 4) AS date FROM lines "
    f"WHERE regexp_matches(line, '{_P}')),\n"
    "lagged AS (SELECT arrival_ts, source, "
    "(epoch_us(arrival_ts) - epoch_us(try_strptime(date, '%d/%b/%Y:%H:%M:%S %z'))) / 1000000.0 AS lag FROM parsed),\n"
    "late AS (SELECT * FROM lagged WHERE lag > 300),\n"
    "win AS (SELECT *, (epoch_us(arrival_ts) // 20000000) * 20000000 - k * 20000000 AS ws "
    "FROM late, (VALUES (0), (1)) AS t(k))\n"
    f"SELECT {_WS}, source, count(*) AS n_late, max(lag) AS max_lag_s FROM win GROUP BY ws, source"
)
BYTES_SERVED_PER_WINDOW_SQL = (
    "WITH " + _PARSED_CTES + """,
w AS (
  SELECT (epoch_us(arrival_ts) // 20000000 - k) * 20000000 AS ws, resp_code, size
  FROM parsed, range(2) AS t(k))
"""
    + f"SELECT {_WS}, resp_code, CAST(sum(CASE WHEN regexp_full_match(size, '[0-9]{{1,18}}') "
    "THEN CAST(size AS DECIMAL(38,0)) ELSE 0 END) AS DECIMAL(38,0)) AS bytes_served FROM w GROUP BY ws, resp_code"
)
STATUS_CLASS_RATIO_PER_BATCH_SQL = (
    "WITH " + _PARSED_CTES + """,
c AS (SELECT epoch_us(arrival_ts) // 10000000 AS b, left(resp_code, 1) AS d FROM parsed),
grid AS (SELECT unnest(range((SELECT min(b) FROM c), (SELECT max(b) + 1 FROM c))) AS b)
SELECT make_timestamp(b * 10000000) AS batch_start, count(d) AS n_responses, """
    + ", ".join(f"coalesce(count(*) FILTER (d = '{d}') / nullif(count(d), 0), 0.0) AS share_{d}xx" for d in "2345")
    + " FROM grid LEFT JOIN c USING (b) GROUP BY b"
)
