"""Access-log events: decoding, parsing, rejects, key/value pairs and JSON.

Every function maps a DataFrame to a DataFrame with built-in expressions only,
so the same code runs on bounded tables and on streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.accesslog import (
    LOG_FIELDS,
    PAIR_KEYS,
    decode_body,
    field_from_packed,
    packed_fields,
    parses,
)
from logweave.session import stored
from logweave.sources.tables import EVENT_SCHEMA


def events_to_lines(events: DataFrame) -> DataFrame:
    """record_id, arrival_ts, source and the UTF-8 line of each event (null body
    gives a null line). Bytes that are valid UTF-8 decode unchanged. Any other
    columns of ``events`` follow."""
    extra = [c for c in events.columns if c not in ("record_id", "arrival_ts", "source", "body")]
    return events.select(
        "record_id", "arrival_ts", "source", decode_body(F.col("body")).alias("line"), *extra
    )


def _with_packed(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns plus ``_packed``, the fields of one regex match.

    The packed array is produced by a one-element ``explode`` (a Generate node).
    A filter on it cannot be pushed below that node, so Catalyst neither copies
    the regex into the filter (matching each line twice) nor moves it ahead of
    an exchange that spreads a narrow scan over the cluster.
    """
    packed = F.explode(F.array(packed_fields(F.col("line"))))
    return lines.select(*keep, packed.alias("_packed"))


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ("record_id", "arrival_ts", "source", "line")) -> DataFrame:
    """Every input row once, with ``parsed`` (boolean) and the nine fields (null
    when the line does not parse). The line is matched a single time."""
    ok = parses(F.col("_packed"))
    return _with_packed(lines, keep).select(
        *keep,
        ok.alias("parsed"),
        *[F.when(ok, field_from_packed(F.col("_packed"), f)).alias(f) for f in LOG_FIELDS],
    )


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """Rows whose line parses, with the ``keep`` columns and the nine fields."""
    return (
        _with_packed(lines, keep)
        .where(parses(F.col("_packed")))
        .select(*keep, *[field_from_packed(F.col("_packed"), f).alias(f) for f in LOG_FIELDS])
    )


def log_parse(events: DataFrame, keep: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """Parsed access-log records: the ``keep`` columns, then ip, client, user,
    date, method, request, protocol, resp_code, size as verbatim strings."""
    return parse_lines(events_to_lines(events), keep)


def log_rejects(events: DataFrame) -> DataFrame:
    """Events whose line is null or does not parse, so a job can continue past
    them and report them: record_id, arrival_ts, source, line."""
    return (
        _with_packed(events_to_lines(events), ("record_id", "arrival_ts", "source", "line"))
        .where(~parses(F.col("_packed")))
        .drop("_packed")
    )


def log_with_status(events: DataFrame) -> DataFrame:
    """Each event once with status 'parsed' or 'rejected', its line and the nine
    fields (null when rejected)."""
    c = classify_lines(events_to_lines(events))
    return c.select(
        "record_id",
        "arrival_ts",
        "source",
        F.when(F.col("parsed"), F.lit("parsed")).otherwise(F.lit("rejected")).alias("status"),
        "line",
        *LOG_FIELDS,
    )


def log_to_pairs(parsed: DataFrame, ids: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """Nine (key, value) rows per parsed record, keys IP, client, user, date,
    method, request, protocol, respCode, size."""
    renamed = parsed.select(*ids, *[F.col(f).alias(k) for f, k in zip(LOG_FIELDS, PAIR_KEYS)])
    return renamed.unpivot(list(ids), list(PAIR_KEYS), "key", "value")


def pair_filter(
    pairs: DataFrame,
    key_equals: str | None = "method",
    value_contains: str | None = "GET",
    key_contains: str | None = None,
) -> DataFrame:
    """Keep pairs by exact key and value substring, or by key substring.

    Substring tests are case-sensitive, so GET and MGET pass a 'GET' test and
    get does not."""
    cond: Column = F.lit(True)
    if key_contains is not None:
        cond = cond & F.col("key").contains(key_contains)
    if key_equals is not None:
        cond = cond & (F.col("key") == F.lit(key_equals))
    if value_contains is not None:
        cond = cond & F.col("value").contains(value_contains)
    return pairs.where(cond)


def log_to_json(parsed: DataFrame, ids: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """One flat JSON object of nine strings per parsed record."""
    obj = F.struct(*[F.col(f).alias(k) for f, k in zip(LOG_FIELDS, PAIR_KEYS)])
    return parsed.select(*ids, F.to_json(obj).alias("json"))


JSON_RECORD_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in PAIR_KEYS])


def json_records_to_table(
    records: DataFrame,
    json_col: str = "json",
    ids: tuple[str, ...] = ("record_id", "arrival_ts"),
    schema: T.StructType = JSON_RECORD_SCHEMA,
) -> DataFrame:
    """Expand a column of JSON objects into one column per member. A missing
    member, or text that is not a JSON object, gives nulls."""
    parsed = F.from_json(F.col(json_col), schema, {"mode": "PERMISSIVE"})
    return records.select(*ids, parsed.alias("_j")).select(
        *ids, *[F.col("_j").getField(f.name).alias(f.name) for f in schema.fields]
    )


def redelivery_dedup(events: DataFrame, deliveries: str = "1") -> DataFrame:
    """One row per record_id from an at-least-once feed: the earliest delivery
    (ties: smallest source, then smallest body in unsigned byte order, null
    bodies last) and the number of deliveries.

    Of all events only the ids are shuffled. Events that came once are read as they are,
    and the others are compared. The output has a stable content, so reprocessing gives
    the same rows. For input that was reduced before, ``deliveries`` is its n_deliveries
    column.
    """
    # Stored, so that its size is known and decides whether it is broadcast.
    several = events.groupBy("record_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("record_id").alias("id"))
    several = stored(several, "redelivered")
    again = events["record_id"].eqNullSafe(several["id"])
    once = events.join(several, again, "left_anti").select(*EVENT_SCHEMA.fieldNames(), F.expr(deliveries).cast("bigint").alias("n_deliveries"))
    return once.unionByName(_earliest(events.join(several, again, "left_semi"), deliveries))


def _earliest(events: DataFrame, deliveries: str) -> DataFrame:
    first = F.struct("arrival_ts", "source", F.col("body").isNull().alias("no_body"), "body")
    return (
        events.groupBy("record_id")
        .agg(F.min(first).alias("_b"), F.sum(F.expr(deliveries)).cast("bigint").alias("n_deliveries"))
        .select(
            "record_id",
            F.col("_b.arrival_ts").alias("arrival_ts"),
            F.col("_b.source").alias("source"),
            F.col("_b.body").alias("body"),
            "n_deliveries",
        )
    )
