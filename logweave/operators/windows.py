"""Sliding-window statistics over parsed log records.

Windows are 40 s long and start every 20 s by default, aligned to the epoch and
half-open, so each record lies in length/slide windows. Spark expands each row
into its windows inside the map stage and aggregates partially before the
shuffle; the shuffle carries one partial row per window and key per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timebuckets import sliding
from logweave.operators.batches import top_n_per_group
from logweave.session import stored

LENGTH_S = 40
SLIDE_S = 20


def _win(df: DataFrame, ts: str, length_s: float, slide_s: float) -> Column:
    return sliding(F.col(ts), length_s, slide_s)


def sliding_window_rows(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S, ts: str = "arrival_ts", cols: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """One row per record and window containing its time: window_start,
    window_end, then ``cols``."""
    w = _win(parsed, ts, length_s, slide_s)
    return parsed.select(w.alias("_w"), *cols).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *cols
    )


def window_key_agg(parsed: DataFrame, key: str, aggs: dict[str, Column], length_s: float = LENGTH_S, slide_s: float = SLIDE_S, ts: str = "arrival_ts") -> DataFrame:
    w = _win(parsed, ts, length_s, slide_s)
    return parsed.groupBy(w.alias("_w"), F.col(key)).agg(
        *[e.alias(n) for n, e in aggs.items()]
    ).select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        key,
        *aggs.keys(),
    )


def window_status_counts(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """Rows per window and response code."""
    return window_key_agg(parsed, "resp_code", {"n": F.count(F.lit(1))}, length_s, slide_s)


def bytes_served_per_window(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """Sum of the response sizes per window and response code. A size that isn't a
    number of 1 to 18 digits, such as ``-``, counts as zero."""
    size = F.when(F.col("size").rlike(r"\A[0-9]{1,18}\z"), F.col("size").cast("decimal(18,0)")).otherwise(F.lit(0))
    served = F.sum(size).cast("decimal(38,0)")
    return window_key_agg(parsed, "resp_code", {"bytes_served": served}, length_s, slide_s)


def window_reduce_by_key(
    parsed: DataFrame,
    key: str = "resp_code",
    value: Column | None = None,
    reduce: Callable[[Column], Column] = F.sum,
    length_s: float = LENGTH_S,
    slide_s: float = SLIDE_S,
    name: str = "total",
) -> DataFrame:
    """Reduce ``value`` per key and window with an associative, commutative
    aggregate (addition of ones by default, which equals the status counts)."""
    v = value if value is not None else F.lit(1).cast("bigint")
    return window_key_agg(parsed.withColumn("_v", v), key, {name: reduce(F.col("_v"))}, length_s, slide_s)


def window_group_by_key(
    parsed: DataFrame,
    key: str = "resp_code",
    value: Column | None = None,
    length_s: float = LENGTH_S,
    slide_s: float = SLIDE_S,
) -> DataFrame:
    """The values per key and window as a list (``ones``).

    With no value given the list holds a 1 for every record. That list is built
    from a count with ``array_repeat``, so it needs no per-group buffer of
    values during aggregation; other values are gathered with ``collect_list``,
    whose size grows with the traffic of the group."""
    if value is None:
        counted = window_key_agg(parsed, key, {"_n": F.count(F.lit(1))}, length_s, slide_s)
        return counted.select(
            "window_start",
            "window_end",
            key,
            F.array_repeat(F.lit(1).cast("bigint"), F.col("_n").cast("int")).alias("ones"),
        )
    return window_key_agg(parsed.withColumn("_v", value), key, {"ones": F.collect_list("_v")}, length_s, slide_s)


def window_distinct_ips(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """Each client address once per window (exact text)."""
    w = _win(parsed, "arrival_ts", length_s, slide_s)
    return (
        parsed.select(w.alias("_w"), "ip")
        .distinct()
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "ip")
    )


def window_ip_counts(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """Exact distinct addresses (n_ips) and records (n) per window.

    Two aggregations: first per window and address, which collapses a hot client
    map-side, then per window over those small rows."""
    w = _win(parsed, "arrival_ts", length_s, slide_s)
    per_ip = parsed.groupBy(w.alias("_w"), "ip").agg(F.count(F.lit(1)).alias("_n"))
    return per_ip.groupBy("_w").agg(
        F.count(F.lit(1)).alias("n_ips"), F.sum("_n").alias("n")
    ).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n_ips", "n"
    )


def window_distinct_ips_approx(parsed: DataFrame, rsd: float = 0.01, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per window; the sketch per
    window has a fixed size set by ``rsd`` whatever the traffic."""
    w = _win(parsed, "arrival_ts", length_s, slide_s)
    return parsed.groupBy(w.alias("_w")).agg(
        F.approx_count_distinct("ip", rsd).alias("approx_ips")
    ).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "approx_ips"
    )


# Requests per method in every window, over the view of windowed records.
WINDOW_METHOD_SQL = """
SELECT window_start, window_end, method, count(*) AS total
FROM {view}
GROUP BY window_start, window_end, method
"""


def window_sql(spark: SparkSession, parsed: DataFrame, view: str = "log_windows", query: str = WINDOW_METHOD_SQL, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """Expose the windowed records as a temporary view and run one SQL query
    over it (all windows at once, no job per window)."""
    rows = sliding_window_rows(parsed, length_s, slide_s, cols=tuple(parsed.columns))
    rows.createOrReplaceTempView(view)
    return spark.sql(query.format(view=view))


EVENT_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def event_time(date: Column) -> Column:
    """UTC instant of a log date such as 01/Jun/2025:09:00:12 +0900; null when the
    text is not a real time."""
    return F.try_to_timestamp(date, F.lit(EVENT_TIME_FORMAT))


def event_time_window_counts(parsed: DataFrame, length_s: float = LENGTH_S, slide_s: float = SLIDE_S, key: str = "method") -> DataFrame:
    """Records per window of the log's own date and method; dates that are not
    real times are left out."""
    timed = parsed.select(event_time(F.col("date")).alias("event_ts"), key).where(
        F.col("event_ts").isNotNull()
    )
    return window_key_agg(timed, key, {"n": F.count(F.lit(1))}, length_s, slide_s, ts="event_ts")


def top_urls_per_window(parsed: DataFrame, n: int = 10, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """The n most requested URLs per window: count descending, then request
    ascending; rank 1..n."""
    hits = window_key_agg(parsed, "request", {"n": F.count(F.lit(1))}, length_s, slide_s)
    ranked = top_n_per_group(hits, ["window_start"], [F.col("n").desc(), F.col("request").asc()], n)
    return ranked.select("window_start", "window_end", "rank", "request", "n")


def top_clients_per_window(parsed: DataFrame, n: int = 10, length_s: float = LENGTH_S, slide_s: float = SLIDE_S) -> DataFrame:
    """The n busiest client addresses per window with their share of the
    window's requests: window_start, window_end, rank, ip, n, share.

    Requests are counted per window and address once, and the counts are stored. Each
    task ranks its own counts, so only its best ``n`` of a window are shuffled; the
    window's total is a sum beside that."""
    per_ip = stored(window_key_agg(parsed, "ip", {"n": F.count(F.lit(1))}, length_s, slide_s), "window-clients")
    totals = per_ip.groupBy("window_start").agg(F.sum("n").alias("_total"))
    ranked = top_n_per_group(per_ip, ["window_start"], [F.col("n").desc(), F.col("ip").asc()], n)
    return ranked.join(totals, "window_start").select(
        "window_start", "window_end", "rank", "ip", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def late_arrivals_per_window(
    parsed: DataFrame,
    min_lag_s: float = 300,
    length_s: float = LENGTH_S,
    slide_s: float = SLIDE_S,
) -> DataFrame:
    """Collector lag: per arrival window and source, the parsed records whose
    log date lies more than ``min_lag_s`` before their arrival (n_late) and the
    largest lag in seconds. Records whose date is not a real time are left out."""
    lag = F.unix_micros(F.col("arrival_ts")) - F.unix_micros(event_time(F.col("date")))
    late = parsed.select("arrival_ts", "source", (lag / F.lit(1_000_000)).alias("_lag")).where(
        F.col("_lag") > F.lit(float(min_lag_s))
    )
    return window_key_agg(
        late, "source", {"n_late": F.count(F.lit(1)), "max_lag_s": F.max("_lag")}, length_s, slide_s
    )
