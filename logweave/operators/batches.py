"""Per-batch request statistics over arrival-time buckets.

A batch is the tumbling arrival interval a record falls in (10 s for the log
statistics, 2 s for raw intake). Counts are hash aggregations with map-side
partial aggregation, so a hot client or URL is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timebuckets import fill_grid, tumbling


def tumbling_batches(parsed: DataFrame, width_s: float = 10, offset_s: float = 0, ts: str = "arrival_ts") -> DataFrame:
    """record_id, arrival_ts, batch_start, batch_end for every parsed record."""
    w = tumbling(F.col(ts), width_s, offset_s)
    return parsed.select(
        "record_id", ts, w.start.alias("batch_start"), w.end.alias("batch_end")
    )


def _batch_counts(df: DataFrame, width_s: float, ts: str, aggs: dict) -> DataFrame:
    w = tumbling(F.col(ts), width_s)
    return df.groupBy(w.start.alias("batch_start")).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def events_per_batch(events: DataFrame, width_s: float = 2, ts: str = "arrival_ts") -> DataFrame:
    """Raw events per batch, before parsing, zero for batches between the first
    and last arrival that received nothing."""
    counts = _batch_counts(events, width_s, ts, {"n_events": F.count(F.lit(1))})
    return fill_grid(counts, "batch_start", width_s, {"n_events": 0})


def request_counts_per_batch(parsed: DataFrame, width_s: float = 10, ts: str = "arrival_ts") -> DataFrame:
    """n_requests and n_get (method contains 'GET', case-sensitive) per batch,
    zero-filled between the first and last batch with a parsed row; both
    measures come from one aggregation."""
    counts = _batch_counts(
        parsed,
        width_s,
        ts,
        {
            "n_requests": F.count(F.lit(1)),
            "n_get": F.count_if(F.col("method").contains("GET")),
        },
    )
    return fill_grid(counts, "batch_start", width_s, {"n_requests": 0, "n_get": 0})


def requests_per_batch(parsed: DataFrame, width_s: float = 10) -> DataFrame:
    return request_counts_per_batch(parsed, width_s).select("batch_start", "n_requests")


def get_requests_per_batch(parsed: DataFrame, width_s: float = 10) -> DataFrame:
    return request_counts_per_batch(parsed, width_s).select("batch_start", "n_get")


def status_class_ratio_per_batch(parsed: DataFrame, width_s: float = 10) -> DataFrame:
    """Responses per batch and the shares of the 2xx, 3xx, 4xx and 5xx codes among
    them, zero-filled like the request counts."""
    classes = [f"share_{d}xx" for d in "2345"]
    counts = {"n_responses": F.count(F.lit(1))}
    counts |= {c: F.count_if(F.col("resp_code").startswith(c[6])) for c in classes}
    filled = fill_grid(_batch_counts(parsed, width_s, "arrival_ts", counts), "batch_start", width_s, dict.fromkeys(counts, 0))
    share = lambda c: F.when(F.col("n_responses") > 0, F.col(c) / F.col("n_responses")).otherwise(F.lit(0.0))
    return filled.select("batch_start", "n_responses", *[share(c).alias(c) for c in classes])


def key_counts_per_batch(parsed: DataFrame, key: str, width_s: float = 10, ts: str = "arrival_ts", name: str = "n") -> DataFrame:
    """Rows per batch and exact key value (only pairs that occur)."""
    w = tumbling(F.col(ts), width_s)
    return parsed.groupBy(w.start.alias("batch_start"), F.col(key)).agg(
        F.count(F.lit(1)).alias(name)
    )


def url_hits_per_batch(parsed: DataFrame, width_s: float = 10) -> DataFrame:
    """Hits per batch and exact request string; a hit count, not a distinct count."""
    return key_counts_per_batch(parsed, "request", width_s)


def method_counts_per_batch(parsed: DataFrame, width_s: float = 10) -> DataFrame:
    """Requests per batch and exact, case-sensitive method."""
    return key_counts_per_batch(parsed, "method", width_s)


def top_n_per_group(
    df: DataFrame,
    group: list[str],
    order: list,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in a total order, numbered 1..n.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle, so only n rows per group and partition move."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def batch_head(url_hits: DataFrame, n: int = 10) -> DataFrame:
    """The n most requested URLs of each batch: hits descending, then request
    ascending (code-point order)."""
    ranked = top_n_per_group(
        url_hits, ["batch_start"], [F.col("n").desc(), F.col("request").asc()], n
    )
    return ranked.select("batch_start", "rank", "request", F.col("n").alias("hits"))


def rank_methods(method_counts: DataFrame) -> DataFrame:
    """Rank the methods of each batch by count, highest first, ties by method
    ascending: batch_start, method, n, rank (1, 2, 3 ... without gaps)."""
    w = Window.partitionBy("batch_start").orderBy(F.col("n").desc(), F.col("method").asc())
    return method_counts.select(
        "batch_start", "method", "n", F.row_number().over(w).alias("rank")
    )


def stream_transform(parsed: DataFrame, fn: Callable[[DataFrame], DataFrame] = rank_methods, width_s: float = 10) -> DataFrame:
    """Apply a batch-only function to the per-batch method counts of a bounded
    frame. Streams use :func:`logweave.streaming.jobs.run_partial_counts` to keep
    mergeable counts, and apply the same ``fn`` to what that job has landed."""
    return method_counts_per_batch(parsed, width_s).transform(fn)


def running_totals(counts: DataFrame, key: str, width_s: float = 10, value: str = "n") -> DataFrame:
    """Running total per key since the key's first batch, emitted for every batch
    up to the last batch of any key (keys never expire).

    Each key gets the consecutive batches from its first batch to the global last
    one (generated from bounds, no data scan; the bound takes the maximum over
    the one-row-per-key spans, a small single-partition step), joined with the
    counts, then a
    cumulative sum per key ordered by batch. The rows per key are bounded by the
    number of batches in the span, not by traffic.
    """
    from logweave.session import materialize

    step = F.expr(f"INTERVAL {int(width_s)} seconds")
    # The per-batch counts are small; checkpointing them lets the spans and the
    # join below read them from storage instead of recomputing the input.
    counts = materialize(counts)
    # One row per key; the global last batch is the maximum over those rows.
    spans = counts.groupBy(key).agg(
        F.min("batch_start").alias("_first"), F.max("batch_start").alias("_last")
    )
    spans = spans.withColumn("_last", F.max("_last").over(Window.partitionBy()))
    grid = spans.select(
        key, F.explode(F.sequence(F.col("_first"), F.col("_last"), step)).alias("batch_start")
    )
    filled = grid.join(counts, on=["batch_start", key], how="left").fillna({value: 0})
    w = (
        Window.partitionBy(key)
        .orderBy("batch_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filled.select("batch_start", key, F.sum(value).over(w).alias("total"))


def running_method_totals(parsed: DataFrame, width_s: float = 10) -> DataFrame:
    """Running total of requests per method at every batch from the method's
    first batch to the last batch holding any parsed row."""
    return running_totals(method_counts_per_batch(parsed, width_s), "method", width_s)
