"""Incremental jobs over event and line streams.

Each job is a Structured Streaming query with a checkpoint folder. By default
it runs with ``availableNow``: it processes everything that has landed, in
portions bounded per trigger, commits, and stops; run it again later and it
takes only the new input. A live deployment passes a processing-time trigger
instead. Results are tables in folders, read back with the ``read_*``
functions.

Aggregations that must be exact across restarts (word counts, per-method
totals) are kept as mergeable partial counts: each micro-batch counts its own
rows and writes them into its own batch partition (replaced on replay), and
readers add the partials up. No streaming state store is needed, so state
never grows with the number of keys or windows.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.timebuckets import sliding, tumbling
from logweave.operators import keyed, logs, text, traffic
from logweave.operators.batches import rank_methods
from logweave.streaming import sinks


def run(stream_writer, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a prepared ``DataStreamWriter`` with its checkpoint and trigger.
    With the default ``availableNow`` trigger, wait until all input landed so
    far is processed."""
    w = stream_writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    trig = trigger or {"availableNow": True}
    q = w.trigger(**trig).start()
    if trig.get("availableNow"):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def run_batches(stream: DataFrame, fn: Callable[[DataFrame, str], None], checkpoint: str, trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch_df, batch)`` for every micro-batch. ``batch`` names it for
    good: the stream's id, which its checkpoint keeps, and the batch's number in
    that stream. Batch numbers alone start again with every new checkpoint."""
    stream_id: list[str] = []

    def call(batch: DataFrame, number: int) -> None:
        if not stream_id:
            metadata = batch.sparkSession.read.text(f"{checkpoint.rstrip('/')}/metadata", wholetext=True)
            stream_id.append(json.loads(metadata.first()[0])["id"])
        fn(batch, f"{stream_id[0]}-{number}")

    return run(stream.writeStream.outputMode(mode).foreachBatch(call), checkpoint, trigger)


# ---------------------------------------------------------------------------
# Landing streams as tables


def land(stream: DataFrame, out: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a file table. The file sink logs committed files, so
    readers of ``out`` see every row once, even after a restart."""
    return run(stream.writeStream.format(fmt).outputMode("append").option("path", out), checkpoint, trigger)


def read_landed(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(out)


# ---------------------------------------------------------------------------
# Parsed table plus quarantine


def ingest_with_quarantine(events: DataFrame, parsed_out: str, rejected_out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the parsed rows and the rejected lines of each micro-batch to two tables;
    each delivery lands exactly once in one of them.

    Each table is written straight from the events. Matching a line twice costs less than
    keeping all parsed rows of a batch in memory for the second table."""

    def write(batch: DataFrame, batch_id: str) -> None:
        classified = logs.log_with_status(batch)
        sinks.write_batch(classified.where(F.col("status") == "parsed"), parsed_out, batch_id)
        sinks.write_batch(classified.where(F.col("status") == "rejected"), rejected_out, batch_id)

    return run_batches(events, write, checkpoint, trigger)


def read_quarantine(spark: SparkSession, parsed_out: str, rejected_out: str) -> DataFrame:
    """Parsed and rejected rows together (the job's two tables)."""
    parts = []
    for path in (parsed_out, rejected_out):
        if keyed.folders(spark, path):
            parts.append(spark.read.parquet(path).drop("batch_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Mergeable partial counts


def count_partials(stream: DataFrame, keys: list, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, count rows per ``keys`` (columns or expressions) and
    write the partial counts ``n`` into the batch's own partition."""

    def write(batch: DataFrame, batch_id: str) -> None:
        partial = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        sinks.write_batch(partial, out, batch_id)

    return run_batches(stream, write, checkpoint, trigger)


def read_counts(spark: SparkSession, out: str, keys: list[str], name: str = "n") -> DataFrame:
    """Add up the partial counts of every committed batch."""
    return spark.read.parquet(out).groupBy(*keys).agg(F.sum("n").cast("bigint").alias(name))


def word_count_job(lines: DataFrame, out: str, checkpoint: str, width_s: float = 2, trigger: dict | None = None) -> StreamingQuery:
    """Streaming word count per arrival batch (2 s by default)."""
    words = lines.select(
        tumbling(F.col("arrival_ts"), width_s).start.alias("batch_start"),
        F.explode(text.space_tokens(F.col("line"))).alias("word"),
    )
    return count_partials(words, ["batch_start", "word"], out, checkpoint, trigger)


def method_totals_job(events: DataFrame, out: str, checkpoint: str, width_s: float = 10, trigger: dict | None = None) -> StreamingQuery:
    """Parsed requests per arrival batch and method, kept as partial counts;
    they serve both the durable per-method totals and per-batch functions."""
    parsed = logs.log_parse(events)
    keyed_rows = parsed.select(
        tumbling(F.col("arrival_ts"), width_s).start.alias("batch_start"), "method"
    )
    return count_partials(keyed_rows, ["batch_start", "method"], out, checkpoint, trigger)


def read_method_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per method, the total over all input processed so far; rewritten into
    a totals table by :func:`write_method_totals`."""
    return read_counts(spark, out, ["method"], "total")


def write_method_totals(spark: SparkSession, out: str, totals_table: str) -> DataFrame:
    """Replace the totals table with the current totals (done after each run)."""
    read_method_totals(spark, out).write.mode("overwrite").parquet(totals_table)
    return spark.read.parquet(totals_table)


def durable_method_totals(
    spark: SparkSession, events: DataFrame, out: str, totals_table: str, checkpoint: str, width_s: float = 10
) -> DataFrame:
    """One incremental run: take the input that landed since the last run (the
    checkpoint remembers what was read), add its partial counts, then rewrite
    the per-method totals table. A stop at any point loses and repeats
    nothing: an unfinished micro-batch is redone into its own folder."""
    method_totals_job(events, out, checkpoint, width_s, {"availableNow": True})
    return write_method_totals(spark, out, totals_table)


def read_ranked_methods(spark: SparkSession, out: str, fn: Callable[[DataFrame], DataFrame] = rank_methods) -> DataFrame:
    """Apply a batch function (method ranking by default) to the per-batch method
    counts the stream has landed; the same function serves bounded input."""
    return read_counts(spark, out, ["batch_start", "method"]).transform(fn)


# ---------------------------------------------------------------------------
# File sinks of log pairs


def requests_with_bucket(events: DataFrame, width_s: float = 10) -> DataFrame:
    return sinks.with_bucket(logs.log_parse(events), width_s)


def dealt_pairs(requests: DataFrame) -> DataFrame:
    """The log pairs of a micro-batch, dealt by time bucket. Requests are dealt before they
    become nine pairs each."""
    return logs.log_to_pairs(sinks.dealt(requests, ("bucket",)), ("record_id", "arrival_ts", "bucket"))


def text_sink_job(events: DataFrame, path: str, checkpoint: str, width_s: float = 10, trigger: dict | None = None) -> StreamingQuery:
    requests = requests_with_bucket(events, width_s)
    return run_batches(requests, lambda b, i: sinks.write_text_batches(dealt_pairs(b), path, i, deal=False), checkpoint, trigger)


def kv_text_sink_job(events: DataFrame, uri: str, checkpoint: str, width_s: float = 10, trigger: dict | None = None) -> StreamingQuery:
    requests = requests_with_bucket(events, width_s)
    return run_batches(requests, lambda b, i: sinks.write_kv_text(dealt_pairs(b), uri, i, deal=False), checkpoint, trigger)


def binary_sink_job(events: DataFrame, path: str, checkpoint: str, width_s: float = 10, trigger: dict | None = None) -> StreamingQuery:
    requests = requests_with_bucket(events, width_s)
    return run_batches(requests, lambda b, i: sinks.write_binary_batches(dealt_pairs(b), path, i, deal=False), checkpoint, trigger)


def partitionwise_sink_job(events: DataFrame, writer: sinks.PartitionWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    pairs = logs.log_to_pairs(logs.log_parse(events))
    return run_batches(pairs, lambda b, i: sinks.run_per_partition(b, i, writer), checkpoint, trigger)


def persist_files_job(
    events: DataFrame,
    text_path: str,
    kv_uri: str,
    binary_path: str,
    writer: sinks.PartitionWriter,
    checkpoint: str,
    width_s: float = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse each micro-batch and deal it by time bucket once, keep it cached for the
    batch, and write its pairs to the text, key/value text, binary and user-code sinks."""

    def write(batch: DataFrame, batch_id: str) -> None:
        requests = sinks.dealt(batch, ("bucket",)).persist()
        pairs = logs.log_to_pairs(requests, ("record_id", "arrival_ts", "bucket"))
        try:
            sinks.write_text_batches(pairs, text_path, batch_id, deal=False)
            sinks.write_kv_text(pairs, kv_uri, batch_id, deal=False)
            sinks.write_binary_batches(pairs, binary_path, batch_id, deal=False)
            sinks.run_per_partition(pairs.drop("bucket"), batch_id, writer)
        finally:
            requests.unpersist()

    return run_batches(requests_with_bucket(events, width_s), write, checkpoint, trigger)


# ---------------------------------------------------------------------------
# Keyed store


def upsert_job(events: DataFrame, store_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert parsed events into the keyed store: every micro-batch is stamped
    with write times and written once to its own batch folder."""
    writes = keyed.writes_from_parsed(logs.log_parse(events))
    return run_batches(writes, lambda b, i: keyed.write_batch(b, i, store_root), checkpoint, trigger)


def latest_report_job(
    spark: SparkSession,
    store_root: str,
    report_path: str,
    checkpoint: str,
    n: int = 10,
    trigger: dict | None = None,
    refresh_s: float = 5,
) -> StreamingQuery:
    """Keep the latest-n GET report fresh: every ``refresh_s`` seconds, when new
    writes have landed in the store, recompute the report from the resolved
    store (never by merging with the previous report, since an upsert can turn
    a listed GET into a POST) and replace the report table. The query keeps
    running; pass ``{"availableNow": True}`` to refresh once and stop."""
    trigger = trigger or {"processingTime": f"{refresh_s} seconds"}
    from logweave.sources.tables import STORE_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([STORE_SCHEMA[c] for c in keyed.STORE_COLUMNS]).add("batch_id", T.StringType())
    new_writes = spark.readStream.schema(schema).parquet(f"{store_root}/writes")

    def refresh(_batch: DataFrame, _batch_id: str) -> None:
        current = keyed.read_store(spark, store_root, (*keyed.KEY, "write_time_us", "method"))
        report = keyed.latest_requests(current, n)
        report.write.mode("overwrite").parquet(report_path)

    return run_batches(new_writes, refresh, checkpoint, trigger)


# ---------------------------------------------------------------------------
# Each event once


def dedup_job(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land an at-least-once event feed with one row per event and micro-batch.
    :func:`read_deduplicated` resolves redeliveries across batches."""
    return run_batches(events, lambda b, i: sinks.write_batch(logs.redelivery_dedup(b), out, i), checkpoint, trigger)


def read_deduplicated(spark: SparkSession, out: str) -> DataFrame:
    """One row per event id, its earliest delivery. Replayed input adds no row."""
    return logs.redelivery_dedup(spark.read.parquet(out), "n_deliveries")


def write_sessions(events: DataFrame, out: str, checkpoint: str, gap_s: float = 1800) -> DataFrame:
    """One incremental run of the visit report: land the new events, then replace the
    table of visits under ``out`` with those of all events so far.

    Visits come from the landed events, not from a running state. So a late event joins
    two visits or splits none, whatever order the events came in, and a run that was
    stopped is simply made again."""
    spark = events.sparkSession
    dedup_job(events, f"{out}/events", checkpoint)
    requests = logs.log_parse(read_deduplicated(spark, f"{out}/events"))
    return sinks.publish(traffic.client_sessions(requests, gap_s), f"{out}/sessions")


def write_traffic_report(events: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """One incremental run of the traffic report: land the new events, then replace the
    hourly table and the quarantine of lines that don't parse under ``out``. A client
    counts as new in the first hour that any event so far shows, so late deliveries
    correct the report, and repeated ones leave it as it is."""
    spark = events.sparkSession
    dedup_job(events, f"{out}/events", checkpoint)
    kept = read_deduplicated(spark, f"{out}/events")
    sinks.publish(logs.log_rejects(kept), f"{out}/quarantine")
    return sinks.publish(traffic.hourly_traffic(logs.log_parse(kept)), f"{out}/report")


def write_outages(events: DataFrame, out: str, checkpoint: str, least: int = 3) -> DataFrame:
    """One incremental run of the outage report: land the new events, then replace the
    table of outages under ``out``. A late event may lengthen, join or split outages that
    were reported before; a run that was stopped is simply made again."""
    spark = events.sparkSession
    dedup_job(events, f"{out}/events", checkpoint)
    requests = logs.log_parse(read_deduplicated(spark, f"{out}/events"))
    return sinks.publish(traffic.endpoint_outages(requests, least), f"{out}/outages")


def write_history(events: DataFrame, store_root: str, out: str, checkpoint: str) -> DataFrame:
    """One incremental run of the audit: upsert the new events into the keyed store, then
    replace the table at ``out`` with every version that its records had. The store must
    keep all writes, so it can't be compacted."""
    spark = events.sparkSession
    upsert_job(events, store_root, checkpoint)
    writes, newest, _, _ = keyed.store_writes(spark, store_root)
    if newest:
        raise ValueError(f"{store_root} was compacted and has lost its earlier writes")
    return sinks.publish(keyed.versions(writes), out)


def last_seen_job(events: DataFrame, store: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each request with what the keyed store last recorded of its client."""
    return run_batches(logs.log_parse(events), lambda b, i: sinks.write_batch(keyed.with_last_write(b, store), out, i), checkpoint, trigger)


def trending_words_job(lines: DataFrame, out: str, checkpoint: str, width_s: float = 3600, trigger: dict | None = None) -> StreamingQuery:
    """Count the words of each hour. :func:`read_trending_words` compares the hours."""
    words = lines.select(tumbling(F.col("arrival_ts"), width_s).start.alias("hour_start"), F.explode(text.space_tokens(F.col("line"))).alias("word"))
    return count_partials(words.where("word <> ''"), ["hour_start", "word"], out, checkpoint, trigger)


def read_trending_words(spark: SparkSession, out: str, k: int = 10, width_s: float = 3600) -> DataFrame:
    """The words that grew most per hour over all lines so far; a late line corrects the
    hours that it belongs to."""
    return text.trending_words(read_counts(spark, out, ["hour_start", "word"]), k, width_s)


# ---------------------------------------------------------------------------
# Event-time windows with a watermark


def watermarked_counts_job(
    events: DataFrame,
    out: str,
    checkpoint: str,
    width_s: float = 10,
    lateness: str = "12 hours",
    trigger: dict | None = None,
    slide_s: float | None = None,
    keys: tuple[str, ...] = (),
) -> StreamingQuery:
    """Requests per event-time window (the log's own date), and per value of the log
    fields in ``keys``. With ``slide_s`` windows overlap. The watermark bounds
    the state: rows behind it are dropped. Every micro-batch writes the new count
    of each window it changed, so windows still open are reported too. A second
    stream counts all dated rows, which tells how many were dropped."""
    from logweave.operators.windows import event_time

    timed = logs.log_parse(events).select(event_time(F.col("date")).alias("event_ts"), *keys).where(
        F.col("event_ts").isNotNull()
    )
    counts = (
        timed.withWatermark("event_ts", lateness)
        .groupBy(sliding(F.col("event_ts"), width_s, slide_s or width_s).alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "n")
    )

    def write(batch: DataFrame, batch_id: str) -> None:
        sinks.write_batch(batch, f"{out}/windows", batch_id)

    count_partials(timed, [], f"{out}/dated", f"{checkpoint}/dated", trigger)
    return run_batches(counts, write, f"{checkpoint}/windows", trigger, "update")


def read_watermarked_counts(spark: SparkSession, out: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """window_start, window_end, ``keys`` and n of every window. A window's count only
    grows, so its largest is the newest."""
    return spark.read.parquet(f"{out}/windows").groupBy("window_start", "window_end", *keys).agg(F.max("n").alias("n"))


def read_dropped_rows(spark: SparkSession, out: str) -> DataFrame:
    """One row, rows_dropped: dated rows that no window counts, because they came
    behind the watermark. For windows that don't overlap."""
    counted = read_watermarked_counts(spark, out).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("counted"))
    return read_counts(spark, f"{out}/dated", []).join(counted).select((F.coalesce("n", F.lit(0)) - F.col("counted")).alias("rows_dropped"))
