"""Streams equal their bounded form, also across stops and restarts."""

from pyspark.sql import functions as F

from compare import data_dir
from logweave.operators import batches, keyed, logs, text
from logweave.streaming import jobs as sj
from logweave.streaming import sinks
from logweave.streaming.sources import event_stream, line_stream


def _land_in_parts(df, landing, n):
    lo, hi = df.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
    span = hi - lo + 1
    part = F.floor((F.unix_micros("arrival_ts") - lo) * n / span)
    for k in range(n):
        yield lambda k=k: df.where(part == k).coalesce(1).write.mode("append").parquet(landing)


def test_word_count_stream_equals_batch_across_restarts(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/text_lines.parquet")
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    for land in _land_in_parts(lines, landing, 3):
        land()
        sj.word_count_job(line_stream(spark, landing), out, cp)
    sj.word_count_job(line_stream(spark, landing), out, cp)  # nothing new: adds nothing
    got = sorted(tuple(r) for r in sj.read_counts(spark, out, ["batch_start", "word"]).collect())
    want = sorted(tuple(r) for r in text.word_count(lines).collect())
    assert got == want


def test_method_totals_and_ranking_across_restarts(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('odd')}/log_events.parquet")
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    for land in _land_in_parts(events, landing, 3):
        land()
        sj.method_totals_job(event_stream(spark, landing, 2), out, cp)
    parsed = logs.log_parse(events)
    want = sorted(tuple(r) for r in parsed.groupBy("method").count().collect())
    got = sorted(tuple(r) for r in sj.read_method_totals(spark, out).collect())
    assert got == want
    ranked = sorted(tuple(r) for r in sj.read_ranked_methods(spark, out).collect())
    assert ranked == sorted(tuple(r) for r in batches.stream_transform(parsed).collect())


def test_quarantine_holds_every_delivery_once(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('odd')}/log_events.parquet")
    landing = str(tmp_path / "in")
    for land in _land_in_parts(events, landing, 2):
        land()
        sj.ingest_with_quarantine(event_stream(spark, landing), str(tmp_path / "p"), str(tmp_path / "r"), str(tmp_path / "cp"))
    both = sj.read_quarantine(spark, str(tmp_path / "p"), str(tmp_path / "r"))
    assert both.count() == events.count()
    assert both.where("status = 'parsed'").count() == logs.log_parse(events).count()


def test_text_sink_replay_adds_nothing(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/log_events.parquet").limit(50)
    pairs = sinks.with_bucket(logs.log_to_pairs(logs.log_parse(events)))
    path = str(tmp_path / "text")
    sinks.write_text_batches(pairs, path, 7)
    sinks.write_text_batches(pairs, path, 7)
    back = sinks.read_bucketed(spark, path)
    assert back.count() == pairs.count()
    assert back.where(~F.col("value").startswith("(")).count() == 0


def test_two_streams_share_an_output_and_a_store(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('odd')}/log_events.parquet").cache()
    landings = [str(tmp_path / "a"), str(tmp_path / "b")]
    for i, landing in enumerate(landings):
        events.where(F.col("record_id") % 2 == i).write.parquet(landing)
    out, store = str(tmp_path / "out"), str(tmp_path / "store")
    for i, landing in enumerate(landings):
        stream = lambda: event_stream(spark, landing)
        sj.method_totals_job(stream(), out, str(tmp_path / f"totals-{i}"))
        sj.upsert_job(stream(), store, str(tmp_path / f"store-{i}"))
        keyed.compact_store(spark, store)
    parsed = logs.log_parse(events)
    assert sum(r.total for r in sj.read_method_totals(spark, out).collect()) == parsed.count()
    want = keyed.resolve(keyed.writes_from_parsed(parsed))
    assert keyed.read_store(spark, store).exceptAll(want).isEmpty()
    assert keyed.read_store(spark, store).count() == want.count()


def test_dedup_table_keeps_each_event_once(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('odd')}/log_events.parquet")
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for land in _land_in_parts(events, landing, 2):
        land()
        sj.dedup_job(event_stream(spark, landing), out, str(tmp_path / "cp"))
    want = logs.redelivery_dedup(events)
    assert sorted(map(str, sj.read_deduplicated(spark, out).collect())) == sorted(map(str, want.collect()))
    sj.dedup_job(event_stream(spark, landing), out, str(tmp_path / "replay"))  # all input once more
    again = sj.read_deduplicated(spark, out).drop("n_deliveries")
    assert sorted(map(str, again.collect())) == sorted(map(str, want.drop("n_deliveries").collect()))


def test_quarantine_keeps_no_batch_in_memory(spark, tmp_path, monkeypatch):
    events = spark.read.parquet(f"{data_dir('odd')}/log_events.parquet")
    landing = str(tmp_path / "in")
    events.write.parquet(landing)
    plans = []
    write = sinks.write_batch
    monkeypatch.setattr(sinks, "write_batch", lambda df, *args: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *args))
    sj.ingest_with_quarantine(event_stream(spark, landing), str(tmp_path / "p"), str(tmp_path / "r"), str(tmp_path / "cp"))
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)
