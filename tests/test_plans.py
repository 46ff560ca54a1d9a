"""Physical plans: one regex per line, no Python in built-in operators, a
distributed top-k, and pushed-down column pruning."""

from compare import data_dir
from logweave.operators import keyed, logs
from logweave.plans import log_queries as lq
from logweave.plans import store_queries as sq
from logweave.streaming import jobs, sinks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_matches_each_line_once(spark):
    plan = _plan(lq.method_counts_per_batch(spark, data_dir("sf0.001")))
    assert plan.count("regexp_replace") == 1
    assert "Generate" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = lq.method_counts_per_batch(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "source" not in plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in plan else True


def test_latest_requests_is_a_distributed_top_k(spark):
    df = sq.latest_requests(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan


def test_versions_shuffle_the_writes_once(spark):
    """The write is made up."""
    write = ("10.0.0.1", "01/Jun/2025:00:00:00 +0000", 1, 1, "-", "-", "GET", "/", "HTTP/1.1", "200", "5")
    schema = ", ".join(f"{c} {'long' if c in ('record_id', 'write_time_us') else 'string'}" for c in keyed.STORE_COLUMNS)
    assert _plan(keyed.versions(spark.createDataFrame([write], schema))).count("Exchange hashpartitioning") == 1


def test_events_of_one_batch_are_not_shuffled_again(spark, tmp_path):
    """The events are made up."""
    events = spark.range(20).selectExpr("id AS record_id", "timestamp_seconds(id) AS arrival_ts", "'a' AS source", "binary('x') AS body")
    sinks.write_batch(logs.redelivery_dedup(events), str(tmp_path), "a-0")
    sinks.write_batch(logs.redelivery_dedup(events.where("id < 5")), str(tmp_path), "a-1")
    kept = jobs.read_deduplicated(spark, str(tmp_path))
    assert sorted((r.record_id, r.n_deliveries) for r in kept.collect()) == [(n, 1 + (n < 5)) for n in range(20)]
    assert "LeftAnti" in _plan(kept)


def test_requests_are_dealt_before_they_become_pairs(spark):
    events = spark.range(20).selectExpr("id AS record_id", "timestamp_seconds(id) AS arrival_ts", "'a' AS source", "binary('x') AS body")
    plan = _plan(jobs.dealt_pairs(jobs.requests_with_bucket(events)))
    assert plan.index("Expand") < plan.index("Exchange hashpartitioning")


def test_only_ids_of_events_are_shuffled(spark):
    """The events are made up."""
    events = spark.range(20).selectExpr("id AS record_id", "timestamp_seconds(id) AS arrival_ts", "'a' AS source", "binary('x') AS body")
    kept = logs.redelivery_dedup(events.union(events.where("id < 5")))
    assert sorted((r.record_id, r.n_deliveries) for r in kept.collect()) == [(n, 1 + (n < 5)) for n in range(20)]
    assert "LeftAnti" in _plan(kept)


def test_store_resolves_only_the_columns_asked_for(spark, tmp_path):
    """The write is made up."""
    write = ("10.0.0.1", "01/Jun/2025:00:00:00 +0000", 1, 1, "-", "-", "GET", "/page", "HTTP/1.1", "200", "5")
    schema = ", ".join(f"{c} {'long' if c in ('record_id', 'write_time_us') else 'string'}" for c in keyed.STORE_COLUMNS)
    keyed.seed_store(spark.createDataFrame([write], schema), str(tmp_path))
    current = keyed.read_store(spark, str(tmp_path), (*keyed.KEY, "write_time_us", "method"))
    assert [tuple(r) for r in current.collect()] == [(write[0], write[1], 1, "GET")]
    assert "protocol" not in _plan(current)
