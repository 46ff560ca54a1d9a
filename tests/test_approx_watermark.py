"""Checks for outputs that have no exact SQL: sketch accuracy and watermarks."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from logweave.operators import logs, windows
from logweave.sources.tables import EVENT_SCHEMA
from logweave.streaming import jobs as sj
from logweave.streaming.sources import event_stream


def test_approx_distinct_ips_within_error(spark):
    parsed = logs.log_parse(spark.read.parquet(f"{data_dir('sf0.01')}/log_events.parquet"))
    exact = windows.window_ip_counts(parsed).select("window_start", "n_ips")
    approx = windows.window_distinct_ips_approx(parsed)
    both = exact.join(approx, "window_start")
    assert both.count() == exact.count() == approx.count()
    worst = both.where(F.abs(F.col("approx_ips") - F.col("n_ips")) > F.greatest(F.lit(2.0), 0.2 * F.col("n_ips"))).count()
    mean_rel = both.agg(F.avg(F.abs(F.col("approx_ips") - F.col("n_ips")) / F.col("n_ips"))).first()[0]
    assert worst == 0 and mean_rel <= 0.05


def test_watermark_reports_open_windows_and_dropped_rows(spark, tmp_path):
    # Files made up for the test, landed in this order: log dates in seconds after
    # 2025-06-01 00:00:00 UTC. The last file comes behind the watermark.
    base = dt.datetime(2025, 6, 1)
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i, seconds in enumerate([[5, 7], [100], [110], [6, 8, 9]]):
        rows = []
        for s in seconds:
            ts = base + dt.timedelta(seconds=s)
            line = f'192.0.2.1 - - [{ts:%d/%b/%Y:%H:%M:%S} +0000] "GET /a HTTP/1.1" 200 1'
            rows.append((i, ts, "agent-a", bytearray(line.encode())))
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        os.utime(landing, None)
    sj.watermarked_counts_job(event_stream(spark, landing, 1), out, str(tmp_path / "cp"), 10, "10 seconds")
    got = sorted((r.window_start, r.n) for r in sj.read_watermarked_counts(spark, out).collect())
    assert got == [(base, 2), (base + dt.timedelta(seconds=100), 1), (base + dt.timedelta(seconds=110), 1)]
    assert sj.read_dropped_rows(spark, out).first()["rows_dropped"] == 3
