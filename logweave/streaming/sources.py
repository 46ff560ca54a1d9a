"""Streaming sources: landing folders read as unbounded tables.

Collectors deliver files into a landing folder; each source reads it with a
fixed schema (no inference) and a bound on the files taken per trigger, so a
backlog is worked off in portions of known size. Progress is kept in the
query's checkpoint, so a restart resumes after the last committed batch.
Other formats (for example a message bus) plug in through ``fmt`` and
``options``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import EVENT_SCHEMA, TEXT_LINE_SCHEMA, row_uid


def file_stream(
    spark: SparkSession,
    landing: str,
    schema,
    fmt: str = "parquet",
    max_files_per_trigger: int = 1,
    options: dict | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).option(
        "maxFilesPerTrigger", str(max_files_per_trigger)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(landing)


def event_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int = 1,
    fmt: str = "parquet",
    options: dict | None = None,
    with_row_uid: bool = False,
) -> DataFrame:
    """Access-log events (record_id, arrival_ts, source, body) as a stream."""
    df = file_stream(spark, landing, EVENT_SCHEMA, fmt, max_files_per_trigger, options)
    cols = [F.col(c) for c in EVENT_SCHEMA.fieldNames()]
    if with_row_uid:
        cols.append(row_uid().alias("row_uid"))
    return df.select(*cols)


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Text lines (line_id, file_name, line_no, arrival_ts, line) as a stream."""
    return file_stream(spark, landing, TEXT_LINE_SCHEMA, fmt, max_files_per_trigger).select(
        *TEXT_LINE_SCHEMA.fieldNames()
    )


def multi_source_events(spark: SparkSession, landings: dict[str, str], max_files_per_trigger: int = 1) -> DataFrame:
    """One stream per collector agent, tagged with the agent's name and merged.
    Rows keep their own identity; nothing is deduplicated or reordered."""
    parts = [
        event_stream(spark, path, max_files_per_trigger).withColumn("source", F.lit(name))
        for name, path in landings.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
