"""Readers for the stored tables the jobs work on.

Every table is read with an explicit schema, so a scan never samples files to
infer types, and Catalyst prunes unused columns and pushes filters into the
Parquet reader. Tables are addressed by a folder and a table name: the folder
holds ``<name>.parquet`` (a file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)

TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("write_time_us", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("respcode", T.StringType()),
        T.StructField("size", T.StringType()),
    ]
)

DEPT_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

NODE_SCHEMA = T.StructType(
    [T.StructField("node_id", T.LongType()), T.StructField("attr", T.StringType())]
)

LINK_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)

SCHEMAS = {
    "log_events": EVENT_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "log_store": STORE_SCHEMA,
    "dept_docs": DEPT_DOC_SCHEMA,
    "campus_nodes": NODE_SCHEMA,
    "campus_links": LINK_SCHEMA,
}

# Column whose hash spreads a narrow scan over the cluster (see read_table).
SPREAD_KEYS = {
    "log_events": "record_id",
    "text_lines": "line_id",
    "log_store": "record_id",
    "dept_docs": "doc_id",
    "campus_nodes": "node_id",
    "campus_links": "src",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def row_uid() -> Column:
    """A stable identity for each stored row: a hash of its file and its row
    index in that file. Exact duplicate rows still get distinct ids, and a
    rerun over the same files gives the same ids."""
    return F.concat_ws(
        ":",
        F.hex(F.xxhash64(F.col("_metadata.file_path"))),
        F.col("_metadata.row_index").cast("string"),
    )


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True, with_row_uid: bool = False) -> DataFrame:
    """Read one table with its fixed schema.

    Parquet splits only at row-group boundaries, so a table stored as a few
    large row groups scans in a few tasks. When the scan has fewer partitions
    than the cluster has cores, the rows are hash-spread on a key column so the
    parsing that follows uses every core. On a large table the scan already has
    far more partitions than cores and nothing is added. Hashing a column (not
    round-robin) keeps the spread deterministic when a task is retried.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if with_row_uid:
        df = df.select("*", row_uid().alias("row_uid"))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, SPREAD_KEYS[name])
    return df
