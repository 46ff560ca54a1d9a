"""Sinks for micro-batches: idempotent file writes and per-partition user code.

Every writer here is called from ``foreachBatch`` with the micro-batch id and
writes that batch into its own folder ``<path>/batch_id=<stream>-<number>/`` (split further
into ``bucket=<ms>/`` folders for time-bucketed output) in overwrite mode.
When Spark replays a batch after a failure, the replay replaces exactly what
the first attempt wrote, so each batch lands once. Readers see one table with
batch_id and bucket as partition columns and prune by bucket.

Overwriting a whole batch folder avoids the staging and per-partition renames
of dynamic partition overwrite (about four times faster when a batch spans
thousands of buckets).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timebuckets import tumbling
from logweave.operators.keyed import folders


def with_bucket(df: DataFrame, width_s: float = 10, ts: str = "arrival_ts") -> DataFrame:
    """Add ``bucket``: the start of the tumbling arrival interval in epoch
    milliseconds, a plain number that works as a prunable folder name."""
    start = tumbling(F.col(ts), width_s).start
    return df.withColumn("bucket", F.unix_millis(start))


def dealt(df: DataFrame, folders_by: tuple[str, ...], writers_per_folder: int = 1) -> DataFrame:
    """``df`` dealt by folder over as many tasks as the cluster has cores, so that each
    folder gets one file. Where single folders are large, ``writers_per_folder`` splits
    each over that many tasks."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    salt = [F.pmod(F.xxhash64(*df.columns), F.lit(writers_per_folder))] if writers_per_folder > 1 else []
    return df.repartition(cores, *folders_by, *salt)


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int | str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    options: dict | None = None,
    writers_per_folder: int = 1,
    deal: bool = True,
) -> None:
    """Write one micro-batch to ``<path>/batch_id=<batch_id>``, split into
    ``partition_by`` folders, replacing any earlier attempt of the same batch.

    With partition folders, the rows are :func:`dealt` first, unless ``deal`` says that
    they already are."""
    if partition_by and deal:
        df = dealt(df, partition_by, writers_per_folder)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(f"{path.rstrip('/')}/batch_id={batch_id}")


def pair_text_lines(pairs: DataFrame) -> DataFrame:
    """'(' + key + ',' + value + ')' per pair, no quoting or escaping."""
    return pairs.select(
        F.concat(F.lit("("), F.col("key"), F.lit(","), F.col("value"), F.lit(")")).alias("value"),
        "bucket",
    )


def pair_tab_lines(pairs: DataFrame) -> DataFrame:
    """key, a tab, value per pair."""
    return pairs.select(F.concat(F.col("key"), F.lit("\t"), F.col("value")).alias("value"), "bucket")


def write_text_batches(pairs: DataFrame, path: str, batch_id: int | str, deal: bool = True) -> None:
    """(key,value) text lines, one folder per time bucket."""
    write_batch(pair_text_lines(pairs), path, batch_id, "text", ("bucket",), deal=deal)


def write_kv_text(pairs: DataFrame, uri: str, batch_id: int | str, deal: bool = True) -> None:
    """Tab-separated key/value lines at any Hadoop file-system URI, one folder
    per time bucket."""
    write_batch(pair_tab_lines(pairs), uri, batch_id, "text", ("bucket",), deal=deal)


def write_binary_batches(pairs: DataFrame, path: str, batch_id: int | str, deal: bool = True) -> None:
    """Typed Parquet files (self-describing, readable without a schema), one
    folder per time bucket so reads can prune by bucket."""
    write_batch(pairs, path, batch_id, "parquet", ("bucket",), deal=deal)


def read_bucketed(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Everything written under ``path`` with bucket_start restored from the
    bucket folder (batch folders dropped)."""
    # Listing runs as a job with a task per folder unless told otherwise, and there
    # are as many folders as buckets.
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, spark.sparkContext.defaultParallelism)
    try:
        df = spark.read.format(fmt).load(path)
    finally:
        spark.conf.set(key, before)
    return df.withColumn("bucket_start", F.timestamp_millis(F.col("bucket"))).drop("bucket", "batch_id")


PartitionWriter = Callable[[Iterator, int | str, int], int]


def run_per_partition(df: DataFrame, batch_id: int | str, writer: PartitionWriter) -> int:
    """Hand every partition of ``df`` to ``writer(batches, batch_id, partition_id)``
    on the executors, as Arrow record batches. Only the row count of each
    partition comes back to the driver. Delivery is at least once, so the
    writer should be idempotent per (batch_id, partition_id)."""
    import pyarrow as pa

    from logweave.session import ship_package

    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        n = writer(batches, batch_id, pid)
        yield pa.RecordBatch.from_pydict({"rows": [int(n)]})

    counts = df.mapInArrow(run, "rows bigint")
    total = counts.agg(F.sum("rows")).first()[0]
    return int(total or 0)


class ParquetPartitionWriter:
    """Example user code: writes a partition's rows to
    ``<folder>/batch=<batch_id>/part-<partition_id>.parquet``, replacing an earlier
    file of that name, through any file system pyarrow can open."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batches, batch_id: int | str, partition_id: int) -> int:
        import pyarrow.parquet as pq
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(self.folder) if "://" in self.folder else (fs.LocalFileSystem(), self.folder)
        target_dir = f"{root}/batch={batch_id}"
        tmp = f"{target_dir}/.part-{partition_id:05d}.parquet.tmp"
        writer, rows = None, 0
        for batch in batches:  # one record batch in memory at a time
            if not batch.num_rows:
                continue
            if writer is None:
                filesystem.create_dir(target_dir, recursive=True)
                writer = pq.ParquetWriter(filesystem.open_output_stream(tmp), batch.schema)
            writer.write_batch(batch)
            rows += batch.num_rows
        if writer is not None:
            writer.close()
            filesystem.move(tmp, f"{target_dir}/part-{partition_id:05d}.parquet")
        return rows


def publish(table: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` as one visible change: write a new version beside the
    older ones, which stay for those who still read them. Returns the new version."""
    spark = table.sparkSession
    newest = max((int(name.removeprefix("version=")) for name, _ in folders(spark, path)), default=0)
    table.write.parquet(f"{path}/version={newest + 1}")
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a published table that was written to its end."""
    newest = max(int(name.removeprefix("version=")) for name, complete in folders(spark, path) if complete)
    return spark.read.parquet(f"{path}/version={newest}")
