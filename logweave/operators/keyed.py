"""The keyed request store: parsed requests keyed by (ip, date), newest write wins.

A store is a folder of immutable Parquet writes plus compacted snapshots:

    <root>/writes/batch_id=<stream>-<N>/  the rows written by batch N of a stream
    <root>/snapshots/number=<K>/          every current row when compacted
    <root>/covered/number=<K>/            the last batch of each stream in it

A batch is written to its own folder in overwrite mode, so a retried or
replayed batch replaces itself and adds nothing. Reading the store resolves
each key to its write with the greatest (write_time_us, record_id); the newest
complete snapshot (its ``_SUCCESS`` marker present) plus the writes after it
are enough, which keeps reads short once the store has been compacted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.accesslog import LOG_FIELDS
from logweave.sources.tables import STORE_SCHEMA

KEY = ("ip", "date")
STORE_COLUMNS = (
    "ip",
    "date",
    "record_id",
    "write_time_us",
    "client",
    "user",
    "method",
    "request",
    "protocol",
    "respcode",
    "size",
)


def writes_from_parsed(parsed: DataFrame) -> DataFrame:
    """Store rows for parsed log records: the nine fields (resp_code stored as
    respcode), the event's record_id and write_time_us = arrival time in µs."""
    names = {f: ("respcode" if f == "resp_code" else f) for f in LOG_FIELDS}
    return parsed.select(
        *[F.col(f).alias(names[f]) for f in LOG_FIELDS],
        "record_id",
        F.unix_micros(F.col("arrival_ts")).alias("write_time_us"),
    ).select(*STORE_COLUMNS)


def resolve(writes: DataFrame, key: tuple[str, ...] = KEY, columns: tuple[str, ...] = STORE_COLUMNS) -> DataFrame:
    """The current row of every key: its write with the greatest
    (write_time_us, record_id). One aggregation per key with map-side
    combining; replaced versions and replayed copies disappear. Only ``columns``, which
    include the key, are shuffled and returned."""
    rest = [c for c in columns if c not in key]
    newest = F.max_by(F.struct(*rest), F.struct("write_time_us", "record_id"))
    return writes.groupBy(*key).agg(newest.alias("_r")).select(
        *key, *[F.col(f"_r.{c}").alias(c) for c in rest]
    ).select(*columns)


def write_time_ms(us: Column) -> Column:
    """The instant of a µs write time cut down to whole milliseconds."""
    return F.timestamp_micros(us - F.pmod(us, F.lit(1000)))


def current_gets(resolved: DataFrame) -> DataFrame:
    """Client address of every current row whose method equals 'GET' exactly.
    The filter follows key resolution, so a key rewritten as POST is gone."""
    return resolved.where(F.col("method") == "GET").select("ip")


def write_times(resolved: DataFrame) -> DataFrame:
    return resolved.select(
        "ip", "date", "method", "write_time_us", write_time_ms(F.col("write_time_us")).alias("time")
    )


def latest_requests(resolved: DataFrame, n: int = 10, method: str = "GET") -> DataFrame:
    """The n most recently written current rows with the given method: write
    time (ms) descending, then ip, then date ascending; rank 1..n.

    ``orderBy().limit()`` is planned as a distributed top-k (each task keeps
    its n best rows), and the numbering runs over those n rows only."""
    order = [F.col("time").desc(), F.col("ip").asc(), F.col("date").asc()]
    top = (
        resolved.where(F.col("method") == method)
        .select("ip", "date", "method", write_time_ms(F.col("write_time_us")).alias("time"))
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "ip", "date", "method", "time"
    )


# ---------------------------------------------------------------------------
# Store folders


def folders(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, complete) of the sub-folders of ``path`` on any Hadoop file
    system; complete means a ``_SUCCESS`` marker is present."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        if st.isDirectory():
            p = st.getPath()
            out.append((p.getName(), fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))))
    return out


def _complete(spark: SparkSession, path: str, prefix: str) -> list[str]:
    return [name[len(prefix):] for name, complete in folders(spark, path) if complete and name.startswith(prefix)]


def seed_store(rows: DataFrame, root: str) -> None:
    """Start a store from an existing table of writes."""
    write_batch(rows, "seed-0", root)


def write_batch(rows: DataFrame, batch_id: int | str, root: str) -> None:
    """Write one batch of store rows to its own folder; rerunning the same batch
    replaces the folder, so a retry or replay adds nothing. The name is
    ``<stream>-<number>``, with numbers that grow within a stream."""
    rows.select(*STORE_COLUMNS).write.mode("overwrite").parquet(f"{root}/writes/batch_id={batch_id}")


def store_writes(spark: SparkSession, root: str) -> tuple[DataFrame, int, dict[str, int], bool]:
    """Every write still needed to resolve the store, the newest snapshot's number
    (0 without one), the last batch of each stream and whether any of them came
    after the snapshot."""
    schema = T.StructType([STORE_SCHEMA[c] for c in STORE_COLUMNS])
    newest = max(map(int, _complete(spark, f"{root}/snapshots", "number=")), default=0)
    last: dict[str, int] = {}
    paths = []
    if newest:
        # One row per stream that ever wrote to the store.
        last = {r.stream: r.last for r in spark.read.parquet(f"{root}/covered/number={newest}").collect()}
        paths.append(f"{root}/snapshots/number={newest}")
    covered = dict(last)
    tail = []
    for name in _complete(spark, f"{root}/writes", "batch_id="):
        stream, _, number = name.rpartition("-")
        if int(number) > covered.get(stream, -1):
            tail.append(f"{root}/writes/batch_id={name}")
            last[stream] = max(int(number), last.get(stream, -1))
    if not paths + tail:
        return spark.createDataFrame([], schema), 0, {}, False
    return spark.read.schema(schema).parquet(*paths, *tail), newest, last, bool(tail)


def read_store(spark: SparkSession, root: str, columns: tuple[str, ...] = STORE_COLUMNS) -> DataFrame:
    """The current row of every key in the store at ``root``."""
    return resolve(store_writes(spark, root)[0], columns=columns)


def compact_store(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the store as one snapshot holding exactly its current rows.

    The snapshot becomes visible as one change: readers use it only once its
    ``_SUCCESS`` marker exists, and until then they resolve the same rows from
    the older files. write_time_us and record_id are kept, so later writes
    still win by the same rule."""
    schema = T.StructType([STORE_SCHEMA[c] for c in STORE_COLUMNS])
    writes, newest, last, changed = store_writes(spark, root)
    if changed or not newest:
        newest += 1
        spark.createDataFrame(list(last.items()), "stream string, last long").write.mode("overwrite").parquet(f"{root}/covered/number={newest}")
        resolve(writes).write.mode("overwrite").parquet(f"{root}/snapshots/number={newest}")
    return spark.read.schema(schema).parquet(f"{root}/snapshots/number={newest}")


def with_last_write(requests: DataFrame, writes: DataFrame, slot_s: float = 600) -> DataFrame:
    """Each parsed request with what the store last recorded of its client before it
    arrived: record_id, arrival_ts, ip, method, request, last_seen, last_request and
    last_respcode, the last three null for a client not seen before. Writes that were
    replaced later count too; of writes at the same time the greatest record_id does.

    Requests and writes are put in order within time slots, so one busy client is many
    small groups. A slot starts with the client's newest write from any earlier slot;
    that one is found on a row per client and slot.
    """
    slot = lambda us: F.floor(us / F.lit(int(slot_s * 1_000_000))).alias("slot")
    seen = F.struct(F.col("write_time_us").alias("us"), "record_id", F.col("request").alias("last_request"), F.col("respcode").alias("last_respcode"))
    asked = requests.select("ip", F.unix_micros("arrival_ts").alias("us"), F.struct("record_id", "arrival_ts", "method", "request").alias("asked"))
    asked = asked.select("ip", slot(F.col("us")), "us", "asked")
    clients = asked.select("ip").distinct()
    known = writes.join(clients, "ip", "left_semi").select("ip", slot(F.col("write_time_us")), F.col("write_time_us").alias("us"), seen.alias("seen"))

    nothing = F.lit(None).cast(known.schema["seen"].dataType)
    newest = known.groupBy("ip", "slot").agg(F.max("seen").alias("seen"), F.lit(False).alias("asks"))
    newest = newest.union(asked.select("ip", "slot").distinct().select("ip", "slot", nothing, F.lit(True)))
    newest = newest.groupBy("ip", "slot").agg(F.max("seen").alias("seen"), F.max("asks").alias("asks"))
    before = Window.partitionBy("ip").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select("ip", "slot", "asks", F.last("seen", ignorenulls=True).over(before).alias("seen")).where("asks AND seen IS NOT NULL")

    no_request = F.lit(None).cast(asked.schema["asked"].dataType).alias("asked")
    rows = asked.withColumn("seen", nothing).unionByName(known.withColumn("asked", no_request)).unionByName(
        carried.select("ip", "slot", F.col("seen.us").alias("us"), no_request, "seen")
    )
    # A write at the very time of a request comes after it.
    order = Window.partitionBy("ip", "slot").orderBy("us", F.col("asked").isNull(), "seen.record_id").rowsBetween(Window.unboundedPreceding, 0)
    last = rows.select("ip", "asked", F.last("seen", ignorenulls=True).over(order).alias("seen")).where("asked IS NOT NULL")
    return last.select(
        "asked.record_id", "asked.arrival_ts", "ip", "asked.method", "asked.request", F.timestamp_micros("seen.us").alias("last_seen"), "seen.last_request", "seen.last_respcode"
    )


def versions(writes: DataFrame) -> DataFrame:
    """Every state that a key was in: ip, date, valid_from, valid_to (null for the current
    one) and the seven other log fields.

    Of writes in the same microsecond the one with the greatest record_id and fields
    counts. A write that changes no field opens no version. The order in which writes were
    read doesn't matter, nor do repeated ones.

    A key has only the requests that one client made in one second of the log, so all its
    writes are put in order in one task. They are shuffled and sorted once."""
    fields = [c for c in STORE_COLUMNS if c not in (*KEY, "record_id", "write_time_us")]
    order = Window.partitionBy(*KEY).orderBy("write_time_us")
    last = writes.repartition(*KEY).groupBy(*KEY, "write_time_us").agg(F.max(F.struct("record_id", *fields)).alias("w"))
    now = F.struct(*[f"w.{f}" for f in fields]).alias("now")
    changed = last.select(*KEY, "write_time_us", now).withColumn("before", F.lag("now").over(order)).where("NOT before <=> now")
    ended = changed.withColumn("until", F.lead("write_time_us").over(order))
    return ended.select(*KEY, F.timestamp_micros("write_time_us").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"), "now.*")
