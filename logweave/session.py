"""Session settings and the shared work folder.

Jobs that land intermediate tables, stream checkpoints or sink output need a
folder that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; this module only reads it. Local sessions (tests,
notebooks) may get a private temporary folder through :func:`local_session`.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide work folder from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder for one job run."""
    return f"{shared_root(spark)}/logweave/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured ``spark.checkpoint.dir``; only when it is unset (a local
    session) create a private temporary folder and register it."""
    try:
        return shared_root(spark)
    except RuntimeError:
        pass
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must be set on a cluster")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers by adding
    a zip of it to the session (once per Spark context)."""
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="logweave-pkg-"), "logweave.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join("logweave", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    shared checkpoint folder, so several branches of a plan read the stored
    result instead of each recomputing it. Meant for small, aggregated frames."""
    ensure_checkpoint_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, *folders_by: str) -> DataFrame:
    """Write ``df`` once to a new table under ``spark.checkpoint.dir`` and read it
    back. What follows neither recomputes it nor depends on the executors that
    made it, and its size is known. A filter on the columns ``folders_by`` reads only the
    rows that it keeps."""
    ensure_checkpoint_dir(df.sparkSession)
    path = work_dir(df.sparkSession, name)
    df.write.partitionBy(*folders_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Within this block, rows go to Python workers in Arrow batches of about ``size``
    bytes. It holds for jobs that run inside the block."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Within this block, a task that writes into several folders keeps up to ``most``
    files open. Only rows of further folders are sorted by folder first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def local_session(app: str = "logweave", cores: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect: UTC session time zone,
    adaptive execution and a shuffle width fitted to the core count."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
