"""Spark session defaults and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Settings for large inputs, applied only where the cluster config leaves
# them unset: many shuffle partitions that adaptive execution coalesces at run
# time, skew-join splitting for the hot merchant, 256 MB input splits, and the
# RocksDB state store so streaming state lives off the JVM heap.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "paylens") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, pass master=None and let spark-submit decide; shuffle
    partitions then come from the cluster config (AQE coalesces them).
    Results never depend on the session time zone: all local-time logic is
    integer arithmetic on stored epochs and wall clocks.
    """
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    for key, value in SCALE_DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the cluster's checkpoint folder.

    Falls back to the SQL warehouse folder when no checkpoint folder is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable, keeping a folder the cluster already names."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(shared_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def adaptive_execution(spark: SparkSession, on: bool) -> Iterator[None]:
    """Switch adaptive execution on or off for the queries planned inside."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, str(on).lower())
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ensure_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python tasks a few megabytes at a time, unless the session already names a size.

    Spark otherwise sends 10,000 rows at once, which are tens of megabytes of text, held by
    the executor and by each of its Python workers.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, "4m")


def table_location(spark: SparkSession, name: str, output: str | None = None, source: str | None = None) -> str:
    """Where a job writes its table: the given path, else under the shared folder.

    When ``source`` (the input folder) is given, the default location is kept
    apart per input, so runs over different inputs never mix their rows.
    """
    if output:
        return output.rstrip("/")
    base = f"{shared_root(spark)}/paylens/tables/{name}"
    if source:
        base += "/" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return base
