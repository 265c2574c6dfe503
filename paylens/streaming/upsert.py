"""Keyed upserts into partitioned Parquet tables.

A streaming aggregation in update mode emits, per micro-batch, the full new
value of every key it changed; loads bring new versions of stored rows.  Both
merge into the stored table by reading only the partitions they touch.

The merged partitions are first written whole to a staging folder beside the
table and only then put in place.  Spark deletes a partition before it moves
the new files in, so a stop in between leaves that partition empty; the next
merge finds the complete staging folder and puts it in place again before it
reads the table.  Rows carry absolute values, so repeating a merge changes
nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import adaptive_execution, ensure_checkpoint_dir, shared_root

# Number of hash buckets of the key used as the partition column of
# key-value tables (first purchases, first top-ups, per-order state).
DEFAULT_BUCKETS = 32


def key_bucket(col: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _staging(path: str) -> str:
    return path.rstrip("/") + "_staged"


def _overwrite(rows: DataFrame, path: str, partition_col: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def finish_stopped_merge(spark: SparkSession, path: str, partition_col: str, schema) -> None:
    """Put the partitions of an earlier, stopped merge in place, if it had staged all of them."""
    if path_exists(spark, _staging(path) + "/_SUCCESS"):
        _overwrite(spark.read.schema(schema).parquet(_staging(path)), path, partition_col)


def _in_partitions(partition_col: str, values: list) -> Column:
    known = F.col(partition_col).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | (F.col(partition_col).isNull() if None in values else F.lit(False))


def _merge(batch: DataFrame, path: str, keys: list[str], partition_col: str, combine, moves: bool) -> None:
    """Write combine(stored rows of the touched partitions, batch) over those partitions.

    With ``moves`` a key may come back in another partition, so the partitions
    that hold the batch's keys now are touched as well.
    """
    spark = batch.sparkSession
    if not path_exists(spark, path):
        if batch.isEmpty():
            return
        _overwrite(combine(None, batch).hint("rebalance", partition_col), path, partition_col)
        return
    finish_stopped_merge(spark, path, partition_col, batch.schema)
    stored = spark.read.schema(batch.schema).parquet(path)
    places = batch.select(partition_col)
    if moves:
        places = places.union(stored.join(batch.select(*keys), keys, "left_semi").select(partition_col))
    # The touched partition values: one per month, day or bucket, a bounded list.
    touched = [r[0] for r in places.distinct().collect()]
    if not touched:
        return
    merged = combine(stored.filter(_in_partitions(partition_col, touched)), batch)
    (merged.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).parquet(_staging(path)))
    staged = spark.read.schema(batch.schema).parquet(_staging(path))
    _overwrite(staged, path, partition_col)
    if moves:
        filled = {r[0] for r in staged.select(partition_col).distinct().collect()}
        empty = spark.createDataFrame([], batch.drop(partition_col).schema)
        for value in set(touched) - filled:
            name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={name}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_staging(path))
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def upsert_partitions(batch: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Replace the rows of ``keys`` present in batch inside the partitions it touches."""
    def combine(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        if stored is None:
            return new
        return stored.join(new.select(*keys), keys, "left_anti").select(*new.columns).unionByName(new)

    # A micro-batch of a stateful query is computed once; the merge reads its written copy.
    ensure_checkpoint_dir(batch.sparkSession)
    written = batch.checkpoint()
    # Spark switches adaptive execution off for streams, as their state needs fixed partitions.  Without it
    # the rebalance hint does nothing, and every task writes a small file into every partition of the table.
    with adaptive_execution(batch.sparkSession, True):
        _merge(written, path, keys, partition_col, combine, moves=False)


def stream_location(spark: SparkSession, job: str, source_dir: str, output: str | None = None) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a streaming job over one source folder."""
    if output:
        base = output.rstrip("/")
    else:
        tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        base = f"{shared_root(spark)}/paylens/streams/{job}/{tag}"
    return f"{base}/table", f"{base}/_checkpoint"


def merge_latest(batch: DataFrame, path: str, keys: list[str], version: list[Column],
                 partition_col: str, moves: bool = False) -> None:
    """Merge a batch of row versions into the table, keeping the newest version per key.

    ``version`` orders versions (greater wins); an older or equal version in a
    later batch never replaces the stored one, so batches may arrive in any
    order and applying a batch twice changes nothing.  Only the partitions the
    batch touches are read and rewritten.  Set ``moves`` when a newer version
    can belong to another partition: its older copy then leaves the old one.
    If a load stops, repeat it: that also clears copies left in old partitions.
    """
    cols = batch.columns
    rank = F.struct(*[v.alias(f"_v{i}") for i, v in enumerate(version)], *[F.col(c) for c in cols])

    def newest(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if stored is None else stored.select(*cols).unionByName(new)
        return rows.groupBy(*keys).agg(F.max(rank).alias("_w")).select(*[F.col(f"_w.{c}").alias(c) for c in cols])

    _merge(batch, path, keys, partition_col, newest, moves)
