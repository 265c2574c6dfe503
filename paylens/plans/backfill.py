"""Resumable backfill of the daily segment metrics table.

The table is partitioned by valid_date.  Missing days are computed in runs of
consecutive days and written with dynamic partition overwrite, so a run
replaces exactly its days.  Every written day also holds one marker row
(segment NULL) naming the state of the source files it was computed from:

- a restart over unchanged files skips the days already written, days without
  orders included, and redoes the run that was stopped;
- when the files have changed (late orders arrived), every day is computed anew;
- a day that has lost all its orders is replaced by its marker row alone.

Each run is one scan of the order table with its payment-time range pushed
down.  A larger ``chunk_days`` means fewer scans and more work to redo after a
stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.timecols import as_date
from paylens.plans.merchant_kpis import daily_segment_metrics
from paylens.session import table_location
from paylens.sources.tables import Tables
from paylens.streaming.upsert import path_exists

DEFAULT_START = "2020-04-01"
DEFAULT_END = "2020-11-10"
CHUNK_DAYS = 62
SCHEMA = "segment STRING, txn BIGINT, gtv BIGINT, source_state STRING, valid_date DATE"


def source_state(t: Tables) -> str:
    """A text that changes when files of the orders or merchants are added, removed or rewritten."""
    files = [df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             for df in (t.sales_order, t.merchant)]
    row = (files[0].union(files[1]).distinct()
           .agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first())
    return f"{row[0]}:{row[1]}"


def written_days(spark: SparkSession, path: str, state: str | None = None) -> set[dt.date]:
    """Finished days in the table; with ``state``, only those computed from that state of the source."""
    if not path_exists(spark, path):
        return set()
    marks = spark.read.schema(SCHEMA).parquet(path).filter(F.col("segment").isNull())
    if state is not None:
        marks = marks.filter(F.col("source_state") == state)
    return {r[0] for r in marks.select("valid_date").collect()}


def day_runs(days: list[dt.date], chunk_days: int) -> list[tuple[dt.date, dt.date]]:
    """Group sorted days into runs of consecutive days, at most chunk_days long."""
    runs: list[tuple[dt.date, dt.date]] = []
    for d in sorted(days):
        if runs and (d - runs[-1][1]).days == 1 and (d - runs[-1][0]).days < chunk_days:
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def backfill_daily_segments(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                            output: str | None = None, chunk_days: int = CHUNK_DAYS,
                            redo: bool = False) -> str:
    """Write every missing day (or every day when redo) from start to end; returns the table folder."""
    path = table_location(spark, "daily_segment_metrics", output, source=base_dir)
    s, e = as_date(start), as_date(end)
    wanted = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
    t = Tables(spark, base_dir)
    state = source_state(t)
    done = set() if redo else written_days(spark, path, state)
    for a, b in day_runs([d for d in wanted if d not in done], chunk_days):
        days = spark.range(1).select(F.explode(F.sequence(F.lit(a), F.lit(b))).alias("valid_date"))
        rows = (daily_segment_metrics(t, day_range=(a, b)).unionByName(days, allowMissingColumns=True)
                .withColumn("source_state", F.lit(state)).hint("rebalance", "valid_date"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("valid_date").parquet(path))
    return path


def read_daily_segments(spark: SparkSession, path: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], "valid_date DATE, segment STRING, txn BIGINT, gtv BIGINT")
    return (spark.read.schema(SCHEMA).parquet(path)
            .filter(F.col("segment").isNotNull() & F.col("valid_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
            .select("valid_date", "segment", "txn", "gtv"))


def daily_segment_backfill_job(spark: SparkSession, base_dir: str, start=DEFAULT_START,
                               end=DEFAULT_END) -> DataFrame:
    """Backfill the missing days from start to end and return the stored rows of that range."""
    path = backfill_daily_segments(spark, base_dir, start, end)
    return read_daily_segments(spark, path, start, end)
