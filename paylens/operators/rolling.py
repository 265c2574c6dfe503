"""Exact rolling distinct counts and running totals over a date range.

Spark has no distinct window aggregate, and a band join of days to events is
a nested loop.  Instead each entity's distinct event days are turned into
disjoint coverage segments: an event on day e covers days e .. e+n-1, cut
short by the entity's next event day.  Because one entity's segments never
overlap, the count of entities covering day d is exact, and it is obtained
from +1/-1 change points summed per day and accumulated in date order.  The
work is linear in distinct (entity, day) pairs; only one row per date ever
reaches the final, single-partition running sum, a size bounded by the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "d") -> DataFrame:
    """One row per calendar date from start to end inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name))


def rolling_distinct(events: DataFrame, entity: str, day: str, start: dt.date, end: dt.date,
                     windows=(1, 7, 30), names=None) -> DataFrame:
    """Distinct entities with an event in [d-n+1, d] for each date d in [start, end].

    ``events`` needs an entity column and a date column; rows before
    start - (max window - 1) are ignored.  Returns columns d and one count per
    window (0 when none).
    """
    names = list(names or [f"a{n}" for n in windows])
    horizon = start - dt.timedelta(days=max(windows) - 1)
    pairs = (events.select(F.col(entity).alias("e"), F.col(day).alias("day"))
             .filter((F.col("day") >= F.lit(horizon)) & (F.col("day") <= F.lit(end)))
             .distinct())
    nxt = F.lead("day").over(Window.partitionBy("e").orderBy("day"))
    pairs = pairs.withColumn("next_day", nxt)
    changes = []
    for i, n in enumerate(windows):
        seg_end = F.date_add("day", n - 1)
        seg_end = F.when(F.col("next_day").isNotNull(),
                         F.least(seg_end, F.date_sub("next_day", 1))).otherwise(seg_end)
        changes.append(F.struct(F.col("day").alias("d"), F.lit(i).alias("w"), F.lit(1).alias("delta")))
        changes.append(F.struct(F.date_add(seg_end, 1).alias("d"), F.lit(i).alias("w"), F.lit(-1).alias("delta")))
    deltas = (pairs.select(F.explode(F.array(*changes)).alias("c")).select("c.*")
              .filter(F.col("d") <= F.lit(end))
              .groupBy("d").agg(*[F.sum(F.when(F.col("w") == i, F.col("delta")).otherwise(0)).alias(nm)
                                  for i, nm in enumerate(names)]))
    spark = events.sparkSession
    spine = date_spine(spark, horizon, end).select("d", *[F.lit(0).alias(nm) for nm in names])
    daily = spine.unionByName(deltas).groupBy("d").agg(*[F.sum(nm).alias(nm) for nm in names])
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.select("d", *[F.sum(nm).over(running).cast("long").alias(nm) for nm in names])
    return out.filter((F.col("d") >= F.lit(start)) & (F.col("d") <= F.lit(end)))


def running_count(per_day: DataFrame, day: str, measures: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Running totals of per-day counts (all history), reported for dates start .. end.

    ``per_day`` holds one row per day with counts; days before start are
    accumulated into the first reported date.
    """
    spark = per_day.sparkSession
    base = per_day.select(F.when(F.col(day) < F.lit(start), F.lit(start)).otherwise(F.col(day)).alias("d"),
                          *measures).filter(F.col("d") <= F.lit(end))
    spine = date_spine(spark, start, end).select("d", *[F.lit(0).cast("long").alias(m) for m in measures])
    daily = spine.unionByName(base).groupBy("d").agg(*[F.sum(m).alias(m) for m in measures])
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("d", *[F.sum(m).over(running).cast("long").alias(m) for m in measures])
