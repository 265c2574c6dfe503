"""As-of joins: the newest earlier row of another table, by key.

Rows are not paired.  Both sides are put in one time order, in which the newest
right row is carried forward to the left rows behind it.  Keys are cut into time
buckets, so that a busy key is spread over many tasks: each bucket starts from
the newest row of all buckets before it, found among one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_S = 86400
OLDEST = -(2 ** 62)  # stands for a null time


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, tie: str, bucket_s: int = DAY_S) -> DataFrame:
    """``left`` with a struct column ``latest``: the newest ``right`` row of its key at or before its time, or null.

    Both sides have ``key`` and ``time`` in whole seconds, where null is oldest.  Equal times go to the larger ``tie``,
    a column of ``right``.  Rows of ``left`` with a null key are kept without a match.
    """
    at = F.coalesce(F.col(time), F.lit(OLDEST))
    bucket = F.floor(at / bucket_s).alias("bucket")
    value = F.struct(at.alias("at"), F.col(tie).alias("tie"), F.struct(*right.columns).alias("row"))
    no_row = F.lit(None).cast(left.select(F.struct("*")).schema[0].dataType)
    found = right.select(F.col(key).alias("key"), bucket, value.alias("value"))
    asked = left.select(F.col(key).alias("key"), bucket, at.alias("at"), F.struct("*").alias("left"))

    newest = found.groupBy("key", "bucket").agg(F.max("value").alias("value"))
    buckets = asked.select("key", "bucket").distinct().withColumn("value", F.lit(None).cast(found.schema["value"].dataType))
    before = Window.partitionBy("key").orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = (newest.withColumn("asked", F.lit(False)).unionByName(buckets.withColumn("asked", F.lit(True)))
               .withColumn("value", F.max("value").over(before)).filter("asked AND value IS NOT NULL"))

    events = (found.unionByName(carried.drop("asked")).select("key", "bucket", F.col("value.at").alias("at"), "value", no_row.alias("left"))
              .unionByName(asked.withColumn("value", F.lit(None).cast(found.schema["value"].dataType))))
    order = Window.partitionBy("key", "bucket").orderBy("at", F.col("left").isNotNull(), "value.tie")
    latest = F.last("value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return events.withColumn("value", latest).filter(F.col("left").isNotNull()).select(
        "left.*", F.when(F.col("key").isNotNull(), F.col("value.row")).alias("latest"))
