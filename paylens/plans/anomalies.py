"""Days on which a merchant's sales leave its own weekly pattern.

A day is held against the same weekday of the weeks before it.  Each day with
sales is sent to the few later days that are compared with it, so no merchant's
history has to be gathered.  Other days have no sales and expect none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import as_date, epoch_day, idiv, local_midnight_epoch
from paylens.operators.orders import unique_orders
from paylens.plans.common import job_of

WEEKS = 8
SPREADS = 4  # a day further from its pattern than this many spreads is reported


def median(values: Column, n: int) -> Column:
    """Median of an array of ``n`` numbers; the mean of the middle two where n is even."""
    ordered = F.sort_array(values)
    return (ordered[(n - 1) // 2] + ordered[n // 2]) / 2


def merchant_days(t, end: int) -> DataFrame:
    """(merchant_id, day, orders, value, first_day): completed orders per local day with any, before an epoch second."""
    sold = t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("complete_time") < end))
    days = (unique_orders(sold.select("order_id", "merchant_id", "complete_time", "total_discount_price"))
            .groupBy("merchant_id", epoch_day("complete_time").alias("day"))
            .agg(F.count("*").alias("orders"), F.sum("total_discount_price").alias("value")))
    return days.withColumn("first_day", F.min("day").over(Window.partitionBy("merchant_id")))


def merchant_sales_anomalies(t, as_of: str | dt.date = "2020-11-11", weeks: int = WEEKS, spreads: int = SPREADS) -> DataFrame:
    """Merchants' days before ``as_of`` whose number of orders is far from the median of the same weekday before."""
    end = as_date(as_of)
    later = merchant_days(t, local_midnight_epoch(end)).withColumn("weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    later = later.withColumn("sales_date", F.date_add("day", F.col("weeks_ago") * 7)).filter(
        (F.col("sales_date") < F.lit(end)) & (F.datediff("sales_date", "first_day") >= 7 * weeks))
    orders = [F.coalesce(F.sum(F.when(F.col("weeks_ago") == w, F.col("orders"))), F.lit(0)) for w in range(weeks + 1)]
    judged = later.groupBy("merchant_id", "sales_date").agg(
        orders[0].alias("orders"), F.array(*orders[1:]).alias("before"),
        F.coalesce(F.sum(F.when(F.col("weeks_ago") == 0, F.col("value"))), F.lit(0)).alias("value"))
    judged = judged.withColumn("expected_orders", median(F.col("before"), weeks))
    distances = F.transform("before", lambda n: F.abs(n - F.col("expected_orders")))
    judged = judged.withColumn("spread_orders", median(distances, weeks))
    off = F.col("orders") - F.col("expected_orders")
    return judged.filter(F.abs(off) > spreads * F.greatest("spread_orders", F.lit(1.0))).select(
        "merchant_id", "sales_date", "orders", "expected_orders", "spread_orders",
        idiv(F.col("value"), rules.MERCHANT_MONEY_SCALE).alias("sales_vnd"),
        F.when(off > 0, "high").otherwise("low").alias("direction"))


merchant_sales_anomalies_job = job_of(merchant_sales_anomalies)


MERCHANT_SALES_ANOMALIES_SQL = """
WITH o AS (SELECT DISTINCT order_id, merchant_id, total_discount_price AS price,
                  DATE '1970-01-01' + CAST(floor((complete_time + 25200) / 86400) AS INTEGER) AS d
           FROM sales_order WHERE status = 'Completed' AND complete_time IS NOT NULL),
s AS (SELECT merchant_id, d, count(*) AS n, sum(price) AS v FROM o WHERE d < DATE '2020-11-11' GROUP BY 1, 2),
f AS (SELECT merchant_id, min(d) + 56 AS d0 FROM s GROUP BY 1),
j AS (SELECT merchant_id, CAST(unnest(range(d0, DATE '2020-11-11', INTERVAL 1 DAY)) AS DATE) AS d FROM f),
b AS (SELECT j.merchant_id, j.d, coalesce(s.n, 0) AS n FROM j CROSS JOIN range(1, 9) w(k)
      LEFT JOIN s ON s.merchant_id = j.merchant_id AND s.d = j.d - CAST(7 * k AS INTEGER)),
m AS (SELECT merchant_id, d, median(n) AS e FROM b GROUP BY 1, 2),
p AS (SELECT b.merchant_id, b.d, m.e, median(abs(n - e)) AS spread FROM b JOIN m ON m.merchant_id = b.merchant_id AND m.d = b.d GROUP BY 1, 2, 3)
SELECT p.merchant_id, p.d AS sales_date, coalesce(s.n, 0) AS orders, e AS expected_orders, spread AS spread_orders,
       CAST(coalesce(v, 0) // 100000 AS BIGINT) AS sales_vnd, CASE WHEN coalesce(s.n, 0) > e THEN 'high' ELSE 'low' END AS direction
FROM p LEFT JOIN s ON s.merchant_id = p.merchant_id AND s.d = p.d
WHERE abs(coalesce(s.n, 0) - e) > 4 * greatest(spread, 1)
"""
