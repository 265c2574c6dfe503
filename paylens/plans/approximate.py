"""Approximate dashboards: sketch-based distinct counts and quantiles.

Rolling active merchants keep one HyperLogLog sketch per day (fixed size,
built with partial aggregation, no shuffle of distinct pairs); a day's sketch
is fanned out to the dates whose trailing window covers it and unioned per
date.  Quantiles use Spark's percentile_approx (a Greenwald-Khanna summary)
whose rank error is at most n / accuracy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import as_date, epoch_day, epoch_month, idiv
from paylens.operators.orders import in_local_days, unique_orders
from paylens.operators.rolling import date_spine
from paylens.plans.common import job_of
from paylens.plans.merchant_kpis import DEFAULT_END, DEFAULT_START, _active_network

# log2 of the HyperLogLog bucket count: relative standard error about 0.4 %,
# and exact (list mode) for small cardinalities.
HLL_LG_K = 16
WINDOWS = (1, 7, 30)


def approx_rolling_active_merchants(t, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Approximate distinct non-chain network merchants selling in the last 1, 7 and 30 days."""
    s, e = as_date(start), as_date(end)
    horizon = s - dt.timedelta(days=max(WINDOWS) - 1)
    ev = (t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("carrier_name") != rules.VI_VIET)
                               & in_local_days("payment_time", horizon, e))
          .select("merchant_id", epoch_day("payment_time").alias("day"))
          .join(_active_network(t.merchant, exclude_chains=True).select("merchant_id"), "merchant_id", "left_semi"))
    daily = ev.groupBy("day").agg(F.hll_sketch_agg("merchant_id", HLL_LG_K).alias("sk"))
    covered = daily.select("sk", F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS) - 1))).alias("lag"), "day")
    covered = covered.select("sk", "lag", F.date_add("day", F.col("lag")).alias("d")).filter(
        F.col("d").between(F.lit(s), F.lit(e)))
    aggs = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("lag") < n, F.col("sk")))).cast("double").alias(f"a{n}")
            for n in WINDOWS]
    per = covered.groupBy("d").agg(*aggs)
    out = date_spine(t.spark, s, e).join(per, "d", "left")
    return out.select(F.col("d").alias("valid_date"),
                      *[F.coalesce(F.col(f"a{n}"), F.lit(0.0)).alias(f"a{n}") for n in WINDOWS])


QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_order_value_quantiles(t) -> DataFrame:
    """Approximate p50, p90, p99 of completed order value (VND) per category and local month."""
    o = unique_orders(t.sales_order.filter(
        (F.col("status") == rules.COMPLETED) & F.col("complete_time").isNotNull()
        & F.col("total_discount_price").isNotNull())
        .select("order_id", "category_name", "complete_time", "total_discount_price"))
    v = idiv(F.col("total_discount_price"), rules.MERCHANT_MONEY_SCALE)
    q = F.percentile_approx(v, list(QUANTILES), QUANTILE_ACCURACY)
    return (o.groupBy("category_name", epoch_month("complete_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("category_name", "month", "orders",
                    *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


approx_rolling_active_merchants_job = job_of(approx_rolling_active_merchants)
approx_order_value_quantiles_job = job_of(approx_order_value_quantiles)
