"""Forecast of each merchant's sales in the coming week.

A merchant's sales are summed for whole weeks back from the run date.  Several
plain forecasts (means and medians of the last weeks) are tried on the last few
weeks, which are known, and the one with the smallest mean absolute error there
makes the forecast.  Nothing from the run date on is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import as_date, local_midnight_epoch
from paylens.operators.orders import unique_orders
from paylens.plans.common import job_of
from paylens.session import ensure_checkpoint_dir

WEEK_S = 7 * 86400
TRIED_WEEKS = 4
METHODS = [("mean", 1), ("mean", 2), ("mean", 4), ("mean", 8), ("median", 3), ("median", 5), ("median", 8)]
HISTORY_WEEKS = TRIED_WEEKS + max(n for _, n in METHODS)


def weekly_sales(t, as_of) -> DataFrame:
    """(merchant_id, weeks): each seller's sales in the weeks before ``as_of``, newest first, in stored units."""
    end = local_midnight_epoch(as_date(as_of))
    sold = t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("complete_time") < end))
    recent = unique_orders(sold.filter(F.col("complete_time") >= end - HISTORY_WEEKS * WEEK_S)
                           .select("order_id", "merchant_id", "complete_time", "total_discount_price"))
    week = F.floor((F.lit(end - 1) - F.col("complete_time")) / WEEK_S)
    sums = recent.groupBy("merchant_id").agg(F.array(*(
        F.coalesce(F.sum(F.when(week == i, F.col("total_discount_price"))), F.lit(0)) for i in range(HISTORY_WEEKS))).alias("weeks"))
    return sold.select("merchant_id").distinct().join(sums, "merchant_id", "left").withColumn(
        "weeks", F.coalesce("weeks", F.array_repeat(F.lit(0).cast("long"), HISTORY_WEEKS)))


def forecast_by(method: tuple[str, int], weeks_ago: int = 0) -> Column:
    """The forecast of a method for the week after those that are at least ``weeks_ago`` weeks old."""
    kind, n = method
    known = F.slice("weeks", weeks_ago + 1, n)
    if kind == "median":
        ordered = F.sort_array(known)
        return (ordered[(n - 1) // 2] + ordered[n // 2]) / 2
    return F.aggregate(known, F.lit(0).cast("long"), lambda a, b: a + b) / n


def best_method(weekly: DataFrame) -> tuple[str, int]:
    """The method that would have been closest in the last weeks, summed over all merchants."""
    errors = weekly.agg(*(F.sum(sum(F.abs(forecast_by(m, w + 1) - F.col("weeks")[w]) for w in range(TRIED_WEEKS)))
                          for m in METHODS)).first()
    return min(zip(METHODS, errors), key=lambda x: (x[1] or 0.0))[0]


def merchant_sales_forecast(t, as_of: str | dt.date = "2020-11-11") -> DataFrame:
    """Sales of the last seven days and expected sales of the next seven, in VND, per merchant."""
    ensure_checkpoint_dir(t.spark)
    weekly = weekly_sales(t, as_of).checkpoint()
    expected = forecast_by(best_method(weekly))
    return weekly.select("merchant_id", (F.col("weeks")[0] / rules.MERCHANT_MONEY_SCALE).alias("last_week_vnd"),
                         F.greatest(expected / rules.MERCHANT_MONEY_SCALE, F.lit(0.0)).alias("forecast_vnd"))


merchant_sales_forecast_job = job_of(merchant_sales_forecast)
