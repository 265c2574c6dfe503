"""Merchant order operators: de-duplication, month windows and bill counts.

Repeated rows of one order_id are identical copies, so filters and
projections commute with de-duplication.  Every operator filters and prunes
first and de-duplicates on order_id last, which keeps the shuffle small and
spreads a hot merchant evenly (the exchange is hashed on order_id, not on the
merchant).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import (
    add_months, epoch_bounds, epoch_day, epoch_month, idiv, month_start,
)


def unique_orders(df: DataFrame) -> DataFrame:
    """One row per order_id (copies are identical, so any row will do)."""
    return df.dropDuplicates(["order_id"])


def vnd(col="total_discount_price") -> Column:
    """Stored merchant amount to whole VND, truncated per row."""
    c = F.col(col) if isinstance(col, str) else col
    return idiv(c, rules.MERCHANT_MONEY_SCALE)


def in_local_months(col: str, first: dt.date, months: int = 1) -> Column:
    """Epoch column within local months [first, first + months): a pushable range."""
    lo, hi = epoch_bounds(first, add_months(first, months))
    return (F.col(col) >= lo) & (F.col(col) < hi)


def in_local_days(col: str, first: dt.date, last_inclusive: dt.date) -> Column:
    lo, hi = epoch_bounds(first, last_inclusive + dt.timedelta(days=1))
    return (F.col(col) >= lo) & (F.col(col) < hi)


def programme_months(month) -> list[dt.date]:
    """M-2, M-1 and M for a programme month."""
    m = month_start(month)
    return [add_months(m, -2), add_months(m, -1), m]


def monthly_pivot(df: DataFrame, key, time_col: str, value: Column | None,
                  months: list[dt.date], names: list[str], how: str = "sum") -> DataFrame:
    """One row per key with a zero-filled measure column per month.

    ``how='sum'`` sums ``value`` per month; ``how='count'`` counts rows.  Rows
    in other months still create the key (with zeros), as the programmes keep
    every merchant that ever qualified.
    """
    mcol = epoch_month(time_col)
    aggs = []
    for m, name in zip(months, names):
        hit = mcol == F.lit(m)
        if how == "count":
            aggs.append(F.count(F.when(hit, F.lit(1))).alias(name))
        else:
            aggs.append(F.coalesce(F.sum(F.when(hit, value)), F.lit(0)).alias(name))
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*aggs)


BILL_PRODUCTS = ("electricity", "water", "financial services")


def net_bill_orders(t, month, products=BILL_PRODUCTS) -> DataFrame:
    """Completed, unrefunded bills of at least 20,000 VND completed in month M.

    Returns one row per order with merchant_id, order_id, product (the
    lower-cased show name) and carrier_name.
    """
    m = month_start(month)
    product = F.lower(F.col("product_show_name"))
    bills = (t.sales_order
             .filter((F.col("status") == rules.COMPLETED) & in_local_months("complete_time", m)
                     & (vnd() >= rules.MIN_BILL_VND) & product.isin(*products))
             .select("order_id", "merchant_id", product.alias("product"), "carrier_name"))
    refunded = t.refund.select("order_id")
    return unique_orders(bills.join(refunded, "order_id", "left_anti"))


def net_bill_counts(t, month) -> DataFrame:
    """Bills per merchant and bill product in month M."""
    return (net_bill_orders(t, month)
            .groupBy("merchant_id", "product").agg(F.count(F.lit(1)).alias("bills")))


def active_sales_days(t, month) -> DataFrame:
    """Distinct local sales days in M per merchant with any non-wallet completed sale."""
    m = month_start(month)
    orders = (t.sales_order
              .filter((F.col("status") == rules.COMPLETED) & (F.col("carrier_name") != rules.VI_VIET))
              .select("merchant_id", "order_id", "complete_time"))
    day = epoch_day("complete_time")
    in_m = F.trunc(day, "month") == F.lit(m)
    return (orders.groupBy("merchant_id")
            .agg(F.count_distinct(F.when(in_m, day)).alias("count_sales_day")))
