"""Chain-store sales by product with subtotals over five reporting periods.

The orders are scanned once for the widest range the periods span; each order
is tagged with every period holding its day.  Product-level counts are
aggregated first and the group and store subtotals are rolled up from those
few rows, which is exact because each order has exactly one product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.labels import product_group, product_label
from paylens.functions.timecols import add_months, as_date, epoch_day, month_start
from paylens.operators.orders import in_local_days, unique_orders, vnd
from paylens.plans.common import job_of

ALL = "All_Total"


def report_periods(as_of) -> list[tuple[str, dt.date, dt.date]]:
    """(label, first day, last day) of the five periods for run date D."""
    d = as_date(as_of)
    d1, d2 = d - dt.timedelta(days=1), d - dt.timedelta(days=2)
    mtd = month_start(d1)
    last = add_months(mtd, -1)
    mtd_end = add_months(mtd, 1) - dt.timedelta(days=1)
    last_end = mtd - dt.timedelta(days=1)
    lmtd_end = add_months(d, -1) - dt.timedelta(days=1)
    return [
        (d1.isoformat(), d1, d1),
        (d2.isoformat(), d2, d2),
        ("month_to_date", mtd, mtd_end),
        ("last_month", last, last_end),
        ("last_month_to_date", last, lmtd_end),
    ]


def product_taxonomy(t) -> DataFrame:
    """Product group and product of every merchant order, once per order_id."""
    o = t.sales_order.select("order_id", "merchant_id", "product_show_name", "category_name", "carrier_name")
    return unique_orders(o).select("order_id", "merchant_id", product_group().alias("product_group"),
                                   product_label().alias("product"))


def chain_store_report(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Chain sales by store, product group and product for the five periods."""
    periods = report_periods(as_of)
    lo = min(p[1] for p in periods)
    hi = max(p[2] for p in periods)
    chains = (t.merchant.filter((F.col("merchant_source") == rules.NETWORK_SOURCE)
                                & (F.col("m_type") == rules.CHAIN_STORE_TYPE))
              .select(F.col("id").alias("merchant_id"), F.col("m_name").alias("chainstore_name")))
    o = (t.sales_order.filter(in_local_days("complete_time", lo, hi))
         .select("order_id", "merchant_id", "complete_time", "total_discount_price",
                 "product_show_name", "category_name", "carrier_name"))
    o = unique_orders(o.join(chains, "merchant_id"))
    day = epoch_day("complete_time")
    tags = F.array_compact(F.array(*[F.when(day.between(F.lit(a), F.lit(b)), F.lit(label))
                                     for label, a, b in periods]))
    detail = (o.select(F.explode(tags).alias("valid_date"), "chainstore_name",
                       product_group().alias("product_group"), product_label().alias("product"),
                       vnd().alias("v"))
              .groupBy("valid_date", "chainstore_name", "product_group", "product")
              .agg(F.count(F.lit(1)).alias("txn"), F.sum("v").alias("amt")))
    levels = F.array(
        F.struct(F.col("product_group").alias("g"), F.col("product").alias("p")),
        F.struct(F.col("product_group").alias("g"), F.lit(ALL).alias("p")),
        F.struct(F.lit(ALL).alias("g"), F.lit(ALL).alias("p")))
    return (detail.select("valid_date", "chainstore_name", F.explode(levels).alias("lv"), "txn", "amt")
            .groupBy("valid_date", "chainstore_name", F.col("lv.g").alias("product_group"),
                     F.col("lv.p").alias("product"))
            .agg(F.sum("txn").cast("long").alias("txn"), F.sum("amt").cast("long").alias("amt")))


product_taxonomy_job = job_of(product_taxonomy)
chain_store_report_job = job_of(chain_store_report)


# Reference SQL (DuckDB dialect) over views named after the source tables,
# for run date 2020-11-10; the tests use it as an oracle.

_LABELS_SQL = """
CASE WHEN product_show_name = 'Games' THEN 'Game' WHEN category_name = 'Utilities' THEN 'Bill'
     WHEN category_name = 'Telco' THEN 'Telco' ELSE 'Others' END AS product_group,
CASE WHEN carrier_name = 'Garena' THEN 'Game_GPPC' WHEN product_show_name = 'Games' THEN 'Game_Other'
     WHEN product_show_name = 'Financial Services' THEN 'Bill_Fin'
     WHEN product_show_name = 'Electricity' THEN 'Bill_Electricity'
     WHEN product_show_name = 'Water' THEN 'Bill_Water' WHEN category_name = 'Utilities' THEN 'Bill_Other'
     WHEN category_name = 'Telco' THEN 'Telco' ELSE 'Others' END AS product
"""

PRODUCT_TAXONOMY_SQL = f"""
SELECT DISTINCT order_id, merchant_id, {_LABELS_SQL} FROM sales_order
"""

CHAIN_STORE_REPORT_SQL = f"""
WITH o AS (SELECT DISTINCT s.order_id, m.m_name AS chainstore_name, s.total_discount_price // 100000 AS v,
                  DATE '1970-01-01' + CAST(floor((s.complete_time + 25200) / 86400) AS INTEGER) AS day,
                  {_LABELS_SQL}
           FROM sales_order s JOIN merchant m ON m.id = s.merchant_id
           WHERE m.merchant_source = 60000 AND m.m_type = 3 AND s.complete_time IS NOT NULL),
per AS (SELECT * FROM (VALUES ('2020-11-09', DATE '2020-11-09', DATE '2020-11-09'),
                              ('2020-11-08', DATE '2020-11-08', DATE '2020-11-08'),
                              ('month_to_date', DATE '2020-11-01', DATE '2020-11-30'),
                              ('last_month', DATE '2020-10-01', DATE '2020-10-31'),
                              ('last_month_to_date', DATE '2020-10-01', DATE '2020-10-09')) t(valid_date, a, b)),
x AS (SELECT per.valid_date, o.* FROM o JOIN per ON o.day BETWEEN per.a AND per.b)
SELECT valid_date, chainstore_name, product_group, product, count(*) AS txn, sum(v) AS amt
FROM x GROUP BY 1, 2, 3, 4
UNION ALL
SELECT valid_date, chainstore_name, product_group, 'All_Total', count(*), sum(v) FROM x GROUP BY 1, 2, 3
UNION ALL
SELECT valid_date, chainstore_name, 'All_Total', 'All_Total', count(*), sum(v) FROM x GROUP BY 1, 2
"""
