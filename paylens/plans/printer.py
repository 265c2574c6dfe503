"""Receipt-printer rebate: anchors, period revenue, streak flags, terms and payout.

A merchant's first completed printer order of the last eight months is its
anchor; the delivery time T starts five periods of about 30 days.  Anchors are
written once for all steps of a report.  Period sums are conditional aggregates
over the orders of printer buyers, paid between the first delivery and the last
period's end; other orders are left out before de-duplication.

``corrected=True`` uses contiguous 30-day periods in place of the published ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import (
    add_months, as_date, epoch_local_ts, idiv, local_midnight_epoch, ntz_lit, whole_days_between,
)
from paylens.operators.merchants import bank_link_state
from paylens.operators.orders import unique_orders
from paylens.plans.common import job_of
from paylens.session import ensure_checkpoint_dir

# Periods as (first, last) whole days after delivery, both ends inclusive.
PERIODS = [(0, 30), (31, 60), (61, 90), (91, 120), (121, 150)]
MIN_PERIOD_REVENUE = 2_000_000
COHORT_MONTHS = 8
BLUETOOTH_PRICE = 1_000_000
OTHER_PRICE = 800_000


def first_printer_order(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Each merchant's lowest-id completed printer order created since D minus 8 months."""
    since = local_midnight_epoch(add_months(as_date(as_of), -COHORT_MONTHS))
    cand = (t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("category_name") == "Printer")
                                 & (F.col("create_time") >= since))
            .select("merchant_id", F.struct("order_id", "product_name", "create_time", "update_time").alias("o")))
    return (cand.groupBy("merchant_id").agg(F.min("o").alias("o"))
            .select("merchant_id", F.col("o.order_id").alias("first_printer_order_id"),
                    F.col("o.product_name").alias("product_name"),
                    epoch_local_ts(F.col("o.create_time")).alias("first_printer_create_time"),
                    epoch_local_ts(F.col("o.update_time")).alias("first_printer_delivered_time")))


def printer_buyers(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """``first_printer_order``, written to the checkpoint folder: one short row per buyer."""
    ensure_checkpoint_dir(t.spark)
    return first_printer_order(t, as_of).checkpoint()


def _payment_range(anchors: DataFrame) -> Column:
    """Payment times that can fall in any period of any anchor, as a range the scan can use."""
    first, last = anchors.agg(F.min("T"), F.max("T")).first()
    if first is None:
        return F.lit(False)
    lo, hi = (int((x - dt.datetime(1970, 1, 1)).total_seconds()) - rules.LOCAL_OFFSET_S for x in (first, last))
    return F.col("payment_time").between(lo, hi + (PERIODS[-1][1] + 1) * 86_400)


def _in_period(ts: Column, k: int, corrected: bool = False) -> Column:
    """Period k+1 after T: the published inclusive day bounds, or contiguous 30-day spans."""
    if corrected:
        start = F.timestamp_add("DAY", F.lit(30 * k), F.col("T"))
        end = F.timestamp_add("DAY", F.lit(30 * (k + 1)), F.col("T"))
        return (ts >= start) & (ts < end)
    a, b = PERIODS[k]
    start = F.timestamp_add("DAY", F.lit(a), F.col("T"))
    end = F.timestamp_add("DAY", F.lit(b), F.col("T"))
    return ts.between(start, end)


def printer_period_revenue(t, as_of=rules.DEFAULT_AS_OF, corrected: bool = False,
                           buyers: DataFrame | None = None) -> DataFrame:
    """Revenue and bank-link changes in the five periods after each printer delivery."""
    buyers = printer_buyers(t, as_of) if buyers is None else buyers
    anchors = (buyers.filter(F.col("first_printer_delivered_time").isNotNull())
               .select("merchant_id", F.col("first_printer_order_id").alias("anchor"),
                       F.col("first_printer_delivered_time").alias("T")))
    # The join comes before de-duplication, so its tasks can be split where one buyer has very many orders.
    o = unique_orders(
        t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("carrier_name") != rules.VI_VIET)
                             & _payment_range(anchors))
        .select("order_id", "merchant_id", "payment_time", "total_discount_price")
        .join(anchors, "merchant_id").filter(F.col("order_id") != F.col("anchor")).drop("anchor"))
    pay = epoch_local_ts("payment_time")
    rev = o.groupBy("merchant_id").agg(*[
        F.sum(F.when(_in_period(pay, k, corrected), F.col("total_discount_price"))).alias(f"r{k}") for k in range(5)])
    users = t.merchant_user.select("uid", "merchant_id").join(anchors, "merchant_id")
    changes = (t.bank_account.filter(F.col("status").isin(*rules.LINK_CHANGED_STATUSES))
               .select(F.col("user_id").alias("uid"), "create_time")
               .join(users, "uid"))
    link_ts = epoch_local_ts("create_time", rules.UTC8_OFFSET_S)
    cnt = changes.groupBy("merchant_id").agg(*[
        F.count(F.when(_in_period(link_ts, k, corrected), F.lit(1))).alias(f"c{k}") for k in range(5)])
    out = anchors.join(rev, "merchant_id", "left").join(cnt, "merchant_id", "left")
    return out.select(
        "merchant_id",
        *[F.coalesce(idiv(F.col(f"r{k}"), rules.MERCHANT_MONEY_SCALE), F.lit(0)).alias(f"revenue_p{k + 1}")
          for k in range(5)],
        *[F.coalesce(F.col(f"c{k}"), F.lit(0)).cast("long").alias(f"count_p{k + 1}") for k in range(5)])


def _passes(k: int) -> Column:
    """Periods 1..k all had high revenue and no link change."""
    cond = F.lit(True)
    for i in range(1, k + 1):
        cond = cond & (F.col(f"revenue_p{i}") > MIN_PERIOD_REVENUE) & (F.col(f"count_p{i}") == 0)
    return cond


def printer_streak_flags(t, as_of=rules.DEFAULT_AS_OF, run_time=rules.DEFAULT_RUN_TIME, corrected: bool = False,
                         buyers: DataFrame | None = None) -> DataFrame:
    """'Yes'/'No' per 30-day milestone: streak so far held and enough time elapsed."""
    buyers = printer_buyers(t, as_of) if buyers is None else buyers
    rev = printer_period_revenue(t, as_of, corrected, buyers)
    anchors = buyers.select("merchant_id", F.col("first_printer_delivered_time").alias("T"))
    r = ntz_lit(run_time)
    elapsed = whole_days_between(F.col("T"), r)
    df = rev.join(anchors, "merchant_id").withColumn("elapsed", elapsed)
    return df.select("merchant_id", *[
        F.when(_passes(k) & (F.col("elapsed") >= 30 * k), "Yes").otherwise("No").alias(f"eli_{30 * k}")
        for k in range(1, 6)])


def printer_cohort_terms(t, as_of=rules.DEFAULT_AS_OF, buyers: DataFrame | None = None) -> DataFrame:
    """Printer buyers who are currently linked owners, with new-merchant status and terms.

    is_new compares the printer order month with the month of the adjusted
    merchant creation (earlier of creation and first link) and of the first
    link: True when all equal, False when the order is later than both, else
    NULL.  Merchant and link times are read as a UTC+8 wall clock.
    """
    links = (bank_link_state(t.bank_account).filter(F.col("is_linked"))
             .select(F.col("user_id").alias("uid"), "first_link_time"))
    owners = t.merchant_user.filter(F.col("role") == rules.OWNER_ROLE).select("uid", "merchant_id")
    m = t.merchant.select(F.col("id").alias("merchant_id"), "city", "contact", F.col("create_time").alias("m_ct"))
    anchors = first_printer_order(t, as_of) if buyers is None else buyers
    df = links.join(owners, "uid").join(anchors, "merchant_id").join(m, "merchant_id")
    mct = epoch_local_ts("m_ct", rules.UTC8_OFFSET_S)
    link = epoch_local_ts("first_link_time", rules.UTC8_OFFSET_S)
    adjusted = F.when(mct.isNotNull() & link.isNotNull(), F.least(mct, link))
    pm = F.date_trunc("month", F.col("first_printer_create_time"))
    am, lm = F.date_trunc("month", adjusted), F.date_trunc("month", link)
    is_new = F.when((pm == am) & (pm == lm), F.lit(True)).when((pm > am) & (pm > lm), F.lit(False))
    df = df.select("merchant_id", "uid", "city", "contact", mct.alias("merchant_create_time"),
                   adjusted.alias("adjusted_merchant_create_time"), link.alias("first_GIRO_link_date"),
                   "first_printer_order_id", "first_printer_create_time", "first_printer_delivered_time",
                   is_new.alias("is_new"),
                   F.coalesce(F.col("city").isin(*rules.PRINTER_SPECIAL_AREA), F.lit(False)).alias("special_area"),
                   "product_name")
    bt = F.col("product_name") == rules.BLUETOOTH_PRINTER
    known = F.col("is_new").isNotNull() & F.col("product_name").isNotNull()
    max_p = (F.when(~known, F.lit(None))
             .when(F.col("is_new") & F.col("special_area") & bt, 5).when(bt, 2).otherwise(0))
    rate = F.when(~known, F.lit(None)).when(bt, 0.2).otherwise(0.0)
    return df.select("*",
                     F.when(bt, BLUETOOTH_PRICE).otherwise(OTHER_PRICE).alias("price"),
                     max_p.cast("int").alias("max_p"), rate.cast("double").alias("percent_bonus"))


def printer_rebate(t, as_of=rules.DEFAULT_AS_OF, run_time=rules.DEFAULT_RUN_TIME,
                   corrected: bool = False) -> DataFrame:
    """Rebate eligibility of linked owners who bought a printer: terms plus five milestone flags."""
    buyers = printer_buyers(t, as_of)
    terms = printer_cohort_terms(t, as_of, buyers)
    flags = printer_streak_flags(t, as_of, run_time, corrected, buyers)
    out = terms.join(flags, "merchant_id", "left")
    return out.select(F.lit(as_date(as_of)).alias("rebate_date"), "merchant_id", "uid", "city", "contact",
                      "merchant_create_time", "adjusted_merchant_create_time", "first_GIRO_link_date",
                      "first_printer_order_id", "first_printer_create_time", "first_printer_delivered_time",
                      "is_new", "special_area", "product_name", "price", "max_p", "percent_bonus",
                      *[F.coalesce(F.col(f"eli_{30 * k}"), F.lit("No")).alias(f"eli_{30 * k}")
                        for k in range(1, 6)])


# Per-period payout of the audit view while the streak holds.
PERIOD_PAY_BLUETOOTH = 200_000
PERIOD_PAY_OTHER_FIRST = 320_000


def printer_rebate_detail(t, as_of=rules.DEFAULT_AS_OF, corrected: bool = False) -> DataFrame:
    """Audit view: per-period revenue, link changes and payout for each cohort owner.

    While periods 1..k all pass, a Bluetooth printer pays 200k in periods 1
    and 2, and in periods 3 to 5 only for new merchants in the special area;
    another printer pays 320k in period 1 only.  Unknown new-merchant status
    pays nothing.  No elapsed-time test applies here.
    """
    buyers = printer_buyers(t, as_of)
    terms = printer_cohort_terms(t, as_of, buyers).select(
        "merchant_id", "uid", "is_new", "special_area", "product_name")
    rev = printer_period_revenue(t, as_of, corrected, buyers)
    df = terms.join(rev, "merchant_id", "left").fillna(0, [f"revenue_p{k}" for k in range(1, 6)]
                                                          + [f"count_p{k}" for k in range(1, 6)])
    bt = F.col("product_name") == rules.BLUETOOTH_PRINTER
    known = F.col("is_new").isNotNull() & F.col("product_name").isNotNull()
    pays = []
    for k in range(1, 6):
        if k == 1:
            amount = F.when(bt, PERIOD_PAY_BLUETOOTH).otherwise(PERIOD_PAY_OTHER_FIRST)
        elif k == 2:
            amount = F.when(bt, PERIOD_PAY_BLUETOOTH).otherwise(0)
        else:
            amount = F.when(bt & F.col("is_new") & F.col("special_area"), PERIOD_PAY_BLUETOOTH).otherwise(0)
        pays.append(F.when(_passes(k) & known, amount).otherwise(0).cast("long").alias(f"bonus_p{k}"))
    return df.select("merchant_id", "uid", *[f"revenue_p{k}" for k in range(1, 6)],
                     *[f"count_p{k}" for k in range(1, 6)], *pays)


first_printer_order_job = job_of(first_printer_order)
printer_period_revenue_job = job_of(printer_period_revenue)
printer_streak_flags_job = job_of(printer_streak_flags)
printer_cohort_terms_job = job_of(printer_cohort_terms)
printer_rebate_job = job_of(printer_rebate)
printer_rebate_detail_job = job_of(printer_rebate_detail)


# Reference SQL (DuckDB dialect) for run date 2020-11-10 and run time
# 2020-11-10 12:00, over views named after the source tables (test oracle).

_ANCHORS_SQL = """
c AS (SELECT * FROM sales_order WHERE status = 'Completed' AND category_name = 'Printer'
      AND create_time >= epoch(TIMESTAMP '2020-03-10 00:00:00') - 25200),
f AS (SELECT merchant_id, min(order_id) AS first_printer_order_id FROM c GROUP BY 1),
fo AS (SELECT DISTINCT f.merchant_id, f.first_printer_order_id, c.product_name,
              TIMESTAMP '1970-01-01' + to_seconds(c.create_time + 25200) AS first_printer_create_time,
              TIMESTAMP '1970-01-01' + to_seconds(c.update_time + 25200) AS first_printer_delivered_time
       FROM f JOIN c ON c.order_id = f.first_printer_order_id)
"""

FIRST_PRINTER_ORDER_SQL = f"WITH {_ANCHORS_SQL} SELECT * FROM fo"

_PERIODS_SQL = _ANCHORS_SQL + """,
a AS (SELECT merchant_id, first_printer_order_id AS anchor, first_printer_delivered_time AS T FROM fo
      WHERE first_printer_delivered_time IS NOT NULL),
o AS (SELECT DISTINCT order_id, merchant_id, total_discount_price,
             TIMESTAMP '1970-01-01' + to_seconds(payment_time + 25200) AS ts
      FROM sales_order WHERE status = 'Completed' AND carrier_name <> 'Ví Việt'),
l AS (SELECT u.merchant_id, TIMESTAMP '1970-01-01' + to_seconds(b.create_time + 28800) AS ts
      FROM bank_account b JOIN merchant_user u ON u.uid = b.user_id WHERE b.status IN (3, 4)),
r AS (SELECT a.merchant_id,
        coalesce(sum(o.total_discount_price) FILTER (WHERE o.ts BETWEEN a.T AND a.T + INTERVAL 30 DAY) // 100000, 0) AS revenue_p1,
        coalesce(sum(o.total_discount_price) FILTER (WHERE o.ts BETWEEN a.T + INTERVAL 31 DAY AND a.T + INTERVAL 60 DAY) // 100000, 0) AS revenue_p2,
        coalesce(sum(o.total_discount_price) FILTER (WHERE o.ts BETWEEN a.T + INTERVAL 61 DAY AND a.T + INTERVAL 90 DAY) // 100000, 0) AS revenue_p3,
        coalesce(sum(o.total_discount_price) FILTER (WHERE o.ts BETWEEN a.T + INTERVAL 91 DAY AND a.T + INTERVAL 120 DAY) // 100000, 0) AS revenue_p4,
        coalesce(sum(o.total_discount_price) FILTER (WHERE o.ts BETWEEN a.T + INTERVAL 121 DAY AND a.T + INTERVAL 150 DAY) // 100000, 0) AS revenue_p5
      FROM a LEFT JOIN o ON o.merchant_id = a.merchant_id AND o.order_id <> a.anchor GROUP BY 1),
k AS (SELECT a.merchant_id,
        count(l.ts) FILTER (WHERE l.ts BETWEEN a.T AND a.T + INTERVAL 30 DAY) AS count_p1,
        count(l.ts) FILTER (WHERE l.ts BETWEEN a.T + INTERVAL 31 DAY AND a.T + INTERVAL 60 DAY) AS count_p2,
        count(l.ts) FILTER (WHERE l.ts BETWEEN a.T + INTERVAL 61 DAY AND a.T + INTERVAL 90 DAY) AS count_p3,
        count(l.ts) FILTER (WHERE l.ts BETWEEN a.T + INTERVAL 91 DAY AND a.T + INTERVAL 120 DAY) AS count_p4,
        count(l.ts) FILTER (WHERE l.ts BETWEEN a.T + INTERVAL 121 DAY AND a.T + INTERVAL 150 DAY) AS count_p5
      FROM a LEFT JOIN l ON l.merchant_id = a.merchant_id GROUP BY 1),
pr AS (SELECT r.*, k.count_p1, k.count_p2, k.count_p3, k.count_p4, k.count_p5 FROM r JOIN k USING (merchant_id))
"""

PRINTER_PERIOD_REVENUE_SQL = f"WITH {_PERIODS_SQL} SELECT * FROM pr"

PRINTER_STREAK_FLAGS_SQL = f"""
WITH {_PERIODS_SQL},
e AS (SELECT pr.*, (epoch(TIMESTAMP '2020-11-10 12:00:00') - epoch(a.T)) // 86400 AS el,
             revenue_p1 > 2000000 AND count_p1 = 0 AS q1, revenue_p2 > 2000000 AND count_p2 = 0 AS q2,
             revenue_p3 > 2000000 AND count_p3 = 0 AS q3, revenue_p4 > 2000000 AND count_p4 = 0 AS q4,
             revenue_p5 > 2000000 AND count_p5 = 0 AS q5
      FROM pr JOIN a USING (merchant_id))
SELECT merchant_id,
       CASE WHEN q1 AND el >= 30 THEN 'Yes' ELSE 'No' END AS eli_30,
       CASE WHEN q1 AND q2 AND el >= 60 THEN 'Yes' ELSE 'No' END AS eli_60,
       CASE WHEN q1 AND q2 AND q3 AND el >= 90 THEN 'Yes' ELSE 'No' END AS eli_90,
       CASE WHEN q1 AND q2 AND q3 AND q4 AND el >= 120 THEN 'Yes' ELSE 'No' END AS eli_120,
       CASE WHEN q1 AND q2 AND q3 AND q4 AND q5 AND el >= 150 THEN 'Yes' ELSE 'No' END AS eli_150
FROM e
"""
