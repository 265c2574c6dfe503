"""Daily merchant network KPIs: segments, commission, merchants, actives, refunds, top-ups.

Each block is its own job and the wide daily report joins the blocks on the
date.  Every block aggregates to one row per day before any join, so the
final joins see at most one row per date and cost nothing at scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.labels import SEGMENTS, segment_predicates
from paylens.functions.timecols import add_months, as_date, epoch_day, idiv, month_start, ntz_bounds, ntz_day, ntz_lit
from paylens.operators.merchants import linked_owner_merchants, owners
from paylens.operators.orders import in_local_days, unique_orders
from paylens.operators.rolling import rolling_distinct, running_count
from paylens.plans.common import job_of

USD_DIVISOR = rules.MERCHANT_MONEY_SCALE  # then div VND per USD
DEFAULT_START = "2020-09-01"
DEFAULT_END = "2020-11-09"


def usd(sum_col) -> F.Column:
    """(sum of stored amounts) div 10^5 div 23,000: whole USD, NULL stays NULL."""
    return idiv(idiv(sum_col, rules.MERCHANT_MONEY_SCALE), rules.VND_PER_USD_MERCHANT)


def _active_network(merchant: DataFrame, exclude_chains: bool = False) -> DataFrame:
    cond = (F.col("merchant_source") == rules.NETWORK_SOURCE) & (F.col("m_status") == rules.ACTIVE_STATUS)
    if exclude_chains:
        cond = cond & (F.col("m_type") != rules.CHAIN_STORE_TYPE)
    return merchant.filter(cond).select(F.col("id").alias("merchant_id"), "m_type")


def network_orders(t, statuses=rules.FINISHED_STATUSES, day_range=None, require_active=True) -> DataFrame:
    """Finished orders of network merchants, once per order_id, with the local payment date."""
    o = t.sales_order.filter(F.col("status").isin(*statuses) & F.col("payment_time").isNotNull())
    if day_range is not None:
        o = o.filter(in_local_days("payment_time", *day_range))
    o = o.select("order_id", "merchant_id", "status", "category_name", "product_show_name", "carrier_name",
                 "total_discount_price", "product_price", "product_discount_price", "commission", "payment_time")
    m = t.merchant.filter(F.col("merchant_source") == rules.NETWORK_SOURCE)
    if require_active:
        m = m.filter(F.col("m_status") == rules.ACTIVE_STATUS)
    m = m.select(F.col("id").alias("merchant_id"), "m_type")
    return unique_orders(o.join(m, "merchant_id")).withColumn("valid_date", epoch_day("payment_time"))


def commission_usd() -> F.Column:
    """(sum of commission + sum of list-price margin) div 10^5 div 23,000, as an aggregate."""
    margin = F.col("product_price") - F.col("product_discount_price")
    return idiv(F.sum("commission") + F.sum(margin), rules.MERCHANT_MONEY_SCALE * rules.VND_PER_USD_MERCHANT)


def segment_daily_wide(orders: DataFrame, segment_statuses=None, with_commission: bool = False) -> DataFrame:
    """One row per valid_date: txn/gross_gtv of Completed orders and count/value per segment.

    With ``with_commission`` the day's commission is computed in the same
    aggregate, so the orders are scanned and shuffled once for both.
    """
    preds = segment_predicates()
    seg_ok = F.lit(True) if segment_statuses is None else F.col("status").isin(*segment_statuses)
    price = F.col("total_discount_price")
    completed = F.col("status") == rules.COMPLETED
    aggs = [F.count(F.when(completed, F.lit(1))).alias("txn"),
            usd(F.sum(F.when(completed, price))).alias("gross_gtv")]
    aggs += [F.count(F.when(seg_ok & preds[s], F.lit(1))).alias(f"{s}_txn") for s in SEGMENTS]
    aggs += [usd(F.sum(F.when(seg_ok & preds[s], price))).alias(
        "chainstore_gppc_gtv" if s == "gppc_chainstore" else f"{s}_gtv") for s in SEGMENTS]
    if with_commission:
        aggs.append(commission_usd().alias("commission"))
    return orders.groupBy("valid_date").agg(*aggs)


def daily_segment_metrics(t, day_range=None) -> DataFrame:
    """Long table (valid_date, segment, txn, gtv) over all days with orders.

    Computed as one wide conditional aggregate per day and unpivoted, so each
    order is read once and never multiplied by the number of its segments.
    ``day_range`` (first, last) limits the local payment days; the bound is
    pushed to the Parquet scan as an epoch range.
    """
    wide = segment_daily_wide(network_orders(t, day_range=day_range))
    pairs = [("total", "txn", "gross_gtv")] + [
        (s, f"{s}_txn", "chainstore_gppc_gtv" if s == "gppc_chainstore" else f"{s}_gtv") for s in SEGMENTS]
    stacked = wide.select("valid_date", F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(c).cast("long").alias("txn"), F.col(g).cast("long").alias("gtv"))
        for s, c, g in pairs])).alias("r")).select("valid_date", "r.*")
    return stacked.filter(F.col("txn") > 0)


def daily_commission(t) -> DataFrame:
    """Commission plus list-price margin per payment day, in whole USD."""
    return network_orders(t).groupBy("valid_date").agg(commission_usd().alias("commission"))


def counted_merchants(t) -> DataFrame:
    """Active non-chain network merchants with an owner and a real (non-test) name."""
    name = F.lower(F.col("m_name"))
    m = (t.merchant.filter((F.col("merchant_source") == rules.NETWORK_SOURCE)
                           & (F.col("m_status") == rules.ACTIVE_STATUS)
                           & (F.col("m_type") != rules.CHAIN_STORE_TYPE)
                           & ~name.contains("test") & ~name.contains("internal")
                           & F.col("create_time").isNotNull())
         .select(F.col("id").alias("merchant_id"), epoch_day("create_time").alias("day")))
    m = m.join(owners(t.merchant_user).select("merchant_id"), "merchant_id", "left_semi")
    linked = linked_owner_merchants(t).withColumn("giro", F.lit(True))
    return m.join(linked, "merchant_id", "left").withColumn("giro", F.coalesce("giro", F.lit(False)))


def new_merchants_daily(t) -> DataFrame:
    """Newly created active network merchants per day, and those with a linked owner."""
    return (counted_merchants(t).groupBy(F.col("day").alias("valid_date"))
            .agg(F.count_distinct("merchant_id").alias("new_merchants"),
                 F.count_distinct(F.when(F.col("giro"), F.col("merchant_id"))).alias("new_giro_merchants")))


def cumulative_merchants(t, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Merchants created on or before each day, and how many have a linked owner."""
    per_day = (new_merchants_daily(t)
               .select(F.col("valid_date").alias("day"), F.col("new_merchants").alias("total_merchants"),
                       F.col("new_giro_merchants").alias("giro_merchants")))
    out = running_count(per_day, "day", ["total_merchants", "giro_merchants"], as_date(start), as_date(end))
    return out.withColumnRenamed("d", "valid_date")


def rolling_active_merchants(t, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct non-chain network merchants selling in the last 1, 7 and 30 days."""
    s, e = as_date(start), as_date(end)
    ev = (t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("carrier_name") != rules.VI_VIET)
                               & in_local_days("payment_time", s - dt.timedelta(days=29), e))
          # One row per merchant and day before the join, so a busy merchant stays small in it.
          .select("merchant_id", epoch_day("payment_time").alias("day")).distinct()
          .join(_active_network(t.merchant, exclude_chains=True).select("merchant_id"), "merchant_id", "left_semi"))
    out = rolling_distinct(ev, "merchant_id", "day", s, e, (1, 7, 30), ["a1_w_txn", "a7_w_txn", "a30_w_txn"])
    return out.withColumnRenamed("d", "valid_date")


def daily_refunds(t, day_range=None) -> DataFrame:
    """Refunded and partly refunded orders per payment day, at full order value in USD.

    ``day_range`` (first, last) limits the local payment days, pushed to the scan.
    """
    o = t.sales_order.filter(F.col("status").isin(*rules.REFUND_STATUSES) & F.col("payment_time").isNotNull())
    if day_range is not None:
        o = o.filter(in_local_days("payment_time", *day_range))
    o = unique_orders(o.select("order_id", "payment_time", "total_discount_price"))
    return (o.groupBy(epoch_day("payment_time").alias("valid_date"))
            .agg(F.count(F.lit(1)).alias("refund_txn"), usd(F.sum("total_discount_price")).alias("refund_amt")))


def topup_channels() -> dict:
    """Top-up channel predicates, in report order."""
    return {
        "GIRO": (F.col("type") == rules.TOPUP_TYPE) & (F.col("topup_channel") == rules.GIRO_CHANNEL),
        "Bank_transfer": (F.col("type") == rules.TOPUP_TYPE)
        & F.col("topup_channel").isin(*rules.BANK_TRANSFER_CHANNELS),
        "Cash_collection": F.col("type") == rules.CASH_COLLECTION_TYPE,
    }


def topup_channel_mix(t, day_range=None) -> DataFrame:
    """Daily merchant top-ups overall and by channel, sales agents excluded.

    ``day_range`` (first, last) limits the business days; it becomes a raw
    update_time range that the Parquet scan can use.
    """
    users = t.merchant_user.filter(F.col("role").isNotNull() & (F.col("role") != rules.AGENT_ROLE)).select("uid")
    top = t.topup_txn
    if day_range is not None:
        lo, hi = ntz_bounds(day_range[0], day_range[1] + dt.timedelta(days=1), rules.TOPUP_CLOCK_SHIFT_H)
        top = top.filter((F.col("update_time") >= ntz_lit(lo)) & (F.col("update_time") < ntz_lit(hi)))
    rows = (top.filter(F.col("update_time").isNotNull())
            .select("txn_id", "uid", "type", "status", "topup_channel", "amount",
                    ntz_day("update_time", rules.TOPUP_CLOCK_SHIFT_H).alias("valid_date"))
            .join(users, "uid", "left_semi"))
    ok = F.col("status") == rules.TOPUP_SUCCESS
    allc = ok & F.col("type").isin(rules.TOPUP_TYPE, rules.CASH_COLLECTION_TYPE)
    # txn_id is unique, so plain counts are the numbers of distinct transactions.
    aggs = [usd(F.sum(F.when(allc, F.col("amount")))).alias("topup_gtv"),
            F.count(F.when(allc, F.col("txn_id"))).alias("topup_txn")]
    channels = topup_channels()
    aggs += [usd(F.sum(F.when(ok & c, F.col("amount")))).alias(f"channel_gtv_{n}") for n, c in channels.items()]
    aggs += [F.count(F.when(ok & c, F.col("txn_id"))).alias(f"channel_txn_{n}") for n, c in channels.items()]
    return rows.groupBy("valid_date").agg(*aggs)


def merchant_daily_kpis(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Sixty-one-column daily report from the first of the month two months back to D-1.

    One row per day with finished network orders.  Segments and commission
    count Completed, Refunded and PartialRefund orders; txn and gross_gtv count
    Completed ones.  Merchant counts use the current merchant table.
    """
    d = as_date(as_of)
    start, end = month_start(add_months(d, -2)), d - dt.timedelta(days=1)
    wide = segment_daily_wide(network_orders(t, day_range=(start, end)), with_commission=True)
    new = new_merchants_daily(t)
    act = rolling_active_merchants(t, start, end)
    ref = daily_refunds(t, day_range=(start, end))
    tot = cumulative_merchants(t, start, end).withColumnRenamed("giro_merchants", "GIRO_merchants")
    top = topup_channel_mix(t, day_range=(start, end))
    out = wide
    for block in (new, act, ref, tot, top):
        out = out.join(block, "valid_date", "left")
    seg_cols = [f"{s}_txn" for s in SEGMENTS] + [
        "chainstore_gppc_gtv" if s == "gppc_chainstore" else f"{s}_gtv" for s in SEGMENTS]
    tail = ["commission", "new_merchants", "new_giro_merchants", "a1_w_txn", "a7_w_txn", "a30_w_txn",
            "refund_txn", "refund_amt", "total_merchants", "GIRO_merchants", "topup_gtv", "topup_txn",
            "channel_gtv_GIRO", "channel_gtv_Bank_transfer", "channel_gtv_Cash_collection",
            "channel_txn_GIRO", "channel_txn_Bank_transfer", "channel_txn_Cash_collection"]
    return out.select(F.lit(d).alias("report_run_at"), F.year("valid_date").alias("year"),
                      F.month("valid_date").alias("month"), F.dayofmonth("valid_date").alias("day"),
                      "valid_date", "txn", "gross_gtv", *seg_cols, *tail)


daily_segment_metrics_job = job_of(daily_segment_metrics)
daily_commission_job = job_of(daily_commission)
new_merchants_daily_job = job_of(new_merchants_daily)
cumulative_merchants_job = job_of(cumulative_merchants)
rolling_active_merchants_job = job_of(rolling_active_merchants)
daily_refunds_job = job_of(daily_refunds)
topup_channel_mix_job = job_of(topup_channel_mix)
merchant_daily_kpis_job = job_of(merchant_daily_kpis)


# Reference SQL (DuckDB dialect) of the daily blocks over views named after
# the source tables; the tests use it as an oracle.

_LOCAL_DAY = "DATE '1970-01-01' + CAST(floor(({col} + 25200) / 86400) AS INTEGER)"

_NETWORK_ORDERS_SQL = f"""
no AS (SELECT DISTINCT s.order_id, s.status, s.category_name, s.product_show_name, s.carrier_name,
              s.total_discount_price, s.product_price, s.product_discount_price, s.commission, m.m_type,
              {_LOCAL_DAY.format(col='s.payment_time')} AS valid_date
       FROM sales_order s JOIN merchant m ON m.id = s.merchant_id
       WHERE m.merchant_source = 60000 AND m.m_status = 1 AND s.payment_time IS NOT NULL
         AND s.status IN ('Completed', 'Refunded', 'PartialRefund'))
"""

DAILY_COMMISSION_SQL = f"""
WITH {_NETWORK_ORDERS_SQL}
SELECT valid_date, CAST(trunc((sum(commission) + sum(product_price - product_discount_price)) / 2300000000) AS BIGINT) AS commission
FROM no GROUP BY 1
"""

_SEGMENT_RULES = {
    "gppc": "category_name = 'Voucher' AND carrier_name = 'Garena'",
    "gppc_chainstore": "category_name = 'Voucher' AND carrier_name = 'Garena' AND m_type = 3",
    "fin": "category_name = 'Utilities' AND product_show_name = 'Financial Services'",
    "home": "category_name = 'Utilities' AND product_show_name = 'Financial Services' AND carrier_name = 'Home Credit'",
    "fe": "category_name = 'Utilities' AND product_show_name = 'Financial Services' AND carrier_name = 'FE Credit'",
    "acs_ocb": "category_name = 'Utilities' AND product_show_name = 'Financial Services' AND carrier_name IN ('ACS Credit', 'OCB Credit')",
    "otherfin": "category_name = 'Utilities' AND product_show_name = 'Financial Services' AND carrier_name NOT IN ('Home Credit', 'FE Credit', 'ACS Credit', 'OCB Credit')",
    "elec": "category_name = 'Utilities' AND product_show_name = 'Electricity'",
    "water": "category_name = 'Utilities' AND product_show_name = 'Water'",
    "otherbills": "category_name = 'Utilities' AND product_show_name IN ('Telco Postpaid', 'Internet')",
    "telco": "category_name = 'Telco'",
    "mobi": "category_name = 'Telco' AND carrier_name = 'Mobifone'",
    "vina": "category_name = 'Telco' AND carrier_name = 'Vinaphone'",
    "viettel": "category_name = 'Telco' AND carrier_name = 'Viettel'",
    "othertelco": "category_name = 'Telco' AND carrier_name NOT IN ('Vinaphone', 'Mobifone', 'Viettel')",
    "othergames": "category_name = 'Voucher' AND carrier_name <> 'Garena'",
    "ViViet": "category_name = 'E-wallet' AND carrier_name = 'Ví Việt'",
    "otherproducts": "category_name = 'Printer'",
    "total": "status = 'Completed'",
}

DAILY_SEGMENT_METRICS_SQL = f"WITH {_NETWORK_ORDERS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT valid_date, '{seg}' AS segment, count(*) AS txn, "
    f"CAST(trunc(sum(total_discount_price) / 2300000000) AS BIGINT) AS gtv FROM no WHERE {rule} GROUP BY 1"
    for seg, rule in _SEGMENT_RULES.items())

_KPI_MERCHANTS_SQL = f"""
km AS (SELECT m.id, {_LOCAL_DAY.format(col='m.create_time')} AS day,
              m.id IN (SELECT u.merchant_id FROM merchant_user u JOIN bank_account b ON b.user_id = u.uid
                       WHERE u.role = 1 AND b.status = 2) AS giro
       FROM merchant m WHERE m.merchant_source = 60000 AND m.m_status = 1 AND m.m_type <> 3
         AND lower(m.m_name) NOT LIKE '%test%' AND lower(m.m_name) NOT LIKE '%internal%'
         AND m.create_time IS NOT NULL AND m.id IN (SELECT merchant_id FROM merchant_user WHERE role = 1))
"""

NEW_MERCHANTS_DAILY_SQL = f"""
WITH {_KPI_MERCHANTS_SQL}
SELECT day AS valid_date, count(*) AS new_merchants, count(*) FILTER (WHERE giro) AS new_giro_merchants
FROM km GROUP BY 1
"""

CUMULATIVE_MERCHANTS_SQL = f"""
WITH {_KPI_MERCHANTS_SQL},
d AS (SELECT CAST(range AS DATE) AS valid_date FROM range(DATE '2020-09-01', DATE '2020-11-10', INTERVAL 1 DAY))
SELECT d.valid_date, count(km.id) AS total_merchants, count(km.id) FILTER (WHERE km.giro) AS giro_merchants
FROM d LEFT JOIN km ON km.day <= d.valid_date GROUP BY 1
"""

ROLLING_ACTIVE_MERCHANTS_SQL = f"""
WITH ev AS (SELECT DISTINCT s.merchant_id, {_LOCAL_DAY.format(col='s.payment_time')} AS day
            FROM sales_order s JOIN merchant m ON m.id = s.merchant_id
            WHERE s.status = 'Completed' AND s.carrier_name <> 'Ví Việt' AND m.merchant_source = 60000
              AND m.m_status = 1 AND m.m_type <> 3),
d AS (SELECT CAST(range AS DATE) AS valid_date FROM range(DATE '2020-09-01', DATE '2020-11-10', INTERVAL 1 DAY))
SELECT d.valid_date,
       count(DISTINCT ev.merchant_id) FILTER (WHERE ev.day = d.valid_date) AS a1_w_txn,
       count(DISTINCT ev.merchant_id) FILTER (WHERE ev.day > d.valid_date - 7) AS a7_w_txn,
       count(DISTINCT ev.merchant_id) AS a30_w_txn
FROM d LEFT JOIN ev ON ev.day <= d.valid_date AND ev.day > d.valid_date - 30 GROUP BY 1
"""

DAILY_REFUNDS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, total_discount_price, {_LOCAL_DAY.format(col='payment_time')} AS valid_date
           FROM sales_order WHERE status IN ('Refunded', 'PartialRefund') AND payment_time IS NOT NULL)
SELECT valid_date, count(*) AS refund_txn, CAST(trunc(sum(total_discount_price) / 2300000000) AS BIGINT) AS refund_amt
FROM o GROUP BY 1
"""

TOPUP_CHANNEL_MIX_SQL = """
WITH t AS (SELECT t.*, CAST(t.update_time - INTERVAL 1 HOUR AS DATE) AS valid_date FROM topup_txn t
           WHERE t.update_time IS NOT NULL
             AND t.uid IN (SELECT uid FROM merchant_user WHERE role IS NOT NULL AND role <> 3))
SELECT valid_date,
  CAST(trunc(sum(amount) FILTER (WHERE status = 4 AND type IN (1, 5)) / 2300000000) AS BIGINT) AS topup_gtv,
  count(DISTINCT txn_id) FILTER (WHERE status = 4 AND type IN (1, 5)) AS topup_txn,
  CAST(trunc(sum(amount) FILTER (WHERE status = 4 AND type = 1 AND topup_channel = 1) / 2300000000) AS BIGINT) AS channel_gtv_GIRO,
  CAST(trunc(sum(amount) FILTER (WHERE status = 4 AND type = 1 AND topup_channel IN (2, 3)) / 2300000000) AS BIGINT) AS channel_gtv_Bank_transfer,
  CAST(trunc(sum(amount) FILTER (WHERE status = 4 AND type = 5) / 2300000000) AS BIGINT) AS channel_gtv_Cash_collection,
  count(DISTINCT txn_id) FILTER (WHERE status = 4 AND type = 1 AND topup_channel = 1) AS channel_txn_GIRO,
  count(DISTINCT txn_id) FILTER (WHERE status = 4 AND type = 1 AND topup_channel IN (2, 3)) AS channel_txn_Bank_transfer,
  count(DISTINCT txn_id) FILTER (WHERE status = 4 AND type = 5) AS channel_txn_Cash_collection
FROM t GROUP BY 1
"""
