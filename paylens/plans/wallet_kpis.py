"""Consumer wallet daily KPIs for the last five days, and their building blocks.

Each block filters to the five pay dates before aggregating, except the
first-purchase block, which needs all history up to the run date but reduces
it to one row per user with a partial aggregate first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions import labels as L
from paylens.functions.timecols import as_date, epoch_day, idiv, local_midnight_epoch
from paylens.operators.orders import in_local_days
from paylens.operators.rolling import date_spine, rolling_distinct
from paylens.operators.wallet import (
    PARTNER_FOOD_REFERENCE, PARTNER_PATH, active_user_orders, buyer_purchases, json_scalar,
    usd_of_vnd_sum, wallet_clean_orders, wallet_clean_orders_full, wallet_vnd,
)
from paylens.plans.common import job_of

REPORT_DAYS = 5


def report_window(as_of) -> tuple[dt.date, dt.date]:
    d = as_date(as_of)
    return d - dt.timedelta(days=REPORT_DAYS), d - dt.timedelta(days=1)


def wallet_order_category(t) -> DataFrame:
    """Business category of every wallet order, once per order_id."""
    w = t.wallet_order.select("order_id", "payment_channel_id").dropDuplicates(["order_id"])
    return w.select("order_id", "payment_channel_id", L.wallet_category().alias("category"))


def _window_orders(t, as_of) -> DataFrame:
    lo, hi = report_window(as_of)
    window = t.with_table("wallet_order", t.wallet_order.filter(in_local_days("payment_valid_time", lo, hi)))
    return wallet_clean_orders_full(window).filter(F.col("pay_date").between(F.lit(lo), F.lit(hi)))


def wallet_category_daily(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Orders, USD value and payers per pay date and category, plus an 'all' row per day."""
    o = _window_orders(t, as_of)
    g = (o.rollup("pay_date", "category")
         .agg(F.count(F.lit(1)).alias("txn"), usd_of_vnd_sum(F.sum("amount_vnd")).alias("gtv"),
              F.count_distinct("uid").alias("payers"), F.grouping("category").alias("gc"),
              F.grouping("pay_date").alias("gd")))
    return (g.filter(F.col("gd") == 0)
            .select("pay_date", F.when(F.col("gc") == 1, F.lit("all")).otherwise(F.col("category")).alias("category"),
                    "txn", "gtv", "payers"))


def wallet_funding_source_daily(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Orders and value by funding source per pay date; NULL when a source has none."""
    o = _window_orders(t, as_of)
    aggs = []
    for src in L.FUNDING_SOURCES:
        hit = L.funding_is(src)
        aggs += [F.sum(F.when(hit, F.lit(1))).cast("long").alias(f"{src}_txn"),
                 usd_of_vnd_sum(F.sum(F.when(hit, F.col("amount_vnd")))).alias(f"{src}_gtv")]
    return o.groupBy("pay_date").agg(*aggs)


def _partner_tagged() -> F.Column:
    return ((F.col("category") == "shop_partner")
            & (json_scalar("extra_data", PARTNER_PATH) == PARTNER_FOOD_REFERENCE))


def wallet_partner_daily(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Shopping-partner orders per pay date and the part tagged as its food service."""
    o = _window_orders(t, as_of)
    partner = F.col("category") == "shop_partner"
    return o.groupBy("pay_date").agg(
        F.count(F.when(partner, F.lit(1))).alias("partner_txn"),
        usd_of_vnd_sum(F.sum(F.when(partner, F.col("amount_vnd")))).alias("partner_gtv"),
        F.sum(F.when(_partner_tagged(), F.lit(1))).cast("long").alias("partner_food_txn"),
        usd_of_vnd_sum(F.sum(F.when(_partner_tagged(), F.col("amount_vnd")))).alias("partner_food_gtv"))


def _inapp_rate_milli(corrected: bool = False) -> F.Column:
    """In-app cost weight in thousandths (1000 = full price) for one order."""
    item = F.col("item_id")
    has_item = item.isNotNull() & ~item.isin("0", "")
    ch = F.col("payment_channel_id")
    if corrected:
        vnd = F.col("amount_vnd")
        small, large = vnd == rules.AIRTIME_10K_VND, vnd > rules.AIRTIME_10K_VND
    else:
        small, large = F.col("amount_vnd") == 0, F.col("amount_vnd") > 0
    rate = (F.when(ch.isin(*L.DISCOUNTED_AIRTIME) & small, 980)
            .when(ch.isin(*L.DISCOUNTED_AIRTIME) & large, 970))
    for chans, r in L.INAPP_RATES:
        rate = rate.when(ch.isin(*chans), int(round(r * 1000)))
    return F.when(has_item, rate.otherwise(1000)).otherwise(1000)


def _promotion_aggs(corrected: bool = False):
    """QR cashback and in-app cost; every sum is exact (whole VND, rates in thousandths)."""
    qr = F.col("category") == "QR"
    inapp = ~F.col("category").isin("QR", "other_games", "shop_partner", "foody")
    paid = wallet_vnd("payment_payable_amount") - wallet_vnd("currency_amount")
    cashback = F.sum(F.when(qr, wallet_vnd("payment_cash_amount") + wallet_vnd("topup_coins_amount")))
    weighted = F.sum(F.when(inapp, (_inapp_rate_milli(corrected) * paid).cast("decimal(38,0)")))
    cash = F.sum(F.when(inapp, wallet_vnd("payment_cash_amount")))
    weighted_usd = usd_of_vnd_sum(weighted.cast("double") / F.lit(1000.0))
    return [usd_of_vnd_sum(cashback).alias("cashback_amount"),
            (F.round(weighted_usd, 2) + F.round(usd_of_vnd_sum(cash), 2)).alias("inapp_cost")]


def wallet_promotion_cost_daily(t, as_of=rules.DEFAULT_AS_OF, corrected: bool = False) -> DataFrame:
    """QR cashback and rate-weighted in-app promotion cost per pay date, in USD."""
    return _window_orders(t, as_of).groupBy("pay_date").agg(*_promotion_aggs(corrected))


def wallet_daily_logins(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Distinct users logging in per local day over the last five days."""
    lo, hi = report_window(as_of)
    ev = t.login_log.filter((F.col("action") == rules.LOGIN_ACTION) & in_local_days("time", lo, hi))
    return (ev.groupBy(epoch_day("time").alias("login_date"))
            .agg(F.count_distinct("uid").alias("A1_login")))


def daily_registrations(registrations: DataFrame, first, last) -> DataFrame:
    """Distinct users registering on each local day from first to last (0 when none).

    ``registrations`` holds (uid, register_time) with epoch seconds; a user
    registering twice counts once, on the first day.
    """
    firsts = (registrations.groupBy("uid").agg(F.min("register_time").alias("t0"))
              .select(epoch_day("t0").alias("reg_date")))
    counts = (firsts.filter(F.col("reg_date").between(F.lit(first), F.lit(last)))
              .groupBy("reg_date").agg(F.count(F.lit(1)).alias("new_user")))
    spark = registrations.sparkSession
    return date_spine(spark, first, last, "reg_date").join(counts, "reg_date", "left").fillna(0, ["new_user"])


def wallet_daily_registrations(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Users who signed up for the first time on each of the last five days."""
    return daily_registrations(t.registration, *report_window(as_of))


def wallet_new_buyers(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Users whose first-ever completed purchase fell on each of the last five days."""
    lo, hi = report_window(as_of)
    before = local_midnight_epoch(hi + dt.timedelta(days=1))
    first = (buyer_purchases(t).filter(F.col("valid_time") < before)
             .groupBy("uid").agg(F.min("valid_time").alias("t0"))
             .select(epoch_day("t0").alias("buy_date")))
    counts = (first.filter(F.col("buy_date") >= F.lit(lo))
              .groupBy("buy_date").agg(F.count(F.lit(1)).alias("new_buyer")))
    return date_spine(t.spark, lo, hi, "buy_date").join(counts, "buy_date", "left").fillna(0, ["new_buyer"])


def wallet_rolling_actives(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Distinct users with a counted order in the trailing 30 days, for each of the last five days."""
    lo, hi = report_window(as_of)
    ev = (active_user_orders(t).filter(in_local_days("valid_time", lo - dt.timedelta(days=29), hi))
          .select("uid", epoch_day("valid_time").alias("day")))
    out = rolling_distinct(ev, "uid", "day", lo, hi, (30,), ["AP_A30"])
    return out.withColumnRenamed("d", "active_date")


WALLET_REPORT_CATEGORIES = [("telco", "telco"), ("bill_uti", "bill_uti"), ("bill_fin", "bill_fin"),
                            ("gppc", "gppc"), ("foody", "foody"), ("vcard", "virtual card"),
                            ("ocha", "ocha"), ("other", "other"), ("other_games", "other_games")]


def wallet_daily_kpis(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Forty-four-column wallet report for the valid-time dates among the last five days.

    Order measures are dated by payment time; days without orders stay with
    zero category counts and NULL sums.  new_user counts users first seen in
    the app log that day.
    """
    lo, hi = report_window(as_of)
    spine = (t.wallet_order.filter(in_local_days("valid_time", lo, hi))
             .select(epoch_day("valid_time").alias("date")).distinct())
    o = _window_orders(t, as_of).withColumnRenamed("pay_date", "date")
    cat = F.col("category")
    aggs = [F.count(F.lit(1)).alias("txn"), usd_of_vnd_sum(F.sum("amount_vnd")).alias("gtv"),
            F.count_distinct("uid").alias("A1_txn")]
    for name, label in WALLET_REPORT_CATEGORIES:
        aggs += [F.count(F.when(cat == label, F.lit(1))).alias(f"{name}_txn"),
                 usd_of_vnd_sum(F.sum(F.when(cat == label, F.col("amount_vnd")))).alias(f"{name}_gtv")]
    aggs += [F.count(F.when(cat == "QR", F.lit(1))).alias("txn_qr"),
             F.count(F.when(cat == "P2P", F.lit(1))).alias("txn_p2p"),
             usd_of_vnd_sum(F.sum(F.when(cat == "QR", F.col("amount_vnd")))).alias("vol_qr"),
             usd_of_vnd_sum(F.sum(F.when(cat == "P2P", F.col("amount_vnd")))).alias("vol_p2p")]
    for src in L.FUNDING_SOURCES:
        hit = L.funding_is(src)
        aggs += [F.sum(F.when(hit, F.lit(1))).cast("long").alias(f"{src}_txn"),
                 usd_of_vnd_sum(F.sum(F.when(hit, F.col("amount_vnd")))).alias(f"{src}_gtv")]
    partner = cat == "shop_partner"
    aggs += [F.sum(F.when(partner, F.lit(1))).cast("long").alias("partner_txn"),
             usd_of_vnd_sum(F.sum(F.when(partner, F.col("amount_vnd")))).alias("partner_gtv"),
             F.sum(F.when(_partner_tagged(), F.lit(1))).cast("long").alias("partner_food_txn"),
             usd_of_vnd_sum(F.sum(F.when(_partner_tagged(), F.col("amount_vnd")))).alias("partner_food_gtv"),
             F.sum(F.when(cat == "bhd", F.lit(1))).cast("long").alias("movie_txn"),
             usd_of_vnd_sum(F.sum(F.when(cat == "bhd", F.col("amount_vnd")))).alias("movie_gtv")]
    aggs += _promotion_aggs()
    daily = o.groupBy("date").agg(*aggs)
    out = spine.join(daily, "date", "left")
    zero_cols = ["txn", "A1_txn", "txn_qr", "txn_p2p"] + [f"{n}_txn" for n, _ in WALLET_REPORT_CATEGORIES]
    out = out.fillna(0, zero_cols)
    logins = wallet_daily_logins(t, as_of).withColumnRenamed("login_date", "date")
    users = wallet_daily_registrations(t, as_of).withColumnRenamed("reg_date", "date")
    buyers = wallet_new_buyers(t, as_of).withColumnRenamed("buy_date", "date")
    actives = wallet_rolling_actives(t, as_of).withColumnRenamed("active_date", "date")
    for block in (logins, users, buyers, actives):
        out = out.join(block, "date", "left")
    return out.select("date", "txn", "gtv", "A1_txn",
                      *[c for n, _ in WALLET_REPORT_CATEGORIES for c in (f"{n}_txn", f"{n}_gtv")],
                      "txn_qr", "txn_p2p", "vol_qr", "vol_p2p",
                      *[c for s in L.FUNDING_SOURCES for c in (f"{s}_txn", f"{s}_gtv")],
                      "partner_txn", "partner_gtv", "partner_food_txn", "partner_food_gtv",
                      "movie_txn", "movie_gtv", "cashback_amount", "inapp_cost",
                      "A1_login", "new_user", F.coalesce("new_buyer", F.lit(0)).alias("new_buyer"), "AP_A30")


def wallet_user_lifetime(t) -> DataFrame:
    """Lifetime summary per wallet user over all orders, no traffic filter."""
    w = (t.wallet_order.select("order_id", "uid", "status", "valid_time", "topup_payable_amount",
                               "payment_channel_id").dropDuplicates(["order_id"]))
    day = epoch_day("valid_time")
    done = F.col("status") == rules.WALLET_COMPLETED
    return w.groupBy("uid").agg(
        F.min(day).alias("first_date"), F.max(day).alias("last_date"),
        F.count(F.lit(1)).alias("orders"), F.count(F.when(done, F.lit(1))).alias("completed_orders"),
        F.coalesce(usd_of_vnd_sum(F.sum(F.when(done, wallet_vnd("topup_payable_amount")))), F.lit(0.0)).alias("completed_usd"),
        F.count_distinct(L.wallet_category()).alias("categories"))


def approx_wallet_daily_payers(t) -> DataFrame:
    """Approximate distinct payers and exact order counts per pay date, all history.

    Uses a HyperLogLog++ sketch with 0.5 % relative standard error, so the
    error stays well inside 2 % while each day keeps a fixed-size state.
    """
    o = wallet_clean_orders(t).filter(F.col("pay_date").isNotNull())
    return o.groupBy("pay_date").agg(F.approx_count_distinct("uid", 0.005).cast("double").alias("payers"),
                                     F.count(F.lit(1)).alias("orders"))


wallet_order_category_job = job_of(wallet_order_category)
wallet_clean_orders_job = job_of(wallet_clean_orders)
wallet_category_daily_job = job_of(wallet_category_daily)
wallet_funding_source_daily_job = job_of(wallet_funding_source_daily)
wallet_partner_daily_job = job_of(wallet_partner_daily)
wallet_promotion_cost_daily_job = job_of(wallet_promotion_cost_daily)
wallet_daily_logins_job = job_of(wallet_daily_logins)
wallet_daily_registrations_job = job_of(wallet_daily_registrations)
wallet_new_buyers_job = job_of(wallet_new_buyers)
wallet_rolling_actives_job = job_of(wallet_rolling_actives)
wallet_daily_kpis_job = job_of(wallet_daily_kpis)
wallet_user_lifetime_job = job_of(wallet_user_lifetime)
approx_wallet_daily_payers_job = job_of(approx_wallet_daily_payers)


# Reference SQL (DuckDB dialect) over views named after the source tables,
# for run date 2020-11-10 (report days 2020-11-05 .. 2020-11-09); the tests
# use it as an oracle.

WALLET_CATEGORY_SQL = """
CASE WHEN payment_channel_id BETWEEN 20111 AND 20115 OR payment_channel_id BETWEEN 30101 AND 30105
          OR payment_channel_id IN (30350, 30351) THEN 'telco'
     WHEN CAST(payment_channel_id AS VARCHAR) LIKE '32%' AND NOT (payment_channel_id IN (32033, 32034, 32037, 32158)
          OR payment_channel_id BETWEEN 32078 AND 32081 OR payment_channel_id BETWEEN 32148 AND 32150) THEN 'bill_uti'
     WHEN payment_channel_id IN (32033, 32034, 32037, 32158) OR payment_channel_id BETWEEN 32078 AND 32081
          OR payment_channel_id BETWEEN 32148 AND 32150 THEN 'bill_fin'
     WHEN payment_channel_id IN (20001, 20002, 24001, 24004, 24008, 24009, 30024, 310004, 310009) THEN 'gppc'
     WHEN payment_channel_id IN (310005, 310007, 310021, 310028, 310029, 310039) THEN 'foody'
     WHEN payment_channel_id = 21030 THEN 'virtual card'
     WHEN payment_channel_id IN (310010, 310053, 310054) THEN 'ocha'
     WHEN payment_channel_id BETWEEN 30002 AND 30023 THEN 'other_games'
     WHEN payment_channel_id = 500001 THEN 'shop_partner'
     WHEN payment_channel_id = 21001 THEN 'P2P'
     WHEN payment_channel_id = 21071 THEN 'QR'
     WHEN payment_channel_id = 35001 THEN 'bhd'
     ELSE 'other' END
"""

TRAFFIC_SQL = """
memo IS NOT NULL AND memo <> 'test'
AND NOT (topup_channel_id IN (11100, 13103) OR topup_channel_id BETWEEN 13002 AND 13004
         OR topup_channel_id BETWEEN 13009 AND 13011)
AND NOT (payment_channel_id IN (21000, 21011, 21039, 21070, 21074, 31000, 31001, 100001, 110012, 310001, 310002,
                                379001, 379003, 379004, 379017, 379041, 379043, 379047, 10200077, 10200086,
                                10200092, 10200097, 100021011)
         OR payment_channel_id BETWEEN 21002 AND 21009 OR payment_channel_id BETWEEN 21031 AND 21035
         OR payment_channel_id BETWEEN 210001 AND 210011 OR payment_channel_id BETWEEN 210013 AND 210018
         OR payment_channel_id BETWEEN 999991 AND 999993 OR payment_channel_id BETWEEN 11000001 AND 11000003
         OR payment_channel_id BETWEEN 100021013 AND 100021029 OR payment_channel_id BETWEEN 100021040 AND 100021043)
"""

WALLET_ORDER_CATEGORY_SQL = f"""
SELECT DISTINCT order_id, payment_channel_id, {WALLET_CATEGORY_SQL} AS category FROM wallet_order
"""

WALLET_CLEAN_ORDERS_SQL = f"""
SELECT DISTINCT order_id, uid, DATE '1970-01-01' + CAST(floor((payment_valid_time + 25200) / 86400) AS INTEGER) AS pay_date,
       topup_channel_id, payment_channel_id, (topup_payable_amount // 1000000) / 23250.0 AS amount_usd
FROM wallet_order
WHERE {TRAFFIC_SQL} AND NOT (payment_channel_id = 500001 AND payment_payable_amount < 100000000)
"""

_WINDOW_SQL = f"""
w AS (SELECT DISTINCT * FROM wallet_order
      WHERE {TRAFFIC_SQL} AND NOT (payment_channel_id = 500001 AND payment_payable_amount < 100000000)),
o AS (SELECT *, DATE '1970-01-01' + CAST(floor((payment_valid_time + 25200) / 86400) AS INTEGER) AS pay_date,
             (topup_payable_amount // 1000000) / 23250.0 AS amount_usd, topup_payable_amount // 1000000 AS amount_vnd,
             {WALLET_CATEGORY_SQL} AS category,
             CASE WHEN json_valid(extra_data) THEN json_extract_string(extra_data,
                  '$.payment.__private__.partner.partner_reference_mct') END AS partner_ref
      FROM w),
ow AS (SELECT * FROM o WHERE pay_date BETWEEN DATE '2020-11-05' AND DATE '2020-11-09')
"""

WALLET_CATEGORY_DAILY_SQL = f"""
WITH {_WINDOW_SQL}
SELECT pay_date, category, count(*) AS txn, sum(amount_vnd) / 23250.0 AS gtv, count(DISTINCT uid) AS payers FROM ow GROUP BY 1, 2
UNION ALL
SELECT pay_date, 'all', count(*), sum(amount_vnd) / 23250.0, count(DISTINCT uid) FROM ow GROUP BY 1
"""

WALLET_FUNDING_SOURCE_DAILY_SQL = f"""
WITH {_WINDOW_SQL}
SELECT pay_date,
       sum(CASE WHEN topup_channel_id = 10004 THEN 1 END) AS credit_txn,
       sum(amount_vnd) FILTER (WHERE topup_channel_id = 10004) / 23250.0 AS credit_gtv,
       sum(CASE WHEN topup_channel_id BETWEEN 13400 AND 13451 THEN 1 END) AS giro_txn,
       sum(amount_vnd) FILTER (WHERE topup_channel_id BETWEEN 13400 AND 13451) / 23250.0 AS giro_gtv,
       sum(CASE WHEN topup_channel_id IN (11000, 11030) THEN 1 END) AS cash_txn,
       sum(amount_vnd) FILTER (WHERE topup_channel_id IN (11000, 11030)) / 23250.0 AS cash_gtv
FROM ow GROUP BY 1
"""

WALLET_PARTNER_DAILY_SQL = f"""
WITH {_WINDOW_SQL}
SELECT pay_date, count(*) FILTER (WHERE category = 'shop_partner') AS partner_txn,
       sum(amount_vnd) FILTER (WHERE category = 'shop_partner') / 23250.0 AS partner_gtv,
       sum(CASE WHEN category = 'shop_partner' AND partner_ref = '3' THEN 1 END) AS partner_food_txn,
       sum(amount_vnd) FILTER (WHERE category = 'shop_partner' AND partner_ref = '3') / 23250.0 AS partner_food_gtv
FROM ow GROUP BY 1
"""

WALLET_PROMOTION_COST_DAILY_SQL = f"""
WITH {_WINDOW_SQL},
r AS (SELECT *, CASE WHEN item_id IS NOT NULL AND item_id NOT IN ('0', '') THEN
                  CASE WHEN payment_channel_id IN (20115, 30101) AND amount_vnd = 0 THEN 980
                       WHEN payment_channel_id IN (20115, 30101) AND amount_vnd > 0 THEN 970
                       WHEN payment_channel_id IN (20111, 30102) THEN 954
                       WHEN payment_channel_id IN (20112, 30103) THEN 956
                       WHEN payment_channel_id = 20114 THEN 940
                       WHEN payment_channel_id = 30104 THEN 930 ELSE 1000 END
                ELSE 1000 END AS rate_milli FROM ow)
SELECT pay_date,
       sum((payment_cash_amount // 1000000) + (topup_coins_amount // 1000000))
           FILTER (WHERE category = 'QR') / 23250.0 AS cashback_amount,
       round(CAST(sum(CAST(rate_milli AS HUGEINT) * ((payment_payable_amount // 1000000) - (currency_amount // 1000000)))
             FILTER (WHERE category NOT IN ('QR', 'other_games', 'shop_partner', 'foody')) AS DOUBLE) / 1000.0 / 23250.0, 2)
       + round(sum(payment_cash_amount // 1000000)
             FILTER (WHERE category NOT IN ('QR', 'other_games', 'shop_partner', 'foody')) / 23250.0, 2) AS inapp_cost
FROM r GROUP BY 1
"""

WALLET_DAILY_LOGINS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor((time + 25200) / 86400) AS INTEGER) AS login_date, count(DISTINCT uid) AS A1_login
FROM login_log WHERE action = 0 GROUP BY 1 HAVING login_date BETWEEN DATE '2020-11-05' AND DATE '2020-11-09'
"""

WALLET_NEW_BUYERS_SQL = """
WITH f AS (SELECT uid, min(DATE '1970-01-01' + CAST(floor((valid_time + 25200) / 86400) AS INTEGER)) AS d
           FROM wallet_order
           WHERE status = 8 AND memo IS NOT NULL AND memo <> 'test'
             AND NOT (topup_channel_id IN (11001, 11100, 13103) OR topup_channel_id BETWEEN 13002 AND 13004
                      OR topup_channel_id BETWEEN 13009 AND 13011)
             AND NOT (payment_channel_id BETWEEN 21000 AND 21009 OR payment_channel_id IN (21011, 21070, 21074, 31000, 31001))
           GROUP BY 1),
days AS (SELECT CAST(range AS DATE) AS buy_date FROM range(DATE '2020-11-05', DATE '2020-11-10', INTERVAL 1 DAY))
SELECT buy_date, count(f.uid) AS new_buyer FROM days LEFT JOIN f ON f.d = days.buy_date GROUP BY 1
"""

WALLET_ROLLING_ACTIVES_SQL = f"""
WITH a AS (SELECT DISTINCT uid, DATE '1970-01-01' + CAST(floor((valid_time + 25200) / 86400) AS INTEGER) AS d
           FROM wallet_order WHERE {TRAFFIC_SQL}
             AND NOT (payment_channel_id IN (21070, 21071) AND payment_payable_amount < 2000000000)),
days AS (SELECT CAST(range AS DATE) AS active_date FROM range(DATE '2020-11-05', DATE '2020-11-10', INTERVAL 1 DAY))
SELECT active_date, count(DISTINCT a.uid) AS AP_A30
FROM days LEFT JOIN a ON a.d BETWEEN days.active_date - 29 AND days.active_date GROUP BY 1
"""

WALLET_USER_LIFETIME_SQL = f"""
WITH w AS (SELECT DISTINCT order_id, uid, status, valid_time, topup_payable_amount, payment_channel_id FROM wallet_order)
SELECT uid, min(DATE '1970-01-01' + CAST(floor((valid_time + 25200) / 86400) AS INTEGER)) AS first_date,
       max(DATE '1970-01-01' + CAST(floor((valid_time + 25200) / 86400) AS INTEGER)) AS last_date,
       count(*) AS orders, count(*) FILTER (WHERE status = 8) AS completed_orders,
       coalesce(sum(topup_payable_amount // 1000000) FILTER (WHERE status = 8) / 23250.0, 0) AS completed_usd,
       count(DISTINCT {WALLET_CATEGORY_SQL}) AS categories
FROM w GROUP BY 1
"""
