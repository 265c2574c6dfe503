"""Bank links as they were: the link behind each top-up, and linked merchants day by day.

Today's link state hides that a user was linked when it claimed a bonus, or was
not.  These jobs read the history of links instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import EPOCH_NTZ, as_date, epoch_day, idiv, ntz_lit, seconds_between
from paylens.operators.asof import latest_before
from paylens.operators.merchants import bank_link_state, owners
from paylens.operators.rolling import date_spine, running_count
from paylens.plans.common import job_of
from paylens.plans.merchant_kpis import counted_merchants

TOPUP_CLOCK_OFFSET_S = rules.LOCAL_OFFSET_S - 3600 * rules.TOPUP_CLOCK_SHIFT_H


def considered_links(bank_account: DataFrame) -> DataFrame:
    """Link rows that say something about the state of a link."""
    return bank_account.filter(~F.col("status").isin(*rules.IGNORED_LINK_STATUSES))


def topup_link_at_time(t) -> DataFrame:
    """The bank link in force when each GIRO top-up was made, beside today's state."""
    topups = t.topup_txn.filter(
        (F.col("type") == rules.TOPUP_TYPE) & (F.col("status") == rules.TOPUP_SUCCESS)
        & (F.col("topup_channel") == rules.GIRO_CHANNEL)).select(
        "txn_id", "uid", idiv(F.col("amount"), rules.MERCHANT_MONEY_SCALE).alias("amount_vnd"),
        (seconds_between(ntz_lit(EPOCH_NTZ), F.col("create_time")) - TOPUP_CLOCK_OFFSET_S).alias("time"))
    links = considered_links(t.bank_account).select(
        F.col("user_id").alias("uid"), F.col("create_time").alias("time"), "account_id", "status")
    now = bank_link_state(t.bank_account).filter("is_linked").select(F.col("user_id").alias("uid"), "is_linked")
    return latest_before(topups, links, "uid", "time", "account_id").join(now, "uid", "left").select(
        "txn_id", "uid", "amount_vnd", F.col("latest.account_id").alias("account_id"), F.col("latest.status").alias("link_status"),
        F.coalesce(F.col("latest.status") == rules.LINKED_STATUS, F.lit(False)).alias("linked_then"),
        F.coalesce("is_linked", F.lit(False)).alias("linked_now"))


def link_changes(t) -> DataFrame:
    """(merchant_id, day, linked): days on which a counted merchant became linked or stopped being so.

    A merchant is linked while any owner is.  Links are reduced to each user's last row of a day first, so a user with
    a long history stays small.
    """
    day = F.coalesce(epoch_day("create_time"), F.lit("0001-01-01").cast("date")).alias("day")
    daily = (considered_links(t.bank_account).groupBy(F.col("user_id").alias("uid"), day)
             .agg(F.max(F.struct("create_time", "account_id", "status")).alias("last")))
    linked = (F.col("last.status") == rules.LINKED_STATUS).cast("int")
    change = linked - F.coalesce(F.lag(linked).over(Window.partitionBy("uid").orderBy("day")), F.lit(0))
    changes = daily.select("uid", "day", change.alias("change")).filter("change <> 0")
    merchants = counted_merchants(t).select("merchant_id", F.col("day").alias("created"))
    per_day = (changes.join(owners(t.merchant_user).select("uid", "merchant_id"), "uid").join(merchants, "merchant_id")
               .groupBy("merchant_id", F.greatest("day", "created").alias("day")).agg(F.sum("change").alias("change")))
    users = F.sum("change").over(Window.partitionBy("merchant_id").orderBy("day"))
    return (per_day.withColumn("users", users).withColumn("before", F.col("users") - F.col("change"))
            .filter("(users > 0) <> (before > 0)").select("merchant_id", "day", (F.col("users") > 0).alias("linked")))


def linked_merchants_over_time(t, start="2020-09-01", end="2020-11-09") -> DataFrame:
    """Merchants with a linked owner on each day, and how many were gained and lost that day."""
    first, last = as_date(start), as_date(end)
    per_day = link_changes(t).groupBy("day").agg(
        F.count(F.when(F.col("linked"), 1)).alias("gained"), F.count(F.when(~F.col("linked"), 1)).alias("lost")
    ).withColumn("linked_merchants", F.col("gained") - F.col("lost"))
    total = running_count(per_day.select("day", "linked_merchants"), "day", ["linked_merchants"], first, last)
    return (date_spine(t.spark, first, last, "valid_date").join(total.withColumnRenamed("d", "valid_date"), "valid_date")
            .join(per_day.select(F.col("day").alias("valid_date"), "gained", "lost"), "valid_date", "left")
            .fillna(0, ["gained", "lost"]).select("valid_date", "linked_merchants", "gained", "lost"))


topup_link_at_time_job = job_of(topup_link_at_time)
linked_merchants_over_time_job = job_of(linked_merchants_over_time)


# Reference SQL (DuckDB dialect): every top-up is paired with all earlier links, every day with all merchants.

TOPUP_LINK_AT_TIME_SQL = """
WITH links AS (SELECT * FROM bank_account WHERE status NOT IN (1, 5)),
topups AS (SELECT * FROM topup_txn WHERE type = 1 AND status = 4 AND topup_channel = 1),
held AS (
    SELECT t.txn_id, l.account_id, l.status,
           row_number() OVER (PARTITION BY t.txn_id ORDER BY l.create_time DESC NULLS LAST, l.account_id DESC) AS rn
    FROM topups t JOIN links l ON l.user_id = t.uid
     AND (l.create_time IS NULL OR l.create_time <= epoch(t.create_time) - 28800)),
today AS (
    SELECT user_id, status, row_number() OVER (PARTITION BY user_id ORDER BY create_time DESC NULLS LAST, account_id DESC) AS rn
    FROM links)
SELECT t.txn_id, t.uid, t.amount // 100000 AS amount_vnd, h.account_id, h.status AS link_status,
       coalesce(h.status = 2, false) AS linked_then, coalesce(n.status = 2, false) AS linked_now
FROM topups t LEFT JOIN held h ON h.txn_id = t.txn_id AND h.rn = 1 LEFT JOIN today n ON n.user_id = t.uid AND n.rn = 1
"""

LINKED_MERCHANTS_OVER_TIME_SQL = """
WITH links AS (SELECT *, coalesce(DATE '1970-01-01' + CAST(floor((create_time + 25200) / 86400) AS INTEGER), DATE '0001-01-01') AS day
               FROM bank_account WHERE status NOT IN (1, 5)),
counted AS (
    SELECT id, DATE '1970-01-01' + CAST(floor((create_time + 25200) / 86400) AS INTEGER) AS created FROM merchant
    WHERE merchant_source = 60000 AND m_status = 1 AND m_type <> 3 AND create_time IS NOT NULL
      AND lower(m_name) NOT LIKE '%test%' AND lower(m_name) NOT LIKE '%internal%'),
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-08-31', DATE '2020-11-10', INTERVAL 1 DAY)),
newest AS (
    SELECT d, user_id, status FROM days JOIN links ON day <= d
    QUALIFY row_number() OVER (PARTITION BY d, user_id ORDER BY create_time DESC NULLS LAST, account_id DESC) = 1),
linked AS (
    SELECT DISTINCT d, c.id FROM newest n JOIN merchant_user u ON u.uid = n.user_id AND u.role = 1
    JOIN counted c ON c.id = u.merchant_id AND c.created <= n.d WHERE n.status = 2)
SELECT d AS valid_date, (SELECT count(*) FROM linked x WHERE x.d = days.d) AS linked_merchants,
       (SELECT count(*) FROM linked x WHERE x.d = days.d AND x.id NOT IN (SELECT id FROM linked y WHERE y.d = days.d - 1)) AS gained,
       (SELECT count(*) FROM linked y WHERE y.d = days.d - 1 AND y.id NOT IN (SELECT id FROM linked x WHERE x.d = days.d)) AS lost
FROM days WHERE d >= DATE '2020-09-01'
"""
