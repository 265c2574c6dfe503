"""How new wallet users become customers: logins and purchases in their first thirty days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import epoch_month
from paylens.operators.wallet import buyer_purchases
from paylens.plans.common import job_of

WINDOW_S = 30 * 86400


def in_first_days(events: DataFrame, time: str, users: DataFrame, window_s: int) -> DataFrame:
    """Users' numbers of events between their registration and the end of their window."""
    since = F.col(time) - F.col("registered_at")
    return (events.select("uid", time).join(users, "uid").filter((since >= 0) & (since < window_s))
            .groupBy("uid").agg(F.count("*").alias("n")))


def wallet_activation_funnel(t, window_s: int = WINDOW_S) -> DataFrame:
    """Per registration month: users, those who logged in, bought, and bought again in their first days."""
    users = t.registration.groupBy("uid").agg(F.min("register_time").alias("registered_at"))
    logins = t.login_log.filter(F.col("action") == rules.LOGIN_ACTION)
    orders = buyer_purchases(t).select("order_id", "uid", "valid_time").dropDuplicates(["order_id"])
    steps = (users.join(in_first_days(logins, "time", users, window_s).withColumnRenamed("n", "logins"), "uid", "left")
             .join(in_first_days(orders, "valid_time", users, window_s).withColumnRenamed("n", "purchases"), "uid", "left"))
    return (steps.groupBy(epoch_month("registered_at").alias("cohort_month"))
            .agg(F.count("*").alias("registered"), F.count("logins").alias("logged_in"), F.count("purchases").alias("buyers"),
                 F.count(F.when(F.col("purchases") > 1, 1)).alias("repeat_buyers"))
            .withColumn("buyer_share", F.col("buyers") / F.col("registered")))


wallet_activation_funnel_job = job_of(wallet_activation_funnel)


WALLET_ACTIVATION_FUNNEL_SQL = """
WITH u AS (SELECT uid, min(register_time) AS t0 FROM registration GROUP BY 1),
l AS (SELECT DISTINCT u.uid FROM u JOIN login_log g ON g.uid = u.uid AND g.action = 0 AND g.time >= t0 AND g.time < t0 + 2592000),
p AS (SELECT u.uid, count(DISTINCT order_id) AS n FROM u JOIN wallet_order w ON w.uid = u.uid
      AND w.valid_time >= t0 AND w.valid_time < t0 + 2592000
      WHERE status = 8 AND memo IS NOT NULL AND memo <> 'test'
        AND NOT (topup_channel_id IN (11001, 11100, 13103) OR topup_channel_id BETWEEN 13002 AND 13004
                 OR topup_channel_id BETWEEN 13009 AND 13011)
        AND NOT (payment_channel_id BETWEEN 21000 AND 21009 OR payment_channel_id IN (21011, 21070, 21074, 31000, 31001))
      GROUP BY 1)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((t0 + 25200) / 86400) AS INTEGER)) AS DATE) AS cohort_month,
       count(*) AS registered, count(l.uid) AS logged_in, count(p.uid) AS buyers, count(*) FILTER (WHERE p.n > 1) AS repeat_buyers,
       count(p.uid) / count(*) AS buyer_share
FROM u LEFT JOIN l ON l.uid = u.uid LEFT JOIN p ON p.uid = u.uid GROUP BY 1
"""
