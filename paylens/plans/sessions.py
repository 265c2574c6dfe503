"""Visits of wallet users to the app, and the purchases made in them.

A visit is a run of one user's events without a pause longer than ``gap``.
Events are first summed in time cells as long as the gap: those of one cell are
always in one visit.  Only these sums are put in order for each user, so that a
user with very many events costs no more than one row for each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.wallet import buyer_purchases, usd_of_vnd_sum, wallet_vnd
from paylens.plans.common import job_of
from paylens.session import ensure_checkpoint_dir

GAP_S = 1800


def cell_start(time: str, gap: int) -> Column:
    return F.col(time) - F.pmod(F.col(time), F.lit(max(gap, 1)))


def visit_cells(events: DataFrame, gap: int) -> DataFrame:
    """(uid, cell, first, last, events, session_start): the events of each cell and the start of their visit."""
    cells = (events.distinct().groupBy("uid", cell_start("time", gap).alias("cell"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("events")))
    order = Window.partitionBy("uid").orderBy("cell")
    pause = F.col("first") - F.lag("last").over(order)
    opens = F.when(pause.isNull() | (pause > gap), F.col("first"))
    return cells.withColumn("opens", opens).withColumn("session_start", F.last("opens", ignorenulls=True).over(order)).drop("opens")


def purchases_in_visits(purchases: DataFrame, cells: DataFrame, gap: int) -> DataFrame:
    """Numbers and USD of purchases made from the start of a visit until ``gap`` after its end.

    The last event before such a purchase is in the purchase's own cell or in the one before it.
    """
    own = cell_start("valid_time", gap)
    near = purchases.withColumn("cell", F.explode(F.array(own, own - max(gap, 1)))).join(cells, ["uid", "cell"])
    made = near.filter((F.col("valid_time") >= F.col("first")) & (F.col("valid_time") <= F.col("last") + gap))
    return (made.dropDuplicates(["order_id"]).groupBy("uid", "session_start")
            .agg(F.count("*").alias("purchases"), usd_of_vnd_sum(F.sum(wallet_vnd("topup_payable_amount"))).alias("purchase_usd")))


def wallet_sessions(t, gap: int = GAP_S) -> DataFrame:
    """One row per visit: its user, first and last event, events, purchases and their value."""
    ensure_checkpoint_dir(t.spark)
    cells = visit_cells(t.login_log, gap).checkpoint()
    visits = cells.groupBy("uid", "session_start").agg(F.max("last").alias("session_end"), F.sum("events").alias("events"))
    orders = buyer_purchases(t).select("order_id", "uid", "valid_time", "topup_payable_amount")
    return visits.join(purchases_in_visits(orders, cells, gap), ["uid", "session_start"], "left").select(
        "uid", "session_start", "session_end", "events", F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("purchase_usd", F.lit(0.0)).alias("purchase_usd"))


wallet_sessions_job = job_of(wallet_sessions)


WALLET_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT uid, time, action FROM login_log),
g AS (SELECT *, time - lag(time) OVER (PARTITION BY uid ORDER BY time) AS pause FROM e),
s AS (SELECT *, sum(CASE WHEN pause IS NULL OR pause > 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY uid ORDER BY time ROWS UNBOUNDED PRECEDING) AS n FROM g),
v AS (SELECT uid, min(time) AS session_start, max(time) AS session_end, count(*) AS events FROM s GROUP BY uid, n),
p AS (SELECT DISTINCT order_id, uid, valid_time, topup_payable_amount // 1000000 AS vnd FROM wallet_order
      WHERE status = 8 AND memo IS NOT NULL AND memo <> 'test'
        AND NOT (topup_channel_id IN (11001, 11100, 13103) OR topup_channel_id BETWEEN 13002 AND 13004
                 OR topup_channel_id BETWEEN 13009 AND 13011)
        AND NOT (payment_channel_id BETWEEN 21000 AND 21009 OR payment_channel_id IN (21011, 21070, 21074, 31000, 31001)))
SELECT v.uid, session_start, session_end, events, count(order_id) AS purchases, coalesce(sum(vnd), 0) / 23250.0 AS purchase_usd
FROM v LEFT JOIN p ON p.uid = v.uid AND valid_time BETWEEN session_start AND session_end + 1800
GROUP BY 1, 2, 3, 4
"""
