"""Data-quality audit of the raw feeds.

Each check is one aggregate over one table (reference checks left-join the
distinct known keys first), unioned into a long (table_name, check_name)
result.  Repeat counts use a group-by over
all columns, which Spark partially aggregates before the exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.operators.wallet import json_valid
from paylens.plans.common import job_of

REPEAT_CHECKED = ("sales_order", "refund", "merchant_agent", "outlet", "wallet_order", "login_log")


def _check(table: str, check: str, counted: DataFrame) -> DataFrame:
    """Label a one-row (rows_checked, failing) aggregate."""
    return counted.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                          F.col("rows_checked").cast("long"), F.coalesce("failing", F.lit(0)).cast("long").alias("failing"))


def _rows_and(failing) -> list:
    return [F.count(F.lit(1)).alias("rows_checked"), failing.alias("failing")]


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, as a one-row (rows_checked, failing) frame."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_checked"),
                      (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("failing"))


def _unknown_ref(rows: DataFrame, key: str, known: DataFrame, failing_of) -> DataFrame:
    """Left join to the distinct known keys; rows without a match fail.

    The known side is one row per key, so the join keeps the row count and
    every check is a single aggregate over the checked table.
    """
    flagged = rows.join(known.select(F.col(known.columns[0]).alias(key)).distinct()
                        .withColumn("_known", F.lit(True)), key, "left")
    return flagged.agg(*_rows_and(failing_of(F.col("_known").isNull())))


def data_quality_audit(t) -> DataFrame:
    """Counts of repeats, orphans, unknown references and unparseable JSON per feed."""
    parts = [_check(name, "repeated_rows", repeated_rows(getattr(t, name))) for name in REPEAT_CHECKED]
    so = t.sales_order
    parts.append(_check("sales_order", "unknown_merchant", _unknown_ref(
        so.select("order_id", "merchant_id"), "merchant_id", t.merchant.select("id"),
        lambda bad: F.count_distinct(F.when(bad, F.col("order_id"))))))
    parts.append(_check("refund", "orphan_refund", _unknown_ref(
        t.refund.select("order_id"), "order_id", so.select("order_id"),
        lambda bad: F.count_distinct(F.when(bad, F.col("order_id"))))))
    parts.append(_check("merchant_agent", "unknown_agent", _unknown_ref(
        t.merchant_agent, "agent_id", t.agent.select("id"), lambda bad: F.count(F.when(bad, F.lit(1))))))
    parts.append(_check("topup_txn", "unknown_user", _unknown_ref(
        t.topup_txn.select("txn_id", "uid"), "uid", t.merchant_user.select("uid"),
        lambda bad: F.count(F.when(bad, F.lit(1))))))
    bad_json = F.col("extra_data").isNotNull() & ~json_valid("extra_data")
    parts.append(_check("wallet_order", "invalid_extra_data", t.wallet_order.agg(
        *_rows_and(F.count_distinct(F.when(bad_json, F.col("order_id")))))))
    no_time = (F.col("status") == rules.COMPLETED) & F.col("complete_time").isNull()
    parts.append(_check("sales_order", "null_complete_time_completed", so.agg(
        *_rows_and(F.count_distinct(F.when(no_time, F.col("order_id")))))))
    return reduce(DataFrame.unionByName, parts)


data_quality_audit_job = job_of(data_quality_audit)

# Reference SQL (DuckDB dialect) for the audit, used as a test oracle.
DATA_QUALITY_AUDIT_SQL = """
SELECT 'sales_order' AS table_name, 'repeated_rows' AS check_name, (SELECT count(*) FROM sales_order) AS rows_checked,
       (SELECT count(*) FROM sales_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order)) AS failing
UNION ALL SELECT 'refund', 'repeated_rows', (SELECT count(*) FROM refund),
       (SELECT count(*) FROM refund) - (SELECT count(*) FROM (SELECT DISTINCT * FROM refund))
UNION ALL SELECT 'merchant_agent', 'repeated_rows', (SELECT count(*) FROM merchant_agent),
       (SELECT count(*) FROM merchant_agent) - (SELECT count(*) FROM (SELECT DISTINCT * FROM merchant_agent))
UNION ALL SELECT 'outlet', 'repeated_rows', (SELECT count(*) FROM outlet),
       (SELECT count(*) FROM outlet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM outlet))
UNION ALL SELECT 'wallet_order', 'repeated_rows', (SELECT count(*) FROM wallet_order),
       (SELECT count(*) FROM wallet_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wallet_order))
UNION ALL SELECT 'login_log', 'repeated_rows', (SELECT count(*) FROM login_log),
       (SELECT count(*) FROM login_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM login_log))
UNION ALL SELECT 'sales_order', 'unknown_merchant', (SELECT count(*) FROM sales_order),
       (SELECT count(DISTINCT order_id) FROM sales_order WHERE merchant_id NOT IN (SELECT id FROM merchant))
UNION ALL SELECT 'refund', 'orphan_refund', (SELECT count(*) FROM refund),
       (SELECT count(DISTINCT order_id) FROM refund WHERE order_id NOT IN (SELECT order_id FROM sales_order))
UNION ALL SELECT 'merchant_agent', 'unknown_agent', (SELECT count(*) FROM merchant_agent),
       (SELECT count(*) FROM merchant_agent WHERE agent_id NOT IN (SELECT id FROM agent))
UNION ALL SELECT 'topup_txn', 'unknown_user', (SELECT count(*) FROM topup_txn),
       (SELECT count(*) FROM topup_txn WHERE uid NOT IN (SELECT uid FROM merchant_user))
UNION ALL SELECT 'wallet_order', 'invalid_extra_data', (SELECT count(*) FROM wallet_order),
       (SELECT count(DISTINCT order_id) FROM wallet_order WHERE extra_data IS NOT NULL AND json_valid(extra_data) IS NOT TRUE)
UNION ALL SELECT 'sales_order', 'null_complete_time_completed', (SELECT count(*) FROM sales_order),
       (SELECT count(DISTINCT order_id) FROM sales_order WHERE status = 'Completed' AND complete_time IS NULL)
"""
