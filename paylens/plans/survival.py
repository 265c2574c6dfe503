"""How long merchants keep selling after their first sale.

Kaplan-Meier curves: merchants who still sell count among those at risk up to
their present tenure, and never as stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import as_date, epoch_day, local_midnight_epoch
from paylens.operators.merchants import latest_outlet_category, network_merchants
from paylens.plans.common import job_of

FIRST_CREATED = dt.date(2020, 4, 1)
QUIET_DAYS = 30


def merchant_tenures(t, as_of, created_from: dt.date = FIRST_CREATED, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """(merchant_id, tenure_days, has_stopped) of network merchants created since a day, with any sale before ``as_of``."""
    end = as_date(as_of)
    sold = t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("complete_time") < local_midnight_epoch(end)))
    span = sold.groupBy("merchant_id").agg(F.min("complete_time").alias("first"), F.max("complete_time").alias("last"))
    created = network_merchants(t.merchant, exclude_chains=False).filter(F.col("create_time") >= local_midnight_epoch(created_from))
    return span.join(created.select(F.col("id").alias("merchant_id")), "merchant_id").select(
        "merchant_id", F.datediff(epoch_day("last"), epoch_day("first")).alias("tenure_days"),
        (epoch_day("last") < F.lit(end - dt.timedelta(days=quiet_days))).alias("has_stopped"))


def merchant_survival(t, as_of: str | dt.date = "2020-11-11") -> DataFrame:
    """Per category of the newest outlet and tenure at which merchants stopped: the share that sells on beyond it."""
    category = latest_outlet_category(t.outlet).select("merchant_id", "category")
    ends = (merchant_tenures(t, as_of).join(category, "merchant_id", "left").groupBy("category", "tenure_days")
            .agg(F.count("*").alias("merchants"), F.count_if("has_stopped").alias("stopped")))
    # One row for each category and day of tenure is left here.
    by_tenure = Window.partitionBy("category").orderBy("tenure_days")
    at_risk = F.sum("merchants").over(by_tenure.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = 1 - F.col("stopped") / F.col("at_risk")
    return (ends.withColumn("at_risk", at_risk).filter("stopped > 0")
            .withColumn("survival", F.product(kept).over(by_tenure.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select("category", "tenure_days", "at_risk", "stopped", "survival"))


merchant_survival_job = job_of(merchant_survival)


MERCHANT_SURVIVAL_SQL = """
WITH s AS (SELECT merchant_id, CAST(floor((complete_time + 25200) / 86400) AS INTEGER) AS d FROM sales_order
           WHERE status = 'Completed' AND complete_time < 1605027600),
x AS (SELECT merchant_id, max(d) - min(d) AS tenure, DATE '1970-01-01' + max(d) < DATE '2020-10-12' AS gone
      FROM s JOIN merchant m ON m.id = s.merchant_id
      WHERE merchant_source = 60000 AND m.create_time >= 1585674000 GROUP BY 1),
c AS (SELECT merchant_id, max(category) AS category FROM outlet o
      WHERE create_time = (SELECT max(create_time) FROM outlet p WHERE p.merchant_id = o.merchant_id) GROUP BY 1),
y AS (SELECT x.*, category FROM x LEFT JOIN c ON c.merchant_id = x.merchant_id),
z AS (SELECT category, tenure, count(*) AS stopped FROM y WHERE gone GROUP BY 1, 2),
r AS (SELECT z.category, z.tenure, z.stopped, count(*) AS at_risk FROM z
      JOIN y ON y.category IS NOT DISTINCT FROM z.category AND y.tenure >= z.tenure GROUP BY 1, 2, 3)
SELECT category, tenure AS tenure_days, at_risk, stopped,
       product(1 - stopped / at_risk) OVER (PARTITION BY category ORDER BY tenure) AS survival
FROM r
"""
