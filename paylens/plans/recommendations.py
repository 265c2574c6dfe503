"""Services that a merchant does not sell yet but merchants like it do.

Merchants with the same services are one basket, so all counting is done over
distinct baskets.  A service's owner count and the number of merchants that sell
two services together give the confidence that one leads to the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import month_start
from paylens.operators.orders import in_local_months
from paylens.plans.common import job_of
from paylens.session import ensure_checkpoint_dir


def services_sold(t, month) -> DataFrame:
    """(merchant_id, service) once for each service that a merchant sold in the month."""
    return (t.sales_order.filter((F.col("status") == rules.COMPLETED) & in_local_months("complete_time", month_start(month))
                                 & F.col("carrier_name").isNotNull())
            .select("merchant_id", F.col("carrier_name").alias("service")).distinct())


def service_recommendations(t, month=rules.DEFAULT_MONTH, top: int = 3) -> DataFrame:
    """The best services for each merchant to add, with the service that suggests each."""
    ensure_checkpoint_dir(t.spark)
    merchants = services_sold(t, month).groupBy("merchant_id").agg(F.sort_array(F.collect_set("service")).alias("basket")).checkpoint()
    baskets = merchants.groupBy("basket").agg(F.count("*").alias("merchants"))
    sold = baskets.select("basket", "merchants", F.explode("basket").alias("a"))
    pairs = (sold.select("a", "merchants", F.explode("basket").alias("b")).groupBy("a", "b").agg(F.sum("merchants").alias("both")))
    alone = pairs.filter("a = b").select("a", F.col("both").alias("sellers"))
    confidence = pairs.filter("a <> b").join(alone, "a").select("a", "b", (F.col("both") / F.col("sellers")).alias("score"))
    # The highest score first, equal ones by the smaller text, once for the reason and once for the service.
    suggested = (sold.join(confidence, "a").filter(~F.array_contains("basket", F.col("b")))
                 .groupBy("basket", F.col("b").alias("service"))
                 .agg(F.min(F.struct((-F.col("score")).alias("below"), "a")).alias("best")))
    rank = F.row_number().over(Window.partitionBy("basket").orderBy("best.below", "service"))
    leads = suggested.withColumn("position", rank).filter(F.col("position") <= top)
    return merchants.join(leads, "basket").select(
        "merchant_id", "position", "service", (-F.col("best.below")).alias("score"), F.col("best.a").alias("because_of"))


service_recommendations_job = job_of(service_recommendations)


SERVICE_RECOMMENDATIONS_SQL = """
WITH s AS (SELECT DISTINCT merchant_id, carrier_name AS service FROM sales_order
           WHERE status = 'Completed' AND carrier_name IS NOT NULL
             AND complete_time >= epoch(TIMESTAMP '2020-10-01') - 25200 AND complete_time < epoch(TIMESTAMP '2020-11-01') - 25200),
n AS (SELECT service, count(*) AS sellers FROM s GROUP BY 1),
c AS (SELECT x.service AS a, y.service AS b, count(*) / any_value(n.sellers) AS score
      FROM s x JOIN s y USING (merchant_id) JOIN n ON n.service = x.service WHERE x.service <> y.service GROUP BY 1, 2),
r AS (SELECT s.merchant_id, c.b AS service, c.score, c.a AS because_of FROM s JOIN c ON c.a = s.service
      WHERE NOT EXISTS (SELECT 1 FROM s z WHERE z.merchant_id = s.merchant_id AND z.service = c.b)
      QUALIFY row_number() OVER (PARTITION BY s.merchant_id, c.b ORDER BY c.score DESC, c.a) = 1)
SELECT merchant_id, row_number() OVER (PARTITION BY merchant_id ORDER BY score DESC, service) AS position, service, score, because_of
FROM r QUALIFY position <= 3
"""
