"""Dormancy risk of network merchants: the chance of no completed sale next month.

Every network merchant gets one row per local month from its creation month,
or from the first month with any activity in the data if that is later, to the
scoring month (a per-merchant generated sequence, not a cross join), with that
month's activity and the previous month's.  A merchant without a creation time
counts as created in its own first active month.  A month is labelled
dormant-next when the merchant completes no sale in the following month.  A
distributed logistic regression is fitted on the months before a held-out
month, checked on the held-out month, and applied to the scoring month,
the last full month before the run date.  The reactivation rebate targets
merchants with a high score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import add_months, epoch_month, month_start
from paylens.operators.merchants import latest_outlet_category
from paylens.plans.common import job_of
from paylens.plans.monthly_reports import merchant_month_scorecard
from paylens.session import ensure_checkpoint_dir

FEATURES = ["log_orders", "log_gross", "selling_days", "log_topups", "prev_active", "log_prev_orders",
            "tenure_months", "outlet_cat1", "active_months_share"]


def _months(as_of):
    """(scoring month, held-out month) for run date D."""
    score = add_months(month_start(as_of), -1)
    return score, add_months(score, -1)


def dormancy_features(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """One row per network merchant and month up to the scoring month, with the label where known."""
    score, _ = _months(as_of)
    # One row per active merchant and month, read four times below, so it is written out once.
    ensure_checkpoint_dir(t.spark)
    card = merchant_month_scorecard(t).filter(F.col("month") <= F.lit(add_months(score, 1))).checkpoint()
    first = card.agg(F.min("month")).first()[0] or score
    own_first = card.groupBy("merchant_id").agg(F.min("month").alias("own_first"))
    merchants = (t.merchant.filter(F.col("merchant_source") == rules.NETWORK_SOURCE)
                 .select(F.col("id").alias("merchant_id"), epoch_month("create_time").alias("created"))
                 .join(own_first, "merchant_id", "left")
                 .select("merchant_id", F.coalesce("created", "own_first", F.lit(score)).alias("since")))
    grid = (merchants.filter(F.col("since") <= F.lit(score))
            .select("merchant_id", "since",
                    F.explode(F.sequence(F.greatest("since", F.lit(first)), F.lit(score),
                                         F.expr("INTERVAL 1 MONTH"))).alias("month")))
    g = grid.join(card, ["merchant_id", "month"], "left").fillna(0, ["orders", "gross_vnd", "selling_days",
                                                                     "topups", "topup_vnd"])
    # Next month's sales, for the label (the month after the scoring month is never a grid row).
    nxt = (card.filter(F.col("orders") > 0)
           .select("merchant_id", F.add_months("month", -1).alias("month"), F.lit(True).alias("sold_next")))
    g = g.join(nxt, ["merchant_id", "month"], "left")
    w = Window.partitionBy("merchant_id").orderBy("month")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cat = latest_outlet_category(t.outlet).select("merchant_id", (F.col("category") == 1).alias("cat1"))
    g = g.join(cat, "merchant_id", "left")
    tenure = F.months_between("month", "since").cast("double")
    observed = F.months_between("month", F.greatest("since", F.lit(first))).cast("double") + 1
    return g.select(
        "merchant_id", "month",
        F.log1p("orders").alias("log_orders"), F.log1p("gross_vnd").alias("log_gross"),
        F.col("selling_days").cast("double").alias("selling_days"), F.log1p("topups").alias("log_topups"),
        (F.coalesce(F.lag("orders").over(w), F.lit(0)) > 0).cast("double").alias("prev_active"),
        F.log1p(F.coalesce(F.lag("orders").over(w), F.lit(0))).alias("log_prev_orders"),
        tenure.alias("tenure_months"),
        F.coalesce(F.col("cat1"), F.lit(False)).cast("double").alias("outlet_cat1"),
        (F.sum((F.col("orders") > 0).cast("double")).over(cum) / observed).alias("active_months_share"),
        F.when(F.col("month") < F.lit(score), F.when(F.col("sold_next"), 0.0).otherwise(1.0)).alias("label"),
        "orders")


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def fit_dormancy_model(t, as_of=rules.DEFAULT_AS_OF):
    """(fitted pipeline, features frame, held-out month); trained on months before the held-out one."""
    score, held_out = _months(as_of)
    # The features come from a full aggregation of the orders; they are
    # materialised once in the shared checkpoint folder, so fitting, the
    # held-out check and scoring never recompute them (and an executor loss
    # does not send the fit back to the raw tables).
    ensure_checkpoint_dir(t.spark)
    feats = dormancy_features(t, as_of).checkpoint()
    model = _pipeline().fit(feats.filter(F.col("month") < F.lit(held_out)))
    return model, feats, held_out


def holdout_auc(t, as_of=rules.DEFAULT_AS_OF) -> float:
    """Area under the ROC curve of the model on the held-out month."""
    model, feats, held_out = fit_dormancy_model(t, as_of)
    scored = model.transform(feats.filter(F.col("month") == F.lit(held_out)))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def merchant_dormancy_model(t, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Score of every network merchant for the month after the scoring month."""
    score, _ = _months(as_of)
    model, feats, _ = fit_dormancy_model(t, as_of)
    scored = model.transform(feats.filter(F.col("month") == F.lit(score)))
    p = vector_to_array("probability")[1]
    return scored.select("merchant_id", F.col("month").alias("score_month"), p.alias("p_dormant"),
                         F.col("orders").alias("orders_in_month"), "selling_days",
                         F.col("prev_active").cast("boolean").alias("active_prev_month"))


merchant_dormancy_model_job = job_of(merchant_dormancy_model)
