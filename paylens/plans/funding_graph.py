"""Merchant users linked by top-ups paid for someone else.

A successful top-up whose payer differs from the credited user links the two
users; connected users form a funding group, a signal of shared money behind
several incentive claims.  Within the graph, a score shows with whom the money starts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import idiv
from paylens.operators.components import connected_components
from paylens.plans.common import job_of
from paylens.session import ensure_checkpoint_dir

PASSED_ON = 0.85  # share of a user's score that goes to those who fund the user
TOLERANCE = 1e-5
MAX_STEPS = 500


def transfer_edges(topup_txn: DataFrame, *columns: str) -> DataFrame:
    return (topup_txn.filter((F.col("status") == rules.TOPUP_SUCCESS) & F.col("to_uid").isNotNull()
                             & (F.col("to_uid") != F.col("uid")))
            .select(F.col("uid").alias("src"), F.col("to_uid").alias("dst"), *columns))


def topup_transfer_components(t) -> DataFrame:
    """Each user on a third-party top-up with its group id (smallest uid) and group size."""
    cc = connected_components(transfer_edges(t.topup_txn))
    return cc.select(F.col("node").alias("uid"), "component_id", F.col("component_size").cast("long"))


topup_transfer_components_job = job_of(topup_transfer_components)


def funding_weights(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(uid, weight > 1) of payers: 1, plus the passed-on weight of each user they fund, by their share in the funding.

    ``edges`` has one row (src, dst, share) for each payer and user funded.  Every step adds what travels one transfer
    further.  What all later steps add to a weight is at most the largest addition of this step times the weight, so the
    steps end when that is below ``tolerance``.  Only users who still gain something take part in a step.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    gains = [edges.select(F.col("dst").alias("uid")).distinct().withColumn("gain", F.lit(1.0))]
    for _ in range(MAX_STEPS):
        step = edges.join(gains[-1].withColumnRenamed("uid", "dst"), "dst")
        gains.append(step.groupBy(F.col("src").alias("uid")).agg(F.sum(F.col("share") * PASSED_ON * F.col("gain")).alias("gain")).checkpoint())
        largest = gains[-1].agg(F.max("gain")).first()[0]
        if largest is None or largest <= tolerance:
            return reduce(DataFrame.unionByName, gains[1:]).groupBy("uid").agg((1 + F.sum("gain")).alias("weight"))
    raise RuntimeError("funding weights did not converge")


def funding_hubs(t, tolerance: float = TOLERANCE) -> DataFrame:
    """Score of each user on a third-party top-up, with the users it funds and the value in VND.

    A user passes most of its score to those who fund it, in proportion to their amounts, and the rest to everyone alike;
    a user whom nobody funds passes all to everyone alike.  What everyone gets alike only scales the scores, so they are
    the weights of ``funding_weights``, scaled to sum to 1.
    """
    ensure_checkpoint_dir(t.spark)
    paid = transfer_edges(t.topup_txn.filter(F.col("amount") > 0), "amount")
    pairs = paid.groupBy("src", "dst").agg(F.sum("amount").alias("amount")).checkpoint()
    received = pairs.groupBy("dst").agg(F.sum("amount").alias("received"))
    edges = pairs.join(received, "dst").select("src", "dst", (F.col("amount") / F.col("received")).alias("share")).checkpoint()
    funded = pairs.groupBy(F.col("src").alias("uid")).agg(
        F.count("*").alias("funded_users"), F.sum("amount").alias("value"))
    users = pairs.select(F.explode(F.array("src", "dst")).alias("uid")).distinct()
    scored = (users.join(funding_weights(edges, tolerance), "uid", "left").join(funded, "uid", "left")
              .withColumn("weight", F.coalesce("weight", F.lit(1.0))).checkpoint())
    total = scored.agg(F.sum("weight")).first()[0]
    return scored.select(
        "uid", (F.col("weight") / F.lit(total)).alias("score"), F.coalesce("funded_users", F.lit(0)).alias("funded_users"),
        F.coalesce(idiv(F.col("value"), rules.MERCHANT_MONEY_SCALE), F.lit(0)).alias("funded_vnd"))


funding_hubs_job = job_of(funding_hubs)
