"""Opt-in corrections change only what they claim to change."""

from pyspark.sql import functions as F

from conftest import data_dir
from paylens.plans import printer as P
from paylens.plans import wallet_kpis as W
from paylens.sources.tables import Tables


def test_contiguous_printer_periods_cover_150_days(spark):
    t = Tables(spark, data_dir("sf0.01"))
    fixed = P.printer_period_revenue(t, corrected=True)
    published = P.printer_period_revenue(t)
    total = sum(F.col(f"revenue_p{k}") for k in range(1, 6))
    a = {r.merchant_id: r.s for r in fixed.select("merchant_id", total.alias("s")).collect()}
    b = {r.merchant_id: r.s for r in published.select("merchant_id", total.alias("s")).collect()}
    assert set(a) == set(b)
    assert all(a[m] >= b[m] - 5 for m in a)


def test_corrected_airtime_rate_changes_only_inapp_cost(spark):
    t = Tables(spark, data_dir("sf0.01"))
    a = {r.pay_date: r for r in W.wallet_promotion_cost_daily(t, corrected=True).collect()}
    b = {r.pay_date: r for r in W.wallet_promotion_cost_daily(t).collect()}
    assert set(a) == set(b)
    assert all(a[d].cashback_amount == b[d].cashback_amount for d in a)
