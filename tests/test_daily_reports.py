"""Chain-store and daily network blocks against their reference SQL."""

import pytest

from conftest import assert_same, data_dir, duck
from paylens.plans import chain_store as C
from paylens.plans import merchant_kpis as K
from paylens.sources.tables import Tables

CASES = [
    (C.product_taxonomy, C.PRODUCT_TAXONOMY_SQL),
    (C.chain_store_report, C.CHAIN_STORE_REPORT_SQL),
    (K.daily_segment_metrics, K.DAILY_SEGMENT_METRICS_SQL),
    (K.daily_commission, K.DAILY_COMMISSION_SQL),
    (K.new_merchants_daily, K.NEW_MERCHANTS_DAILY_SQL),
    (K.cumulative_merchants, K.CUMULATIVE_MERCHANTS_SQL),
    (K.rolling_active_merchants, K.ROLLING_ACTIVE_MERCHANTS_SQL),
    (K.daily_refunds, K.DAILY_REFUNDS_SQL),
    (K.topup_channel_mix, K.TOPUP_CHANNEL_MIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    base = data_dir(folder)
    assert_same(fn(Tables(spark, base)), duck(base), sql)


def test_rolling_counts_are_nested(spark):
    for r in K.rolling_active_merchants(Tables(spark, data_dir("odd"))).collect():
        assert r.a1_w_txn <= r.a7_w_txn <= r.a30_w_txn


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wide_report_blocks_equal_standalone_blocks(spark, folder):
    t = Tables(spark, data_dir(folder))
    wide = {r.valid_date: r for r in K.merchant_daily_kpis(t).collect()}
    assert len(wide) > 0 and len(next(iter(wide.values()))) == 61
    blocks = [
        (K.daily_commission(t), ["commission"]),
        (K.new_merchants_daily(t), ["new_merchants", "new_giro_merchants"]),
        (K.rolling_active_merchants(t, "2020-09-01", "2020-11-09"), ["a1_w_txn", "a7_w_txn", "a30_w_txn"]),
        (K.daily_refunds(t), ["refund_txn", "refund_amt"]),
        (K.topup_channel_mix(t), ["topup_gtv", "topup_txn", "channel_gtv_GIRO", "channel_txn_Cash_collection"]),
    ]
    for df, cols in blocks:
        ref = {r.valid_date: r for r in df.collect()}
        for day, row in wide.items():
            for c in cols:
                expect = ref[day][c] if day in ref else None
                assert row[c] == expect, (c, day, row[c], expect)
    segs = {(r.valid_date, r.segment): r for r in K.daily_segment_metrics(t).collect()}
    for day, row in wide.items():
        assert row["txn"] == segs[(day, "total")].txn if (day, "total") in segs else row["txn"] == 0
        assert row["gppc_txn"] == (segs[(day, "gppc")].txn if (day, "gppc") in segs else 0)
