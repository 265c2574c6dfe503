"""The legacy retail source: retailers, whole-USD values and the merged report."""

import datetime as dt

import pytest

from conftest import assert_same, data_dir, duck
from paylens.plans import merged_kpis as MK
from paylens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retailer_activity_equals_sql(spark, folder):
    base = data_dir(folder)
    assert_same(MK.legacy_retailer_activity_job(spark, base), duck(base), MK.LEGACY_RETAILER_ACTIVITY_SQL)


def test_values_are_cut_to_whole_usd_and_repeats_count_once(spark):
    # made-up purchases: 1.99 USD in total, one of them delivered twice
    noon = dt.datetime(2020, 10, 5, 12)
    purchase = spark.createDataFrame(
        [(1, 1, 1, 22_770, noon), (1, 1, 1, 22_770, noon), (2, 1, 1, 23_000, noon)],
        "id long, product_id long, retailer_id long, base_price long, time_stamp timestamp_ntz")
    product = spark.createDataFrame([(1, "GPPC", "GAME", "x")], "id long, gl_code string, category string, name string")
    retailer = spark.createDataFrame([(1, "A", "Chainstore", 5, noon)],
                                     "id long, first_name string, last_name string, balance long, date_created timestamp_ntz")
    row = MK.legacy_segment_metrics(purchase, product, retailer, "2020-10-01", "2020-10-31").first()
    assert (row.txn, row.gross_gtv, row.gppc_gtv) == (2, 1, 1)


def test_merged_report_adds_both_sources(spark):
    base = data_dir("sf0.01")
    merged = {r.valid_date: r for r in MK.merged_daily_kpis_job(spark, base).collect()}
    legacy = {r.valid_date: r.txn for r in MK.legacy_segment_metrics_job(spark, base).collect()}
    current = {r.valid_date: r.txn for r in MK.current_branch(Tables(spark, base), *MK.report_range("2020-11-10")).collect()}
    assert len(merged) == 70
    assert all(row.txn == current[d] + legacy.get(d, 0) for d, row in merged.items())
