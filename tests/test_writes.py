"""Ingest, keyed merge, resumable backfill and ledger partitions on small made-up tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from paylens.plans import backfill as B
from paylens.plans import merchant_kpis as K
from paylens.sources import ingest as I
from paylens.sources.tables import SCHEMAS, Tables
from paylens.streaming import upsert as U

# Made-up merchant orders: a repeated row, a NULL order_id and a NULL completion time.
ORDERS = [
    ("000000000001", 1, "Completed", "Telco", "Telco", "Viettel", "Airtime 10k", 10_000_00000, 10_000_00000, 0, 0,
     1_601_510_400, 1_601_510_400, 1_601_510_400, 1_601_510_400),
    ("000000000001", 1, "Completed", "Telco", "Telco", "Viettel", "Airtime 10k", 10_000_00000, 10_000_00000, 0, 0,
     1_601_510_400, 1_601_510_400, 1_601_510_400, 1_601_510_400),
    ("000000000002", 2, "Processing", "Utilities", "Water", "Biller", "Water bill", 50_000_00000, None, None, None,
     1_604_188_800, 1_604_188_800, None, None),
    (None, 3, "Completed", "Telco", "Telco", "Mobifone", "Airtime", 1, 1, 1, 1, 1, 1, 1, 1),
]


def test_sales_order_ingest(spark, tmp_path):
    raw = str(tmp_path / "raw")
    spark.createDataFrame(ORDERS, SCHEMAS["sales_order"]).write.parquet(f"{raw}/sales_order.parquet")
    out, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    for _ in range(2):
        path = I.ingest_sales_orders(spark, raw, output=out, quarantine=bad)
        rows = I.read_sales_orders(spark, path).collect()
        assert sorted(r.order_id for r in rows) == ["000000000001", "000000000002"]
    assert spark.read.parquet(bad).count() == 1   # a rerun replaces its own quarantine partition
    first = [r for r in rows if r.order_id == "000000000001"][0]
    assert first.complete_date == dt.date(2020, 10, 1) and first.payment_date == dt.date(2020, 10, 1)
    parts = sorted(n for n in os.listdir(out) if not n.startswith((".", "_")))
    assert parts == ["complete_month=2020-10-01", "complete_month=__HIVE_DEFAULT_PARTITION__"]


def test_ingest_rejects_mismatched_file(spark, tmp_path):
    raw = str(tmp_path / "raw")
    df = spark.createDataFrame(ORDERS[:1], SCHEMAS["sales_order"]).withColumn("merchant_id", F.lit("x"))
    df.write.parquet(f"{raw}/sales_order.parquet")
    with pytest.raises(Exception):
        I.ingest_sales_orders(spark, raw, output=str(tmp_path / "clean"))


def _topup(txn, upd, status, amount):
    ts = dt.datetime(2020, 10, 5, 10)
    return (txn, 7, 7, 1, status, 1, 3, amount, ts, upd)


def test_topup_merge_is_order_free_and_replayable(spark, tmp_path):
    t1, t2 = dt.datetime(2020, 10, 5, 11), dt.datetime(2020, 10, 6, 9)
    batches = [
        [_topup(1, None, 1, 100), _topup(2, t1, 1, 5)],
        [_topup(1, t1, 1, 100), _topup(1, t1, 4, 100), _topup(3, t2, 4, 9)],
        [_topup(1, t1, 4, 90), _topup(2, None, 4, 999), _topup(3, t1, 4, 1)],
    ]
    results = []
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0, 2, 1]):
        path = str(tmp_path / f"t{len(results)}")
        for k in order:
            I.merge_topup_batch(spark.createDataFrame(batches[k], SCHEMAS["topup_txn"]), path, buckets=4)
        results.append(sorted(tuple(r) for r in I.read_topups(spark, path).collect()))
    assert results[0] == results[1] == results[2]
    got = {r[0]: r for r in results[0]}
    assert got[1][4] == 4 and got[1][7] == 100
    assert got[2][9] == t1 and got[2][7] == 5
    assert got[3][9] == t2
    assert got[3][10] == dt.date(2020, 10, 5)


def test_backfill_resumes_and_matches(spark, tmp_path):
    base = data_dir("sf0.01")
    out = str(tmp_path / "seg")
    B.backfill_daily_segments(spark, base, "2020-10-01", "2020-10-10", output=out, chunk_days=4)
    assert len(B.written_days(spark, out)) == 10
    B.backfill_daily_segments(spark, base, "2020-10-01", "2020-10-20", output=out, chunk_days=4)
    B.backfill_daily_segments(spark, base, "2020-10-15", "2020-10-16", output=out, redo=True)
    got = sorted(tuple(r) for r in B.read_daily_segments(spark, out, "2020-10-01", "2020-10-20").collect())
    want = sorted(tuple(r) for r in K.daily_segment_metrics(Tables(spark, base)).filter(
        F.col("valid_date").between(dt.date(2020, 10, 1), dt.date(2020, 10, 20))).collect())
    assert got == want


def test_table_locations_can_span_folders_and_catalog(spark, tmp_path):
    other = str(tmp_path / "elsewhere.parquet")
    spark.read.parquet(f"{data_dir('sf0.01')}/agent.parquet").write.parquet(other)
    spark.read.parquet(f"{data_dir('sf0.01')}/merchant.parquet").createOrReplaceTempView("merchant_dim")
    t = Tables(spark, data_dir("sf0.01"), locations={"agent": other, "merchant": "catalog:merchant_dim"})
    assert t.agent.count() == Tables(spark, data_dir("sf0.01")).agent.count()
    assert t.merchant.columns == Tables(spark, data_dir("sf0.01")).merchant.columns


def _order(order_id, update_time, complete_time, status="Completed"):
    return (order_id, 1, status, "Telco", "Telco", "Viettel", "Airtime 10k", 1, 1, 0, 0,
            1_601_510_400, update_time, 1_601_510_400, complete_time)


def _load_orders(spark, folder, rows, out):
    spark.createDataFrame(rows, SCHEMAS["sales_order"]).write.mode("overwrite").parquet(f"{folder}/sales_order.parquet")
    I.ingest_sales_orders(spark, str(folder), output=out)
    return sorted((r.order_id, r.status, str(r.complete_date)) for r in I.read_sales_orders(spark, out).collect())


def test_later_order_files_add_to_the_table_and_orders_can_change_month(spark, tmp_path):
    out, october, november = str(tmp_path / "clean"), 1_601_510_400, 1_604_188_800
    first = [_order("a", october, october), _order("b", october, None, "Processing")]
    _load_orders(spark, tmp_path / "one", first, out)
    second = [_order("c", october, october), _order("b", november, november)]
    want = [("a", "Completed", "2020-10-01"), ("b", "Completed", "2020-11-01"), ("c", "Completed", "2020-10-01")]
    assert _load_orders(spark, tmp_path / "two", second, out) == want
    assert _load_orders(spark, tmp_path / "two", second, out) == want
    # The older file again: its version of b is not the newest.
    assert _load_orders(spark, tmp_path / "one", first, out) == want


def test_missing_column_is_refused(spark, tmp_path):
    df = spark.createDataFrame(ORDERS[:1], SCHEMAS["sales_order"]).drop("complete_time")
    df.write.parquet(f"{tmp_path}/raw/sales_order.parquet")
    with pytest.raises(ValueError, match="complete_time"):
        I.ingest_sales_orders(spark, str(tmp_path / "raw"), output=str(tmp_path / "clean"))


def test_merge_stopped_while_replacing_a_partition_loses_nothing(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "k INT, v INT, bucket INT"
    U.upsert_partitions(spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 1, 1)], schema), path, ["k"], "bucket")
    write = U._overwrite

    def stop(rows, target, column):
        # What a stop between Spark's delete and its move leaves: the partition without files.
        spark.createDataFrame([], "k INT, v INT").write.mode("overwrite").parquet(f"{target}/{column}=0")
        raise RuntimeError("stopped")

    monkeypatch.setattr(U, "_overwrite", stop)
    with pytest.raises(RuntimeError):
        U.upsert_partitions(spark.createDataFrame([(1, 2, 0)], schema), path, ["k"], "bucket")
    monkeypatch.setattr(U, "_overwrite", write)
    U.upsert_partitions(spark.createDataFrame([(3, 3, 1)], schema), path, ["k"], "bucket")
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()) == [(1, 2), (2, 1), (3, 3)]
    assert not os.path.exists(path + "_staged")


def test_backfill_stopped_halfway_keeps_its_days_and_sees_late_orders(spark, tmp_path, monkeypatch):
    october = 1_601_510_400
    merchant = [(1, "m", None, None, None, 60000, 1, 1, october)]
    spark.createDataFrame(merchant, SCHEMAS["merchant"]).write.parquet(f"{tmp_path}/merchant.parquet")

    def orders(*rows):
        spark.createDataFrame(rows, SCHEMAS["sales_order"]).write.mode("overwrite").parquet(f"{tmp_path}/sales_order.parquet")

    def run():
        B.backfill_daily_segments(spark, str(tmp_path), "2020-10-01", "2020-10-04", output=out, chunk_days=2)

    orders(_order("a", october, october))
    out, compute, seen = str(tmp_path / "seg"), B.daily_segment_metrics, []

    def until_third_day(t, day_range):
        seen.append(day_range[0].day)
        if day_range[0].day == 3 and seen.count(3) == 1:
            raise RuntimeError("stopped")
        return compute(t, day_range=day_range)

    monkeypatch.setattr(B, "daily_segment_metrics", until_third_day)
    with pytest.raises(RuntimeError):
        run()
    run()
    run()
    assert seen == [1, 3, 3]
    assert len(B.written_days(spark, out)) == 4   # days without orders are finished too
    late = list(_order("b", october, october))
    late[13] += 86_400
    orders(tuple(late))
    run()
    want = sorted(tuple(r) for r in compute(Tables(spark, str(tmp_path))).collect())
    got = sorted(tuple(r) for r in B.read_daily_segments(spark, out).select("valid_date", "segment", "txn", "gtv").collect())
    assert got == want and {r[0].day for r in got} == {2}


def _legacy_files(spark, folder, purchases):
    products = [(1, "GPPC", "Card ", "Thẻ", ), (2, None, None, None)]
    retailers = [(1, "My ChainStore", None, 5, None), (2, None, "Lan", 5, None)]
    for name, rows in [("purchase", purchases), ("product", products), ("retailer", retailers)]:
        spark.createDataFrame(rows, SCHEMAS[f"legacy_{name}"]).write.parquet(f"{folder}/legacy_{name}.parquet")
    return str(folder)


def test_legacy_purchases_load_once_each(spark, tmp_path):
    late = dt.datetime(2020, 9, 30, 17)  # already October in local time
    first = [(1, 1, 1, 10, late), (1, 1, 1, 10, late), (2, 2, 2, 10, dt.datetime(2020, 9, 30, 16, 59)), (3, 7, None, 10, None)]
    one, two = _legacy_files(spark, tmp_path / "one", first), _legacy_files(spark, tmp_path / "two", first[:1] + [(4, None, 9, 5, late)])
    out = str(tmp_path / "clean")
    for folder in (one, one, two, one):
        I.ingest_legacy_purchases(spark, folder, out)
    rows = sorted(tuple(r) for r in I.read_legacy_purchases(spark, out).collect())
    assert [r[0] for r in rows] == [1, 2, 3, 4]
    assert rows[0][5:] == (dt.date(2020, 10, 1), "GPPC", "Card ", "Thẻ", "My ChainStore", None, True)
    assert rows[1][5:] == (dt.date(2020, 9, 30), None, None, None, None, "Lan", False)
    assert rows[2][1:] == (7, None, 10, None, None, None, None, None, None, None, False)
    assert {"purchase_month=2020-09-01", "purchase_month=2020-10-01"} < set(os.listdir(out))


def test_legacy_purchases_match_reference_sql(spark, tmp_path):
    base = data_dir("odd")
    path = I.ingest_legacy_purchases(spark, base, str(tmp_path / "clean"))
    assert_same(I.read_legacy_purchases(spark, path), duck(base), I.LEGACY_PURCHASES_SQL)


def test_legacy_load_refuses_a_file_without_a_column(spark, tmp_path):
    folder = _legacy_files(spark, tmp_path / "raw", [(1, 1, 1, 10, None)])
    spark.read.parquet(f"{folder}/legacy_product.parquet").drop("gl_code").write.parquet(str(tmp_path / "bad" / "legacy_product.parquet"))
    with pytest.raises(ValueError):
        I.ingest_legacy_purchases(spark, str(tmp_path / "bad"), str(tmp_path / "clean"))
