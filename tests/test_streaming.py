"""Streaming jobs fed in several steps equal a batch run over everything they read."""

import datetime as dt

from pyspark.sql import functions as F

from paylens.plans import dimensions as D
from paylens.sources.tables import SCHEMAS, Tables
from paylens.streaming import jobs as S

OCT5 = 1_601_856_000   # 2020-10-05 00:00 UTC
DAY = 86_400


def order(oid, merchant, status, show, price, complete, category="Utilities"):
    """A made-up merchant order row."""
    return (oid, merchant, status, category, show, "Biller", "bill", price, price, 0, 0,
            complete - 100, complete, complete - 50, complete)


def append(spark, base, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{base}/{name}.parquet")


def drain(query):
    query.awaitTermination()


def test_daily_sales_with_late_and_repeated_orders(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    steps = [
        [order("a1", 1, "Completed", "Water", 30_000_00000, OCT5), order("a2", 1, "Completed", "Water", None, OCT5)],
        [order("a1", 1, "Completed", "Water", 30_000_00000, OCT5),          # repeated delivery
         order("a3", 2, "Completed", "Water", 50_000_00000, OCT5 + 3 * DAY),
         order("a4", 1, "Processing", "Water", 10_000_00000, OCT5)],
        [order("a5", 1, "Completed", "Water", 20_000_00000, OCT5 - DAY + 3600)],   # late row for an earlier day
    ]
    for rows in steps:
        append(spark, src, "sales_order", rows)
        q, table = S.stream_merchant_daily_sales(spark, src, output=out)   # each run restarts from its checkpoint
        drain(q)
    got = sorted(tuple(r) for r in S.read_merchant_daily_sales(spark, table).collect())
    assert got == [(1, dt.date(2020, 10, 4), 1, 20_000), (1, dt.date(2020, 10, 5), 2, 30_000),
                   (2, dt.date(2020, 10, 8), 1, 50_000)]


def test_net_bill_counts_retract_on_refunds_in_any_order(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    steps = [
        ("refund", [("b2",)]),                                                   # refund before its order
        ("sales_order", [order("b1", 5, "Completed", "Electricity", 30_000_00000, OCT5),
                         order("b2", 5, "Completed", "Electricity", 30_000_00000, OCT5),
                         order("b3", 6, "Completed", "water", 30_000_00000, OCT5),
                         order("b4", 6, "Completed", "Water ", 30_000_00000, OCT5)]),   # trailing space: not a bill
        ("refund", [("b3",), ("b3",)]),                                          # the only bill of merchant 6
        ("sales_order", [order("b5", 5, "Completed", "Electricity", 30_000_00000, OCT5 + DAY)]),
    ]
    append(spark, src, "sales_order", [])
    for name, rows in steps:
        append(spark, src, name, rows)
        q, table = S.stream_net_bill_counts(spark, src, "2020-10", output=out)
        drain(q)
    got = sorted(tuple(r) for r in S.read_net_bill_counts(spark, table).collect())
    assert got == [(5, "electricity", 2)]
    want = sorted(tuple(r) for r in D.net_bill_counts(Tables(spark, src), "2020-10").collect())
    assert got == want


def test_first_topup_and_first_purchase_follow_earlier_late_rows(spark, tmp_path):
    src = str(tmp_path / "src")
    t0 = dt.datetime(2020, 10, 5, 0, 30)
    top = [
        [(50, 7, 7, 1, 4, 1, 3, 2_000_000_00000, t0, t0), (51, 8, 8, 1, 4, 1, None, 1_00000, t0, None)],
        [(40, 7, 7, 1, 4, 1, 9, 5_000_000_00000, t0 - dt.timedelta(days=3), t0),   # earlier txn, late
         (30, 8, 8, 1, 1, 1, 9, 9, t0, t0)],                                       # failed: ignored
    ]
    for rows in top:
        append(spark, src, "topup_txn", rows)
        q, table = S.stream_first_giro_topup(spark, src, output=str(tmp_path / "top"))
        drain(q)
    got = sorted(tuple(r) for r in spark.read.parquet(table).select(
        "uid", "first_txn_id", "first_amount", "first_day", "bank_id").collect())
    assert got == [(7, 40, 5_000_000, dt.date(2020, 10, 1), 9), (8, 51, 1, dt.date(2020, 10, 4), None)]

    def w(oid, uid, valid, memo="x", status=8, pay=20001):
        return (oid, uid, status, memo, valid, valid, 10004, pay, 1, 1, 0, 0, 0, 0, "1", "{}")
    wal = [
        [w(10, 1, OCT5), w(11, 2, OCT5, memo="test")],
        [w(9, 1, OCT5 + DAY), w(8, 1, OCT5), w(12, 2, OCT5 - 2 * DAY, pay=21001), w(13, 2, OCT5 + 2 * DAY)],
    ]
    for rows in wal:
        append(spark, src, "wallet_order", rows)
        q, table = S.stream_wallet_first_purchase(spark, src, output=str(tmp_path / "buy"))
        drain(q)
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("uid", "first_buy_date", "first_order_id").collect())
    assert got == [(1, dt.date(2020, 10, 5), 8), (2, dt.date(2020, 10, 7), 13)]


def test_daily_logins_count_each_user_once_per_day(spark, tmp_path):
    src = str(tmp_path / "src")
    steps = [[(1, OCT5, 0), (1, OCT5 + 60, 0), (2, OCT5, 1)], [(1, OCT5, 0), (3, OCT5 - DAY, 0), (2, OCT5, None)]]
    for rows in steps:
        append(spark, src, "login_log", rows)
        q, table = S.stream_wallet_daily_logins(spark, src, output=str(tmp_path / "out"))
        drain(q)
    got = sorted(tuple(r) for r in spark.read.parquet(table).select(
        F.col("login_date").cast("date"), "A1_login").collect())
    assert got == [(dt.date(2020, 10, 4), 1), (dt.date(2020, 10, 5), 1)]


def test_one_file_per_micro_batch_gives_the_same_table(spark, tmp_path):
    src = str(tmp_path / "src")
    rows = [order("c1", 1, "Completed", "Water", 30_000_00000, OCT5),
            order("c2", 1, "Completed", "Water", 10_000_00000, OCT5 + DAY),
            order("c1", 1, "Completed", "Water", 30_000_00000, OCT5)]        # repeated in a later file
    for r in rows:
        append(spark, src, "sales_order", [r])
    q, table = S.stream_merchant_daily_sales(spark, src, output=str(tmp_path / "out"), max_files_per_trigger=1)
    drain(q)
    assert len(q.recentProgress) >= 3
    got = sorted(tuple(r) for r in S.read_merchant_daily_sales(spark, table).collect())
    assert got == [(1, dt.date(2020, 10, 5), 1, 30_000), (1, dt.date(2020, 10, 6), 1, 10_000)]


def test_a_day_of_many_merchants_is_one_file(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    rows = [order("n", None, "Completed", "Water", None, OCT5)]
    for step in (1, 2):                                                      # the first write, then a merge
        rows += [order(f"{step}-{m}-{day}", m, "Completed", "Water", 10_000_00000, OCT5 + day * DAY) for m in range(40) for day in (0, 1)]
        append(spark, src, "sales_order", rows)                              # brings the earlier orders again
        q, table = S.stream_merchant_daily_sales(spark, src, output=out)
        drain(q)
        stored = S.read_merchant_daily_sales(spark, table)
        assert {tuple(r) for r in stored.collect()} == {(None, dt.date(2020, 10, 5), 1, None)} | {
            (m, dt.date(2020, 10, 5 + day), step, step * 10_000) for m in range(40) for day in (0, 1)}
        assert len(stored.inputFiles()) == 2
