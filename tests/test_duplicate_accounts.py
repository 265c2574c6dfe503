"""Duplicate merchant accounts against all pairs in plain SQL, and texts that differ only in form."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from paylens.plans.duplicates import DUPLICATE_MERCHANT_ACCOUNTS_SQL, duplicate_merchant_accounts, plain_text, rarest, trigrams
from paylens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    base = data_dir(folder)
    assert_same(duplicate_merchant_accounts(Tables(spark, base)), duck(base), DUPLICATE_MERCHANT_ACCOUNTS_SQL)


def test_plain_text_ignores_form():
    name = "  Tạp-Hoá  ĐỨC/Anh No.5 "
    assert plain_text(name) == plain_text(unicodedata.normalize("NFD", name).swapcase()) == "tap hoa duc anh no 5"
    assert plain_text("...") == ""


def test_alike_and_sharing_accounts(spark):
    # made-up shops and numbers
    rows = [(1, "Tạp hoá Đức Anh", "12 Nguyễn Trãi, Quận 1", "+84 901 234 567"), (2, "TAP HOA DUC ANH 2", "12 nguyen trai quan 1", None),
            (3, "Tap hoa Duc Anh", "99 Le Loi, Da Nang", "12345678"), (4, "Coffee", None, "0901234567"), (5, None, "12 Nguyen Trai, Quan 1", "12345678"),
            (6, "ab", "cd", None), (7, "ab", "cd", None)]
    merchant = spark.createDataFrame(rows, "id long, m_name string, address string, contact string").withColumns(
        {"merchant_source": F.lit(60000), "m_type": F.lit(1)})
    users = spark.createDataFrame([(1, 6, "0777 777 777", 1), (2, 7, "84777777777", 1), (3, 5, "84777777777", 2), (4, None, "84777777777", 1)],
                                  "uid long, merchant_id long, phone string, role int")
    out = duplicate_merchant_accounts(Tables(spark, "", {"merchant": merchant, "merchant_user": users})).collect()
    assert {(r.merchant_id_1, r.merchant_id_2, r.same_phone) for r in out} == {(1, 2, False), (1, 4, True), (6, 7, True)}
    assert {r.name_similarity for r in out if r.merchant_id_1 == 6} == {0.0}


def test_no_account_table_is_sent_whole(spark):
    # made-up shops; Spark believes that their pieces are as few as the accounts
    merchant = spark.range(50).select("id", F.lit("Shop An").alias("m_name"), F.lit("1 Hoa").alias("address"), F.lit("1").alias("contact"),
                                      F.lit(60000).alias("merchant_source"), F.lit(1).alias("m_type"))
    users = spark.createDataFrame([], "uid long, merchant_id long, phone string, role int")
    out = duplicate_merchant_accounts(Tables(spark, "", {"merchant": merchant, "merchant_user": users}))
    assert out.count() == 50 * 49 // 2
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()


def test_rarest_pieces_need_no_shuffle_and_meet(spark):
    # made-up shops; the last ones have no pieces
    names = ["Quan An Hoa", "quan an hoa 2", "Quan An Hoa", "Quan Pho Bac", "Quan Pho Nam", "ab", "", None]
    texts = spark.createDataFrame([(n,) for n in names], "text string")
    accounts = texts.select("text", trigrams("text").alias("pieces")).checkpoint()
    keyed = accounts.select("pieces", rarest(accounts, "pieces").alias("keys"))
    assert "Exchange" not in keyed._jdf.queryExecution().executedPlan().toString()
    rows = [(set(r.pieces), set(r.keys)) for r in keyed.collect()]
    assert [len(keys) for _, keys in rows] == [4, 5, 4, 5, 5, 0, 0, 0]
    assert all(k1 & k2 for p1, k1 in rows for p2, k2 in rows if p1 | p2 and len(p1 & p2) >= 0.6 * len(p1 | p2))
    assert not {"qua", "uan"} & rows[3][1]                                   # held by all, so they come last


def test_repeated_and_empty_accounts(spark):
    # made-up shops; account 1 comes twice
    rows = [(1, "Quan An Hoa", "5 Tran Phu"), (1, "Quan An Hoa", "5 Tran Phu"), (2, "quan an hoa", "5 tran phu"), (3, None, None), (4, "", "")]
    merchant = spark.createDataFrame(rows, "id long, m_name string, address string").withColumns(
        {"contact": F.lit(None).cast("string"), "merchant_source": F.lit(60000), "m_type": F.lit(1)})
    users = spark.createDataFrame([], "uid long, merchant_id long, phone string, role int")
    out = duplicate_merchant_accounts(Tables(spark, "", {"merchant": merchant, "merchant_user": users})).collect()
    assert [tuple(r) for r in out] == [(1, 2, 1.0, 1.0, False)] * 2
