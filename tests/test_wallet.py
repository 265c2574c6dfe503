"""Wallet jobs against their reference SQL on real and odd tables."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from paylens.operators.wallet import json_scalar, json_valid
from paylens.plans import wallet_kpis as W
from paylens.sources.tables import Tables

CASES = [
    (W.wallet_order_category, W.WALLET_ORDER_CATEGORY_SQL),
    (W.wallet_clean_orders, W.WALLET_CLEAN_ORDERS_SQL),
    (W.wallet_category_daily, W.WALLET_CATEGORY_DAILY_SQL),
    (W.wallet_funding_source_daily, W.WALLET_FUNDING_SOURCE_DAILY_SQL),
    (W.wallet_partner_daily, W.WALLET_PARTNER_DAILY_SQL),
    (W.wallet_promotion_cost_daily, W.WALLET_PROMOTION_COST_DAILY_SQL),
    (W.wallet_daily_logins, W.WALLET_DAILY_LOGINS_SQL),
    (W.wallet_new_buyers, W.WALLET_NEW_BUYERS_SQL),
    (W.wallet_rolling_actives, W.WALLET_ROLLING_ACTIVES_SQL),
    (W.wallet_user_lifetime, W.WALLET_USER_LIFETIME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    base = data_dir(folder)
    assert_same(fn(Tables(spark, base)), duck(base), sql)


def test_approximate_payers_within_two_percent(spark):
    t = Tables(spark, data_dir("sf0.01"))
    approx = {r.pay_date: (r.payers, r.orders) for r in W.approx_wallet_daily_payers(t).collect()}
    clean = W.wallet_clean_orders(t).filter("pay_date IS NOT NULL")
    exact = {r[0]: (r[1], r[2]) for r in clean.groupBy("pay_date").agg(
        F.count_distinct("uid"), F.count(F.lit(1))).collect()}
    assert set(approx) == set(exact)
    for day, (payers, orders) in exact.items():
        assert approx[day][1] == orders
        assert abs(approx[day][0] - payers) <= 0.02 * payers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wallet_report_blocks_equal_standalone_blocks(spark, folder):
    import math
    t = Tables(spark, data_dir(folder))
    wide = {r.date: r for r in W.wallet_daily_kpis(t).collect()}
    assert wide and len(next(iter(wide.values()))) == 44

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)

    cats = {(r.pay_date, r.category): r for r in W.wallet_category_daily(t).collect()}
    for d, row in wide.items():
        total = cats.get((d, "all"))
        assert row.txn == (total.txn if total else 0) and same(row.gtv, total.gtv if total else None)
        assert row.A1_txn == (total.payers if total else 0)
        for name, label in W.WALLET_REPORT_CATEGORIES:
            c = cats.get((d, label))
            assert row[f"{name}_txn"] == (c.txn if c else 0)
            assert same(row[f"{name}_gtv"], c.gtv if c else None)
    blocks = [
        (W.wallet_funding_source_daily(t), "pay_date", [("credit_txn", "credit_txn"), ("giro_gtv", "giro_gtv")]),
        (W.wallet_partner_daily(t), "pay_date", [("partner_food_txn", "partner_food_txn"),
                                                 ("partner_gtv", "partner_gtv")]),
        (W.wallet_promotion_cost_daily(t), "pay_date", [("cashback_amount", "cashback_amount"),
                                                        ("inapp_cost", "inapp_cost")]),
        (W.wallet_daily_logins(t), "login_date", [("A1_login", "A1_login")]),
        (W.wallet_new_buyers(t), "buy_date", [("new_buyer", "new_buyer")]),
        (W.wallet_rolling_actives(t), "active_date", [("AP_A30", "AP_A30")]),
    ]
    for df, key, cols in blocks:
        ref = {r[key]: r for r in df.collect()}
        for d, row in wide.items():
            for mine, theirs in cols:
                if d in ref:
                    assert same(row[mine], ref[d][theirs]) if isinstance(row[mine], float) else \
                        row[mine] == ref[d][theirs], (mine, d)


def test_daily_registrations_count_first_day_once(spark):
    import datetime as dt
    day = 86_400
    oct5 = 1_601_856_000 - 25_200          # 2020-10-05 00:00 at UTC+7
    regs = spark.createDataFrame([(1, oct5), (1, oct5 + 2 * day), (2, oct5 + day + 10), (3, oct5 - day)],
                                 "uid BIGINT, register_time BIGINT")
    out = W.daily_registrations(regs, dt.date(2020, 10, 5), dt.date(2020, 10, 7))
    got = {r.reg_date: r.new_user for r in out.collect()}
    assert got == {dt.date(2020, 10, 5): 1, dt.date(2020, 10, 6): 1, dt.date(2020, 10, 7): 0}


def test_json_check_reads_the_whole_text(spark):
    # Made-up extra data, valid and broken.
    path = "$.a"
    cases = {
        '{"a":1}': (True, "1"), '{"a":1} x': (False, None), '{"a":1,"a":2}': (True, "1"), "": (False, None),
        '{"a":': (False, None), '{"a":1},{"a":2}': (False, None), "1],[2": (False, None), "{'a':1}": (False, None),
        '{"a":{"b":1}}': (True, None), '{"a":"{b}"}': (True, "{b}"), '{"a":[1]}': (True, None), ' {"a":"x"} ': (True, "x"),
        '{"a":null}': (True, None), "null": (True, None), '{"a":NaN}': (False, None), None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "extra_data STRING")
    got = {r[0]: (r[1], r[2]) for r in df.select("extra_data", json_valid(), json_scalar("extra_data", path)).collect()}
    assert got == cases
