"""Hand-computed cases at tier edges, caps and day boundaries, and invariants of the jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from paylens.plans import chain_store as C
from paylens.plans import incentives as I
from paylens.plans import merchant_kpis as K
from paylens.plans import printer
from paylens.sources.tables import SCHEMAS, Tables

OCT1_LOCAL = 1_601_485_200          # 2020-10-01 00:00 at UTC+7
AUG, SEP, OCT = OCT1_LOCAL - 61 * 86_400 + 3_600, OCT1_LOCAL - 30 * 86_400 + 3_600, OCT1_LOCAL + 3_600
BILL = 20_000 * 100_000             # the smallest counted bill, stored scale


def made_up(spark, **rows) -> Tables:
    """A table bundle of small made-up tables; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    return Tables(spark, "unused", frames)


def bill(oid, merchant, when, price=BILL, category="Utilities", status="Completed", carrier="EVN"):
    return (oid, merchant, status, category, "Electricity", carrier, "bill", price, price, 0, 0,
            when, when, when, when)


def merchant(mid, city="Hà Nội", m_type=1):
    return (mid, f"Shop {mid}", "addr", city, "0900", 60000, m_type, 1, 1_500_000_000)


def owner(mid):
    return (mid + 1_000_000, mid, "0911", 1)


def test_bill_growth_tiers_caps_and_month_boundary(spark):
    orders = []
    n = 0

    def add(mid, when, count, **kw):
        nonlocal n
        for _ in range(count):
            n += 1
            orders.append(bill(f"o{n:06d}", mid, when, **kw))
    add(1, AUG, 9)
    add(1, OCT, 14)                       # class 1 (9 in [1, 10)), growth 5 -> 10,000
    add(2, SEP, 10)
    add(2, OCT, 40)                       # class 2, growth 30 -> 60,000 capped at 40,000
    add(3, SEP, 30)
    add(3, OCT, 90)                       # baseline 30 earns nothing
    add(4, OCT1_LOCAL - 1, 1)             # one second before October: September
    add(4, OCT1_LOCAL, 1)                 # local midnight: October
    add(4, OCT, 1, price=BILL - 100_000)  # 19,999 VND: not a bill
    t = made_up(spark, sales_order=orders, merchant=[merchant(m) for m in (1, 2, 3, 4)],
                merchant_user=[owner(m) for m in (1, 2, 3, 4)])
    got = {r.merchant_id: r for r in I.bill_growth_bonus(t, "2020-10").collect()}
    assert (got[1].calculated_bill, got[1].bill_thm, got[1]["class"], got[1].bonus) == (9, 14, 1, 10_000)
    assert (got[2]["class"], got[2].bonus) == (2, 40_000)
    assert (got[3]["class"], got[3].bonus) == (0, 0)
    assert (got[4].bill_lam, got[4].bill_thm, got[4]["class"], got[4].bonus) == (1, 1, 1, 0)


def test_retention_needs_26_days_and_level_revenue(spark):
    orders = []
    for mid, days in ((1, 26), (2, 25)):
        for d in range(days):
            when = OCT1_LOCAL + d * 86_400 + 3_600
            orders.append(("g%d%02d" % (mid, d), mid, "Completed", "Voucher", "Games", "Garena", "card",
                           200_000 * 100_000, 0, 0, 0, when, when, when, when))
        orders.append(("s%d" % mid, mid, "Completed", "Voucher", "Games", "Garena", "card",
                       26 * 200_000 * 100_000 - (26 - days) * 0, 0, 0, 0, SEP, SEP, SEP, SEP))
    t = made_up(spark, sales_order=orders, merchant=[merchant(1), merchant(2)], merchant_user=[owner(1), owner(2)])
    got = {r.merchant_id: r for r in I.game_retention_bonus(t, "2020-10").collect()}
    assert got[1].count_sales_day == 26 and got[1].extra_rev == 0 and got[1]["class"] == 2 and got[1].bonus == 4
    assert got[2].count_sales_day == 25 and got[2]["class"] == 0 and got[2].bonus == 0


def test_game_growth_classes_and_top_class_step(spark):
    def sale(oid, mid, when, vnd):
        return (oid, mid, "Completed", "Voucher", "Games", "Garena", "card", vnd * 100_000, 0, 0, 0,
                when, when, when, when)
    orders = [sale("a", 1, SEP, 10_000_000), sale("b", 1, OCT, 21_000_000),      # class 2, +11M -> 50,000
              sale("c", 2, AUG, 60_000_000), sale("d", 2, OCT, 160_000_000),     # class 4, +100M
              sale("e", 3, SEP, 2_000_000), sale("f", 3, OCT, 6_999_999)]        # class 1, +4,999,999: below gate
    t = made_up(spark, sales_order=orders, merchant=[merchant(m) for m in (1, 2, 3)],
                merchant_user=[owner(m) for m in (1, 2, 3)])
    got = {r.merchant_id: r for r in I.game_growth_bonus(t, "2020-10").collect()}
    assert (got[1]["class"], got[1].extra_rev, got[1].bonus) == (2, 11_000_000, 50_000)
    assert (got[2]["class"], got[2].bonus) == (4, 0)
    assert (got[3]["class"], got[3].bonus) == (1, 0)
    fixed = {r.merchant_id: r.bonus for r in I.game_growth_bonus(t, "2020-10", corrected=True).collect()}
    assert fixed == {1: 50_000, 2: 400_000, 3: 0}


# Programmes whose thresholds the sf0.01 tables reach; the others are covered
# by the hand-computed cases and the reference SQL.
@pytest.mark.parametrize("fn", [I.bill_growth_bonus, I.game_retention_bonus, I.reactivation_bonus,
                                I.electricity_bill_bonus, I.first_topup_bonus], ids=lambda f: f.__name__)
def test_programmes_pay_some_and_not_others(spark, fn):
    df = fn(Tables(spark, data_dir("sf0.01")))
    assert df.filter(F.col("bonus") > 0).count() > 0
    assert df.filter(F.col("bonus") == 0).count() > 0


def test_bonuses_respect_caps(spark):
    t = Tables(spark, data_dir("sf0.01"))
    assert I.bill_growth_bonus(t).agg(F.max("bonus")).first()[0] <= 40_000
    assert I.electricity_bill_bonus(t).agg(F.max("bonus")).first()[0] <= 1_500_000
    assert I.reactivation_bonus(t).agg(F.max("bonus")).first()[0] <= 100_000
    assert I.credit_bill_bonus(t).agg(F.max("total_bonus")).first()[0] <= 3_000_000


def test_chain_subtotals_equal_detail_rows(spark):
    rows = C.chain_store_report(Tables(spark, data_dir("sf0.01"))).collect()
    detail, groups, stores = {}, {}, {}
    for r in rows:
        key = (r.valid_date, r.chainstore_name)
        if r.product_group == "All_Total":
            stores[key] = (r.txn, r.amt)
        elif r.product == "All_Total":
            groups[key + (r.product_group,)] = (r.txn, r.amt)
        else:
            g = detail.setdefault(key + (r.product_group,), [0, 0])
            g[0] += r.txn
            g[1] += r.amt or 0
    assert stores and groups
    for k, (txn, amt) in groups.items():
        assert [txn, amt or 0] == detail[k]
    for k, (txn, _) in stores.items():
        assert txn == sum(v[0] for g, v in groups.items() if g[:2] == k)


def _bills(mid, when, count, show="Electricity", carrier="EVN", start=0):
    return [(f"m{mid}-{show}-{carrier}-{start + i}", mid, "Completed", "Utilities", show, carrier, "bill", BILL, BILL,
             0, 0, when, when, when, when) for i in range(count)]


def test_bill_growth_published_cases(spark):
    months = (AUG, SEP, OCT)
    cases = {1: (4, 9, 19), 2: (10, 3, 20), 3: (20, 0, 60), 4: (30, 0, 90)}
    orders = [o for mid, counts in cases.items() for when, n in zip(months, counts)
              for o in _bills(mid, when, n, start=when)]
    t = made_up(spark, sales_order=orders, merchant=[merchant(m) for m in cases],
                merchant_user=[owner(m) for m in cases])
    got = {r.merchant_id: r.bonus for r in I.bill_growth_bonus(t, "2020-10").collect()}
    assert got == {1: 20_000, 2: 20_000, 3: 40_000, 4: 0}


def test_credit_breakdown_and_city_rate_cards(spark):
    orders = (_bills(1, OCT, 60, "Financial Services", "FE Credit")
              + _bills(1, OCT, 29, "Financial Services", "Home Credit")
              + _bills(2, OCT, 29) + _bills(3, OCT, 30) + _bills(4, OCT, 630) + _bills(5, OCT, 30)
              + _bills(6, OCT, 25, "Water") + _bills(7, OCT, 25, "Water") + _bills(8, OCT, 25, "Water"))
    cities = {1: "Hà Nội", 2: "Hà Nội", 3: "Hà Nội", 4: "Hà Nội", 5: "Đà Nẵng",
              6: "Hà Nội", 7: "Cần Thơ", 8: "Đà Nẵng"}
    t = made_up(spark, sales_order=orders, merchant=[merchant(m, c) for m, c in cities.items()],
                merchant_user=[owner(m) for m in cities])
    credit = I.credit_bill_bonus(t, "2020-10").collect()
    assert [(r.product_txn_bonus_detail, r.total_bonus) for r in credit] == [
        (["FE Credit - 60 - 180000", "Home Credit - 29 - 0"], 180_000)]
    elec = {r.merchant_id: r.bonus for r in I.electricity_bill_bonus(t, "2020-10").collect()}
    assert elec == {2: 0, 3: 75_000, 4: 1_500_000, 5: 60_000}
    water = {r.merchant_id: r.bonus for r in I.water_bill_bonus(t, "2020-10").collect()}
    assert water == {6: 0, 7: 40_000, 8: 40_000}


def test_funded_sales_published_case(spark):
    m = 1_000_000
    sales = []
    for i, (when, vnd) in enumerate(zip((AUG, SEP, OCT), (8 * m, 6 * m, 30 * m))):
        sales.append((f"s{i}", 1, "Completed", "Telco", "Telco", "Viettel", "airtime", vnd * 100_000, 0, 0, 0,
                      when, when, when, when))
    top = []
    for i, (month, vnd) in enumerate(zip((8, 9, 10), (5 * m, 9 * m, 17 * m))):
        ts = dt.datetime(2020, month, 10, 12)
        top.append((100 + i, 1_000_001, 1_000_001, 1, 4, 1, 3, vnd * 100_000, ts, ts))
    t = made_up(spark, sales_order=sales, merchant=[merchant(1)], merchant_user=[owner(1)], topup_txn=top,
                bank_account=[(1, 1_000_001, 2, 1_590_000_000)])
    r = I.funded_sales_bonus(t, "2020-11-10").collect()[0]
    assert (r.calculated_sales_history, r.calculated_sales_thm, r.delta, r.bonus) == (6 * m, 17 * m, 11 * m, 50_000)


def test_segments_count_refunded_orders_but_totals_do_not(spark):
    when = OCT + 86_400
    orders = [("v1", 1, "Completed", "Voucher", "Games", "Garena", "card", 100 * 100_000, 0, 0, 0,
               when, when, when, when),
              ("v2", 1, "Refunded", "Voucher", "Games", "Garena", "card", 100 * 100_000, 0, 0, 0,
               when, when, when, when)]
    t = made_up(spark, sales_order=orders, merchant=[merchant(1)])
    got = {r.segment: r.txn for r in K.daily_segment_metrics(t).collect()}
    assert got == {"total": 1, "gppc": 2}
    row = K.segment_daily_wide(K.network_orders(t)).collect()[0]
    assert (row.txn, row.gppc_txn, row.water_txn, row.water_gtv) == (1, 2, 0, None)


def test_seven_day_window_edge(spark):
    when = OCT1_LOCAL + 3_600
    orders = [("a", 1, "Completed", "Telco", "Telco", "Viettel", "x", 1, 0, 0, 0, when, when, when, when)]
    t = made_up(spark, sales_order=orders, merchant=[merchant(1)])
    got = {r.valid_date: r.a7_w_txn for r in K.rolling_active_merchants(t, "2020-10-01", "2020-10-10").collect()}
    assert got[dt.date(2020, 10, 7)] == 1 and got[dt.date(2020, 10, 8)] == 0


def test_first_topup_day_total_wins(spark):
    uid = 1_000_001
    def top(txn, bank, vnd, day):
        ts = dt.datetime(2020, 10, day, 12)
        return (txn, uid, uid, 1, 4, 1, bank, vnd * 100_000, ts, ts)
    t = made_up(spark, merchant=[merchant(1)], merchant_user=[owner(1)],
                topup_txn=[top(1, 1, 6_000_000, 2), top(2, 5, 1_000_000, 3), top(3, 5, 1_000_000, 3)],
                bank_account=[(1, uid, 2, OCT1_LOCAL + 86_400)], outlet=[(1, 1, 1_500_000_000)])
    r = I.first_topup_bonus(t, "2020-10").collect()
    assert [(x.first_topup_amt, x.bonus) for x in r] == [(2_000_000, 100_000)]


def test_first_topup_tiers_links_and_barred_outlets(spark):
    def top(txn, mid, bank, vnd):
        ts = dt.datetime(2020, 10, 5, 12)
        return (txn, mid + 1_000_000, mid + 1_000_000, 1, 4, 1, bank, vnd * 100_000, ts, ts)
    ids = range(1, 8)
    amounts = {1: 5_000_000, 2: 4_999_999, 3: 2_000_000, 4: 1_999_999, 5: 9_000_000, 7: 9_000_000}
    links = [(m, m + 1_000_000, 2, OCT) for m in ids if m != 7] + [(20 + k, 1_000_006, 2, OCT + k) for k in (1, 2)]
    t = made_up(spark, merchant=[merchant(m) for m in ids], merchant_user=[owner(m) for m in ids],
                topup_txn=[top(m, m, 1, vnd) for m, vnd in amounts.items()] + [top(10, 6, 5, 1_700_000)],
                bank_account=links + [(30, 1_000_007, 2, SEP)],
                outlet=[(m, 6 if m == 5 else 1, 1_500_000_000) for m in ids])
    # Merchant 5 has a barred outlet, 6 linked three times and tops up at a bank whose day total counts once a link, and
    # 7 linked a month earlier.
    paid = {r.merchant_id: (r.first_topup_amt, r.bonus) for r in I.first_topup_bonus(t, "2020-10").collect()}
    assert paid == {1: (5_000_000, 200_000), 2: (4_999_999, 100_000), 3: (2_000_000, 100_000), 4: (1_999_999, 0),
                    6: (5_100_000, 200_000)}
    corrected = {r.merchant_id: r.first_topup_amt for r in I.first_topup_bonus(t, "2020-10", corrected=True).collect()}
    assert corrected[6] == 1_700_000


def test_reactivation_counts_top_ups_per_link_row(spark):
    uid = 1_000_001
    ts = dt.datetime(2020, 10, 5, 12)
    sale = ("g", 1, "Completed", "Voucher", "Games", "Garena", "card", 1_000_000 * 100_000, 0, 0, 0,
            OCT, OCT, OCT, OCT)
    base = dict(sales_order=[sale], merchant=[merchant(1)], merchant_user=[owner(1)], outlet=[(1, 1, 1_500_000_000)],
                topup_txn=[(1, uid, uid, 1, 4, 1, 3, 1_000_000 * 100_000, ts, ts)])
    one = made_up(spark, bank_account=[(1, uid, 2, 1_590_000_000)], **base)
    two = made_up(spark, bank_account=[(1, uid, 2, 1_590_000_000), (2, uid, 3, 1_590_000_100)], **base)
    assert [r.bonus for r in I.reactivation_bonus(one, "2020-10").collect()] == [0.0]
    assert [r.bonus for r in I.reactivation_bonus(two, "2020-10").collect()] == [5_000.0]
    assert [r.bonus for r in I.reactivation_bonus(two, "2020-10", corrected=True).collect()] == [0.0]


def test_printer_revenue_edges_and_period_gap(spark):
    from paylens.plans import printer as P
    created = OCT1_LOCAL - 20 * 86_400
    delivered = created + 86_400
    printer = ("p1", 1, "Completed", "Printer", "Printer", None, "Máy in Bluetooth", 1_000_000 * 100_000, 0, 0, 0,
               created, delivered, created, delivered)

    def sale(oid, at, vnd):
        return (oid, 1, "Completed", "Telco", "Telco", "Viettel", "airtime", vnd * 100_000, 0, 0, 0, at, at, at, at)
    orders = [printer, sale("s1", delivered + 10 * 86_400, 2_000_000),
              sale("s2", delivered + 30 * 86_400 + 12 * 3_600, 5_000_000)]
    t = made_up(spark, sales_order=orders, merchant=[merchant(1)], merchant_user=[owner(1)])
    rev = P.printer_period_revenue(t, "2020-11-10").collect()[0]
    assert (rev.revenue_p1, rev.revenue_p2) == (2_000_000, 0)          # exactly 2M; the gap order is nowhere
    flags = P.printer_streak_flags(t, "2020-11-10", "2020-11-10 12:00:00").collect()[0]
    assert [flags[f"eli_{30 * k}"] for k in range(1, 6)] == ["No"] * 5
    fixed = P.printer_period_revenue(t, "2020-11-10", corrected=True).collect()[0]
    assert (fixed.revenue_p1, fixed.revenue_p2) == (2_000_000, 5_000_000)


def test_printer_payouts_by_printer_area_and_age_of_the_merchant(spark):
    june = OCT1_LOCAL - 122 * 86_400 + 3_600
    may = june - 12 * 86_400
    bluetooth, other = "Máy in Bluetooth", "Máy in nhiệt K80"
    # merchant: printer, city, created and linked, revenue of the second period in VND, flags held, payouts
    cases = {1: (bluetooth, "Hà Nội", june, 3_000_000, 5, [200_000] * 5),
             2: (bluetooth, "Huế", june, 3_000_000, 5, [200_000, 200_000, 0, 0, 0]),
             3: (bluetooth, "Hà Nội", may, 3_000_000, 5, [200_000, 200_000, 0, 0, 0]),
             4: (other, "Hà Nội", june, 3_000_000, 5, [320_000, 0, 0, 0, 0]),
             5: (bluetooth, "Hà Nội", june, 2_000_000, 1, [200_000, 0, 0, 0, 0])}
    orders, merchants, links = [], [], []
    for mid, (product, city, since, second, _, _) in cases.items():
        orders.append((f"a{mid}", mid, "Completed", "Printer", None, "Printer", product, 10**11, 10**11, 0, 0,
                       june, june, june, june))
        for k, day in enumerate((5, 35, 65, 95, 125)):
            amount = (second if k == 1 else 3_000_000) * 100_000
            orders += [bill(f"b{mid}{k}", mid, june + day * 86_400, price=amount)] * 2  # a repeated row counts once
        merchants.append((mid, f"Shop {mid}", "addr", city, "0900", 60000, 1, 1, since))
        links.append((mid, mid + 1_000_000, 2, since))
    t = made_up(spark, sales_order=orders, merchant=merchants, merchant_user=[owner(m) for m in cases],
                bank_account=links)
    rebate = {r.merchant_id: r for r in printer.printer_rebate(t).collect()}
    detail = {r.merchant_id: r for r in printer.printer_rebate_detail(t).collect()}
    assert rebate.keys() == detail.keys() == cases.keys()
    for mid, (product, city, since, second, held, pays) in cases.items():
        r, d = rebate[mid], detail[mid]
        assert (r.is_new, r.special_area) == (since == june, city == "Hà Nội")
        assert (r.price, r.percent_bonus) == ((1_000_000, 0.2) if product == bluetooth else (800_000, 0.0))
        assert [r[f"eli_{30 * k}"] for k in range(1, 6)] == ["Yes"] * held + ["No"] * (5 - held)
        assert [d[f"revenue_p{k}"] for k in range(1, 6)] == [3_000_000, second] + [3_000_000] * 3
        assert [d[f"bonus_p{k}"] for k in range(1, 6)] == pays
