"""Visits, unusual sales days, survival of merchants and funding scores."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from paylens.plans import anomalies, funding_graph, sessions, survival
from paylens.sources.tables import SCHEMAS, Tables

CASES = [
    (sessions.wallet_sessions, sessions.WALLET_SESSIONS_SQL),
    (anomalies.merchant_sales_anomalies, anomalies.MERCHANT_SALES_ANOMALIES_SQL),
    (survival.merchant_survival, survival.MERCHANT_SURVIVAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    base = data_dir(folder)
    assert_same(fn(Tables(spark, base)), duck(base), sql)


def table(spark, name, rows, columns):
    """A source table from rows of some of its columns; the others are null."""
    kinds = dict(c.split() for c in SCHEMAS[name].split(", "))
    frame = spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c]}" for c in columns.split()))
    return frame.select(*(F.col(c) if c in frame.columns else F.lit(None).cast(k).alias(c) for c, k in kinds.items()))


def epoch(day: str, hour: int = 0) -> int:
    return (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * 86400 + hour * 3600 - 25200


@pytest.mark.parametrize("gap", [0, 1, 7, 50])
def test_visits_match_a_plain_walk(spark, gap):
    draw = random.Random(gap)
    events = [(draw.randrange(3), draw.randrange(900), draw.choice([0, 1, None])) for _ in range(150)]
    bought = [(i, draw.randrange(4), draw.randrange(960), 8, "", 1, 1, 23_250_000_000) for i in range(150)]
    visits = {}
    for uid in {e[0] for e in events}:
        runs = []
        for time, _ in sorted({(t, a) for u, t, a in events if u == uid}, key=lambda e: e[0]):
            if runs and time - runs[-1][1] <= gap:
                runs[-1][1:] = [time, runs[-1][2] + 1]
            else:
                runs.append([time, time, 1])
        for start, end, n in runs:
            visits[uid, start] = (end, n, sum(u == uid and start <= t <= end + gap for _, u, t, *_ in bought))
    t = Tables(spark, "", {"login_log": table(spark, "login_log", events + events[:20], "uid time action"),
                           "wallet_order": table(spark, "wallet_order", bought + bought[:20], "order_id uid valid_time status memo topup_channel_id "
                                                 "payment_channel_id topup_payable_amount")})
    out = sessions.wallet_sessions(t, gap).collect()
    assert {(r.uid, r.session_start): (r.session_end, r.events, r.purchases) for r in out} == visits
    assert len(out) == len(visits) and all(r.purchase_usd == r.purchases for r in out)


def test_a_silent_day_and_a_busy_day_are_reported(spark):
    first = dt.date(2020, 8, 3)
    rows = [(f"{d}-{i}", 1, "Completed", epoch(str(first + dt.timedelta(days=d)), 9), 200_000)
            for d in range(0, 70) for i in range({63: 0, 64: 30}.get(d, 10))]
    rows += rows[-5:] + [("late", 1, "Completed", None, 1), ("no", 1, "completed", epoch("2020-10-06"), 1), ("new", 2, "Completed", epoch("2020-10-01"), 1)]
    t = Tables(spark, "", {"sales_order": table(spark, "sales_order", rows, "order_id merchant_id status complete_time total_discount_price")})
    out = anomalies.merchant_sales_anomalies(t, first + dt.timedelta(days=70)).collect()
    assert sorted(tuple(r) for r in out) == [(1, dt.date(2020, 10, 5), 0, 10.0, 0.0, 0, "low"), (1, dt.date(2020, 10, 6), 30, 10.0, 0.0, 60, "high")]


def test_merchants_who_still_sell_are_at_risk_but_never_stop(spark):
    spans = {1: ("2020-05-01", "2020-05-11"), 2: ("2020-05-01", "2020-05-21"), 3: ("2020-10-25", "2020-11-10"), 4: ("2020-05-01", "2020-05-11"),
             5: ("2020-05-01", "2020-05-11"), 6: ("2020-10-11", "2020-10-11"), 7: ("2020-10-12", "2020-10-12")}
    orders = [(f"{m}{d}", m, "Completed", epoch(d)) for m, span in spans.items() for d in span]
    merchants = [(m, 60000, epoch("2020-04-01") - (m == 5)) for m in spans]
    outlets = [(m, 1, 1) for m in spans if m not in (4, 7)] + [(1, 9, 0), (1, 2, None)]
    t = Tables(spark, "", {"sales_order": table(spark, "sales_order", orders, "order_id merchant_id status complete_time"),
                           "merchant": table(spark, "merchant", merchants, "id merchant_source create_time"),
                           "outlet": table(spark, "outlet", outlets, "merchant_id category create_time")})
    out = {(r.category, r.tenure_days): (r.at_risk, r.stopped, round(r.survival, 6)) for r in survival.merchant_survival(t).collect()}
    assert out == {(1, 0): (4, 1, 0.75), (1, 10): (3, 1, 0.5), (1, 20): (1, 1, 0.0), (None, 10): (1, 1, 0.0)}


def exact_scores(transfers):
    users = sorted({u for pair in transfers for u in pair[:2]})
    place, n = {u: i for i, u in enumerate(users)}, len(users)
    paid = np.zeros((n, n))
    for src, dst, amount in transfers:
        paid[place[src], place[dst]] += amount
    received = paid.sum(axis=0)
    share = np.where(received > 0, paid / np.where(received > 0, received, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))))


def topups(spark, transfers):
    rows = [(i, *r, 4) for i, r in enumerate(transfers)] + [(-1, 1, 2, 9, 3), (-2, 1, 1, 9, 4), (-3, 1, None, 9, 4), (-4, 1, 99, 0, 4)]
    return Tables(spark, "", {"topup_txn": table(spark, "topup_txn", rows, "txn_id uid to_uid amount status")})


def test_funding_scores_solve_their_equations(spark):
    # A circle that funds only itself, a hub, a chain, and a user funded from two sides.
    transfers = [(1, 2, 500_000), (2, 1, 300_000), (3, 4, 100_000), (3, 5, 100_000), (3, 5, 200_000), (6, 3, 100_000), (1, 5, 900_000)]
    out = funding_graph.funding_hubs(topups(spark, transfers)).collect()
    want = exact_scores(transfers)
    assert {r.uid: r.score for r in out} == pytest.approx(want, rel=1e-4)
    assert {r.uid: (r.funded_users, r.funded_vnd) for r in out} == {1: (2, 14), 2: (1, 3), 3: (2, 4), 4: (0, 0), 5: (0, 0), 6: (1, 1)}
    assert funding_graph.funding_hubs(topups(spark, transfers[:0] + [(1, 1, 5)])).count() == 0


def test_funding_scores_of_the_topup_table(spark):
    t = Tables(spark, data_dir("odd"))
    edges = funding_graph.transfer_edges(t.topup_txn.filter("amount > 0"), "amount").collect()
    out = {r.uid: r.score for r in funding_graph.funding_hubs(t).collect()}
    assert out == pytest.approx(exact_scores([tuple(e) for e in edges]), rel=1e-4)
    assert sum(out.values()) == pytest.approx(1)
