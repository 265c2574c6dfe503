"""Components, sketches, audit and the dormancy model."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from paylens.operators.components import connected_components
from paylens.plans import approximate as A
from paylens.plans import audit as Q
from paylens.plans import dormancy as M
from paylens.plans import funding_graph as G
from paylens.plans import merchant_kpis as K
from paylens.sources.tables import Tables


def test_components_on_made_up_graph(spark):
    # A chain 9-5-7-1, a star around 20, a triangle, a repeated edge and a self loop.
    edges = [(9, 5), (5, 7), (7, 1), (20, 21), (22, 20), (23, 20), (30, 31), (31, 32), (32, 30), (30, 31), (40, 40)]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {r.node: (r.component_id, r.component_size) for r in connected_components(df).collect()}
    want = {n: (1, 4) for n in (1, 5, 7, 9)}
    want.update({n: (20, 4) for n in (20, 21, 22, 23)})
    want.update({n: (30, 3) for n in (30, 31, 32)})
    assert got == want


def test_funding_groups_match_union_find(spark):
    t = Tables(spark, data_dir("odd"))
    got = {r.uid: (r.component_id, r.component_size) for r in G.topup_transfer_components(t).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in G.transfer_edges(t.topup_txn).collect():
        a, b = find(r.src), find(r.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    assert got == {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_rolling_actives_within_two_percent(spark, folder):
    t = Tables(spark, data_dir(folder))
    approx = {r.valid_date: r for r in A.approx_rolling_active_merchants(t).collect()}
    exact = {r.valid_date: r for r in K.rolling_active_merchants(t).collect()}
    assert set(approx) == set(exact)
    for d, e in exact.items():
        for a, x in (("a1", "a1_w_txn"), ("a7", "a7_w_txn"), ("a30", "a30_w_txn")):
            assert abs(approx[d][a] - e[x]) <= 0.02 * e[x]


def test_quantiles_are_group_values_near_their_rank(spark):
    base = data_dir("odd")
    rows = A.approx_order_value_quantiles(Tables(spark, base)).collect()
    con = duck(base)
    assert rows
    for r in rows:
        vals = [v[0] for v in con.execute(
            """SELECT total_discount_price // 100000 FROM (SELECT DISTINCT order_id, total_discount_price, complete_time
               FROM sales_order WHERE status = 'Completed' AND category_name = ? AND complete_time IS NOT NULL
               AND total_discount_price IS NOT NULL) o
               WHERE CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((complete_time + 25200) / 86400) AS INTEGER)) AS DATE) = ?
               ORDER BY 1""", [r.category_name, r.month]).fetchall()]
        n = len(vals)
        assert n == r.orders and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_reference_sql(spark, folder):
    base = data_dir(folder)
    assert_same(Q.data_quality_audit(Tables(spark, base)), duck(base), Q.DATA_QUALITY_AUDIT_SQL)


def test_dormancy_model_beats_chance_on_held_out_month(spark):
    t = Tables(spark, data_dir("sf0.01"))
    assert M.holdout_auc(t) > 0.6
    scores = M.merchant_dormancy_model(t)
    assert scores.count() == scores.select("merchant_id").distinct().count() > 0
    assert scores.filter((F.col("p_dormant") < 0) | (F.col("p_dormant") > 1)).count() == 0


def test_dormancy_history_starts_with_the_data(spark):
    t = Tables(spark, data_dir("sf0.001"))
    # Made-up creation times: one merchant of June 2019, one without any.
    old, unknown = [r.id for r in t.merchant.filter("merchant_source = 60000").orderBy("id").limit(2).collect()]
    t = t.with_table("merchant", t.merchant.withColumn("create_time", F.expr(
        f"CASE id WHEN {old} THEN 1560000000 WHEN {unknown} THEN NULL ELSE create_time END")))
    first = M.merchant_month_scorecard(t).agg(F.min("month")).first()[0]
    rows = M.dormancy_features(t).filter(F.col("merchant_id") == old).orderBy("month").collect()
    assert rows[0].month == max(first, dt.date(2019, 6, 1))
    assert all(r.tenure_months == (r.month.year - 2019) * 12 + r.month.month - 6 for r in rows)
    assert M.dormancy_features(t).filter(F.col("merchant_id") == unknown).count() > 0
