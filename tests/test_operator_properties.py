"""Random small inputs: rolling distinct counts and connected components against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paylens.operators.components import connected_components
from paylens.operators.rolling import rolling_distinct

START = dt.date(2020, 10, 1)
events = st.lists(st.tuples(st.integers(0, 6), st.integers(-40, 20)), min_size=0, max_size=40)
graphs = st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=40)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(events)
def test_rolling_distinct_matches_brute_force(spark, evs):
    rows = [(e, START + dt.timedelta(days=d)) for e, d in evs]
    df = spark.createDataFrame(rows, "e INT, day DATE")
    end = START + dt.timedelta(days=14)
    got = {r.d: (r.a1, r.a7, r.a30) for r in rolling_distinct(df, "e", "day", START, end).collect()}
    assert len(got) == 15
    for i in range(15):
        d = START + dt.timedelta(days=i)
        want = tuple(len({e for e, day in rows if d - dt.timedelta(days=n - 1) <= day <= d}) for n in (1, 7, 30))
        assert got[d] == want


@SLOW
@given(graphs)
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {r.node: (r.component_id, r.component_size) for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for a, b in edges if a != b for x in (a, b)}
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), set()).add(x)
    assert got == {x: (min(g), len(g)) for g in groups.values() for x in g}


versions = st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 3)),
                              st.integers(1, 4), st.integers(1, 3), st.integers(0, 3)),
                    min_size=1, max_size=14)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(versions, st.randoms())
def test_merge_keeps_newest_version_whatever_the_batches(spark, tmp_path_factory, rows, rnd):
    from paylens.sources import ingest as I
    from paylens.sources.tables import SCHEMAS
    base = dt.datetime(2020, 10, 5, 8)
    recs = [(txn, 7, 7, 1, status, 1, None, amount, base,
             None if hour is None else base + dt.timedelta(hours=hour)) for txn, hour, status, amount, _ in rows]
    batches = {}
    for rec, (*_, slot) in zip(recs, rows):
        batches.setdefault(slot, []).append(rec)
    order = list(batches)
    rnd.shuffle(order)
    order += order[:1]
    path = str(tmp_path_factory.mktemp("merge") / "t")
    for k in order:
        I.merge_topup_batch(spark.createDataFrame(batches[k], SCHEMAS["topup_txn"]), path, buckets=3)
    got = {r.txn_id: (r.update_time, r.status, r.amount) for r in I.read_topups(spark, path).collect()}

    def rank(r):
        return (r[9] is not None, r[9] or base, r[4], r[7])
    want = {}
    for r in recs:
        if r[0] not in want or rank(r) > rank(want[r[0]]):
            want[r[0]] = r
    assert got == {k: (r[9], r[4], r[7]) for k, r in want.items()}
