"""Generic operators against brute-force Python versions on small hand-built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.functions.calendar import business_days_between
from tessera.functions.network import ipv4_number
from tessera.operators.graph import connected_components, follow_parents
from tessera.operators.joins import asof_join, range_join
from tessera.operators.latest import pick_per_key
from tessera.operators.ranking import bucketed_next, bucketed_previous, bucketed_running, top_n, trailing_sums

T0 = dt.datetime(2025, 1, 1)


def test_pick_per_key_ties_and_nulls(spark):
    rows = [(1, 5, 1, "a"), (1, 5, 2, "b"), (1, None, 9, "c"), (2, None, 1, "d"), (3, 1, 1, None)]
    df = spark.createDataFrame(rows, "k long, t long, s long, v string")
    got = {r.k: r.v for r in pick_per_key(df, ["k"], ["t", "s"], pick="max").collect()}
    assert got == {1: "b", 2: "d", 3: None}
    low = {r.k: r.v for r in pick_per_key(df, ["k"], ["t", "s"], pick="min").collect()}
    assert low[1] == "c"


def _brute_asof(left, right, tol):
    out = {}
    for lid, key, lt in left:
        best = None
        for rid, rkey, rt in right:
            if rkey == key and rt <= lt and (tol is None or rt >= lt - tol):
                if best is None or (rt, rid) > (best[1], best[0]):
                    best = (rid, rt)
        out[lid] = best[0] if best else None
    return out


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    left = [(i, rnd.choice(["a", "b", None]), T0 + dt.timedelta(hours=rnd.randint(0, 24 * 6))) for i in range(120)]
    right = [(1000 + i, rnd.choice(["a", "b", "c"]), T0 + dt.timedelta(hours=rnd.randint(0, 24 * 6))) for i in range(60)]
    # Equal instants on both sides and a tie between right rows.
    right += [(2000, "a", left[0][2]), (2001, "a", left[0][2])]
    ldf = spark.createDataFrame(left, "lid long, k string, lt timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid long, k string, rt timestamp_ntz")
    for tol in (None, 36 * 3600):
        got = asof_join(ldf, rdf, ["k"], "lt", "rt", ["rid"], prefer=[F.col("rid")], tolerance_seconds=tol, bucket_seconds=6 * 3600)
        got = {r.lid: r.rid for r in got.collect()}
        want = _brute_asof(left, right, None if tol is None else dt.timedelta(seconds=tol))
        assert got == want


def test_range_join_matches_brute_force(spark):
    rnd = random.Random(5)
    ranges = [(i, lo, lo + rnd.randint(0, 300)) for i, lo in enumerate(rnd.randint(0, 1000) for _ in range(40))]
    points = [(j, rnd.randint(-10, 1400)) for j in range(200)] + [(999, None)]
    pdf = spark.createDataFrame(points, "pid long, x long")
    rdf = spark.createDataFrame(ranges, "rid long, lo long, hi long")
    got = sorted((r.pid, r.rid) for r in range_join(pdf, rdf, "x", "lo", "hi", 64, how="left").collect())
    want = []
    for pid, x in points:
        hits = [rid for rid, lo, hi in ranges if x is not None and lo <= x <= hi]
        want += [(pid, h) for h in hits] or [(pid, None)]
    assert got == sorted(want, key=lambda t: (t[0], t[1] is None, t[1] or 0))


def test_bucketed_running_and_floor_match_sequential_rule(spark):
    rnd = random.Random(11)
    rows = []
    for acct in range(4):
        t = T0
        for i in range(40):
            t += dt.timedelta(days=rnd.randint(0, 20))
            rows.append((acct * 100 + i, acct, t, float(rnd.choice([-80, -30, -5, 0, 10, 25, 60]))))
    df = spark.createDataFrame(rows, "id long, acct long, t timestamp_ntz, v double")
    got = bucketed_running(df, ["acct"], F.trunc(F.to_date("t"), "month"), ["t", "id"], "v", with_min=True)
    got = {r.id: (r._cum, r._seq, r._cum - r._cummin, r._cum < r._prevmin) for r in got.collect()}
    for acct in range(4):
        mine = sorted([r for r in rows if r[1] == acct], key=lambda r: (r[2], r[0]))
        s = b = 0.0
        for k, (rid, _, _, v) in enumerate(mine, start=1):
            hit = b + v < 0
            s += v
            b = max(0.0, b + v)
            assert got[rid][0] == s and got[rid][1] == k
            assert abs(got[rid][2] - b) < 1e-9
            assert got[rid][3] == hit


def test_top_n_is_exact_with_ties_broken(spark):
    rows = [(g, i, float(i % 4)) for g in ("x", "y") for i in range(10)]
    df = spark.createDataFrame(rows, "g string, i long, v double")
    got = sorted((r.g, r.rank, r.i) for r in top_n(df, ["g"], [F.col("v").desc(), F.col("i")], 3).collect())
    assert got == [("x", 1, 3), ("x", 2, 7), ("x", 3, 2), ("y", 1, 3), ("y", 2, 7), ("y", 3, 2)]


def test_business_days_between(spark):
    d = dt.date(2025, 1, 1)
    pairs = [(d + dt.timedelta(days=a), d + dt.timedelta(days=a + b)) for a in range(10) for b in range(-3, 15)]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [r.n for r in df.select(business_days_between(F.col("s"), F.col("e")).alias("n")).collect()]
    want = [sum(1 for k in range(1, (e - s).days + 1) if (s + dt.timedelta(days=k)).weekday() < 5) for s, e in pairs]
    assert got == want


def test_ipv4_number_edge_cases(spark):
    cases = [("1.2.3.4", 16909060), (" 10.0.0.1 ", 167772161), ("256.1.1.1", None), ("1.2.3", None),
             ("unknown", None), (None, None), ("1.2.3.4.5", None), ("01.2.3.4", 16909060), ("1.2.3.4\n", 16909060)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ip string")
    got = [r.n for r in df.select(ipv4_number(F.col("ip")).alias("n")).collect()]
    assert got == [n for _, n in cases]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(2)
    edges = [(rnd.randint(1, 60), f"d{rnd.randint(1, 45)}") for _ in range(70)]
    df = spark.createDataFrame(edges, "a long, d string")
    got = {r.a: r.cluster_id for r in connected_components(df, "a", "d").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_dev = {}
    for a, d in edges:
        by_dev.setdefault(d, []).append(a)
    for accts in by_dev.values():
        for a in accts[1:]:
            ra, rb = find(a), find(accts[0])
            parent[max(ra, rb)] = min(ra, rb)
    for a, _ in edges:
        members = [x for x in {e[0] for e in edges} if find(x) == find(a)]
        assert got[a] == min(members)


def test_follow_parents_statuses(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5), (8, 8)]
    df = spark.createDataFrame(rows, "id long, boss long")
    got = {r.id: (r.status, list(r.path)) for r in follow_parents(df, "id", "boss").collect()}
    assert got[3] == ("ok", [3, 2, 1])
    assert got[4] == ("orphan", [4])
    assert got[5] == ("cycle", [5, 6])
    assert got[7] == ("cycle", [7, 5, 6])
    assert got[8] == ("cycle", [8])


def test_long_walks_do_not_multiply_the_tasks(spark):
    df = spark.createDataFrame([(i, i - 1 if i else None) for i in range(12)], "id long, boss long")
    walks = follow_parents(df, "id", "boss")
    assert {r.id: (r.status, list(r.path)) for r in walks.collect()} == {i: ("ok", list(range(i, -1, -1))) for i in range(12)}
    assert walks.rdd.getNumPartitions() <= 8 * df.rdd.getNumPartitions()


def test_bucketed_previous_matches_lag(spark):
    rnd = random.Random(11)
    rows = [
        (i, rnd.choice(["a", "b", None]), T0 + dt.timedelta(hours=rnd.randint(0, 24 * 9)), rnd.choice(["x", "y", None]))
        for i in range(300)
    ]
    # A row without a time sorts first within its key, as in a window.
    rows.append((999, "a", None, "z"))
    df = spark.createDataFrame(rows, "id long, k string, t timestamp_ntz, v string")
    got = bucketed_previous(df, ["k"], F.to_date("t"), ["t", "id"], ["v"])
    got = {r.id: (r._prev.id, r._prev.v) if r._prev else None for r in got.collect()}
    want = {}
    for k in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == k), key=lambda r: (r[2] is not None, r[2] or T0, r[0]))
        prev = None
        for r in ordered:
            want[r[0]] = (prev[0], prev[3]) if prev else None
            prev = r
    assert got == want


def test_trailing_sums_match_brute_force(spark):
    rnd = random.Random(13)
    span = 3 * 86_400
    rows = []
    for i in range(400):
        t = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        rows.append((i, rnd.choice([1, 2, None]), t, rnd.choice([rnd.randint(-50, 50), None])))
    # An entry exactly one span after another: the earlier one has left the interval.
    rows += [(1000, 1, T0, 7), (1001, 1, T0 + dt.timedelta(seconds=span), 5)]
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, v long")
    got = trailing_sums(df, ["k"], "t", ["v"], span, bucket_seconds=86_400)
    epoch = dt.datetime(1970, 1, 1)
    got = {(r.k, r._t): (r._n, r._sum_v) for r in got.collect()}
    want = {}
    for _, k, t, _ in rows:
        inside = [r for r in rows if r[1] == k and t - dt.timedelta(seconds=span) < r[2] <= t]
        vals = [r[3] for r in inside if r[3] is not None]
        us = (t - epoch) // dt.timedelta(microseconds=1)
        want[(k, us)] = (len(inside), sum(vals) if vals else None)
    assert got == want


def test_bucketed_next_matches_lead(spark):
    rnd = random.Random(19)
    rows = [(i, rnd.choice(["a", "b", None]), T0 + dt.timedelta(hours=rnd.randint(0, 24 * 9))) for i in range(300)]
    rows += [(900, "a", None), (901, "a", None)]
    df = spark.createDataFrame(rows, "id long, k string, t timestamp_ntz")
    got = {r.id: r._next.id if r._next else None for r in bucketed_next(df, ["k"], F.to_date("t"), ["t", "id"], []).collect()}
    want = {}
    for k in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == k), key=lambda r: (r[2] is not None, r[2] or T0, r[0]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            want[a[0]] = b[0] if b else None
    assert got == want
