"""Rules per group, bag comparison, file imports, fraud watch and offers, against plain Python versions."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal as D
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.compare import compare_bags
from tessera.operators.groups import apply_per_group
from tessera.plans import fraud, ledger, lifetime, marketing

T0 = dt.datetime(2025, 5, 1, 8)


def test_rule_sees_each_group_in_order_across_batches(spark):
    def previous_total(rows):
        total = 0
        for (value,) in rows:
            yield (total, value % 2 == 0)
            total += value

    rows = [(k % 3 if k % 7 else None, k, k * k % 11) for k in range(500)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        frame = spark.createDataFrame(rows, "g int, k int, v int").repartition(5)
        got = apply_per_group(frame, ["g"], ["k"], ["v"], previous_total, "before long, even boolean").collect()
        empty = apply_per_group(frame.limit(0), ["g"], ["k"], ["v"], previous_total, "before long, even boolean").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    totals, want = defaultdict(int), []
    for g, k, v in rows:
        want.append((g, k, v, totals[g], v % 2 == 0))
        totals[g] += v
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want and empty == []


def test_limit_replay_equals_a_plain_loop(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    cards = ledger.booked_entries(spark, root).where("lower(trim(channel)) IN ('card_pos', 'card_online') AND upper(trim(currency)) = 'EUR' AND amount < 0")
    entries = sorted((r.account_id, r.booked_at, r.entry_id, -r.amount) for r in cards.collect())
    accepted, want = defaultdict(list), {}
    for account, at, entry, size in entries:
        used = sum((s for t, s in accepted[account] if t > at - dt.timedelta(days=1)), D(0))
        want[entry] = (used, used + size <= 60)
        if want[entry][1]:
            accepted[account].append((at, size))
    got = {r.entry_id: (r.used_before, r.accepted) for r in fraud.card_limit_replay(spark, root, "60.00").collect()}
    assert got == want and len({ok for _, ok in got.values()}) == 2


def test_bags_differ_only_where_counts_do(spark):
    old = [(1, None, "a")] * 3 + [(1, "a", None), (2, " x", "y"), (None, None, None)]
    new = [(1, None, "a")] * 2 + [(1, "a", None), (2, "x", "y"), (None, None, None), (None, None, None)]
    a, b = (spark.createDataFrame(rows, "k int, s string, t string") for rows in (old, new))
    want = {(1, None, "a", 3, 2), (2, " x", "y", 1, 0), (2, "x", "y", 0, 1), (None, None, None, 1, 2)}
    assert {tuple(r) for r in compare_bags(a, b, ["k", "s", "t"]).collect()} == want
    assert {(*r[:3], r[4], r[3]) for r in compare_bags(b, a, ["k", "s", "t"]).collect()} == want
    assert compare_bags(a, a, ["k", "s", "t"]).collect() == []


# Made-up values that are hard to keep in a text file, and damaged lines.
HARD_TEXTS = [None, "", " ", '"', 'a"b,c', "line\nbreak\r\n%0A", "%", "\\", "\\n", "tab\t", "Ünï 日本", "null", "'", ",,", " "]


def slow_bursts(visits, minutes, accounts):
    span, found = minutes * 60_000_000, []
    for merchant in {m for m, *_ in visits}:
        own = [(t, a, x) for m, a, t, x in visits if m == merchant]
        windows = []
        for t in sorted({t for t, *_ in own}):
            inside = [k for k, e in enumerate(own) if t - span < e[0] <= t]
            n = len({own[k][1] for k in inside})
            if n >= accounts:
                if windows and windows[-1][0] & set(inside):
                    windows[-1] = (windows[-1][0] | set(inside), max(windows[-1][1], n))
                else:
                    windows.append((set(inside), n))
        found += [(merchant, len(keys), len({own[k][1] for k in keys}), min(own[k][0] for k in keys), peak) for keys, peak in windows]
    return sorted(found)


def test_bursts_equal_brute_force_with_one_busy_merchant(spark):
    draw = np.random.default_rng(3)
    minute = 60_000_000
    visits = [(1, int(draw.integers(0, 12)), int(draw.integers(0, 900)) * minute, 1.0) for _ in range(600)]
    visits += [(2, int(draw.integers(0, 4)), int(draw.integers(0, 300)) * minute, 1.0) for _ in range(60)]
    frame = spark.createDataFrame(visits, "merchant_id long, account_id long, t long, amount double")
    for accounts in (3, 6):
        got = fraud.bursts(frame, 10, accounts).groupBy("merchant_id", "burst").agg(
            F.count(F.lit(1)), F.count_distinct("account_id"), F.min("t"), F.max("peak_accounts")
        )
        want = slow_bursts(visits, 10, accounts)
        assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in got.collect()) == want and len(want) > 3


def test_cases_join_alerts_up_to_a_week_apart(spark, data_dir, scratch):
    day = dt.timedelta(days=1)
    alerts = [(1, T0, "travel"), (1, T0 + 7 * day, "card_testing"), (1, T0 + 14 * day, "travel"), (1, T0 + 22 * day, "travel"), (2, T0, "travel"), (2, T0, "travel")]
    frame = spark.createDataFrame(alerts, "account_id long, at timestamp_ntz, kind string")
    accounts = spark.createDataFrame([(1, "active", "B1")], "account_id long, status string, branch_code string")
    got = sorted(tuple(r) for r in fraud.cases_of(frame, accounts).collect())
    assert got == [
        (1, T0, T0 + 14 * day, 3, ["card_testing", "travel"], "active", "B1"),
        (1, T0 + 22 * day, T0 + 22 * day, 1, ["travel"], "active", "B1"),
        (2, T0, T0, 2, ["travel"], None, None),
    ]
    root = os.path.join(data_dir, "sf0.01")
    first, second = (sorted(map(repr, fraud.write_fraud_cases(spark, root, f"{scratch}/cases").collect())) for _ in range(2))
    assert first == second and sum(r.n_alerts for r in spark.read.parquet(f"{scratch}/cases").collect()) == fraud.fraud_alerts(spark, root).count()


def test_survival_by_hand(spark):
    lives = [("a", 5, True), ("a", 5, False), ("a", 9, True), ("a", 12, False), (None, 3, True), (None, 3, True), ("b", 4, False)]
    got = lifetime.survival(spark.createDataFrame(lives, "tier string, days int, closed boolean"), "tier").collect()
    assert {(r.tier, r.days): (r.n_at_risk, r.n_closed, round(r.survival, 9)) for r in got} == {("a", 5): (4, 1, 0.75), ("a", 9): (2, 1, 0.375), (None, 3): (2, 2, 0.0)}


def test_frequent_sets_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    baskets = [sorted({int(x) for x in draw.geometric(0.25, draw.integers(1, 8))}) for _ in range(400)]
    bought = spark.createDataFrame([(k, x) for k, b in enumerate(baskets) for x in b + b[:1]], "basket int, x long")
    got = marketing.frequent_sets(bought, ["basket"], "x", (3, 100)).collect()
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(b, n))
    want = {s: n for s, n in counts.items() if len(s) > 1 and n >= 12}
    assert {tuple(r["items"]): r.n_baskets for r in got} == want and max(map(len, want)) > 2
    for r in got:
        expected = np.prod([counts[(item,)] / 400 for item in r["items"]])
        assert abs(r.share - r.n_baskets / 400) < 1e-12 and abs(r.lift - r.share / expected) < 1e-9
    assert marketing.frequent_sets(bought.limit(0), ["basket"], "x").collect() == []


def test_reach_is_answered_from_summaries_and_days_are_added_alone(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    booked = [(r.merchant_id, r.booked_at.date(), r.account_id) for r in ledger.booked_entries(spark, root).where("merchant_id IS NOT NULL").collect()]
    as_of = dt.date(2026, 7, 1)
    exact = defaultdict(list)
    for merchant, day, account in booked:
        for period in marketing.PERIODS:
            if 0 < (as_of - day).days <= period:
                exact[merchant, period].append(account)
    marketing.write_daily_reach(spark, root, f"{scratch}/reach")
    before = spark.read.parquet(f"{scratch}/reach").count()
    marketing.write_daily_reach(spark, root, f"{scratch}/reach", ("2026-06-29", "2026-06-30"))
    summaries = spark.read.parquet(f"{scratch}/reach")
    assert summaries.count() == before
    got = {(r.merchant_id, r.period_days): (r.n_entries, r.approx_accounts) for r in marketing.merchant_reach(summaries, "2026-07-01").collect()}
    assert got.keys() == exact.keys()
    for key, accounts in exact.items():
        n = len(set(accounts))
        assert got[key][0] == len(accounts) and abs(got[key][1] - n) <= max(2, 0.08 * n)


def test_holders_are_linked_without_labels(spark):
    from tessera.plans import holders

    # Made-up people; every third has a second account, misspelt and with something missing.
    draw = np.random.default_rng(6)
    people = ["".join(draw.choice(list("abcdefghijklm"), 7)) + f" {k}" for k in range(300)]
    rows = [(k, f" {name.upper()}", f"{name}@mail", (f"Lane {k}", "Town", f"{k % 40}")) for k, name in enumerate(people)]
    rows += [(1000 + k, people[k][1] + people[k][0] + people[k][2:], None if k % 2 else f"{people[k]}@MAIL ", (f"lane {k}" if k % 2 else None, None, f"{k % 40}")) for k in range(0, 300, 3)]
    # A household shares its address, and nobody is linked over missing values.
    rows += [(2000, "Xu Yo", "xu@mail", ("Lane 1", None, "1")), (2001, None, None, None), (2002, "", " ", None)]
    frame = spark.createDataFrame(rows, "account_id long, holder_name string, email string, address struct<street: string, city: string, postcode: string>")
    found, weights = holders.link_holders(frame)
    truth = spark.createDataFrame([(k, 1000 + k) for k in range(0, 300, 3)], "account_a long, account_b long")
    quality = holders.linkage_quality(found, truth).first()
    assert quality.precision > 0.95 and quality.recall > 0.95
    bits = {(r.attribute, r.level): r.bits for r in weights.collect()}
    assert bits["email", "equal"] > 3 and bits["street", "differ"] < 0
    assert all(0.5 <= r.probability <= 1 for r in found.collect())
    assert holders.link_holders(frame.limit(0))[0].collect() == []


def test_written_reports_equal_their_jobs_also_after_a_second_run(spark, data_dir, scratch):
    from tessera.plans import balances, customers, settlement

    root = os.path.join(data_dir, "sf0.001")
    for write, job in (
        (settlement.write_reconciliation, settlement.settlement_reconciliation),
        (balances.write_break_report, balances.balance_ledger_reconciliation),
        (customers.write_account_profiles, customers.account_360),
    ):
        write(spark, root, f"{scratch}/{write.__name__}")
        assert sorted(map(repr, write(spark, root, f"{scratch}/{write.__name__}").collect())) == sorted(map(repr, job(spark, root).collect()))
    parts = ledger.write_rule_outcome(spark, root, f"{scratch}/rules")
    bad = {r.entry_id for r in parts["violations"].collect()}
    assert {r.entry_id for r in parts["quarantine"].collect()} == bad and not bad & {r.entry_id for r in parts["valid"].collect()}
    assert parts["quarantine"].count() + parts["valid"].count() == ledger.clean_ledger(spark, root).count()
