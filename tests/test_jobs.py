"""Bank jobs on small hand-built rows, including the odd cases the feeds carry."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.plans import accounts, app, ledger, reference
from tessera.sources.settlement import parse_lines, quarantine, trailer_check, valid_records
from tessera.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _ledger_row(entry_id, ingested, status="booked", line=2, src="f1.csv", amount="-10.00", channel="card_pos", merchant=7, value_date=None):
    import decimal

    return (entry_id, 1, merchant, T0, value_date, ingested, decimal.Decimal(amount), "EUR", channel, "x", "a,b", status, src, line, None)


def test_clean_ledger_drops_reloads_and_keeps_latest_version(spark):
    rows = [
        _ledger_row(1, T0, status="pending"),
        _ledger_row(1, T0, status="pending"),  # the same file line loaded twice
        _ledger_row(1, T0 + dt.timedelta(days=1), status="booked", src="f2.csv"),
        _ledger_row(2, T0, line=3),
        _ledger_row(2, T0, line=4, src="f0.csv"),  # same instant: greatest source_file wins
    ]
    df = spark.createDataFrame(rows, SCHEMAS["ledger_entries"])
    got = {r.entry_id: (r.status, r.source_file, r.line_no, r.versions) for r in ledger.clean_ledger_from(df).collect()}
    assert got == {1: ("booked", "f2.csv", 2, 2), 2: ("booked", "f1.csv", 3, 2)}


def test_rule_violations_null_channel_breaks_two_rules(spark):
    rows = [
        _ledger_row(1, T0 + dt.timedelta(hours=1), channel=None, value_date=T0.date()),
        _ledger_row(2, T0 - dt.timedelta(hours=1), channel="CARD_POS ", merchant=None, amount="0.00"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["ledger_entries"]).withColumn("_merchant_found", F.lit(True))
    got = sorted((r.entry_id, r.rule) for r in ledger.rule_violations(df, ledger.LEDGER_RULES, "entry_id").collect())
    assert got == [
        (1, "card_has_merchant"), (1, "channel_known"),
        (2, "amount_nonzero"), (2, "arrival_order"), (2, "card_has_merchant"), (2, "status_value_date"),
    ]


def _change(cid, acct, op, at, status="active", email="a@b.c"):
    if op == "D":
        return (cid, acct, op, at, None, None, None, None, None, None, None, None)
    return (cid, acct, op, at, "Ann Lee", email, "QX00 1234 5678 9", status, "basic", "BR1", "100", None)


def test_upsert_merge_is_idempotent_and_order_free(spark, scratch):
    ch = [
        _change(1, 10, "I", T0), _change(2, 10, "U", T0 + dt.timedelta(hours=2), status="frozen"),
        _change(3, 10, "U", T0 + dt.timedelta(hours=1), status="late"),  # committed late, dated earlier
        _change(4, 11, "I", T0), _change(5, 11, "D", T0 + dt.timedelta(hours=3)),
        _change(6, 11, "U", T0 + dt.timedelta(hours=2)),  # late update of a deleted account
        _change(7, 12, "I", T0), _change(7, 12, "I", T0),  # redelivery
    ]
    df = spark.createDataFrame(ch, SCHEMAS["account_changes"])
    want = sorted(tuple(r) for r in accounts.current_accounts_from(df).collect())
    assert [r[0] for r in want] == [10, 12] and want[0][4] == "frozen"
    state = os.path.join(scratch, "state")
    by_id = df.orderBy("change_id")
    for n, part in enumerate([by_id.where("change_id <= 3"), by_id.where("change_id > 3"), by_id.where("change_id > 3")]):
        accounts.merge_changes(state, part, min(n, 1))  # the last one is run again
    assert sorted(tuple(r) for r in accounts.current_from_state(spark, state).collect()) == want


def test_history_versions_and_incremental_refresh(spark):
    ch = [
        _change(1, 10, "I", T0), _change(2, 10, "U", T0 + dt.timedelta(hours=1)),  # no-op update
        _change(3, 10, "U", T0 + dt.timedelta(hours=2), status="frozen"),
        _change(4, 10, "D", T0 + dt.timedelta(hours=3)), _change(5, 10, "I", T0 + dt.timedelta(hours=4), status="frozen"),
    ]
    df = spark.createDataFrame(ch, SCHEMAS["account_changes"])
    full = accounts.account_history_from(df)
    got = [(r.version_no, r.status, r.valid_to, r.opened_by) for r in full.orderBy("version_no").collect()]
    assert got == [(1, "active", T0 + dt.timedelta(hours=2), 1), (2, "frozen", T0 + dt.timedelta(hours=3), 3), (3, "frozen", None, 5)]
    first = df.where("change_id <= 3")
    hist, log = accounts.refresh_history(accounts.account_history_from(first), first, df.where("change_id > 3"))
    assert sorted(tuple(r) for r in hist.collect()) == sorted(tuple(r) for r in full.collect())
    assert hist.where("is_current").count() == 1


def test_credit_limit_parsing(spark):
    cases = [("2500.00", 2500, "parsed"), ("2500", 2500, "parsed"), ("2,500.00", 2500, "parsed"), ("2500,00", 2500, "parsed"),
             (" n/a", 0, "defaulted"), ("", 0, "missing"), (None, 0, "missing"), ("-5", 0, "defaulted"), (" 12.5 ", 12.5, "parsed"),
             ("1,5", 1.5, "parsed"), ("12,34,567", 0, "defaulted")]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "t string")
    amount, how = accounts.parse_credit_limit(F.col("t"))
    got = [(float(r.a), r.h) for r in df.select(amount.alias("a"), how.alias("h")).collect()]
    assert got == [(float(a), h) for _, a, h in cases]


def test_masking(spark):
    # Made-up personal data for the test.
    df = spark.createDataFrame([(" Ann.Lee@Mail.Example ", "QX00 1234 5678 9", "ann  marie lee"), ("no-at", "QX1", None), (None, None, "")],
                               "email string, iban string, name string")
    got = [tuple(r) for r in df.select(accounts.mask_email(F.col("email")), accounts.mask_iban(F.col("iban")), accounts.initials(F.col("name"))).collect()]
    assert got == [("a***@mail.example", "QX00*****6789", "AML"),
                   (None, None, None), (None, None, "")]


def test_settlement_parsing_and_quarantine(spark):
    # Made-up settlement file lines, with the kinds of damage the files carry.
    lines = [
        ("f", 1, "﻿H|20250104|7100|v2"),
        ("f", 2, " d|100|7|14.50|eur|2025-04-13T13:21:52|244043 \r"),
        ("f", 3, "D|101|7|63,03|EUR|2025-02-19T18:26:15|230765"),
        ("f", 4, "D|ref102|7|1.00|EUR|2025-02-19T18:26:15|1"),
        ("f", 5, "D|103|7|1.00|EUR|2025-02-30T18:26:15|1"),
        ("f", 6, "D|104|7|1.00|EUR"),
        ("f", 7, ""),
        ("f", 8, "X|1"),
        ("f", 9, "T|1|14.50"),
        ("g", 1, "T|5"),
        ("g", 2, "D"),
    ]
    df = spark.createDataFrame(lines, SCHEMAS["settlement_lines"])
    parsed = parse_lines(df)
    recs = valid_records(parsed).collect()
    assert [(r.line_no, r.entry_id, str(r.amount), r.currency) for r in recs] == [(2, 100, "14.50", "EUR")]
    bad = {r.line_no: r.reason for r in quarantine(parsed).where("file_name = 'f'").collect()}
    assert bad == {3: "bad_amount", 4: "bad_entry_id", 5: "bad_settled_at", 6: "field_count", 8: "unknown_record_type"}
    check = {r.file_name: r.balanced for r in trailer_check(parsed).collect()}
    assert check == {"f": True, "g": False}


def test_payload_parsing(spark):
    # Made-up app payloads: valid, numbers as text, truncated JSON, not an object, null.
    rows = [
        (1, '{"screen": "home", "app": {"ver": "5.2.0", "os": "ios"}, "ms": "2723", "amount": "12.50", "ab": ["b1", "dark"]}'),
        (2, '{"screen": 5, "ms": 12.5, "amount": 3, "ab": [1, 2]}'),
        (3, '{"screen": "home"'),
        (4, '[1, 2]'),
        (5, None),
        (6, r'{"a": 12.50, "b":1e2, "c": "say \"1.0\", \\ 2", "d": {"x": [1.0, {"7": "8.0"}], "y": -0.10}, "e": true, "f": null}'),
    ]
    ev = spark.createDataFrame([(i, "dev", None, "view", T0, T0, None, p, None) for i, p in rows], SCHEMAS["app_events"])
    kv = app.payload_entries(ev)
    got = {(r.event_id, r.key): (r.value_type, r.value_text) for r in kv.collect()}
    assert got[(1, "app")] == ("object", '{"ver":"5.2.0","os":"ios"}')
    assert got[(1, "ms")] == ("string", "2723")
    assert got[(2, "ms")] == ("number", "12.5")
    assert got[(2, "ab")] == ("array", "[1,2]")
    assert got[(6, "a")] == ("number", "12.50") and got[(6, "b")] == ("number", "1e2") and got[(6, "c")] == ("string", 'say "1.0", \\ 2')
    assert got[(6, "d")] == ("object", '{"x":[1.0,{"7":"8.0"}],"y":-0.10}') and got[(6, "e")] == ("boolean", "true") and got[(6, "f")] == ("null", None)
    assert {k[0] for k in got} == {1, 2, 6}


def test_deletion_variants_find_every_close_pair(spark):
    import itertools

    names = ["store", "stor", "sotre", "stoer", "shop", "stores", "st", "", "ab", "ba", "abc", "café", "cafe"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    v = df.select("n", F.explode(reference.deletion_variants(F.col("n"), 2)).alias("v"))
    a, b = v.alias("a"), v.alias("b")
    cand = {(r.x, r.y) for r in a.join(b, (F.col("a.v") == F.col("b.v")) & (F.col("a.n") < F.col("b.n")))
            .select(F.col("a.n").alias("x"), F.col("b.n").alias("y")).distinct().collect()}

    def lev(s, t):
        prev = list(range(len(t) + 1))
        for i, cs in enumerate(s, 1):
            cur = [i]
            for j, ct in enumerate(t, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (cs != ct)))
            prev = cur
        return prev[-1]

    close = {(x, y) for x, y in itertools.combinations(sorted(names), 2) if lev(x, y) <= 2}
    assert close <= cand


def test_sessions_match_brute_force(spark):
    import random

    rnd = random.Random(17)
    t0 = dt.datetime(2025, 3, 1, 22, 0)
    rows = []
    for i in range(250):
        t = t0 + dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 90]) * rnd.randint(0, 12))
        rows.append((i, rnd.choice(["d1", "d2", "d3"]), t, rnd.choice(["login", "view"])))
    # Same instant twice on one device, a gap of exactly 30 minutes and a row without a time.
    rows += [(500, "d1", t0, "login"), (501, "d4", t0, "view"), (502, "d4", t0 + dt.timedelta(minutes=30), "view")]
    rows.append((503, "d2", None, "login"))
    df = spark.createDataFrame(rows, "event_id long, device_id string, event_time timestamp_ntz, event_type string")
    got = [(r.device_id, r.session_start, r.last_event_at, r.n_events, r.n_logins) for r in app.sessions(df).collect()]
    want = []
    gap = dt.timedelta(minutes=30)
    for d in sorted({r[1] for r in rows}):
        ordered = sorted((r for r in rows if r[1] == d), key=lambda r: (r[2] is not None, r[2] or t0, r[0]))
        cur, prev = [], None
        groups = []
        for r in ordered:
            if prev is None or prev[2] is None or r[2] is None or prev[2] + gap <= r[2]:
                cur = []
                groups.append(cur)
            cur.append(r)
            prev = r
        for g in groups:
            times = [r[2] for r in g if r[2] is not None]
            want.append((d, min(times) if times else None, max(times) if times else None, len(g),
                         sum(1 for r in g if r[3] == "login")))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _brute_history(rows):
    out = []
    for acct in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == acct), key=lambda r: (r[3] is not None, r[3] or T0, r[0]))
        opens = []
        for i, r in enumerate(ordered):
            prev = ordered[i - 1] if i else None
            changed = prev is None or prev[2] is None or prev[2] == "D" or prev[4:] != r[4:]
            opens.append(r[2] is not None and r[2] != "D" and changed)
        bound = [o or r[2] == "D" for o, r in zip(opens, ordered)]
        n = 0
        for i, r in enumerate(ordered):
            if not opens[i]:
                continue
            n += 1
            later = [s[3] for s, b in zip(ordered[i + 1:], bound[i + 1:]) if b and s[3] is not None]
            out.append((acct, n, r[3], later[0] if later else None, r[0]))
    return sorted(out, key=repr)


def test_history_matches_brute_force_with_untimed_changes(spark):
    import random

    rnd = random.Random(23)
    rows = []
    for cid in range(1, 160):
        op = rnd.choice(["I", "U", "U", "D", None])
        at = None if rnd.random() < 0.1 else T0 + dt.timedelta(hours=rnd.randint(0, 24 * 70))
        rows.append(_change(cid, rnd.choice([10, 11, None]), op, at, status=rnd.choice(["active", "frozen"])))
    df = spark.createDataFrame(rows, SCHEMAS["account_changes"])
    got = [(r.account_id, r.version_no, r.valid_from, r.valid_to, r.opened_by) for r in accounts.account_history_from(df).collect()]
    assert sorted(got, key=repr) == _brute_history(rows)


def test_history_and_intervals_need_few_shuffles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (accounts.account_history_scd2, accounts.account_status_intervals):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert 0 < plan.count("Exchange hashpartitioning") <= 10


def test_session_and_category_jobs_read_only_what_they_use(spark, data_dir):
    from tessera.plans import spend

    root = os.path.join(data_dir, "sf0.001")
    sessions = app.session_length_stats(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "payload" not in sessions and "timings" not in sessions
    groups = spend.monthly_group_change(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "account_changes" not in groups


def test_reporting_chain_of_many_levels(spark, tmp_path):
    levels = 20
    rows = [{"staff_id": i, "full_name": "A", "title": "B", "hired_on": dt.date(2025, 1, 1), "manager_id": i - 1 if i else None} for i in range(levels)]
    full = [tuple(row.get(f.name) for f in SCHEMAS["staff"].fields) for row in rows]
    spark.createDataFrame(full, SCHEMAS["staff"]).write.parquet(f"{tmp_path}/staff.parquet")
    got = {r.staff_id: (r.top_id, r.depth, r.chain_status, list(r.path)) for r in reference.staff_reporting_chain(spark, str(tmp_path)).collect()}
    assert got == {i: (0, i, "ok", list(range(i, -1, -1))) for i in range(levels)}
