"""Jobs on a small bank, made up row by row, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from tessera.plans import accounts, app, balances, enriched, fx, ledger, reference, settlement, spend
from tessera.sources.tables import SCHEMAS

DAY = dt.date


def at(text):
    return dt.datetime.fromisoformat(text)


def entry(entry_id, account, booked, amount, channel="card_pos", merchant=None, **more):
    booked = at(booked)
    return {
        "entry_id": entry_id, "account_id": account, "merchant_id": merchant, "booked_at": booked, "value_date": booked.date(),
        "ingested_at": booked + dt.timedelta(hours=1), "amount": D(amount), "currency": "EUR", "channel": channel, "status": "booked",
        "source_file": "f1", "line_no": entry_id + 1, **more,
    }


FIRST = entry(1, 10, "2025-01-10 09:00", "-10.00", merchant=1, value_date=DAY(2025, 1, 13), tags=" Food, ,Ünit,food ")
LEDGER = [
    FIRST,
    FIRST,  # its file was loaded twice
    FIRST | {"status": "pending", "amount": D("-9.00"), "ingested_at": at("2025-01-10 09:30"), "line_no": 90},
    entry(2, 10, "2025-01-20 12:00", "100.00", "transfer"),
    entry(3, 10, "2025-03-05 08:00", "-20.55", " CARD_ONLINE", merchant=1),
    entry(4, 11, "2025-01-15 10:00", "-5.00", merchant=2),
    entry(5, 11, "2025-02-01 10:00", "-7.00", merchant=2, status="pending"),
    entry(6, 12, "2025-02-02 10:00", "-1.00", None, currency="USD"),
]
EVENTS = [
    # device, type, time, account, payload, timings
    ("a", "login", "2025-05-01 10:00", 10, {"screen": "home"}, [10, 20]),
    ("a", "view_balance", "2025-05-01 10:05", 10, {"screen": 5}, [30]),
    ("a", "transfer_start", "2025-05-01 10:20", 10, None, None),
    ("a", "transfer_submit", "2025-05-01 10:49", 10, None, []),
    ("a", "login", "2025-05-01 11:19", 11, {"ms": 1}, None),  # exactly 30 minutes later: a new session
    ("b", "login", "2025-05-01 10:49", 12, None, None),
    ("b", "transfer_start", "2025-05-01 10:50", 12, None, None),
    ("c", "login", "2025-05-02 00:00", 13, {"screen": "home", "new": None}, [50, 60]),
]
MERCHANTS = [
    (1, " Café  Uno", 5411, "DE", "Berlin", at("2024-01-01"), "low"),
    (2, "cafe uno", 5812, "de ", None, at("2024-01-01"), None),
    (3, "Shop", None, "FR", None, at("2024-01-01"), None),
    (4, "Shap", 9999, "FR", None, at("2024-01-01"), None),
]
STAFF = [(1, "Ann Lee", None, "BR1"), (2, "Bo", 1, "BR1"), (3, "Abe", 2, "BR1"), (4, "Cy", 99, None), (5, "Di", 6, "BR2"), (6, "Ed", 5, "BR2")]


def change(change_id, account, op, when, **more):
    return {"change_id": change_id, "account_id": account, "op": op, "changed_at": at(when), **more}


def snapshot(account, day, balance, available=None, status="ok"):
    return {"account_id": account, "snapshot_date": DAY.fromisoformat(day), "balance": D(balance), "available": available, "status": status}


TABLES = {
    "ledger_entries": LEDGER,
    "app_events": [
        {"event_id": k, "device_id": d, "event_type": kind, "event_time": at(t), "received_at": at(t), "account_id": account,
         "payload": json.dumps(payload) if payload else None, "timings": timings}
        for k, (d, kind, t, account, payload, timings) in enumerate(EVENTS)
    ],
    "merchants": [dict(zip([f.name for f in SCHEMAS["merchants"].fields], row)) for row in MERCHANTS],
    "mcc_groups": [
        {"group_id": 1, "mcc_from": 5400, "mcc_to": 5899, "group_name": "Food", "fee_bps": 100},
        {"group_id": 2, "mcc_from": 5411, "mcc_to": 5411, "group_name": "Grocer", "fee_bps": 55},
    ],
    "branches": [{"branch_code": "BR1", "branch_name": "One", "region_name": "North"}, {"branch_code": "BR2", "branch_name": "Two", "region_name": "South"}],
    "staff": [{"staff_id": i, "full_name": name, "manager_id": boss, "branch_code": branch} for i, name, boss, branch in STAFF],
    "account_changes": [
        change(1, 10, "I", "2025-01-01", status="active", tier="basic", branch_code="BR1", credit_limit="100"),
        change(2, 11, "I", "2025-01-01", status="frozen", tier="plus", branch_code="BR2", credit_limit="n/a"),
        change(3, 12, "I", "2025-01-01", status="active"),
        change(4, 12, "D", "2025-06-01"),
    ],
    "balance_snapshots": [
        snapshot(10, "2026-06-28", "7.00"),
        snapshot(10, "2026-06-30", "-50.00", D("3.00"), "OK "),
        snapshot(11, "2026-06-29", "-1.00"),
        snapshot(11, "2026-06-30", "-1.00"),
        snapshot(12, "2026-06-29", "5.00"),
    ],
    "settlement_lines": [
        {"file_name": "s", "line_no": k, "raw_line": line}
        for k, line in enumerate(
            ["H|20250111|a|v2", "D|1|1|10.00|EUR|2025-01-11T00:00:00|5", "D|4|2|4.00|EUR|2025-01-16T00:00:00|6", "D|77|1|1.00|EUR|2025-01-16T00:00:00|7", "T|3|15.00"], 1
        )
    ],
    "fx_rates": [
        {"quote_id": k, "currency": c, "quoted_at": at(t), "rate": rate, "source": "feed_a"}
        for k, (c, t, rate) in enumerate([("USD", "2025-01-01 10:00", 2.0), ("USD", "2025-01-01 11:00", 0.0), ("GBP", "2025-01-01 09:00", 0.5)])
    ],
    "ip_blocks": [],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bank"))
    for name, rows in TABLES.items():
        full = [tuple(row.get(f.name) for f in SCHEMAS[name].fields) for row in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


JAN, FEB, MAR = DAY(2025, 1, 1), DAY(2025, 2, 1), DAY(2025, 3, 1)
MAY1, MAY2 = DAY(2025, 5, 1), DAY(2025, 5, 2)
CASES = {
    ledger.ledger_month_extract: [],
    ledger.duplicate_entry_report: [(1, 3, 2, 1, ["booked", "pending"], at("2025-01-10 09:30"), at("2025-01-10 10:00"), True, "booked")],
    ledger.entry_tag_tokens: [(1, 1, "Food", "food"), (1, 2, "Ünit", "ünit"), (1, 3, "food", "food")],
    ledger.value_date_lag: [("card_pos", 1, 1, 0.5), ("card_pos", 0, 1, 0.5), ("transfer", 0, 1, 1.0), ("card_online", 0, 1, 1.0), (None, 0, 1, 1.0)],
    ledger.ledger_page_after: [],
    accounts.credit_utilisation: [(10, "basic", D("100.00"), D("-50.00"), D("50.00"), 0.5, "high"), (11, "plus", D("0.00"), D("-1.00"), D("1.00"), None, "no_limit")],
    accounts.dormant_accounts: [(10, "active", "basic", at("2025-03-05 08:00")), (11, "frozen", "plus", at("2025-01-15 10:00"))],
    spend.account_monthly_statement: [
        (10, JAN, D("0.00"), D("100.00"), D("-10.00"), D("90.00"), 2),
        (10, FEB, D("90.00"), D("0.00"), D("0.00"), D("90.00"), 0),
        (10, MAR, D("90.00"), D("0.00"), D("-20.55"), D("69.45"), 1),
        (11, JAN, D("0.00"), D("0.00"), D("-5.00"), D("-5.00"), 1),
    ],
    spend.merchant_fee_estimate: [
        (1, JAN, 1, D("10.00"), 55, D("0.06")),
        (1, MAR, 1, D("20.55"), 55, D("0.11")),
        (2, JAN, 1, D("5.00"), 100, D("0.05")),
    ],
    spend.account_channel_pivot: [
        (10, "2025-01", D("-10.00"), None, D("100.00"), None, None, None, None),
        (10, "2025-03", None, D("-20.55"), None, None, None, None, None),
        (11, "2025-01", D("-5.00"), None, None, None, None, None, None),
    ],
    spend.merchant_rank_changes: [(1, "2025-01", D("10.00"), 1, None, None), (2, "2025-01", D("5.00"), 2, None, None), (1, "2025-03", D("20.55"), 1, None, None)],
    spend.merchant_spend_trend: [],
    spend.yoy_monthly_spend: [("North", JAN, D("10.00"), None, None), ("North", MAR, D("20.55"), None, None), ("South", JAN, D("5.00"), None, None)],
    spend.monthly_group_change: [
        ("Grocer", "2025-01", D("10.00"), None, None, None), ("Grocer", "2025-03", D("20.55"), None, None, None), ("Food", "2025-01", D("5.00"), None, None, None),
    ],
    spend.new_vs_returning_accounts: [(JAN, 2, 2, 0, 0), (FEB, 1, 1, 0, 0), (MAR, 1, 0, 1, 1)],
    spend.approx_distinct_accounts_per_merchant_day: [(1, DAY(2025, 1, 10), 1, 1), (1, DAY(2025, 3, 5), 1, 1), (2, DAY(2025, 1, 15), 1, 1)],
    spend.heavy_hitter_merchants: [(1, 2, 0.4), (2, 1, 0.2)],
    spend.amount_outliers_zscore: [],
    spend.running_balance_floored: [
        (1, 10, at("2025-01-10 09:00"), D("-10.00"), D("0.00"), 1), (2, 10, at("2025-01-20 12:00"), D("100.00"), D("100.00"), 1),
        (3, 10, at("2025-03-05 08:00"), D("-20.55"), D("79.45"), 1), (4, 11, at("2025-01-15 10:00"), D("-5.00"), D("0.00"), 1),
    ],
    app.app_funnel: [
        (MAY1, 1, "login", 2), (MAY1, 2, "view_balance", 1), (MAY1, 3, "transfer_start", 1), (MAY1, 4, "transfer_submit", 1),
        (MAY2, 1, "login", 1), (MAY2, 2, "view_balance", 0), (MAY2, 3, "transfer_start", 0), (MAY2, 4, "transfer_submit", 0),
    ],
    # Sessions of 2940, 0 and 60 seconds on the first day, one of 0 on the second.
    app.session_length_stats: [(MAY1, 3, 2, 7 / 3, 60.0, 2940.0), (MAY2, 1, 1, 1.0, 0.0, 0.0)],
    app.peak_concurrent_sessions: [(MAY1, 2, at("2025-05-01 10:49")), (MAY2, 1, at("2025-05-02 00:00"))],
    app.payload_key_drift: [
        (MAY1, "screen", 2, 2 / 3, 2, True), (MAY1, "ms", 1, 1 / 3, 1, True), (MAY2, "screen", 1, 1.0, 1, False), (MAY2, "new", 1, 1.0, 1, True),
    ],
    app.timing_position_means: [("login", 1, 2, 30.0), ("login", 2, 2, 40.0), ("view_balance", 1, 1, 30.0)],
    app.shared_device_clusters: [(10, 10, 2, 1), (11, 10, 2, 1), (12, 12, 1, 1), (13, 13, 1, 1)],
    reference.manager_headcount: [(1, 1, 2, 2), (2, 1, 1, 1), (5, 1, 1, 1), (6, 1, 1, 1)],
    reference.staff_reporting_chain: [
        (1, 1, 0, "ok", [1]), (2, 1, 1, "ok", [2, 1]), (3, 1, 2, "ok", [3, 2, 1]), (4, 4, 0, "orphan", [4]), (5, None, 1, "cycle", [5, 6]), (6, None, 1, "cycle", [6, 5]),
    ],
    reference.branch_staff_list: [("BR1", 3, "Abe; Ann Lee; Bo"), ("BR2", 2, "Di; Ed")],
    reference.merchant_name_normalize: [(1, "cafe uno", 1, 2), (2, "cafe uno", 1, 2), (3, "shop", 3, 1), (4, "shap", 4, 1)],
    reference.fuzzy_merchant_duplicates: [(1, 2, 0, "cafe uno", "cafe uno"), (3, 4, 1, "shop", "shap")],
    fx.fx_cross_rates: [
        (JAN, "EUR", "USD", 2.0), (JAN, "USD", "EUR", 0.5), (JAN, "EUR", "GBP", 0.5), (JAN, "GBP", "EUR", 2.0), (JAN, "USD", "GBP", 0.25), (JAN, "GBP", "USD", 4.0),
    ],
    balances.balance_snapshot_diff: [(10, "added", None, D("-50.00"), None), (12, "removed", D("5.00"), None, None)],
    balances.daily_balance_calendar: [
        (10, DAY(2026, 6, 28), D("7.00"), None, "ok", False), (10, DAY(2026, 6, 29), D("7.00"), None, "ok", True), (10, DAY(2026, 6, 30), D("-50.00"), D("3.00"), "ok", False),
        (11, DAY(2026, 6, 29), D("-1.00"), None, "ok", False), (11, DAY(2026, 6, 30), D("-1.00"), None, "ok", False), (12, DAY(2026, 6, 29), D("5.00"), None, "ok", False),
    ],
    balances.balance_ledger_reconciliation: [],
    settlement.settlement_reconciliation: [
        (1, D("10.00"), D("10.00"), 1, "matched"), (3, D("20.55"), None, 0, "unsettled"), (4, D("5.00"), D("4.00"), 1, "amount_mismatch"), (77, None, D("1.00"), 1, "missing_in_ledger"),
    ],
}


def comparable(rows):
    return sorted(repr([round(v, 9) if isinstance(v, float) else v for v in row]) for row in rows)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_gives_the_expected_rows(spark, root, job):
    assert comparable(job(spark, root).collect()) == comparable(CASES[job])


def test_parameters_choose_month_page_and_days(spark, root):
    assert sorted(r.entry_id for r in ledger.ledger_month_extract(spark, root, "2025-01").collect()) == [1, 1, 1, 2, 4]
    first = balances.balance_snapshot_diff(spark, root, "2026-06-28", "2026-06-30").where("account_id = 10").collect()
    assert [tuple(r) for r in first] == [(10, "changed", D("7.00"), D("-50.00"), "balance,available,status")]


def test_ledger_profile_counts_and_extremes(spark, root):
    profile = {r.column_name: tuple(r)[1:] for r in ledger.ledger_column_profile(spark, root).collect()}
    assert len(profile) == 15 and profile["amount"] == (8, 0, 7, "-20.55", "100.00")
    assert profile["merchant_id"] == (8, 2, 2, "1", "2") and profile["tags"][1] == 5
    about = {r.column_name: r for r in ledger.approx_ledger_profile(spark, root).collect()}
    assert about["merchant_id"].n_nulls == 2 and about["line_no"].approx_median in (2, 3, 4, 5) and about["tags"].approx_median is None


def test_cohorts_stay_at_one_hundred_percent_at_the_start(spark, root):
    rows = {(r.cohort, r.month_offset): (r.cohort_size, r.n_active) for r in spend.cohort_retention(spark, root).collect()}
    assert rows[(JAN, 0)] == (2, 2) and rows[(JAN, 1)] == (2, 0) and rows[(JAN, 2)] == (2, 1) and rows[(FEB, 0)] == (1, 1)
    assert len(rows) == 18 + 17 and spend.cohort_retention(spark, root, end_month="2024-11").count() == 0


def test_directory_categories_and_latest_events(spark, root):
    people = {(r.party_type, r.party_id): r.display_name for r in reference.party_directory(spark, root).collect()}
    assert len(people) == 10 and people[("merchant", 1)] == "Café  Uno" and people[("staff", 1)] == "Ann Lee"
    ranges = sorted((r.merchant_id, r.group_id or 0, r.is_narrowest) for r in enriched.merchant_mcc_group(spark, root).collect())
    assert ranges == [(1, 1, False), (1, 2, True), (2, 1, True), (3, 0, None), (4, 0, None)]
    latest = {(r.device_id, r.event_type): r.event_time for r in app.latest_device_event(spark, root).collect()}
    assert latest[("a", "login")] == at("2025-05-01 11:19") and len(latest) == 7
    values = sorted((r.account_id, r.measure, r.value) for r in balances.snapshot_unpivot(spark, root).where("account_id = 12").collect())
    assert values == [(12, "available", None), (12, "balance", D("5.00"))]


def test_quantiles_are_values_of_the_group(spark, root):
    rows = {r.mcc_group: (r.n, r.p50, r.p90, r.p99) for r in spend.approx_amount_quantiles(spark, root).collect()}
    assert rows == {"Grocer": (2, D("10.00"), D("20.55"), D("20.55")), "Food": (1, D("5.00"), D("5.00"), D("5.00"))}
