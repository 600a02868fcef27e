"""Jobs that compare periods, on a made-up bank with fourteen months of regular payments."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from tessera.plans import accounts, app, balances, ledger, spend
from tessera.sources.tables import SCHEMAS
from test_small_bank import at, change, comparable, entry, snapshot

DAY = dt.date
MONTHS = [DAY(2025 + k // 12, k % 12 + 1, 10) for k in range(14)]
LEDGER = (
    # 100 at merchant 1 in the first month and 10 more in each that follows.
    [entry(k, 20, f"{day} 12:00", f"-{100 + 10 * k}.00", merchant=1) for k, day in enumerate(MONTHS)]
    + [entry(50 + k, 20, f"{MONTHS[k]} 13:00", amount, merchant=2) for k, amount in enumerate(("-150.00", "-90.00"))]
    # 25 equal transfers and one that is five standard deviations from their mean.
    + [entry(100 + k, 30, f"2025-03-{k + 1:02} 09:00", "-10.00", "transfer") for k in range(25)]
    + [entry(130, 30, "2025-03-30 09:00", "-270.00", "transfer")]
)
PAYLOADS = [
    json.dumps({"screen": "home", "app": {"ver": "1.2", "os": "x"}, "ms": "15", "amount": " 12.5 ", "ab": ["a", ""]}),
    json.dumps({"screen": 5, "ms": 7, "amount": 3, "ab": [1]}),
    '{"screen": "ho',
    None,
]
TABLES = {
    "ledger_entries": LEDGER,
    "merchants": [{"merchant_id": 1, "merchant_name": "A", "mcc": 5411, "country": "DE"}, {"merchant_id": 2, "merchant_name": "B", "mcc": 5812, "country": "DE"}],
    "mcc_groups": [
        {"group_id": 1, "mcc_from": 5800, "mcc_to": 5899, "group_name": "Food", "fee_bps": 100},
        {"group_id": 2, "mcc_from": 5411, "mcc_to": 5411, "group_name": "Grocer", "fee_bps": 55},
    ],
    "branches": [{"branch_code": "BR1", "region_name": "North"}, {"branch_code": "BR2", "region_name": "South"}],
    "account_changes": [
        change(1, 20, "I", "2025-01-01", status="active", branch_code="BR1"),
        change(2, 20, "U", "2025-02-01", status=" Active ", branch_code="BR1"),
        change(3, 20, "U", "2025-03-01", status="frozen", branch_code="BR1"),
        change(4, 20, "D", "2025-04-01"),
        change(5, 20, "I", "2025-05-01", status="active", branch_code="BR1"),
        change(6, 30, "I", "2025-01-01", status="active", branch_code="BR2"),
    ],
    "balance_snapshots": [snapshot(20, "2026-02-09", "500.00"), snapshot(20, "2026-02-10", "271.00"), snapshot(20, "2026-02-11", "271.00"), snapshot(20, "2026-02-11", "9.00")],
    "app_events": [{"event_id": k, "device_id": "a", "event_type": "login", "event_time": at("2025-05-01"), "received_at": at("2025-05-01"), "payload": p} for k, p in enumerate(PAYLOADS)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("steady"))
    for name, rows in TABLES.items():
        full = [tuple(row.get(f.name) for f in SCHEMAS[name].fields) for row in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


CASES = {
    spend.merchant_spend_trend: [(1, 14, 10.0, 100.0, 1.0)],
    spend.amount_outliers_zscore: [(130, 30, at("2025-03-30 09:00"), D("-270.00"), -20.0, 50.0, -5.0)],
    balances.balance_ledger_reconciliation: [
        (20, DAY(2026, 2, 10), D("500.00"), D("-230.00"), D("271.00"), D("1.00"), "mismatch"),
        (20, DAY(2026, 2, 11), None, D("0.00"), None, None, "ambiguous"),
    ],
    accounts.account_status_intervals: [
        (20, "active", at("2025-01-01"), at("2025-03-01"), 2, 1), (20, "frozen", at("2025-03-01"), at("2025-04-01"), 1, 3),
        (20, "active", at("2025-05-01"), None, 1, 5), (30, "active", at("2025-01-01"), None, 1, 6),
    ],
    app.event_payload_flatten: [
        (0, True, "home", "1.2", "x", 15, D("12.50"), ["a", ""]), (1, True, None, None, None, 7, D("3.00"), None), (2, False, *[None] * 6), (3, False, *[None] * 6),
    ],
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_gives_the_expected_rows(spark, root, job):
    assert comparable(job(spark, root).collect()) == comparable(CASES[job])


def test_periods_are_compared_with_the_right_one_before(spark, root):
    ranks = {(r.merchant_id, r.month): (r.month_rank, r.prev_rank, r.rank_change) for r in spend.merchant_rank_changes(spark, root).collect()}
    assert ranks[1, "2025-01"] == (2, None, None) and ranks[1, "2025-02"] == (1, 2, 1) and ranks[2, "2025-02"] == (2, 1, -1) and ranks[1, "2025-03"] == (1, 1, 0)
    years = {(r.region_name, r.month): (r.spend, r.spend_prev_year, r.yoy_change) for r in spend.yoy_monthly_spend(spark, root).collect()}
    assert years["North", DAY(2026, 1, 1)] == (D("220.00"), D("250.00"), -0.12) and years["North", DAY(2026, 2, 1)] == (D("230.00"), D("200.00"), 0.15)
    assert years["North", DAY(2025, 1, 1)][1:] == (None, None)
    changes = {(r.mcc_group, r.month): (r.prev_spend, r.change, r.pct_change) for r in spend.monthly_group_change(spark, root).collect()}
    assert changes["Grocer", "2025-02"] == (D("100.00"), D("10.00"), 0.1) and changes["Food", "2025-02"] == (D("150.00"), D("-60.00"), -0.4)


def test_page_starts_after_the_cursor(spark, root):
    page = ledger.ledger_page_after(spark, root, "2025-07-10 12:00:00", 6, n=2).collect()
    assert [(r.page_pos, r.entry_id, r.amount) for r in page] == [(1, 7, D("-170.00")), (2, 8, D("-180.00"))]
