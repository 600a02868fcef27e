"""Jobs compared with their DuckDB reference SQL over the sf0.01 tables."""

import os

import pytest

from helpers import assert_same_rows, duck_connect, duck_rows, spark_rows
from tessera.plans import accounts, app, balances, customers, enriched, fraud, fx, ledger, lifetime, monitoring, spend

CASES = [
    (ledger.ledger_entry_dedup, ledger.LEDGER_ENTRY_DEDUP_SQL),
    (ledger.late_arrivals_report, ledger.LATE_ARRIVALS_REPORT_SQL),
    (ledger.entry_sequence_gaps, ledger.ENTRY_SEQUENCE_GAPS_SQL),
    (ledger.merchants_without_entries, ledger.MERCHANTS_WITHOUT_ENTRIES_SQL),
    (accounts.account_upsert_current, accounts.ACCOUNT_UPSERT_CURRENT_SQL),
    (enriched.ledger_enriched, enriched.LEDGER_ENRICHED_SQL),
    (enriched.top_spenders_per_region, enriched.TOP_SPENDERS_PER_REGION_SQL),
    (fx.ledger_fx_conversion, fx.LEDGER_FX_CONVERSION_SQL),
    (fx.fx_daily_ohlc, fx.FX_DAILY_OHLC_SQL),
    (app.last_app_event_before_entry, app.LAST_APP_EVENT_BEFORE_ENTRY_SQL),
    (spend.account_running_balance, spend.ACCOUNT_RUNNING_BALANCE_SQL),
    (spend.rolling_30day_spend, spend.ROLLING_30DAY_SPEND_SQL),
    (spend.merchant_pareto_abc, spend.MERCHANT_PARETO_ABC_SQL),
    (spend.first_last_entry_per_account, spend.FIRST_LAST_ENTRY_PER_ACCOUNT_SQL),
    (spend.mode_channel_per_account, spend.MODE_CHANNEL_PER_ACCOUNT_SQL),
    (spend.merchant_monthly_summary, spend.MERCHANT_MONTHLY_SUMMARY_SQL),
    (spend.retained_accounts, spend.RETAINED_ACCOUNTS_SQL),
    (spend.amount_histogram, spend.AMOUNT_HISTOGRAM_SQL),
    (spend.spend_subtotals, spend.SPEND_SUBTOTALS_SQL),
    (spend.category_spend_share, spend.CATEGORY_SPEND_SHARE_SQL),
    (spend.top_merchants_per_group, spend.TOP_MERCHANTS_PER_GROUP_SQL),
    (app.event_ip_geolocation, app.EVENT_IP_GEOLOCATION_SQL),
    (app.login_streaks, app.LOGIN_STREAKS_SQL),
    (app.daily_active_accounts, app.DAILY_ACTIVE_ACCOUNTS_SQL),
    (app.impossible_travel_logins, app.IMPOSSIBLE_TRAVEL_LOGINS_SQL),
    (accounts.account_balance_rank, accounts.ACCOUNT_BALANCE_RANK_SQL),
    (accounts.coerce_credit_limits, accounts.COERCE_CREDIT_LIMITS_SQL),
    (customers.account_360, customers.ACCOUNT_360_SQL),
    (customers.ledger_account_as_booked, customers.LEDGER_ACCOUNT_AS_BOOKED_SQL),
    (customers.closed_account_erasure, customers.CLOSED_ACCOUNT_ERASURE_SQL),
    (monitoring.merchant_dispute_rate, monitoring.MERCHANT_DISPUTE_RATE_SQL),
    (monitoring.transfer_pass_through, monitoring.TRANSFER_PASS_THROUGH_SQL),
    (monitoring.recurring_payments, monitoring.RECURRING_PAYMENTS_SQL),
    (monitoring.month_close_restatements, monitoring.MONTH_CLOSE_RESTATEMENTS_SQL),
    (monitoring.reference_integrity_report, monitoring.REFERENCE_INTEGRITY_REPORT_SQL),
    (fx.fx_quote_gaps, fx.FX_QUOTE_GAPS_SQL),
    (balances.account_balance_drift, balances.ACCOUNT_BALANCE_DRIFT_SQL),
    (app.experiment_readout, app.EXPERIMENT_READOUT_SQL),
    (accounts.cdc_out_of_order_report, accounts.CDC_OUT_OF_ORDER_REPORT_SQL),
    (fraud.card_testing_bursts, fraud.CARD_TESTING_BURSTS_SQL),
    (fraud.dormant_reactivation_watch, fraud.DORMANT_REACTIVATION_WATCH_SQL),
    (lifetime.account_survival_by_tier, lifetime.ACCOUNT_SURVIVAL_BY_TIER_SQL),
    (lifetime.customer_cash_flow_forecast, lifetime.CUSTOMER_CASH_FLOW_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, job, sql, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck_connect(root), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sequence_gaps_with_small_line_blocks(spark, data_dir, scale):
    # Blocks of seven lines make almost every pairing cross a block boundary.
    root = os.path.join(data_dir, scale)
    got = spark_rows(ledger.entry_sequence_gaps(spark, root, lines_per_bucket=7))
    assert_same_rows(got, duck_rows(duck_connect(root), ledger.ENTRY_SEQUENCE_GAPS_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cdc_report_with_small_id_blocks(spark, data_dir, scale):
    # Blocks of five change ids make the running maximum cross blocks almost everywhere.
    root = os.path.join(data_dir, scale)
    got = spark_rows(accounts.cdc_out_of_order_report(spark, root, ids_per_block=5))
    assert_same_rows(got, duck_rows(duck_connect(root), accounts.CDC_OUT_OF_ORDER_REPORT_SQL))
