"""Jobs that bring an account's data together: its profile, its state at each booking, and the
erasure of its personal data once it has been closed for long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import is_card, is_eur
from tessera.operators.joins import asof_join
from tessera.plans.accounts import account_history_scd2, current_accounts, latest_changes
from tessera.plans.enriched import ENRICHED_CTES, with_merchants
from tessera.plans.ledger import CLEAN_LEDGER_CTE, clean_ledger
from tessera.session import scratch_path
from tessera.sources.tables import Tables, table_path

AS_OF = "2026-07-01 00:00:00"


def account_360(spark: SparkSession, root: str, as_of: str = AS_OF, recent_days: int = 90) -> DataFrame:
    """One profile row per current account: master data, balance, recent spend, disputes, app use.

    Every source is reduced to one row per account before it is joined.
    """
    t = Tables(spark, root)
    end = F.to_timestamp_ntz(F.lit(as_of))
    start = end - F.expr(f"INTERVAL {int(recent_days)} DAYS")

    def recent(column: str):
        return (F.col(column) >= start) & (F.col(column) < end)

    balance = t.balance_snapshots.where(F.col("snapshot_date") < end).groupBy("account_id").agg(F.max(F.struct("snapshot_date", "balance")).alias("b"))
    entries = clean_ledger(spark, root, ["entry_id", "account_id", "merchant_id", "booked_at", "amount", "currency", "channel", "status", "disputed"])
    booked = recent("booked_at") & (F.col("status") == "booked")
    card = F.coalesce(booked & is_eur() & is_card(), F.lit(False))
    ledger = entries.groupBy("account_id").agg(
        F.count_if(booked).alias("n_entries_90d"), (-F.sum(F.when(card, F.col("amount")))).alias("card_spend"), F.count_if("disputed").alias("n_disputed")
    )
    by_category = with_merchants(entries.where(card), spark, root).where(F.col("mcc_group").isNotNull()).groupBy("account_id", "mcc_group").count()
    category = by_category.groupBy("account_id").agg(F.min(F.struct(-F.col("count"), "mcc_group")).alias("top"))
    app = t.app_events.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max(F.when((F.col("event_type") == "login") & (F.col("event_time") < end), F.col("event_time"))).alias("last_login_at"),
        F.count_distinct(F.when(recent("event_time"), F.col("device_id"))).alias("n_devices_90d"),
    )
    profile = current_accounts(spark, root, ["status", "tier", "branch_code"])
    for part in (balance, ledger, category, app):
        profile = profile.join(part, "account_id", "left")
    return profile.select(
        "account_id",
        "status",
        "tier",
        "branch_code",
        F.col("b.balance").alias("balance"),
        F.coalesce("n_entries_90d", F.lit(0)).alias("n_entries_90d"),
        F.coalesce("card_spend", F.lit(0)).cast("decimal(18,2)").alias("card_spend_90d"),
        F.col("top.mcc_group").alias("top_category_90d"),
        F.coalesce("n_disputed", F.lit(0)).alias("n_disputed"),
        "last_login_at",
        F.coalesce("n_devices_90d", F.lit(0)).alias("n_devices_90d"),
    )


def write_account_profiles(spark: SparkSession, root: str, path: str, as_of: str = AS_OF) -> DataFrame:
    """Write the profile table to ``path``, replacing what is there."""
    account_360(spark, root, as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ACCOUNT_360_SQL = "WITH " + ENRICHED_CTES + """,
r AS (SELECT * FROM enriched WHERE status = 'booked' AND booked_at >= TIMESTAMP '2026-07-01' - INTERVAL 90 DAY AND booked_at < TIMESTAMP '2026-07-01'),
card AS (SELECT * FROM r WHERE upper(trim(currency)) = 'EUR' AND lower(trim(channel)) IN ('card_pos', 'card_online')),
top AS (SELECT account_id, mcc_group FROM card WHERE mcc_group IS NOT NULL GROUP BY account_id, mcc_group
        QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY COUNT(*) DESC, mcc_group) = 1),
bal AS (SELECT account_id, balance FROM balance_snapshots WHERE snapshot_date < DATE '2026-07-01'
        QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY snapshot_date DESC, balance DESC) = 1)
SELECT c.account_id, c.status, c.tier, c.branch_code, bal.balance, (SELECT COUNT(*) FROM r WHERE r.account_id = c.account_id),
       CAST(COALESCE((SELECT -SUM(amount) FROM card WHERE card.account_id = c.account_id), 0) AS DECIMAL(18,2)), top.mcc_group,
       (SELECT COUNT(*) FROM clean WHERE disputed AND clean.account_id = c.account_id),
       (SELECT MAX(event_time) FROM app_events e WHERE e.account_id = c.account_id AND event_type = 'login' AND event_time < TIMESTAMP '2026-07-01'),
       (SELECT COUNT(DISTINCT device_id) FROM app_events e WHERE e.account_id = c.account_id
          AND event_time >= TIMESTAMP '2026-07-01' - INTERVAL 90 DAY AND event_time < TIMESTAMP '2026-07-01')
FROM cur c LEFT JOIN bal USING (account_id) LEFT JOIN top USING (account_id)
"""


def ledger_account_as_booked(spark: SparkSession, root: str) -> DataFrame:
    """Each clean entry with the account attributes in force when it was booked.

    ``account_state`` tells open accounts from closed ones, those not open yet and those that the
    change feed does not know.
    """
    changes = Tables(spark, root).account_changes
    entries = clean_ledger(spark, root, ["entry_id", "account_id", "booked_at", "amount"]).select("entry_id", "account_id", "booked_at", "amount")
    attributes = ["op", "status", "tier", "branch_code"]
    decided = asof_join(
        entries, changes.select("account_id", "changed_at", "change_id", *attributes), ["account_id"], "booked_at", "changed_at", attributes, prefer=[F.col("change_id")]
    ).drop("changed_at")
    versions = account_history_scd2(spark, root).select("account_id", "valid_from", "version_no")
    dated = asof_join(decided, versions, ["account_id"], "booked_at", "valid_from", ["version_no"], prefer=[F.col("version_no")])
    known = dated.join(changes.select("account_id").distinct().withColumn("known", F.lit(True)), "account_id", "left")
    state = (
        F.when(F.col("known").isNull(), "unknown").when(F.col("op").isNull(), "not_open").when(F.col("op") == "D", "closed").otherwise("open")
    )
    is_open = F.col("account_state") == "open"
    return known.withColumn("account_state", state).select(
        "entry_id", "account_id", "booked_at", "amount", "account_state", *(F.when(is_open, F.col(c)).alias(c) for c in ("version_no", "status", "tier", "branch_code"))
    )


LEDGER_ACCOUNT_AS_BOOKED_SQL = "WITH " + CLEAN_LEDGER_CTE + """,
ch AS (SELECT DISTINCT * FROM account_changes),
o AS (SELECT *, op <> 'D' AND (LAG(op) OVER w IS NULL OR LAG(op) OVER w = 'D' OR
        (holder_name, email, iban, status, tier, branch_code, credit_limit, address) IS DISTINCT FROM
        LAG((holder_name, email, iban, status, tier, branch_code, credit_limit, address)) OVER w) AS opens
      FROM ch WINDOW w AS (PARTITION BY account_id ORDER BY changed_at, change_id)),
v AS (SELECT *, CAST(SUM(opens::INT) OVER (PARTITION BY account_id ORDER BY changed_at, change_id) AS INTEGER) AS version_no FROM o),
j AS (SELECT e.entry_id, e.account_id, e.booked_at, e.amount, v.* EXCLUDE (account_id)
      FROM clean e LEFT JOIN v ON v.account_id = e.account_id AND v.changed_at <= e.booked_at
      QUALIFY ROW_NUMBER() OVER (PARTITION BY e.entry_id ORDER BY v.changed_at DESC NULLS LAST, v.change_id DESC) = 1),
s AS (SELECT *, CASE WHEN account_id NOT IN (SELECT account_id FROM ch) THEN 'unknown' WHEN op IS NULL THEN 'not_open'
                     WHEN op = 'D' THEN 'closed' ELSE 'open' END AS state FROM j)
SELECT entry_id, account_id, booked_at, amount, state, CASE WHEN state = 'open' THEN version_no END, CASE WHEN state = 'open' THEN status END,
       CASE WHEN state = 'open' THEN tier END, CASE WHEN state = 'open' THEN branch_code END
FROM s
"""


def erase_closed_accounts(spark: SparkSession, root: str, out: str, as_of: str = AS_OF, retention_days: int = 90) -> DataFrame:
    """Write copies of the feeds below ``out`` without the personal data of long-closed accounts.

    An account is erased when its last change closed it at least ``retention_days`` before
    ``as_of``. Its changes and app events are left out; its ledger rows keep their amounts but lose
    description and tags. The tables below ``root`` are only read. Returns one row per erased account.
    """
    t = Tables(spark, root)
    limit = F.to_timestamp_ntz(F.lit(as_of)) - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    closed = latest_changes(t.account_changes, []).where((F.col("op") == "D") & (F.col("changed_at") <= limit))
    erased = closed.select("account_id", F.col("changed_at").alias("closed_at"))
    ids = erased.select("account_id")
    for name in ("account_changes", "app_events"):
        getattr(t, name).join(ids, "account_id", "left_anti").select(*getattr(t, name).columns).write.mode("overwrite").parquet(table_path(out, name))
    ledger = t.ledger_entries.join(ids.withColumn("_erased", F.lit(True)), "account_id", "left")
    blank = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in ("description", "tags")}
    ledger.withColumns(blank).select(*t.ledger_entries.columns).write.mode("overwrite").parquet(table_path(out, "ledger_entries"))
    report = erased
    for name, counted in (("account_changes", "n_changes"), ("app_events", "n_events"), ("ledger_entries", "n_entries")):
        counts = getattr(t, name).join(ids, "account_id", "left_semi").groupBy("account_id").agg(F.count(F.lit(1)).alias(counted))
        report = report.join(counts, "account_id", "left")
    return report.fillna(0, ["n_changes", "n_events", "n_entries"])


def closed_account_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erase into a fresh folder below the shared checkpoint folder and report what was erased."""
    return erase_closed_accounts(spark, root, scratch_path(spark, "erased"))


CLOSED_ACCOUNT_ERASURE_SQL = """
WITH last AS (SELECT account_id, op, changed_at FROM account_changes
              QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT account_id, changed_at, (SELECT COUNT(*) FROM account_changes c WHERE c.account_id = last.account_id),
       (SELECT COUNT(*) FROM app_events c WHERE c.account_id = last.account_id),
       (SELECT COUNT(*) FROM ledger_entries c WHERE c.account_id = last.account_id)
FROM last WHERE op = 'D' AND changed_at <= TIMESTAMP '2026-07-01' - INTERVAL 90 DAY
"""
