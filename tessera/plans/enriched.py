"""The enriched ledger: clean entries joined to merchant, category range, branch and region.

Merchants, category ranges and branches are reference tables of bounded size, so their
lookups are resolved first among themselves and then broadcast (after a size check) to
the ledger, which is never shuffled for them. Current accounts grow with the customer
base and join by account_id as an ordinary shuffle join, which adaptive execution turns
into a broadcast when the runtime size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.text import is_card
from tessera.operators.joins import lookup_join, range_join
from tessera.operators.ranking import top_n
from tessera.plans.accounts import current_accounts
from tessera.plans.ledger import ENTRY_CORE, booked_entries, clean_ledger
from tessera.sources.tables import Tables

# Category codes are four digits; bins of 100 codes keep the range explosion small.
MCC_BIN = 100


def merchant_ranges(merchants: DataFrame, groups: DataFrame) -> DataFrame:
    """Every (merchant, containing category range) pair plus ``is_narrowest``; merchants
    with a null code or no containing range keep one row with null range columns."""
    pairs = range_join(
        merchants.select("merchant_id", "mcc"),
        groups.select("group_id", "group_name", "fee_bps", "mcc_from", "mcc_to"),
        "mcc",
        "mcc_from",
        "mcc_to",
        MCC_BIN,
        how="left",
    )
    w = Window.partitionBy("merchant_id").orderBy(F.col("mcc_to") - F.col("mcc_from"), "group_id")
    return pairs.withColumn(
        "is_narrowest", F.when(F.col("group_id").isNotNull(), F.row_number().over(w) == 1)
    )


def merchant_lookup(merchants: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per merchant: trimmed name, code, and its narrowest range (name, fee)."""
    narrow = merchant_ranges(merchants, groups).where(F.coalesce("is_narrowest", F.lit(True)))
    return merchants.select("merchant_id", F.trim("merchant_name").alias("merchant_name"), "mcc").join(
        narrow.select("merchant_id", "group_id", F.col("group_name").alias("mcc_group"), "fee_bps"), "merchant_id", "left"
    )


def merchant_mcc_group(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return merchant_ranges(t.merchants, t.mcc_groups).select("merchant_id", "mcc", "group_id", "group_name", "is_narrowest")


def account_regions(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts with their branch and the branch's region (null when unknown)."""
    branches = Tables(spark, root).branches.select("branch_code", "region_name")
    return current_accounts(spark, root, ["branch_code"]).select("account_id", "branch_code").join(branches, "branch_code", "left")


def with_merchants(ledger: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Entries with the name, code and category group of their merchant."""
    t = Tables(spark, root)
    lookup = merchant_lookup(t.merchants, t.mcc_groups).select("merchant_id", "merchant_name", "mcc", "mcc_group")
    return lookup_join(ledger, lookup, "merchant_id", "entry_id")


def enrich(ledger: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    return with_merchants(ledger, spark, root).join(account_regions(spark, root), "account_id", "left")


ENRICHED_COLUMNS = [
    "entry_id", "account_id", "merchant_id", "booked_at", "amount", "currency", "channel", "status",
    "merchant_name", "mcc", "mcc_group", "branch_code", "region_name",
]


def enriched_ledger(spark: SparkSession, root: str) -> DataFrame:
    return enrich(clean_ledger(spark, root, ENTRY_CORE), spark, root).select(*ENRICHED_COLUMNS)


def merchant_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Clean ledger with merchants only, for jobs that need no account attributes."""
    return with_merchants(clean_ledger(spark, root, ENTRY_CORE), spark, root)


def ledger_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each clean ledger entry with merchant, category group, branch and region."""
    return enriched_ledger(spark, root)


def top_spenders_per_region(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """For each branch region, the ``n`` accounts with the highest card spend in EUR.

    Spend is aggregated per account before any join, so the joins see one row per
    account; the per-region ranking then forwards at most ``n`` rows per region and
    map task.
    """
    card = booked_entries(spark, root, ENTRY_CORE).where(is_card() & (F.col("currency") == "EUR"))
    spend = card.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_entries"), (-F.sum("amount")).cast("decimal(18,2)").alias("total_spend")
    )
    regions = account_regions(spark, root).where(F.col("region_name").isNotNull())
    ranked = top_n(
        spend.join(regions, "account_id"), ["region_name"], [F.col("total_spend").desc(), F.col("account_id")], n, "spend_rank"
    )
    return ranked.select("region_name", "account_id", "n_entries", "total_spend", "spend_rank")


def _reference_sql():
    from tessera.plans.accounts import CURRENT_ACCOUNTS_CTE
    from tessera.plans.ledger import CLEAN_LEDGER_CTE

    return CLEAN_LEDGER_CTE, CURRENT_ACCOUNTS_CTE


# Reference SQL (DuckDB dialect): the narrowest containing category range per merchant.
NARROWEST_RANGE_CTE = """
narrow AS (
  SELECT merchant_id, group_name AS mcc_group, fee_bps FROM (
    SELECT m.merchant_id, g.group_name, g.fee_bps,
           ROW_NUMBER() OVER (PARTITION BY m.merchant_id ORDER BY g.mcc_to - g.mcc_from, g.group_id) AS rn
    FROM merchants m JOIN mcc_groups g ON m.mcc BETWEEN g.mcc_from AND g.mcc_to
  ) WHERE rn = 1
),
enriched AS (
  SELECT c.entry_id, c.account_id, c.merchant_id, c.booked_at, c.amount, c.currency, c.channel, c.status,
         trim(m.merchant_name) AS merchant_name, m.mcc, n.mcc_group, cur.branch_code, b.region_name
  FROM clean c
  LEFT JOIN merchants m ON c.merchant_id = m.merchant_id
  LEFT JOIN narrow n ON c.merchant_id = n.merchant_id
  LEFT JOIN cur ON c.account_id = cur.account_id
  LEFT JOIN branches b ON cur.branch_code = b.branch_code
)
"""

_CLEAN, _CUR = _reference_sql()
ENRICHED_CTES = _CLEAN + "," + _CUR + "," + NARROWEST_RANGE_CTE

LEDGER_ENRICHED_SQL = "WITH " + ENRICHED_CTES + " SELECT * FROM enriched"

TOP_SPENDERS_PER_REGION_SQL = "WITH " + _CLEAN + "," + _CUR + """,
spend AS (
  SELECT account_id, COUNT(*) AS n_entries, -SUM(amount) AS total_spend
  FROM booked WHERE lower(trim(channel)) IN ('card_pos', 'card_online') AND currency = 'EUR'
  GROUP BY account_id
),
ranked AS (
  SELECT b.region_name, s.account_id, s.n_entries, s.total_spend,
         ROW_NUMBER() OVER (PARTITION BY b.region_name ORDER BY s.total_spend DESC, s.account_id) AS spend_rank
  FROM spend s JOIN cur ON s.account_id = cur.account_id JOIN branches b ON cur.branch_code = b.branch_code
)
SELECT region_name, account_id, n_entries, CAST(total_spend AS DECIMAL(18,2)) AS total_spend,
       CAST(spend_rank AS INTEGER) AS spend_rank
FROM ranked WHERE spend_rank <= 3
"""
