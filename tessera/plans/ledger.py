"""The core-banking ledger: from the raw export feed to the clean ledger, and the feed's
data-quality reports.

The raw feed repeats whole files (identical rows) and re-sends entries with a later status.
``clean_ledger`` keeps one current row per entry; most other jobs start from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import channel
from tessera.operators.joins import lookup_join
from tessera.operators.latest import pick_per_key
from tessera.operators.profile import approx_profile, exact_profile
from tessera.operators.ranking import bucketed_previous
from tessera.sources.tables import SCHEMAS, Tables

LEDGER_COLUMNS = [f.name for f in SCHEMAS["ledger_entries"].fields]
# The entry columns most analytics need; the free-text and feed-bookkeeping columns are
# left out so that they are neither scanned nor shuffled.
ENTRY_CORE = ["entry_id", "account_id", "merchant_id", "booked_at", "amount", "currency", "channel", "status"]


def clean_ledger_from(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per entry_id: its latest version (greatest ingested_at, then source_file,
    then line_no), with ``versions`` = number of distinct rows of that entry.

    One shuffle on entry_id serves both steps: identical reloaded rows are dropped inside
    the entry's partition and the survivor is picked by a grouped max over a struct.
    ``columns`` limits the carried columns (default: all). Spark cannot prune fields of
    the picked struct by itself, so jobs that need a few columns name them here and the
    scan and shuffle carry only those.
    """
    distinct_rows = raw.repartition("entry_id").dropDuplicates()
    return pick_per_key(
        distinct_rows,
        ["entry_id"],
        ["ingested_at", "source_file", "line_no"],
        pick="max",
        columns=list(columns or LEDGER_COLUMNS),
        extra_aggs=[F.count(F.lit(1)).alias("versions")],
    )


def clean_ledger(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return clean_ledger_from(Tables(spark, root).ledger_entries, columns)


def booked_entries(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Booked entries of the clean ledger (status exactly 'booked'), optionally only
    ``columns`` of them."""
    if columns is None:
        return clean_ledger(spark, root).where(F.col("status") == "booked")
    cols = list(dict.fromkeys([*columns, "status"]))
    return clean_ledger(spark, root, cols).where(F.col("status") == "booked").select(*columns)


def ledger_entry_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The clean ledger: every ledger column unchanged plus ``versions``."""
    return clean_ledger(spark, root)


def write_clean_ledger(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the clean ledger to ``out_path`` (replacing it) and return the written table.

    The result depends only on the input, so a rerun writes the same table.
    """
    clean_ledger(spark, root).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def ledger_month_extract(spark: SparkSession, root: str, month: str = "2025-06") -> DataFrame:
    """Raw ledger rows booked in one calendar month, repeats included, six columns.

    The month is a half-open timestamp range on booked_at, which Parquet can push down
    as min/max statistics filters.
    """
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    end = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00")) + F.expr("INTERVAL 1 MONTH")
    raw = Tables(spark, root).ledger_entries
    return raw.where((F.col("booked_at") >= start) & (F.col("booked_at") < end)).select(
        "entry_id", "account_id", "booked_at", "amount", "currency", "status"
    )


def with_booking_month(df: DataFrame) -> DataFrame:
    return df.withColumn("booking_month", F.date_format("booked_at", "yyyy-MM"))


def write_by_booking_month(df: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Write ledger rows partitioned by booking_month.

    With ``months`` given, only those are replaced, also by nothing when they have no rows now;
    other months on disk stay as they are. Large months are written by several tasks.
    """
    out = with_booking_month(df)
    if months is None:
        # Static: months that have no rows any more go too, whatever the session says.
        whole = out.hint("rebalance", "booking_month").write.mode("overwrite").option("partitionOverwriteMode", "static")
        whole.partitionBy("booking_month").parquet(path)
        return
    for month in months:
        out.where(F.col("booking_month") == month).drop("booking_month").write.mode("overwrite").parquet(f"{path}/booking_month={month}")


def read_by_booking_month(spark: SparkSession, path: str) -> DataFrame:
    schema = SCHEMAS["ledger_entries"]
    cols = [f.name for f in schema.fields] + ["versions", "booking_month"]
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumn("booking_month", F.col("booking_month").cast("string")).select(*cols)


def ledger_month_partition_write(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the clean ledger partitioned by booking month and read it back."""
    from tessera.session import scratch_path

    path = out_path or scratch_path(spark, "ledger_by_month")
    write_by_booking_month(clean_ledger(spark, root), path)
    return read_by_booking_month(spark, path)


# Rule name and the condition an entry must satisfy; a null condition counts as broken.
LEDGER_RULES = {
    "amount_nonzero": "amount <> 0",
    "currency_code": "length(currency) = 3 AND currency RLIKE '^[A-Z][A-Z][A-Z]'",
    "channel_known": "lower(trim(channel)) IN ('card_pos', 'card_online', 'transfer', 'direct_debit', 'atm', 'fee', 'interest')",
    "card_has_merchant": "CASE WHEN lower(trim(channel)) IN ('card_pos', 'card_online') THEN merchant_id IS NOT NULL "
    "WHEN lower(trim(channel)) IS NULL THEN NULL ELSE TRUE END",
    "merchant_known": "merchant_id IS NULL OR _merchant_found",
    "value_date_order": "value_date IS NULL OR value_date >= to_date(booked_at)",
    "status_value_date": "CASE WHEN status = 'pending' THEN value_date IS NULL "
    "WHEN status IN ('booked', 'reversed') THEN value_date IS NOT NULL ELSE TRUE END",
    "arrival_order": "ingested_at >= booked_at",
}


def rule_violations(df: DataFrame, rules: dict[str, str], key: str) -> DataFrame:
    """One row per ``key`` and broken rule. Each rule is a SQL predicate over ``df``; a
    rule evaluating to false or null is broken. Evaluated in one pass: the broken rule
    names are gathered into an array and exploded."""
    broken = F.filter(
        F.array(*[F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(None)).otherwise(F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    return df.select(F.col(key), F.explode(broken).alias("rule"))


def _ledger_with_merchant_flag(spark: SparkSession, root: str) -> DataFrame:
    merchants = Tables(spark, root).merchants.select("merchant_id").distinct().withColumn("_merchant_found", F.lit(True))
    return lookup_join(clean_ledger(spark, root), merchants, "merchant_id", "entry_id").withColumn(
        "_merchant_found", F.coalesce("_merchant_found", F.lit(False))
    )


def ledger_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every broken rule of every clean ledger entry."""
    return rule_violations(_ledger_with_merchant_flag(spark, root), LEDGER_RULES, "entry_id")


def write_rule_outcome(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the violations table and split the clean ledger into valid and quarantined
    entries (any violation quarantines the entry)."""
    violations = ledger_rule_violations(spark, root)
    violations.write.mode("overwrite").parquet(f"{out_dir}/violations")
    written = spark.read.parquet(f"{out_dir}/violations")
    bad_ids = written.select("entry_id").distinct()
    clean = clean_ledger(spark, root)
    clean.join(bad_ids, "entry_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/valid")
    clean.join(bad_ids, "entry_id", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {
        "violations": written,
        "valid": spark.read.parquet(f"{out_dir}/valid"),
        "quarantine": spark.read.parquet(f"{out_dir}/quarantine"),
    }


def duplicate_entry_report(spark: SparkSession, root: str) -> DataFrame:
    """Entries delivered more than once: exact reloads versus changed versions.

    Two grouped passes keyed on entry_id: distinct rows per entry first (partially
    aggregated), then per entry. Both shuffles hash on entry_id, so the second reuses
    the first's partitioning.
    """
    raw = Tables(spark, root).ledger_entries
    per_row = raw.repartition("entry_id").groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    final = F.max(F.struct("ingested_at", "source_file", "line_no", "status"))
    return (
        per_row.groupBy("entry_id")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            (F.count_distinct("amount") > 1).alias("amount_changed"),
            final.alias("_final"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "entry_id",
            "n_rows",
            "n_versions",
            (F.col("n_rows") - F.col("n_versions")).alias("n_exact_copies"),
            "statuses",
            "first_ingested_at",
            "last_ingested_at",
            "amount_changed",
            F.col("_final.status").alias("final_status"),
        )
    )


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per booking day: entries, entries first arriving more than 48 hours late, worst delay."""
    raw = Tables(spark, root).ledger_entries.select("entry_id", "ingested_at", "source_file", "line_no", "booked_at")
    first = pick_per_key(raw, ["entry_id"], ["ingested_at", "source_file", "line_no"], pick="min")
    delay = (F.unix_micros(F.col("ingested_at").cast("timestamp")) - F.unix_micros(F.col("booked_at").cast("timestamp"))) / 3.6e9
    return (
        first.withColumn("delay_hours", delay)
        .groupBy(F.to_date("booked_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count(F.when(F.col("delay_hours") > 48, 1)).alias("n_late"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
        .select("day", "n_entries", "n_late", (F.col("n_late") / F.col("n_entries")).alias("late_share"), "max_delay_hours")
    )


def entry_sequence_gaps(spark: SparkSession, root: str, lines_per_bucket: int = 1 << 16) -> DataFrame:
    """Ranges of line numbers missing from each export file (line 1 is the header).

    Distinct line numbers per file, each paired with the previous present line: a jump
    of more than one is a gap. The pairing runs per file and block of
    ``lines_per_bucket`` line numbers, with the last line of the previous block carried
    in, so one very large file is spread over many tasks.
    """
    lines = Tables(spark, root).ledger_entries.select("source_file", "line_no").distinct()
    # A virtual line 1 makes a gap that starts at line 2 visible.
    starts = lines.select("source_file").distinct().withColumn("line_no", F.lit(1))
    present = lines.where(F.col("line_no") > 1).unionByName(starts)
    block = F.floor(F.col("line_no") / F.lit(int(lines_per_bucket)))
    paired = bucketed_previous(present, ["source_file"], block, ["line_no"], [])
    prev = F.col("_prev.line_no")
    return paired.where(F.col("line_no") - prev > 1).select(
        "source_file",
        (prev + 1).cast("int").alias("gap_from"),
        (F.col("line_no") - 1).cast("int").alias("gap_to"),
        (F.col("line_no") - prev - 1).cast("int").alias("n_missing"),
    )


def ledger_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows, nulls, distinct count, minimum and maximum of every raw ledger column."""
    return exact_profile(Tables(spark, root).ledger_entries)


# Numeric ledger columns that get an approximate median in the fast profile.
APPROX_MEDIAN_COLUMNS = ("entry_id", "account_id", "merchant_id", "amount", "line_no")


def approx_ledger_profile(spark: SparkSession, root: str) -> DataFrame:
    """Single-pass profile with HyperLogLog distinct counts and approximate medians."""
    return approx_profile(Tables(spark, root).ledger_entries, APPROX_MEDIAN_COLUMNS)


def entry_tag_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry and non-empty comma-separated tag, with its position."""
    clean = clean_ledger(spark, root).select("entry_id", "tags")
    items = F.filter(
        F.transform(F.split(F.col("tags"), ",", -1), lambda t: F.regexp_replace(t, r"^\s+|\s+$", "")),
        lambda t: t != F.lit(""),
    )
    return clean.select("entry_id", F.posexplode(items).alias("_pos", "token")).select(
        "entry_id", (F.col("_pos") + 1).cast("int").alias("position"), "token", F.lower("token").alias("token_norm")
    )


def value_date_lag(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of business days (Mon-Fri, no holidays) from booking to value date."""
    from pyspark.sql.window import Window

    from tessera.functions.calendar import business_days_between

    booked = booked_entries(spark, root).where(F.col("value_date").isNotNull())
    per = booked.select(
        channel().alias("channel"),
        business_days_between(F.to_date("booked_at"), F.col("value_date")).alias("lag_days"),
    ).groupBy("channel", "lag_days").agg(F.count(F.lit(1)).alias("n_entries"))
    total = F.sum("n_entries").over(Window.partitionBy("channel"))
    return per.select("channel", "lag_days", "n_entries", (F.col("n_entries") / total).alias("share"))


def ledger_page_after(
    spark: SparkSession,
    root: str,
    cursor_booked_at: str = "2025-06-30 23:00:00",
    cursor_entry_id: int = 0,
    n: int = 100,
) -> DataFrame:
    """Keyset pagination: the ``n`` clean entries strictly after the cursor in
    (booked_at, entry_id) order. The page size is the feature, so the limit stays;
    Spark plans filter + limit as a per-partition top-k, never a full sort."""
    from pyspark.sql.window import Window

    t = F.to_timestamp_ntz(F.lit(cursor_booked_at))
    after = (F.col("booked_at") > t) | ((F.col("booked_at") == t) & (F.col("entry_id") > F.lit(cursor_entry_id)))
    page = clean_ledger(spark, root).where(after).orderBy("booked_at", "entry_id").limit(n)
    w = Window.orderBy("booked_at", "entry_id")
    return page.select(
        F.row_number().over(w).cast("int").alias("page_pos"), "entry_id", "account_id", "booked_at", "amount", "status"
    )


def merchants_without_entries(spark: SparkSession, root: str) -> DataFrame:
    """Merchants on file that no raw ledger row names (anti-join; null ids match nothing)."""
    t = Tables(spark, root)
    used = t.ledger_entries.select("merchant_id").where(F.col("merchant_id").isNotNull()).distinct()
    return t.merchants.join(used, "merchant_id", "left_anti").select("merchant_id", "merchant_name")



# Reference SQL (DuckDB dialect) for the clean ledger, as a CTE other reference queries reuse.
CLEAN_LEDGER_CTE = """
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY entry_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn,
           COUNT(*) OVER (PARTITION BY entry_id) AS versions
    FROM (SELECT DISTINCT * FROM ledger_entries)
  ) WHERE rn = 1
),
booked AS (SELECT * FROM clean WHERE status = 'booked')
"""

LEDGER_ENTRY_DEDUP_SQL = "WITH " + CLEAN_LEDGER_CTE + " SELECT * FROM clean"

LATE_ARRIVALS_REPORT_SQL = """
WITH first AS (
  SELECT entry_id, arg_min(booked_at, (ingested_at, source_file, line_no)) AS booked_at, MIN(ingested_at) AS first_arrival
  FROM ledger_entries GROUP BY entry_id
),
d AS (SELECT CAST(booked_at AS DATE) AS day,
             (epoch_us(first_arrival) - epoch_us(booked_at)) / 3600e6 AS delay_hours FROM first)
SELECT day, COUNT(*) AS n_entries, COUNT(*) FILTER (WHERE delay_hours > 48) AS n_late,
       COUNT(*) FILTER (WHERE delay_hours > 48) / COUNT(*) AS late_share, MAX(delay_hours) AS max_delay_hours
FROM d GROUP BY day
"""

ENTRY_SEQUENCE_GAPS_SQL = """
WITH lines AS (SELECT DISTINCT source_file, line_no FROM ledger_entries WHERE line_no > 1
               UNION SELECT DISTINCT source_file, 1 FROM ledger_entries),
n AS (SELECT source_file, line_no, LEAD(line_no) OVER (PARTITION BY source_file ORDER BY line_no) AS nxt FROM lines)
SELECT source_file, CAST(line_no + 1 AS INTEGER) AS gap_from, CAST(nxt - 1 AS INTEGER) AS gap_to,
       CAST(nxt - line_no - 1 AS INTEGER) AS n_missing
FROM n WHERE nxt - line_no > 1
"""

MERCHANTS_WITHOUT_ENTRIES_SQL = """
SELECT merchant_id, merchant_name FROM merchants m
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries l WHERE l.merchant_id = m.merchant_id)
"""
