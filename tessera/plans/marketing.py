"""Reach and joint offers of merchants, from stored daily summaries and monthly baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import month_start
from tessera.plans.ledger import booked_entries, clean_ledger_from
from tessera.session import scratch_path
from tessera.sources.tables import Tables

SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6 %
PERIODS = (7, 30, 90, 365)


def write_daily_reach(spark: SparkSession, root: str, path: str, days: tuple[str, str] | None = None) -> None:
    """Store one summary per merchant and booking day at ``path``: number of entries and a sketch of their accounts.

    A sketch has the same small size however many accounts it counts, and sketches of several days
    merge into that of the period. With ``days`` (first and last), only entries booked then are read
    and only those days are replaced; versions of an entry are expected to share its booking day.
    """
    raw = Tables(spark, root).ledger_entries
    mode = "static"
    if days:
        first, last = (F.to_timestamp_ntz(F.lit(f"{day} 00:00:00")) for day in days)
        raw, mode = raw.where((F.col("booked_at") >= first) & (F.col("booked_at") < last + F.expr("INTERVAL 1 DAY"))), "dynamic"
    booked = clean_ledger_from(raw, ["entry_id", "account_id", "merchant_id", "booked_at", "status"]).where("status = 'booked' AND merchant_id IS NOT NULL")
    summaries = booked.groupBy("merchant_id", F.to_date("booked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.hll_sketch_agg("account_id", SKETCH_BITS).alias("accounts")
    )
    by_day = summaries.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", mode)
    by_day.partitionBy("day").parquet(path)


def merchant_reach(summaries: DataFrame, as_of: str, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Entries and distinct accounts of each merchant in the last ``periods`` of days before ``as_of``."""
    age = F.date_diff(F.lit(as_of).cast("date"), "day")
    within = F.filter(F.array(*map(F.lit, sorted(periods))), lambda period: age <= period)
    recent = summaries.where((F.col("day") < F.lit(as_of).cast("date")) & (age <= max(periods)))
    merged = recent.select("merchant_id", "n_entries", "accounts", F.explode(within).alias("period_days")).groupBy("merchant_id", "period_days")
    return merged.agg(F.sum("n_entries").alias("n_entries"), F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"))


def merchant_customer_reach(spark: SparkSession, root: str, as_of: str = "2026-07-01") -> DataFrame:
    """Distinct customers per merchant over recent periods, read from daily summaries alone."""
    path = scratch_path(spark, "daily-reach")
    write_daily_reach(spark, root, path)
    return merchant_reach(spark.read.parquet(path), as_of)


def frequent_sets(bought: DataFrame, basket: Sequence[str], item: str, least_share: tuple[int, int] = (1, 100), least: int = 5) -> DataFrame:
    """Sets of two or more items that at least ``least`` baskets and a share (as a fraction) of all hold together.

    ``bought`` has a row for each ``item`` of each ``basket``; repeated rows change nothing. Items too rare on
    their own are removed first. Returns ``items`` (ascending), ``n_baskets``, ``share`` of all baskets and
    ``lift``, the share divided by what independent items would have.
    """
    held = bought.select(*basket, F.col(item).alias("item")).distinct()
    n = held.select(*basket).distinct().count()
    part, whole = least_share
    needed = max(least, -(-n * part // whole))
    # At most whole/part times the mean basket size of items can be this frequent.
    single = held.groupBy("item").agg(F.count(F.lit(1)).alias("n_single")).where(F.col("n_single") >= needed)
    trimmed = held.join(single, "item").groupBy(*basket).agg(F.collect_list("item").alias("items")).where("size(items) > 1").persist()
    try:
        support = (needed - 0.5) / max(trimmed.count(), needed)
        found = FPGrowth(itemsCol="items", minSupport=support).fit(trimmed).freqItemsets.where("size(items) > 1")
    finally:
        trimmed.unpersist()
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_baskets"))
    shares = sets.select("*", F.explode("items").alias("item")).join(single, "item").groupBy("items", "n_baskets").agg(F.product(F.col("n_single") / n).alias("expected"))
    share = F.col("n_baskets") / F.lit(n)
    return shares.select("items", "n_baskets", share.alias("share"), (share / F.col("expected")).alias("lift"))


def merchants_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of merchants that at least 1 % of the monthly baskets of accounts share."""
    paid = booked_entries(spark, root, ["entry_id", "account_id", "merchant_id", "booked_at", "amount"]).where("merchant_id IS NOT NULL AND amount < 0")
    return frequent_sets(paid.withColumn("month", month_start("booked_at")), ["account_id", "month"], "merchant_id").select(
        F.col("items").alias("merchants"), F.size("items").alias("n_merchants"), "n_baskets", "share", "lift"
    )
