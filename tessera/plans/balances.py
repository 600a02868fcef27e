"""End-of-day balance jobs: snapshot comparison, daily calendar, unpivot and the
reconciliation of balance movements against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.latest import pick_per_key
from tessera.plans.ledger import CLEAN_LEDGER_CTE, booked_entries
from tessera.sources.tables import Tables

COMPARED = ["balance", "available", "status"]


def balance_snapshot_diff(spark: SparkSession, root: str, old_date: str = "2026-06-29", new_date: str = "2026-06-30") -> DataFrame:
    """Accounts added, removed, changed or ambiguous between two snapshot dates."""
    s = Tables(spark, root).balance_snapshots.distinct()
    old_d, new_d = F.to_date(F.lit(old_date)), F.to_date(F.lit(new_date))
    s = s.where(F.col("snapshot_date").isin(old_d, new_d))
    row = F.struct(*COMPARED)
    is_old, is_new = F.col("snapshot_date") == old_d, F.col("snapshot_date") == new_d
    g = s.groupBy("account_id").agg(
        F.count(F.when(is_old, 1)).alias("n_old"),
        F.count(F.when(is_new, 1)).alias("n_new"),
        F.max(F.when(is_old, row)).alias("o"),
        F.max(F.when(is_new, row)).alias("n"),
    )
    ambiguous = (F.col("n_old") > 1) | (F.col("n_new") > 1)
    changed_cols = F.array_join(
        F.filter(
            F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in COMPARED]),
            lambda x: x.isNotNull(),
        ),
        ",",
    )
    change = (
        F.when(ambiguous, "ambiguous")
        .when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .when(~F.col("o").eqNullSafe(F.col("n")), "changed")
    )
    return g.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "account_id",
        "change",
        F.when(~ambiguous, F.col("o.balance")).alias("old_balance"),
        F.when(~ambiguous, F.col("n.balance")).alias("new_balance"),
        F.when(F.col("change") == "changed", changed_cols).alias("changed_columns"),
    )


def daily_balance_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per account and day from its first to last snapshot, gaps carried forward."""
    s = Tables(spark, root).balance_snapshots
    best = pick_per_key(
        s.select("account_id", "snapshot_date", "balance", "available", F.lower(F.trim("status")).alias("status")),
        ["account_id", "snapshot_date"], ["balance", "available"], pick="max",
    )
    span = best.groupBy("account_id").agg(F.min("snapshot_date").alias("d0"), F.max("snapshot_date").alias("d1"))
    days = span.select("account_id", F.explode(F.sequence("d0", "d1")).alias("snapshot_date"))
    j = days.join(best, ["account_id", "snapshot_date"], "left").withColumn("filled", F.col("balance").isNull())
    upto = Window.partitionBy("account_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last(F.when(~F.col("filled"), F.struct("balance", "available", "status")), ignorenulls=True).over(upto)
    return j.withColumn("_c", carried).select(
        "account_id", "snapshot_date", F.col("_c.balance").alias("balance"), F.col("_c.available").alias("available"),
        F.col("_c.status").alias("status"), "filled",
    )


def snapshot_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Balance and available as long (measure, value) rows, nulls kept."""
    s = Tables(spark, root).balance_snapshots.distinct()
    return s.unpivot(["account_id", "snapshot_date"], ["balance", "available"], "measure", "value")


def balance_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Account-days whose balance change disagrees with booked ledger movement."""
    s = Tables(spark, root).balance_snapshots.select("account_id", "snapshot_date", "balance").distinct()
    per_day = s.groupBy("account_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("_n"), F.max("balance").alias("balance")
    )
    prev = per_day.select(
        "account_id", F.date_add("snapshot_date", 1).alias("snapshot_date"),
        F.col("_n").alias("_pn"), F.col("balance").alias("prev_balance"),
    )
    movement = (
        booked_entries(spark, root, ["account_id", "value_date", "amount"])
        .where(F.col("value_date").isNotNull())
        .groupBy("account_id", F.col("value_date").alias("snapshot_date"))
        .agg(F.sum("amount").alias("movement"))
    )
    j = per_day.join(prev, ["account_id", "snapshot_date"]).join(movement, ["account_id", "snapshot_date"], "left")
    j = j.withColumn("movement", F.coalesce("movement", F.lit(0)).cast("decimal(18,2)"))
    ambiguous = (F.col("_n") > 1) | (F.col("_pn") > 1)
    diff = (F.col("balance") - F.col("prev_balance") - F.col("movement")).cast("decimal(18,2)")
    out = j.select(
        "account_id",
        "snapshot_date",
        F.when(~ambiguous, F.col("prev_balance")).alias("prev_balance"),
        "movement",
        F.when(~ambiguous, F.col("balance")).alias("balance"),
        F.when(~ambiguous, diff).alias("difference"),
        F.when(ambiguous, "ambiguous").when(diff != 0, "mismatch").alias("outcome"),
    )
    return out.where(F.col("outcome").isNotNull())


def write_break_report(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the reconciliation breaks to ``out_path`` and return the written table."""
    balance_ledger_reconciliation(spark, root).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def account_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose end-of-day balance leaves the first one plus booked movement.

    Days with conflicting balances are skipped. Balances and movement are one row per account and
    day before they are put in order.
    """
    snapshots = Tables(spark, root).balance_snapshots.groupBy("account_id", F.col("snapshot_date").alias("day")).agg(
        F.min("balance").alias("balance"), F.max("balance").alias("_other")
    ).where("balance = _other").drop("_other")
    movement = (
        booked_entries(spark, root, ["account_id", "value_date", "amount"])
        .where(F.col("value_date").isNotNull())
        .groupBy("account_id", F.col("value_date").alias("day"))
        .agg(F.sum("amount").alias("moved"))
    )
    so_far = Window.partitionBy("account_id").orderBy("day")
    start = F.first(F.when(F.col("balance").isNotNull(), F.struct("day", "balance")), ignorenulls=True).over(so_far)
    days = snapshots.join(movement, ["account_id", "day"], "full").withColumn("start", start)
    counts = F.when(F.col("day") > F.col("start.day"), F.col("moved"))
    drift = F.col("balance") - F.col("start.balance") - F.coalesce(F.sum(counts).over(so_far), F.lit(0))
    drifts = days.withColumn("drift", drift.cast("decimal(18,2)")).where(F.col("balance").isNotNull())
    off = F.col("drift") != 0
    return drifts.groupBy("account_id").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("last_date"),
        (F.count(F.lit(1)) - 1).cast("int").alias("n_days"),
        F.count_if(off).cast("int").alias("n_drift_days"),
        F.min(F.when(off, F.col("day"))).alias("first_drift_date"),
        F.max(F.abs("drift")).alias("max_abs_drift"),
        F.max_by("drift", "day").alias("last_drift"),
    ).where("n_drift_days > 0")


ACCOUNT_BALANCE_DRIFT_SQL = "WITH " + CLEAN_LEDGER_CTE + """,
s AS (SELECT account_id, snapshot_date AS d, MIN(balance) AS b FROM balance_snapshots GROUP BY ALL HAVING COUNT(DISTINCT balance) = 1),
f AS (SELECT account_id, MIN(d) AS d0, arg_min(b, d) AS b0 FROM s GROUP BY account_id),
x AS (SELECT s.account_id, d0, d, b - b0 - COALESCE((SELECT SUM(amount) FROM booked e WHERE e.account_id = s.account_id
             AND e.value_date > d0 AND e.value_date <= d), 0) AS drift
      FROM s JOIN f USING (account_id))
SELECT account_id, d0, MAX(d), CAST(COUNT(*) - 1 AS INTEGER), CAST(COUNT(*) FILTER (WHERE drift <> 0) AS INTEGER), MIN(d) FILTER (WHERE drift <> 0),
       CAST(MAX(ABS(drift)) AS DECIMAL(18,2)), CAST(arg_max(drift, d) AS DECIMAL(18,2))
FROM x GROUP BY account_id, d0 HAVING COUNT(*) FILTER (WHERE drift <> 0) > 0
"""
