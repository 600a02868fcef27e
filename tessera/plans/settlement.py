"""Settlement ingestion and reconciliation against the clean ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import is_card
from tessera.plans.ledger import booked_entries
from tessera.sources.settlement import parse_lines, quarantine, trailer_check, valid_records
from tessera.sources.tables import Tables


def settlement_records(spark: SparkSession, root: str) -> DataFrame:
    return valid_records(parse_lines(Tables(spark, root).settlement_lines))


def ingest_settlement_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed settlement records from the raw file lines (valid detail lines only)."""
    return settlement_records(spark, root)


def write_settlement_tables(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """Write typed records partitioned by settled_date, the quarantine with reasons, and the
    per-file trailer check; return the three tables as read back."""
    parsed = parse_lines(Tables(spark, root).settlement_lines).cache()
    try:
        # Static: dates that have no records any more go too, whatever the session says.
        whole = valid_records(parsed).write.mode("overwrite").option("partitionOverwriteMode", "static")
        whole.partitionBy("settled_date").parquet(f"{out_dir}/records")
        quarantine(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        trailer_check(parsed).write.mode("overwrite").parquet(f"{out_dir}/trailer_check")
    finally:
        parsed.unpersist()
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in ("records", "quarantine", "trailer_check")}


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per entry: settled versus booked card amount, and the outcome."""
    settled = settlement_records(spark, root).groupBy("entry_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("settled_amount"), F.count(F.lit(1)).alias("settle_records")
    )
    ledger = booked_entries(spark, root, ["entry_id", "amount", "channel"]).where(is_card()).select("entry_id", (-F.col("amount")).cast("decimal(18,2)").alias("ledger_amount"))
    j = ledger.join(settled, "entry_id", "full")
    outcome = (
        F.when(F.col("ledger_amount").isNull(), "missing_in_ledger")
        .when(F.col("settled_amount").isNull(), "unsettled")
        .when(F.col("ledger_amount") == F.col("settled_amount"), "matched")
        .otherwise("amount_mismatch")
    )
    return j.select(
        "entry_id", "ledger_amount", "settled_amount", F.coalesce("settle_records", F.lit(0)).alias("settle_records"), outcome.alias("outcome")
    )


def write_reconciliation(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    settlement_reconciliation(spark, root).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
