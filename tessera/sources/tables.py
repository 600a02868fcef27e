"""Typed readers for the bank's tables.

Each table is one Parquet file (or folder) named ``<table>.parquet`` under a root folder.
Schemas are declared, not inferred, so batch and streaming reads agree and a drifting
file fails loudly instead of silently changing types. Readers only build the scan;
Catalyst pushes filters and column pruning down into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADDRESS = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postcode", T.StringType()),
])

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "merchants": T.StructType([
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("onboarded_at", T.TimestampNTZType()),
        T.StructField("risk_tier", T.StringType()),
    ]),
    "mcc_groups": T.StructType([
        T.StructField("group_id", T.IntegerType()),
        T.StructField("mcc_from", T.IntegerType()),
        T.StructField("mcc_to", T.IntegerType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("fee_bps", T.IntegerType()),
    ]),
    "branches": T.StructType([
        T.StructField("branch_code", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]),
    "staff": T.StructType([
        T.StructField("staff_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("branch_code", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("hired_on", T.DateType()),
        T.StructField("left_on", T.DateType()),
    ]),
    "ip_blocks": T.StructType([
        T.StructField("block_id", T.LongType()),
        T.StructField("ip_from", T.LongType()),
        T.StructField("ip_to", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "ledger_entries": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("value_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("disputed", T.BooleanType()),
    ]),
    "account_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("holder_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("iban", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("branch_code", T.StringType()),
        T.StructField("credit_limit", T.StringType()),
        T.StructField("address", ADDRESS),
    ]),
    "app_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("timings", T.ArrayType(T.IntegerType())),
    ]),
    "fx_rates": T.StructType([
        T.StructField("quote_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("quoted_at", T.TimestampNTZType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("source", T.StringType()),
    ]),
    "balance_snapshots": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("balance", MONEY),
        T.StructField("available", MONEY),
        T.StructField("status", T.StringType()),
    ]),
    "settlement_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw_line", T.StringType()),
    ]),
    "payment_hub_entries": T.StructType([
        T.StructField("hub_entry_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
    ]),
}

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
