"""Card-settlement files: raw text lines to typed records plus a quarantine.

File layout, fields separated by '|':
header  ``H|yyyymmdd|acquirer|v2``
detail  ``D|entry_id|merchant_id|amount|currency|settled_at|auth_code``
trailer ``T|detail_count|amount_total``

Parsing is a projection over (file_name, line_no, raw_line) rows, so it works the same on
a Parquet table of lines, on text files read in batch and on a file stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ["file_name", "line_no", "entry_id", "merchant_id", "amount", "currency", "settled_at", "settled_date"]


def clean_line(raw: Column) -> Column:
    """Line without a leading byte-order mark and surrounding white space / carriage returns."""
    return F.regexp_replace(raw, "^[\\s\\x{FEFF}]+|\\s+$", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every non-empty line.

    Output columns: file_name, line_no, raw_line, kind ('H', 'T', 'D' or other), the
    typed detail fields (null unless the line is a valid detail), trailer fields, and
    ``reason`` (null for valid details, headers and trailers; else why it is rejected).
    """
    t = clean_line(F.col("raw_line"))
    d = lines.withColumn("_t", t).where(F.col("_t") != "")
    f = F.split(F.col("_t"), "\\|", -1)
    d = d.withColumn("_f", f).withColumn("kind", F.upper(F.col("_f")[0]))

    def fld(i: int) -> Column:
        return F.get(F.col("_f"), i)

    n = F.size("_f")
    ts_ok = fld(5).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    settled = F.when(ts_ok, F.try_to_timestamp(fld(5), F.lit("yyyy-MM-dd'T'HH:mm:ss"))).cast("timestamp_ntz")
    entry_id = F.when(fld(1).rlike(r"^[0-9]+$"), fld(1).try_cast("bigint"))
    merchant_id = F.when(fld(2).rlike(r"^[0-9]+$"), fld(2).try_cast("bigint"))
    amount = F.when(fld(3).rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"), fld(3).try_cast("decimal(18,2)"))
    currency_ok = fld(4).rlike(r"^[A-Za-z]{3}$")
    auth_ok = fld(6).rlike(r"^[0-9]+$")
    is_detail = F.col("kind") == "D"
    reason = (
        F.when(F.col("kind").isin("H", "T"), None)
        .when(~is_detail, "unknown_record_type")
        .when(n != 7, "field_count")
        .when(entry_id.isNull(), "bad_entry_id")
        .when(merchant_id.isNull(), "bad_merchant_id")
        .when(amount.isNull(), "bad_amount")
        .when(~currency_ok, "bad_currency")
        .when(settled.isNull(), "bad_settled_at")
        .when(~auth_ok, "bad_auth_code")
    )
    d = d.withColumn("reason", reason)
    valid = is_detail & F.col("reason").isNull()
    return d.select(
        "file_name",
        "line_no",
        "raw_line",
        "kind",
        "reason",
        F.when(valid, entry_id).alias("entry_id"),
        F.when(valid, merchant_id).alias("merchant_id"),
        F.when(valid, amount).alias("amount"),
        F.when(valid, F.upper(fld(4))).alias("currency"),
        F.when(valid, settled).alias("settled_at"),
        F.when(valid, F.to_date(settled)).alias("settled_date"),
        F.when(F.col("kind") == "T", fld(1).try_cast("bigint")).alias("trailer_count"),
        F.when(F.col("kind") == "T", fld(2).try_cast("decimal(18,2)")).alias("trailer_total"),
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("kind") == "D") & F.col("reason").isNull()).select(*RECORD_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "raw_line", "reason")


def trailer_check(parsed: DataFrame) -> DataFrame:
    """Per file: the trailer's count and total against the parsed valid records."""
    recs = valid_records(parsed).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("parsed_count"), F.sum("amount").cast("decimal(18,2)").alias("parsed_total")
    )
    trailers = parsed.where(F.col("kind") == "T").groupBy("file_name").agg(
        F.max("trailer_count").alias("trailer_count"), F.max("trailer_total").alias("trailer_total")
    )
    j = trailers.join(recs, "file_name", "full")
    ok = F.col("trailer_count").eqNullSafe(F.coalesce("parsed_count", F.lit(0))) & F.col("trailer_total").eqNullSafe(
        F.coalesce("parsed_total", F.lit(0).cast("decimal(18,2)"))
    )
    return j.select("file_name", "trailer_count", "parsed_count", "trailer_total", "parsed_total", ok.alias("balanced"))
