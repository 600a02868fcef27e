"""Column profiles: exact and approximate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def render_value(c: Column, dtype: T.DataType) -> Column:
    """Text form of a value: integers plain, decimals with their scale, dates
    yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss plus a fraction only when non-zero
    (trailing zeros removed), booleans false/true, strings unchanged."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micros = F.pmod(F.unix_micros(c.cast("timestamp")), F.lit(1_000_000))
        frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
        return F.when(c.isNull(), None).otherwise(
            F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.when(micros != 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")))
        )
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def exact_profile(df: DataFrame) -> DataFrame:
    """One row per column: n_rows, n_nulls, n_distinct (non-null), min_value, max_value.

    Each column is aggregated on its own so the Parquet scan reads only that column and
    the distinct count is a two-phase distributed aggregate; the results are unioned.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        parts.append(
            df.select(c).agg(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                (F.count(F.lit(1)) - F.count(c)).alias("n_nulls"),
                F.count_distinct(c).alias("n_distinct"),
                render_value(F.min(c), field.dataType).alias("min_value"),
                render_value(F.max(c), field.dataType).alias("max_value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def approx_profile(df: DataFrame, median_columns: Sequence[str], rsd: float = 0.02, accuracy: int = 10_000) -> DataFrame:
    """One row per column from a single aggregation pass: exact n_rows and n_nulls,
    HyperLogLog distinct count and, for ``median_columns``, an approximate median
    (rank error about 1 / ``accuracy``)."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"{f.name}__n"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"{f.name}__d"))
        if f.name in median_columns:
            aggs.append(F.percentile_approx(c.cast("double"), 0.5, accuracy).alias(f"{f.name}__m"))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"{f.name}__n").alias("n_nonnull"),
            F.col(f"{f.name}__d").alias("approx_distinct"),
            (F.col(f"{f.name}__m") if f.name in median_columns else F.lit(None).cast("double")).alias("approx_median"),
        )
        for f in df.schema.fields
    ]
    return one.select("n_rows", F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name",
        "n_rows",
        (F.col("n_rows") - F.col("r.n_nonnull")).alias("n_nulls"),
        F.col("r.approx_distinct").cast("long").alias("approx_distinct"),
        "r.approx_median",
    )
