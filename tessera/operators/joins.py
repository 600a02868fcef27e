"""Joins Spark has no dedicated operator for: as-of joins and range joins.

Both are written as equi-joins plus windows so that Spark can hash-partition the work;
neither produces a Cartesian or nested-loop join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join of ``rows`` to ``lookup``, which is unique on the whole-number column ``key``.

    Spark broadcasts the lookup when its size in bytes allows. Where it has to shuffle, rows
    without a key, which match nothing, are dealt out by ``spread_by`` instead of meeting in one
    task.
    """
    dealt = F.coalesce(F.col(key), F.xxhash64(spread_by))
    named = lookup.withColumnRenamed(key, "_lookup_key")
    keyed = rows.withColumn("_key", dealt)
    return keyed.join(named, (F.col("_key") == F.col("_lookup_key")) & F.col(key).isNotNull(), "left").drop("_key", "_lookup_key")


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Integer bucket of a timestamp: whole multiples of ``seconds`` since the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col.cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("long")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    prefer: Sequence[Column] = (),
    tolerance_seconds: int | None = None,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """For every ``left`` row, the latest ``right`` row of the same ``by`` key whose
    ``right_time`` is at or before ``left_time`` (optionally no older than
    ``tolerance_seconds``). Right rows at the same instant are told apart by ``prefer``:
    the greatest tuple wins. Output: every left column, plus ``right_time`` and the
    ``payload`` columns of the match (nulls when there is none).

    Plan: left and right rows are unioned and sorted within ``(by, time bucket)``, so a hot
    key is split over its time buckets instead of landing in one task. A running
    ``last(ignorenulls)`` finds matches inside the bucket. Left rows with no earlier right
    row in their bucket take a carry-in: the last right row of any earlier bucket, found on
    a table with one row per key and bucket.
    """
    by = list(by)
    left_cols = left.columns
    n_pref = len(prefer)
    pref_names = [f"_p{i}" for i in range(n_pref)]

    r = right.select(
        *[F.col(k) for k in by],
        time_bucket(right_time, bucket_seconds).alias("_b"),
        F.col(right_time).alias("_t"),
        *[p.alias(n) for p, n in zip(prefer, pref_names)],
        *[F.col(c) for c in payload],
    ).where(F.col("_t").isNotNull())
    rstruct = F.struct(F.col("_t"), *[F.col(n) for n in pref_names], *[F.col(c) for c in payload])

    lrows = left.select(
        *[F.col(k) for k in by],
        time_bucket(left_time, bucket_seconds).alias("_b"),
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        *[F.lit(None).alias(n) for n in pref_names],
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
        F.lit(None).cast(r.select(rstruct.alias("x")).schema["x"].dataType).alias("_r"),
    )
    rrows = r.select(
        *[F.col(k) for k in by],
        "_b",
        "_t",
        F.lit(0).alias("_side"),
        *[F.col(n) for n in pref_names],
        F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"),
        rstruct.alias("_r"),
    )
    in_bucket = Window.partitionBy(*by, "_b").orderBy("_t", "_side", *pref_names).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = (
        lrows.unionByName(rrows)
        .withColumn("_m", F.last("_r", ignorenulls=True).over(in_bucket))
        .where(F.col("_side") == 1)
        .select(*by, "_b", "_l", "_m")
    )

    last_per_bucket = r.groupBy(*by, "_b").agg(F.max(rstruct).alias("_r")).withColumn("_kind", F.lit(1))
    wanted_buckets = (
        left.select(*[F.col(k) for k in by], time_bucket(left_time, bucket_seconds).alias("_b"))
        .distinct()
        .withColumn("_r", F.lit(None).cast(last_per_bucket.schema["_r"].dataType))
        .withColumn("_kind", F.lit(0))
    )
    before_bucket = Window.partitionBy(*by).orderBy("_b", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = (
        wanted_buckets.unionByName(last_per_bucket)
        .withColumn("_carry", F.last("_r", ignorenulls=True).over(before_bucket))
        .where(F.col("_kind") == 0)
        .select(*by, "_b", "_carry")
    )

    joined = matched.join(carry, on=[*by, "_b"], how="left").withColumn("_hit", F.coalesce("_m", "_carry"))
    if tolerance_seconds is not None:
        too_old = F.col("_hit._t") < F.col(f"_l.{left_time}") - F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
        joined = joined.withColumn("_hit", F.when(too_old, F.lit(None)).otherwise(F.col("_hit")))
    return joined.select(
        *[F.col(f"_l.{c}").alias(c) for c in left_cols],
        F.col("_hit._t").alias(right_time),
        *[F.col(f"_hit.{c}").alias(c) for c in payload],
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    value: str,
    lo: str,
    hi: str,
    bin_width: int,
    how: str = "inner",
) -> DataFrame:
    """Pairs of a point and every range with ``lo <= value <= hi`` (both ends inclusive).

    Ranges are cut into fixed-width bins and exploded, points are assigned their bin, and
    the two meet in an equi-join on the bin followed by the exact predicate. The bin width
    bounds the explosion: a range spans ``(hi - lo) / bin_width + 1`` bins. ``how='left'``
    keeps points without a range, with null range columns.
    """
    binned = ranges.withColumn(
        "_bin",
        F.explode(F.sequence(F.floor(F.col(lo) / bin_width).cast("long"), F.floor(F.col(hi) / bin_width).cast("long"))),
    )
    p = points.withColumn("_pbin", F.floor(F.col(value) / bin_width).cast("long"))
    cond = (p["_pbin"] == binned["_bin"]) & (p[value] >= binned[lo]) & (p[value] <= binned[hi])
    return p.join(binned, cond, how).drop("_pbin", "_bin")
