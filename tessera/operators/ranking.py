"""Rankings, top-n per group and running measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each ``by`` group in ``order`` (which must be a total order
    for a deterministic result), numbered 1..n in ``rank_col``.

    Spark plans ``row_number() <= n`` with a partial window-group limit before the
    shuffle, so each map task forwards at most ``n`` rows per group: a group holding a
    third of the data costs no more shuffle than a small one.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def join_carry(d: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of rows to their per-key-and-bucket carry, null keys matching null keys
    as they do in a window partition."""
    c = carry.select(*[F.col(k).alias(f"_c{k}") for k in keys], *[x for x in carry.columns if x not in keys])
    cond = [d[k].eqNullSafe(c[f"_c{k}"]) for k in keys]
    return d.join(c, cond, "left").drop(*[f"_c{k}" for k in keys])


def bucketed_running(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    value: str,
    with_min: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Running sum (``_cum``), running count (``_seq``) and optionally the running minimum
    of the running sum (``_cummin``, counting the empty prefix as 0; ``_prevmin`` the same
    before the current row) of ``value`` within ``by`` in ``order``. Each column named in
    ``also`` gets its own running sum in ``_cum_<name>``.

    ``bucket`` must be monotone in ``order`` (for example the month of a timestamp that
    leads the order). Rows are windowed per ``(by, bucket)``, so a key holding a large
    share of the data is spread over its buckets; each bucket then adds the carry of all
    earlier buckets, taken from a table with one row per key and bucket.
    """
    by = list(by)
    d = df.withColumn("_bk", bucket)
    inner = Window.partitionBy(*by, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_icum", F.sum(value).over(inner)).withColumn("_iseq", F.count(F.lit(1)).over(inner))
    for i, c in enumerate(also):
        d = d.withColumn(f"_icum{i}", F.sum(c).over(inner))
    aggs = [F.sum(value).alias("_bsum"), F.count(F.lit(1)).alias("_bcnt")]
    aggs += [F.sum(c).alias(f"_bsum{i}") for i, c in enumerate(also)]
    if with_min:
        before_row = Window.partitionBy(*by, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        d = d.withColumn("_imin", F.min("_icum").over(inner)).withColumn("_iminp", F.min("_icum").over(before_row))
        aggs.append(F.min("_icum").alias("_bmin"))
    per_bucket = d.groupBy(*by, "_bk").agg(*aggs)
    before = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *by,
        "_bk",
        *([F.col("_bmin")] if with_min else []),
        F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_offn"),
        *[F.coalesce(F.sum(f"_bsum{i}").over(before), F.lit(0)).alias(f"_off{i}") for i in range(len(also))],
    )
    if with_min:
        # Lowest running sum reached in any earlier bucket: each bucket's own minimum
        # shifted by its offset, then a running minimum over earlier buckets.
        carry = carry.withColumn("_absmin", F.col("_bmin") + F.col("_off")).withColumn(
            "_pmin", F.min("_absmin").over(before)
        ).drop("_bmin", "_absmin")
    out = join_carry(d, carry, [*by, "_bk"])
    out = out.withColumn("_cum", F.col("_off") + F.col("_icum")).withColumn("_seq", F.col("_offn") + F.col("_iseq"))
    for i, c in enumerate(also):
        out = out.withColumn(f"_cum_{c}", F.col(f"_off{i}") + F.col(f"_icum{i}")).drop(f"_off{i}", f"_icum{i}")
    if with_min:
        carried = F.least(F.lit(0), F.coalesce(F.col("_pmin"), F.lit(0)))
        out = out.withColumn("_cummin", F.least(carried, F.col("_off") + F.col("_imin"))).withColumn(
            "_prevmin", F.least(carried, F.coalesce(F.col("_off") + F.col("_iminp"), carried))
        )
    return out.drop("_bk", "_icum", "_iseq", "_imin", "_iminp", "_off", "_offn", "_pmin")


def bucketed_previous(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    fields: Sequence[str],
    name: str = "_prev",
) -> DataFrame:
    """Add ``name``, a struct of the ``order`` and ``fields`` columns of the previous row
    within ``by`` in ``order`` (null on a key's first row), like ``lag`` over a window
    partitioned by ``by``.

    ``bucket`` must be monotone in ``order`` (for example the day of the timestamp that
    leads the order). The lag runs per ``(by, bucket)``, so a key holding a large share
    of the rows is spread over its buckets. The first row of a bucket takes the last row
    of the key's nearest earlier non-empty bucket, from a table with one row per key and
    bucket. ``order`` must be a total order within each key.
    """
    return _bucketed_neighbour(df, by, bucket, order, fields, name, ahead=False)


def bucketed_next(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    fields: Sequence[str],
    name: str = "_next",
) -> DataFrame:
    """Like :func:`bucketed_previous`, but the next row (``lead``) instead."""
    return _bucketed_neighbour(df, by, bucket, order, fields, name, ahead=True)


def _bucketed_neighbour(df, by, bucket, order, fields, name, ahead):
    by = list(by)
    keep = list(dict.fromkeys([*order, *fields]))
    row = F.struct(*[F.col(c) for c in keep])
    d = df.withColumn("_bk", bucket)
    if ahead:
        # Walking backwards: descending with nulls last is the exact reverse of the
        # ascending, nulls-first order, and a bucket's last row in it is its minimum.
        inner = Window.partitionBy(*by, "_bk").orderBy(*[F.col(c).desc_nulls_last() for c in order])
        edge = F.min(row)
        between = Window.partitionBy(*by).orderBy(F.col("_bk").desc_nulls_last())
    else:
        inner = Window.partitionBy(*by, "_bk").orderBy(*order)
        edge = F.max(row)
        between = Window.partitionBy(*by).orderBy("_bk")
    d = d.withColumn("_ilag", F.lag(row).over(inner))
    last = d.groupBy(*by, "_bk").agg(edge.alias("_blast"))
    carry = last.select(*by, "_bk", F.lag("_blast").over(between).alias("_carry"))
    out = join_carry(d, carry, [*by, "_bk"])
    return out.withColumn(name, F.coalesce(F.col("_ilag"), F.col("_carry"))).drop("_bk", "_ilag", "_carry")


def trailing_sums(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    values: Sequence[str],
    span_seconds: int,
    bucket_seconds: int = 30 * 86_400,
) -> DataFrame:
    """Per distinct ``(by, time_col)`` instant (``_t``, microseconds since the epoch of
    ``time_col`` read as a timestamp), the sums of ``values`` and the row count (``_n``)
    over the trailing interval ``(t - span, t]``, as ``_sum_<value>`` columns. Rows
    without a time have no interval and are left out.

    Each instant contributes +v at ``t`` and -v at ``t + span`` (when it leaves the
    interval), so the trailing sum at ``t`` is the running sum of these changes up to and
    including ``t``. The changes are pre-aggregated per key and instant and summed with
    :func:`bucketed_running` over time buckets, so one busy key is never one sort.
    """
    by = list(by)
    us = F.unix_micros(F.col(time_col).cast("timestamp"))
    span = int(span_seconds) * 1_000_000
    # Per value, the sum of its non-null entries and their count: a trailing sum over only
    # nulls is null, as with SQL SUM.
    per = df.where(us.isNotNull()).groupBy(*by, us.alias("_t")).agg(
        F.count(F.lit(1)).alias("_dn"),
        *[F.coalesce(F.sum(v), F.lit(0)).alias(f"_d{i}") for i, v in enumerate(values)],
        *[F.count(v).alias(f"_c{i}") for i, v in enumerate(values)],
    )
    cols = ["_dn", *[f"_d{i}" for i in range(len(values))], *[f"_c{i}" for i in range(len(values))]]
    enter = per.select(*by, "_t", F.lit(1).alias("_e"), *cols)
    leave = per.select(*by, (F.col("_t") + F.lit(span)).alias("_t"), F.lit(0).alias("_e"), *[(-F.col(c)).alias(c) for c in cols])
    changes = enter.unionByName(leave).groupBy(*by, "_t").agg(F.max("_e").alias("_e"), *[F.sum(c).alias(c) for c in cols])
    bk = F.floor(F.col("_t") / F.lit(int(bucket_seconds) * 1_000_000))
    run = bucketed_running(changes, by, bk, ["_t"], "_dn", also=cols[1:])
    # Only instants that hold rows are reported; instants where rows only leave are not.
    return run.where(F.col("_e") == 1).select(
        *by,
        "_t",
        F.col("_cum").alias("_n"),
        *[F.when(F.col(f"_cum__c{i}") > 0, F.col(f"_cum__d{i}")).alias(f"_sum_{v}") for i, v in enumerate(values)],
    )


def grouped_median(df: DataFrame, by: str, value: str) -> DataFrame:
    """Exact median of the non-negative column ``value`` for each ``by``: columns ``by`` and ``median``.

    Equal values are counted first. The middle places are then found on running counts that are
    split by the magnitude of the values, so no task holds all values of a group.
    """
    counts = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    magnitude = F.floor(F.log2(F.lit(1.0) + F.col(value)) * 8)
    total = df.groupBy(by).agg(F.count(value).alias("_total"))
    placed = bucketed_running(counts.where(F.col(value).isNotNull()), [by], magnitude, [value], "_n").join(total, by)

    def at(place) -> Column:
        return F.max(F.when((F.col("_cum") >= place) & (F.col("_cum") - F.col("_n") < place), F.col(value)))

    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    return placed.groupBy(by).agg(((at(low) + at(high)) / 2).alias("median"))
