"""Comparison of tables as bags: rows without a key, repeated ones counted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(columns: Sequence[str]) -> list[Column]:
    """128 bits over ``columns``. Nulls leave a hash unchanged, so which ones are null is hashed too."""
    nulls = reduce(lambda a, b: F.concat(a, b), [F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(f"_d{seed}") for seed in (1, 2)]


def compare_bags(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Contents of ``columns`` that the two tables hold in different numbers, with ``n_old`` and ``n_new``.

    Null equals null. Only digests and counts of all rows are shuffled. The rows behind digests whose
    counts differ are then compared in full, so two equal loads of wide rows cost little more than
    two scans.
    """

    def side(df: DataFrame, n_old: int, n_new: int) -> DataFrame:
        return df.select(*columns, F.lit(n_old).alias("n_old"), F.lit(n_new).alias("n_new"), *_digest(columns))

    both = side(old, 1, 0).unionByName(side(new, 0, 1))
    sums = [F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new")]
    differing = both.groupBy("_d1", "_d2").agg(*sums).where("n_old <> n_new").select("_d1", "_d2")
    return both.join(differing, ["_d1", "_d2"], "left_semi").groupBy(*columns).agg(*sums).where("n_old <> n_new")
