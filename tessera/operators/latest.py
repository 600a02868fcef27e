"""Pick one deterministic row per key.

``pick_per_key`` is a grouped aggregation, not a window: the chosen row travels as a struct
whose leading fields are the ordering keys, so ``max``/``min`` of that struct is the wanted
row. Spark aggregates partially on the map side, so a key with many copies (reloaded files,
replayed events) is reduced before the shuffle instead of shipping every copy to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    pick: str = "max",
    columns: Sequence[str] | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the greatest (``pick='max'``) or smallest
    (``pick='min'``) value of the ``order`` expressions, compared left to right.

    To mix directions, negate numeric keys in ``order`` (e.g. ``-F.col('quote_id')``).
    Nulls in an ordering key rank lowest. ``columns`` limits what is carried and returned. ``extra_aggs`` are computed over the whole
    group in the same pass (for example a count of versions).
    """
    cols = list(columns or df.columns)
    packed = F.struct(
        *[_as_col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in cols if c not in keys], F.lit(True).alias("_there")).alias("_row"),
    )
    chooser = F.max(packed) if pick == "max" else F.min(packed)
    out = df.groupBy(*keys).agg(chooser.alias("_pick"), *extra_aggs)
    extra_cols = [c for c in out.columns if c not in set(keys) | {"_pick"}]
    # The grouping keys themselves are returned, so Spark knows how the result is partitioned.
    return out.select(*[F.col(c if c in keys else f"_pick._row.{c}").alias(c) for c in cols], *extra_cols)
