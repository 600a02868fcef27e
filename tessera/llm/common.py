"""Readers and expressions that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The six characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
TEXT_AT_ONCE = 8 << 20  # bytes of text that a task works on together


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/pages.parquet")


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def word_count(text: str | Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that working columns cannot clash with them."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")


def lookup_spread(rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str, ways: int = 16) -> DataFrame:
    """Left join of ``rows`` to ``lookup`` (unique on ``on``) that no single key can overload.

    Rows of one key are dealt over ``ways`` partitions by the hash of ``spread_by``, and each
    lookup row is sent to all of them. Callers keep ``lookup`` to keys with several rows, so
    the copies stay few beside ``rows``.
    """
    dealt = rows.withColumn("_way", F.pmod(F.xxhash64(spread_by), F.lit(ways)).cast("int"))
    copied = lookup.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return dealt.join(copied, [*on, "_way"], "left").drop("_way")


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about TEXT_AT_ONCE bytes in their column ``text``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    turn = np.cumsum(sizes, dtype=np.int64) // TEXT_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(turn)) + 1), batch.num_rows]
    return (batch.slice(low, high - low) for low, high in zip(edges, edges[1:]) if high > low)
