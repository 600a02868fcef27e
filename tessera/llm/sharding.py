"""Reproducible shuffle of a corpus into shards, with computable places."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import read_documents, text_or_empty

SHARDS = 24
# Ranges of hash values that are counted to number rows; the table of counts has at most this many rows.
COUNTED_RANGES = 16_384
ROUNDS = 6


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit integer hash of ``values`` under ``key``."""
    x = values + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shuffled_position(rows: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Where a seeded permutation of ``0 .. total - 1`` puts each of ``rows``.

    A Feistel network permutes the smallest even-width power of two that holds ``total``;
    results outside the range are fed in again until they fall inside (cycle walking), which
    keeps the mapping a permutation.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = [int(k) for k in _mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64), (seed * 0x9E3779B97F4A7C15) % 2**64)]
    out = np.asarray(rows, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (_mixed(right, key) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def place_of(row: int, total: int, shards: int = SHARDS, seed: int = 0) -> tuple[int, int]:
    """(shard, slot) of a global row number, without reading any data."""
    position = int(shuffled_position(np.array([row]), total, seed)[0])
    return position % shards, position // shards


def number_rows(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add gapless row numbers from 0, and the row count as ``<name>_total``.

    The order is that of a hash of ``order``, with ``order`` itself breaking ties, so it depends
    on the rows alone. Hash ranges are counted first; a row's number is the count before its
    range plus its rank inside it, and no sort sees more than one range. Rows that agree in all
    of ``order`` are interchangeable.
    """
    hashed = rows.withColumn("_h", F.xxhash64(*order)).withColumn("_range", F.pmod("_h", F.lit(COUNTED_RANGES)).cast("int"))
    counts = hashed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(everything).alias(f"{name}_total"),
    )
    inside = F.row_number().over(Window.partitionBy("_range").orderBy("_h", *order))
    # One row per counted range, so the lookup is small at any size of the input.
    return (
        hashed.withColumn("_inside", inside)
        .join(F.broadcast(before), "_range")
        .withColumn(name, F.col("_before") + F.col("_inside") - 1)
        .drop("_h", "_range", "_inside", "_before")
    )


def _position(seed: int):
    @F.pandas_udf("long")
    def position(row: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(shuffled_position(row.to_numpy(), int(total.iloc[0]), seed) if len(row) else [], dtype="int64")

    return position


def deal_into_shards(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``: a shuffled deal whose shard sizes differ by one at most.

    Only the columns of ``rows`` are shuffled, so pass ids and sizes rather than texts.
    ``place_of`` gives the same place for a row number without Spark.
    """
    position: Column = _position(seed)("row_number", "row_number_total")
    return (
        number_rows(rows, order, "row_number")
        .withColumn("_position", position)
        .withColumn("shard", F.pmod("_position", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_position") / shards).cast("long"))
        .drop("_position", "row_number_total")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document; a null text weighs its 8 bytes of framing alone."""
    text = text_or_empty("text")
    slim = read_documents(spark, root).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return deal_into_shards(slim, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
