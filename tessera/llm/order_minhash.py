"""Document fingerprints that follow edit distance: Order MinHash."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_documents, text_or_empty

GRAM = 8  # code points of a k-mer: a power of two
SLOTS = 64  # entries of a fingerprint: a power of two
PER_SLOT = 2  # k-mers whose order each entry records
RANGES_PER_TASK = 16  # of ids: enough that hashing deals them out evenly
SLOT_BITS = SLOTS.bit_length() - 1


def _mix(values: np.ndarray) -> np.ndarray:
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    return x * np.uint64(0xD6E8FEB86659FD93)


def _kmers(text: str) -> np.ndarray:
    """A hash of each run of ``GRAM`` code points; a shorter text is one run."""
    codes = _mix(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1))
    width = 1
    while width < GRAM and len(codes) > width:
        codes = _mix(codes[:-width] * np.uint64(3) + codes[width:])
        width *= 2
    return codes


def order_minhash(text: str) -> np.ndarray:
    """Fingerprint of ``text``: ``SLOTS`` 16-bit values, 0 where no k-mer fell into a slot.

    Repeated k-mers are numbered by occurrence and hashed with their number. The hash deals them
    to slots; the ``PER_SLOT`` smallest of each slot, in text order, are hashed together.
    """
    out = np.zeros(SLOTS, dtype=np.uint16)
    if not text:
        return out
    kmers = _kmers(text)
    total = len(kmers)
    bits = np.uint64(total.bit_length())
    place = np.arange(total, dtype=np.uint64)
    grouped = np.sort((kmers >> bits << bits) | place)
    value = grouped >> bits
    starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    occurrence = np.arange(total) - np.repeat(starts, np.diff(np.append(starts, total)))
    numbered = _mix(value + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at = grouped & ((np.uint64(1) << bits) - np.uint64(1))
    ordered = np.sort((numbered >> bits << bits) | at)
    edges = np.searchsorted(ordered, np.arange(1, SLOTS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS))
    first, end = np.concatenate([[0], edges]), np.concatenate([edges, [total]])
    picks = first[:, None] + np.arange(PER_SLOT)
    there = picks < end[:, None]
    chosen = ordered[np.minimum(picks, total - 1)]
    where = np.where(there, chosen & ((np.uint64(1) << bits) - np.uint64(1)), np.uint64(2**63))
    value = np.where(there, chosen >> bits, np.uint64(0))
    value = np.take_along_axis(value, np.argsort(where, axis=1, kind="stable"), axis=1)
    code = np.zeros(SLOTS, dtype=np.uint64)
    for k in range(PER_SLOT):
        code = _mix(code * np.uint64(31) + value[:, k])
    out[:] = (code >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    out[~there[:, 0]] = 0
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1; two empty texts are alike.

    The share of equal slots is that of tuples of ``PER_SLOT`` k-mers. Its root puts it back on
    the scale of single k-mers.
    """
    used = (one != 0) | (other != 0)
    return float((one == other)[used].mean() ** (1 / PER_SLOT)) if used.any() else 1.0


def in_descending_order(docs: DataFrame, id_col: str, tasks: int) -> DataFrame:
    """Rows dealt by ranges of the id, each followed by the row that comes next after its range.

    Adds ``_range``, ``_guest`` (true for the row that belongs to the next range and is only there
    to be seen) and ``_id``, and sorts each partition by them, ids descending. Ranges start at ids
    that occur, so the guests are known before anything is sorted. The first row of all follows
    the last. Null ids come last, rows of one id in the order of a hash of their text.
    """
    ranges = RANGES_PER_TASK * tasks
    ids = docs.select(F.coalesce(F.col(id_col), F.lit(-(1 << 63))).alias("_id"))
    shares = [k / ranges for k in range(1, ranges + 1)]
    found = ids.agg(F.percentile_approx("_id", shares, F.lit(20 * ranges))).first()[0]
    starts = np.array(sorted(set(found or [])), dtype=np.int64)

    @F.pandas_udf("array<int>")
    def ranges_of(values: pd.Series) -> pd.Series:
        """The range of each id, and minus one less the range before it when the id starts one."""
        own = len(starts) - 1 - np.searchsorted(starts, values.to_numpy())
        opens = starts[len(starts) - 1 - own] == values.to_numpy()
        return pd.Series([[o, -1 - (o - 1) % len(starts)] if new else [o] for o, new in zip(own, opens)], dtype=object)

    placed = docs.withColumn("_id", F.coalesce(F.col(id_col), F.lit(-(1 << 63)))).withColumn("_in", F.explode(ranges_of("_id")))
    return (
        placed.withColumn("_guest", F.col("_in") < 0)
        .withColumn("_range", F.when(F.col("_guest"), -1 - F.col("_in")).otherwise(F.col("_in")))
        .drop("_in")
        .repartition(tasks, "_range")
        .sortWithinPartitions("_range", "_guest", F.desc("_id"), F.xxhash64("text"))
    )


def _compared_with_next(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row is written once the next one of its range has been read."""
    before = None
    for batch in batches:
        out = []
        for span, guest, own_id, text in zip(batch["_range"], batch["_guest"], batch["doc_id"], batch["text"]):
            prints = order_minhash(text)
            if before is not None and before[0] == span and not before[1]:
                _, _, last_id, last_text, last_prints = before
                moved = len(last_text) // 3
                edited = last_text[: len(last_text) - moved] + text[:moved]
                edited_prints = order_minhash(edited)
                out.append(
                    (
                        last_id,
                        len(last_text),
                        hashlib.sha256(edited.encode()).hexdigest(),
                        last_prints.tobytes().hex(),
                        edited_prints.tobytes().hex(),
                        likeness(last_prints, edited_prints),
                        likeness(last_prints, prints),
                    )
                )
            before = (span, guest, own_id, text, prints)
        if out:
            rows = pd.DataFrame(out, columns=RESULT_COLUMNS)
            yield rows.astype({"doc_id": "Int64"})


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
RESULT_COLUMNS = [column.split()[0] for column in RESULT.split(", ")]


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text has its last third replaced by the start of the next document in descending
    order of ids. The two likenesses show that the fingerprint survives an edit and tells
    different documents apart. A null text counts as empty.
    """
    docs = read_documents(spark, root).select("doc_id", text_or_empty("text").alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return in_descending_order(docs, "doc_id", tasks).mapInPandas(_compared_with_next, RESULT)
