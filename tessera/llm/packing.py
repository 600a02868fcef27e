"""Packing of tokenized documents into sequences of bounded length by minimum bin slack."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tessera.llm.common import read_documents, text_slices
from tessera.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4_096  # most tokens in a sequence
END_ID = 1  # follows the tokens of every document
REMEMBERED_PARTS = 500_000
LONGEST_REMEMBERED = 64

# How the tokenizer splits lower-cased Latin text; white space belongs to no part. A line feed ends a word here.
PARTS = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")
# Latin words without control characters: NFC leaves them as they are, and letters are lower-cased one by one.
LATIN = r"^[\x21-\x7E\x{A1}-\x{24F}]*$"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it is printable."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}


def _id_bytes(tokens: Iterable[int]) -> bytes:
    return np.array(tokens, "<u4").tobytes()


def _joined(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """The binary ``values`` up to each of ``ends`` as one value, from the end before."""
    _, offsets, content = values.buffers()
    at = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])] if len(values) else np.zeros(len(ends) + 1, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(at), content or pa.py_buffer(b"")])


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    The tokenizer drops white space and no token spans it, so the ids of a text are those of its
    words, and the ids of a word those of its parts. Parts seen before are looked up; the memory
    of them starts afresh when it is full. Ids are little-endian 32-bit numbers.
    """

    def __init__(self, tokenizer: str, remembered: int = REMEMBERED_PARTS):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.parts: dict[str, bytes] = {}
        self.remembered = remembered

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
            ids = _id_bytes([token.id for token in self.model.tokenize(spelled)]) if part != "\n" else b""
            if len(part) <= LONGEST_REMEMBERED:
                self.parts[part] = ids
        return ids

    def _latin_words(self, words: pa.Array) -> pa.Array:
        parts = pa.array(PARTS.findall("\n".join([*words.to_pylist(), ""]).lower()), pa.large_string())
        coded = parts.dictionary_encode()
        ids = pa.array(map(self._part, coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        return _joined(ids, np.flatnonzero(pc.equal(parts, "\n").to_numpy(zero_copy_only=False)))

    def texts(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; a null text has none."""
        if len(self.parts) >= self.remembered:
            self.parts = {}
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = words.flatten().dictionary_encode()
        latin = pc.match_substring_regex(coded.dictionary, LATIN)
        others = coded.dictionary.filter(pc.invert(latin)).to_pylist()
        encoded = pa.array([_id_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids) for word in others], pa.large_binary())
        distinct = pa.concat_arrays([self._latin_words(coded.dictionary.filter(latin)), encoded])
        # The Latin words come first in ``distinct``, then the others, each in the order of the dictionary.
        place = np.empty(len(distinct), np.int64)
        place[np.argsort(~latin.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(distinct))
        ends = np.asarray(words.offsets)[1:] - words.offsets[0].as_py()
        return _joined(distinct.take(pa.array(place).take(coded.indices)), ends)


def token_pieces(rows: DataFrame, tokenizer: str, longest: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of rows with ``id`` and ``text``, in pieces of at most ``longest`` tokens.

    ``end_id`` follows the tokens of each text, so a null or empty text has one token. Only texts
    with more tokens are cut. Returns ``id``, ``piece`` (from 0), ``start`` (tokens of the text
    before the piece), ``length`` and ``ids`` (binary, little-endian 32-bit numbers).
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for part in (part for batch in batches for part in text_slices(batch)):
            found = [(row, ids + end) for row, ids in enumerate(encoder.texts(part.column("text")).to_pylist())]
            pieces = [(row, at, ids[at : at + 4 * longest]) for row, ids in found for at in range(0, len(ids), 4 * longest)]
            row, at, ids = zip(*pieces)
            starts = np.array(at, np.int64) // 4
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(row)),
                    pa.array((starts // longest).astype(np.int32)),
                    pa.array(starts),
                    pa.array(np.fromiter(map(len, ids), np.int64) // 4),
                    pa.array(ids, pa.binary()),
                ],
                ["id", "piece", "start", "length", "ids"],
            )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return rows.select("id", "text").mapInArrow(encode, schema)


def fullest_bin(available: Mapping[int, int], capacity: int) -> dict[int, int]:
    """How often to take each length so that no other choice fills ``capacity`` further.

    ``available`` maps lengths, longest first, to how many pieces have them. The first length is
    taken for sure. Bit ``n`` of a set says that the lengths tried so far can add up to ``n``;
    shifting the set adds one more. The search ends when the bin can be full.
    """
    first = next(iter(available))
    room = capacity - first
    sums, within, steps = 1, (1 << (room + 1)) - 1, []
    for length, count in available.items():
        left = min(count - (length == first), room // length)
        copies = 1
        while left > 0 and not sums >> room:
            taken = min(copies, left)
            steps.append((length, taken, sums))
            sums |= (sums << (taken * length)) & within
            left, copies = left - taken, 2 * copies
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {first: 1}
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= taken * length
    return chosen


def plan_bins(counts: Mapping[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Bins for ``counts`` pieces of each length, in runs of bins with equal contents.

    The fullest bin is repeated for as long as there are pieces for it, so the work depends on the
    number of different lengths and not on that of pieces. A row says that the pieces of ``length``
    numbered from ``place`` on go into bins from ``bin`` on, ``copies`` to a bin, the first at ``offset``.
    """
    available = dict(sorted(((length, n) for length, n in counts.items() if n), reverse=True))
    placed = dict.fromkeys(available, 0)
    rows, bins = [], 0
    while available:
        chosen = fullest_bin(available, capacity)
        times, offset = min(available[length] // copies for length, copies in chosen.items()), 0
        for length, copies in chosen.items():
            rows.append((length, placed[length], bins, copies, offset))
            offset += length * copies
            placed[length] += times * copies
            available[length] -= times * copies
            if not available[length]:
                del available[length]
        bins += times
    return pd.DataFrame(rows, columns=["length", "place", "bin", "copies", "offset"], dtype="int64").sort_values(["length", "place"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces of equal length are interchangeable, so the bins are planned from the number of pieces
    of each length, at most ``capacity`` numbers. Every piece then finds its bin from its place
    among those of its length. Columns that ``pieces`` carries are written once.
    """
    spark, written = pieces.sparkSession, scratch_path(pieces.sparkSession, "pieces")
    # Sorted by length, the pieces of one length in a task have consecutive row numbers.
    pieces.sortWithinPartitions("length").withColumn("_row", F.monotonically_increasing_id()).write.parquet(written)
    rows = spark.read.parquet(written).withColumn("_task", F.shiftright("_row", 33))
    groups = rows.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_task")) - F.col("_n")
    numbered = rows.join(groups.withColumn("_before", before), ["length", "_task"])
    plan = plan_bins({row.length: row.n for row in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}, capacity)
    starts = (plan["length"].to_numpy() << 48) + plan["place"].to_numpy()
    first, bins, copies, offsets = (plan[name].to_numpy() for name in ("place", "bin", "copies", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        k = np.searchsorted(starts, (length << 48) + number, side="right") - 1
        later, turn = np.divmod(number - first[k], copies[k])
        return pd.DataFrame({"sequence_id": bins[k] + later, "offset": offsets[k] + turn * length})

    number = F.col("_row") - F.col("_first") + F.col("_before")
    return numbered.select(*(f"`{name}`" for name in pieces.columns), place("length", number).alias("_place")).select(
        *(f"`{name}`" for name in pieces.columns), "_place.sequence_id", "_place.offset"
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` (binary) of every sequence, from packed pieces with their ``ids``."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda part: part["ids"])
    joined = F.aggregate(parts, F.lit(b""), lambda whole, ids: F.concat(whole, ids))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's file, from ``tokenizer_dir`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = read_documents(spark, root).select(F.col("doc_id").alias("id"), "text")
    pieces = token_pieces(docs, read_tokenizer(tokenizer_dir)).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces)
