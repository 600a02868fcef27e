"""Byte-level BPE encoding and decoding as reductions over a tree of text pieces."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_documents

# How the vocabulary's own texts were split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF = 16_384  # code points or ids that are handled in one piece
ROWS_AT_ONCE = 64
# White space so long that the split pattern, which looks ahead after it, would run out of memory.
LONG_BLANK = re.compile(r"[^\S\x1C-\x1F]{10000,}")
WINDOW = 64  # first width of the window that is encoded again at a joint


def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_bpe", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def _breaks_before(text: str, at: int) -> bool:
    """Whether a match of the split pattern starts at ``at`` whatever else the text holds.

    No match has white space after any other character, so one always ends where a blank or a
    line feed follows a character that is not white space.
    """
    return text[at] in " \n" and not text[at - 1].isspace()


class TreeCodec:
    """Encodes texts by halves and joins the halves exactly."""

    def __init__(self, ranks: bytes, leaf: int = LEAF, window: int = WINDOW):
        self.encoding, self.leaf, self.window = _encoding(ranks), leaf, window
        self.ranks = ranks

    @cached_property
    def _blanks(self) -> tiktoken.Encoding:
        return _encoding(self.ranks, r"\s+")

    def _ids(self, text: str) -> np.ndarray:
        """Ids of a piece. Long white space is one match up to its last character, which may belong to what follows."""
        found, done = [], 0
        for blank in LONG_BLANK.finditer(text) if len(text) >= 10_000 else ():
            end = blank.end() - (blank.end() < len(text))
            found += [self.encoding.encode_to_numpy(text[done : blank.start()], disallowed_special=()), self._blanks.encode_to_numpy(text[blank.start() : end])]
            done = end
        rest = self.encoding.encode_to_numpy(text[done:], disallowed_special=())
        return (np.concatenate([*found, rest]) if found else rest).astype(np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``, the same as if it had been encoded in one go."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return self._ids(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of both halves, with the window around the joint encoded again.

        The window grows on each side until it reaches a sure break. Ids before the left break
        depend only on the text before it, and ids after the right one only on the text after it,
        so both are final. Without a break the whole half is encoded again.
        """
        low = self._break_near(text, middle, start, -1)
        high = self._break_near(text, middle, end, 1)
        stale_left, stale_right = len(self._ids(text[low:middle])), len(self._ids(text[middle:high]))
        return np.concatenate([left[: len(left) - stale_left], self._ids(text[low:high]), right[stale_right:]])

    def _break_near(self, text: str, middle: int, limit: int, step: int) -> int:
        room, tried, width = abs(limit - middle), 1, self.window
        while tried < room:
            for distance in range(tried, min(width, room)):
                if _breaks_before(text, middle + step * distance):
                    return middle + step * distance
            tried, width = width, width * 2
        return limit

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of ``ids``: those of the first half, then those of the second."""
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of the vocabulary, from ``tokenizer_dir`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_texts(rows: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """``id`` and ``ids``, the token ids without special tokens, of rows with ``id`` and ``text``.

    With ``decoded``, a column of that name holds the bytes that the ids stand for. A null text has
    no ids. A few rows are returned at a time, so memory is bounded by the texts among them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [codec.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = {"id": part.column("id"), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))}
                if decoded:
                    columns["decoded"] = pa.array([codec.decode(own) for own in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", decoded binary" * decoded
    return rows.select("id", "text").mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every row of ``docs``."""
    encoded = encode_texts(docs.select(F.col("doc_id").alias("id"), "text"), ranks)
    return encoded.select(F.col("id").alias("doc_id"), "ids", F.size("ids").cast("long").alias("n_tokens"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_documents(spark, root).select(F.col("doc_id").alias("id"), "text")
    return encode_texts(docs, read_ranks(tokenizer_dir), decoded=True).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
