"""Audit of how far the vocabulary of each source departs from the others of its language."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import read_documents, text_or_empty, text_slices
from tessera.operators.ranking import top_n
from tessera.session import scratch_path

# For each byte of a UTF-8 text: itself with A to Z lower-cased, and whether it belongs to a term.
LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IN_TERM = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
MIN_DOCS = 30  # documents of a language that must hold a term
ADDED = 5  # to each count, so that unseen terms have a share
WHOLE = 1_000_000_000  # shares are counted in parts of this
TOP_TERMS = 50


def _terms(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and number of each term in ``texts``, and the terms by their numbers.

    The texts are cut wherever letters and other characters meet, all in one pass over their bytes.
    """
    _, offsets, content = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = LOWERED[np.frombuffer(content or b"", np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    letters = IN_TERM[content]
    starts = np.union1d(np.flatnonzero(letters[1:] != letters[:-1]) + 1, ends[:-1])
    starts = starts[starts < len(content)]
    bounds = np.append(starts, len(content))
    cut = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(content)]).dictionary_encode()
    kept = letters[starts]
    return np.searchsorted(ends, starts[kept], side="right") - 1, cut.indices.to_numpy()[kept].astype(np.int64), cut.dictionary


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of a few megabytes of text at a time."""
    for part in (part for batch in batches for part in text_slices(batch)):
        row, term, terms = _terms(part.column("text").cast(pa.large_string()))
        held, times = np.unique(row * len(terms) + term, return_counts=True)  # once per row and term
        if not len(held):
            continue
        groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
        names = [part.column(name).dictionary_encode() for name in ("lang", "source")]
        lang, source = (name.indices.to_numpy().astype(np.int64) for name in names)
        _, first, group = np.unique(lang * len(names[1].dictionary) + source, return_index=True, return_inverse=True)
        found, place = np.unique(group[held // len(terms)] * len(terms) + held % len(terms), return_inverse=True)
        own = groups.take(pa.array(first[found // len(terms)]))
        yield pa.RecordBatch.from_arrays(
            [
                own.field("lang"),
                own.field("source"),
                terms.take(pa.array(found % len(terms))).cast(pa.string()),
                pa.array(np.bincount(place, times).astype(np.int64)),
                pa.array(np.bincount(place)),
            ],
            ["lang", "source", "term", "count", "docs"],
        )


def term_counts(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` (occurrences) and ``docs`` (documents that hold it).

    A term is a run of letters and characters beyond ASCII; of these only A to Z are lower-cased.
    """
    texts = docs.select(*(text_or_empty(c).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counted = texts.mapInArrow(_counted, "lang string, source string, term string, count long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def kept_vocabulary(counts: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Terms in at least ``min_docs`` documents of their language.

    Returns ``lang``, ``term``, ``total`` (occurrences in the language) and ``counts``, the sources
    that use the term with their occurrences, in order of the source.
    """
    by_source = F.array_sort(F.collect_list(F.struct("source", "count")))
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), by_source.alias("counts"))
    return terms.where(F.col("docs") >= min_docs).drop("docs")


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Share of each count in parts of WHOLE, exact at any size, with ADDED on every term."""
    return np.array([1 + WHOLE * (count + ADDED) // (total + ADDED * terms) for count in counts.tolist()], np.int64)


def _runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(end, count) of each run of equal neighbours."""
    ends = np.append(np.flatnonzero(np.diff(counts)) + 1, len(counts))
    return ends, counts[ends - 1]


def _divergences(columns: Sequence[tuple[np.ndarray, np.ndarray]], before: np.ndarray) -> Iterator[int]:
    """For each pair of run-length columns (ends, shares), the sum of share differences.

    Between two neighbouring ends of either column both shares are constant, so their difference
    counts once for all terms there. ``before`` has the number of terms before each position.
    """
    for (a_ends, a), (b_ends, b) in combinations(columns, 2):
        ends = np.union1d(a_ends, b_ends)
        terms = np.diff(before[ends], prepend=0)
        yield int((np.abs(a[np.searchsorted(a_ends, ends)] - b[np.searchsorted(b_ends, ends)]) * terms).sum())


def pair_divergences(vocabulary: DataFrame, sizes: Mapping[str, tuple[int, Mapping[str, int]]]) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: shares that differ between two sources, over all kept terms.

    Terms with equal counts in all sources become one entry with a number of terms. The entries are
    put in order of their counts and dealt out in ranges, so neighbours have equal counts in most
    sources. Each task run-length encodes the columns of its range and adds up every pair.
    ``sizes`` has the number of kept terms of each language and the occurrences in each source.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1), len(langs)]
            for low, high in zip(edges, edges[1:]) if len(langs) else ():
                lang, rows = langs[low], batch.slice(low, high - low)
                terms, totals = sizes[lang]
                lists = rows.column("counts")
                entries, held = lists.flatten(), np.diff(np.asarray(lists.offsets))
                at, count = np.repeat(np.arange(high - low), held), np.asarray(entries.field("count"))
                source = entries.field("source").to_numpy(zero_copy_only=False)
                columns = []
                for name, total in totals.items():
                    column = np.zeros(high - low, np.int64)
                    own = source == name
                    column[at[own]] = count[own]
                    ends, counts = _runs(column)
                    columns.append((ends, _shares(counts, total, terms)))
                before = np.concatenate([[0], np.cumsum(rows.column("terms"))])
                found = np.fromiter(_divergences(columns, before), np.int64)
                sums[lang] = sums[lang] + found if lang in sums else found
        for lang, values in sums.items():
            names = list(combinations(sizes[lang][1], 2))
            if names:
                one, other = zip(*names)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": one, "item": other, "value": values})

    equal = vocabulary.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms"))
    # The first counts are enough to deal out ranges; Spark samples them on the driver.
    in_order = equal.repartitionByRange("lang", F.slice("counts", 1, 2)).sortWithinPartitions("lang", "counts")
    parts = in_order.mapInArrow(encode, "lang string, source string, item string, value long")
    half = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return half.unionByName(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = MIN_DOCS, top: int = TOP_TERMS
) -> DataFrame:
    """How the sources of each language differ in their use of words.

    A language keeps the terms found in at least ``min_docs`` of its documents; a source's share
    of a term is smoothed. Part ``pair`` ranks for each source the others of its language by the sum
    of all share differences, part ``term`` the ``top`` terms that it uses more than the language.
    Null text, language and source count as empty. A source without terms has even shares, and
    where a language keeps no term all its pairs have value 0. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``.
    """
    spark, written = docs.sparkSession, scratch_path(docs.sparkSession, "vocabulary")
    kept_vocabulary(term_counts(docs, lang_col, source_col, text_col), min_docs).write.parquet(written)
    vocabulary = spark.read.parquet(written)
    used = vocabulary.select("lang", "term", "total", F.inline("counts"))
    groups = docs.select(text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source")).distinct()
    in_source = used.groupBy("lang", "source").agg(F.sum("count").alias("in_source"))
    in_lang = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("in_lang"))
    # One row per source and language. The result has a row for every pair of them, so the list stays small beside it.
    sized = groups.join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left").na.fill(0).collect()
    sizes: dict[str, tuple[int, dict[str, int]]] = {}
    for row in sorted(sized):
        sizes.setdefault(row.lang, (row.terms, {}))[1][row.source] = row.in_source
    listed = spark.createDataFrame(sized, "lang string, source string, in_source long, terms long, in_lang long")

    others = listed.select("lang", F.col("source").alias("item"))
    every_pair = listed.select("lang", "source").join(others, "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = pair_divergences(vocabulary, sizes).unionByName(every_pair).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    by_value = [F.col("value").desc(), F.col("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))

    def share(count: str, total: str) -> Column:
        return F.expr(f"1 + ({WHOLE}BD * ({count} + {ADDED})) div ({total} + {ADDED} * terms)")

    above = used.join(F.broadcast(listed), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (share("count", "in_source") - share("total", "in_lang")).alias("value")
    )
    terms = top_n(above.where("value > 0"), ["lang", "source"], by_value, top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.withColumn("part", F.lit("pair")).select(*columns).unionByName(terms.withColumn("part", F.lit("term")).select(*columns))


def document_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary differences between the sources of ``documents``, language by language."""
    return source_divergence(read_documents(spark, root))
