"""Language identification by compression against one dictionary per language."""

from __future__ import annotations

import re
from collections.abc import Mapping

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import read_documents, text_or_empty, whole_row

# Bounds of the learned model: at most SAMPLE_DOCS documents are looked at per language, and
# their whole texts fill one dictionary of at most DICTIONARY_BYTES.
SAMPLE_DOCS = 200
DICTIONARY_BYTES = 32_768
LONG_PIECES = 16
BLOCK_BYTES = 1_024
# Blanks after each block. Without them zstandard stores short texts as they are, in any language.
PADDING = b" " * 64
LEVEL = 6
# Below this share of saved bytes the two best languages are too close to call.
NARROW_MARGIN = 0.005
UNKNOWN = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-case words without digits and punctuation, which say little about a language."""
    return f" {NOT_LETTERS.sub(' ', text.lower())} ".encode()


def learn_dictionaries(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """One raw-content dictionary per language, from a bounded sample of labelled documents.

    The sample is the ``sample_docs`` documents of each language whose ids hash lowest among those
    that fit a dictionary. Texts enter whole; one that no longer fits is left out. A language that
    has only longer texts is learned from the beginnings of a sample of those. Rows without a
    language are ignored.
    """
    text = text_or_empty(text_col)
    is_long = F.octet_length(text) > dictionary_bytes
    known = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), is_long.alias("long"), F.xxhash64(F.col(id_col)).alias("turn"), F.xxhash64(text).alias("print"), text.alias("text")
    )
    key = ["lang", "long", "turn", "print"]
    place = F.row_number().over(Window.partitionBy("lang", "long").orderBy("turn", "print"))
    # The plain limit lets every task drop the rest before the shuffle.
    sample = known.select(*key).withColumn("place", place).where(F.col("place") <= max(sample_docs, LONG_PIECES))
    drawn = sample.where(~F.col("long") | (F.col("place") <= LONG_PIECES)).select(*key).distinct()
    piece = F.when(F.col("long"), F.left("text", F.lit(dictionary_bytes // LONG_PIECES))).otherwise(F.col("text"))
    # Rows that repeat an id with its text count once, so at most sample_docs + LONG_PIECES rows per language are left.
    rows = known.join(F.broadcast(drawn), key).groupBy(*key).agg(F.first(piece).alias("text")).collect()
    short = {row.lang for row in rows if not row.long and _letters(row.text).strip()}
    rows = [row for row in rows if not row.long or row.lang not in short]
    learned: dict[str, bytearray] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.turn, r.text)):
        words, dictionary = _letters(row.text), learned.setdefault(row.lang, bytearray())
        if words.strip() and len(dictionary) + len(words) <= dictionary_bytes:
            dictionary += words
    return {lang: bytes(content) for lang, content in learned.items() if content}


class Classifier:
    """Code lengths of a text under each dictionary; the shortest names the language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                dict_data=dictionary, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False
            )

    def __call__(self, text: str | None) -> tuple[str, float]:
        """(language, margin): the margin is the share of bytes saved against the runner-up.

        Blocks are coded one by one, so that a long text cannot serve as its own dictionary.
        """
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = _letters(text)
        blocks = [words[at : at + BLOCK_BYTES] + PADDING for at in range(0, len(words), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.compressors.items())
        (best, lang), (second, _) = sizes[0], sizes[min(1, len(sizes) - 1)]
        return lang, (1 - best / second) if len(sizes) > 1 else 1.0


def language_columns(dictionaries: Mapping[str, bytes], text_col: str = "text"):
    """A column with fields ``lang`` and ``margin`` for each text.

    ``lang`` is ``und`` with margin 0 where the text is null or has no letter, and everywhere
    when nothing was learned. Equal code lengths go to the language that sorts first.
    """

    @F.pandas_udf("lang string, margin double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        classifier = Classifier(dictionaries)
        return pd.DataFrame([classifier(text) for text in texts], columns=["lang", "margin"])

    # Spark copies a deterministic column into filters on it, and would classify twice.
    return classify.asNondeterministic()(F.col(text_col))


def drop_unclear_languages(docs: DataFrame, min_margin: float = NARROW_MARGIN) -> DataFrame:
    """Documents whose language is clear, with their own columns; a missing ``lang`` is filled in.

    Rejected are texts without letters and those whose margin is below ``min_margin``.
    """
    judged = docs.select(whole_row(docs), language_columns(learn_dictionaries(docs)).alias("language"))
    clear = judged.where((F.col("language.lang") != UNKNOWN) & (F.col("language.margin") >= min_margin))
    return clear.select(F.col("row").withField("lang", F.coalesce("row.lang", "language.lang")).alias("row")).select("row.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    A third of the documents, chosen by a checksum of their id, is held out of the learning and
    marked ``held_out``. ``rejected`` says that the margin (``score``) is too narrow to rely on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_documents(spark, root).select("doc_id", "text", "lang", held_out.alias("held_out"))
    language = language_columns(learn_dictionaries(docs.where(~F.col("held_out"))))
    return docs.select("doc_id", "held_out", language.alias("_language")).select(
        "doc_id",
        "held_out",
        F.col("_language.lang").alias("lang_pred"),
        F.col("_language.margin").alias("score"),
        (F.col("_language.margin") < NARROW_MARGIN).alias("rejected"),
    )
