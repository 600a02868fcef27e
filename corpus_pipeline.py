"""Turns the ``documents`` table into token ids for language-model training.

Each stage takes the documents that the one before it kept and returns a DataFrame, which
``run`` writes below the shared checkpoint folder and reads again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.byte_bpe import encode_documents, read_ranks
from tessera.llm.common import read_documents
from tessera.llm.language import drop_unclear_languages
from tessera.llm.line_dedup import cut_repeated_lines
from tessera.llm.mixing import mix_documents
from tessera.llm.simhash import keep_one_of_each_group
from tessera.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_unclear_languages(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return cut_repeated_lines(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return encode_documents(docs, read_ranks())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("line dedup", dedup_lines),
    ("near-duplicate removal", dedup_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the token ids."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        written = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
