"""Exact deduplication of texts that are equal apart from white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import WHITE_SPACE, lookup_spread, read_documents, text_or_empty


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and say which document of each group stays.

    Texts are equal when they hold the same bytes once white space is deleted. The group key is
    a 128-bit content hash followed by the text itself, so Spark compares the bytes inside each
    hash value and a collision cannot join two texts. Copies are reduced before the shuffle,
    which carries each distinct text about once however many copies it has.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without white space). The row with the longest original text
    stays, then the one with the smallest id; a null id comes last. Null and empty texts form one
    group. Rows that repeat an id with the same text get the same answer.
    """
    bare = docs.select(
        F.col(id_col).alias("_id"),
        F.length(text_or_empty(text_col)).alias("_points"),
        F.translate(text_or_empty(text_col), WHITE_SPACE, "").alias("_bare"),
    )
    best_first = F.struct((-F.col("_points")).alias("a"), F.col("_id").isNull().alias("b"), F.col("_id").alias("id"))
    copies = (
        bare.groupBy(F.unhex(F.md5("_bare")).alias("_hash"), "_bare")
        .agg(F.count(F.lit(1)).alias("_size"), F.min(best_first).alias("_best"))
        .where(F.col("_size") > 1)
        .select(F.sha2("_bare", 256).alias("text_sha256"), "_size", F.col("_best.id").alias("_keep"))
    )
    rows = bare.select("_id", F.sha2("_bare", 256).alias("text_sha256"))
    return lookup_spread(rows, copies, ["text_sha256"], "_id").select(
        F.col("_id").alias(id_col),
        F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_size").isNull() | F.col("_id").eqNullSafe(F.col("_keep"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_copies(read_documents(spark, root))


DOCUMENT_COPIES_SQL = r"""
WITH bare AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY bare ORDER BY points DESC, doc_id) AS kept,
       sha256(bare) AS text_sha256
FROM bare
"""
