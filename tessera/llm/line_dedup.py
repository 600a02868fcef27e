"""Deletion of passages that repeat earlier lines of the corpus, found by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import read_documents, text_or_empty, whole_row, word_count
from tessera.session import scratch_path

# A repeated run of at least GRAM_WORDS + WINDOW_WORDS words is always found, one under GRAM_WORDS never.
GRAM_WORDS = 25
WINDOW_WORDS = 25
DOCUMENT = ("id", "text_hash")


def _lines(text: str | Column) -> Column:
    return F.split(text_or_empty(text), "\n")


def _within(order: str, low: int, high: int):
    """Lines of the same document whose ``order`` (in words) is ``low`` to ``high`` from that of this one."""
    return Window.partitionBy(*DOCUMENT).orderBy(order).rangeBetween(low, high)


def _runs() -> Column:
    """The gram of a row and its extensions, line by line in both directions.

    ``run`` is a hash of all that an extension spans, so two places of a gram share it for as long
    as their lines agree. ``from`` and ``to`` are the lines that the extension adds.
    """

    def run(reach: Column, lines: Column, first: Column, last: Column) -> Column:
        return F.struct(F.xxhash64("check", reach, lines).alias("run"), first.cast("int").alias("from"), last.cast("int").alias("to"))

    def one_more(side: str, way: int, nearest: Column) -> Column:
        def extended(_, k: Column) -> Column:
            line = nearest + way * k
            return run(way * (k + 1), F.slice(side, F.lit(1), k + 1), line, line)

        return F.transform(side, extended)

    end = F.col("at") + F.col("lines")
    own = run(F.lit(0), F.slice("before", 1, 0), F.col("at"), end - 1)
    return F.concat(F.array(own), one_more("before", -1, F.col("at") - 1), one_more("after", 1, end))


def line_fingerprints(docs: DataFrame, id_col: str, text_col: str, gram: int = GRAM_WORDS, window: int = WINDOW_WORDS) -> DataFrame:
    """Selected runs of lines, each with the lines around it.

    A gram is a line and those after it that start within ``gram`` words. In every window of
    ``window`` words the gram with the smallest hash is selected, the last one on ties, so equal
    passages select equal grams wherever they stand. Returns ``id``, ``text_hash``, ``at`` (line
    number), ``lines`` (of the gram), ``gram`` and ``check`` (two hashes of it), ``before`` and
    ``after`` (hashes of the lines within ``gram + window`` words of it, nearest first).
    """
    split = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("text_hash"), _lines(text_col).alias("lines")
    )
    rows = split.select("id", "text_hash", F.posexplode("lines").alias("at", "line")).select(
        "id",
        "text_hash",
        "at",
        F.xxhash64("line").alias("hash"),
        F.xxhash64(F.lit("check"), "line").alias("check"),
        F.greatest(word_count("line"), F.lit(1)).alias("words"),
    )
    in_order = Window.partitionBy(*DOCUMENT).orderBy("at")
    # Rows that repeat an id with its text count as one document.
    single = rows.withColumn("last_at", F.lag("at").over(in_order)).where("last_at IS NULL OR last_at < at")
    placed = (
        single.withColumn("end", F.sum("words").over(in_order))
        .withColumn("hash_before", F.lag("hash").over(in_order))
        .withColumn("hash_after", F.lead("hash").over(in_order))
        .withColumn("start", F.col("end") - F.col("words"))
        .withColumn("following", F.collect_list("hash_after").over(_within("end", 0, gram + window - 1)))
    )
    own = _within("start", 0, gram - 1)
    grams = placed.select(
        "id",
        "text_hash",
        "at",
        "start",
        F.count(F.lit(1)).over(own).cast("int").alias("lines"),
        F.sum("words").over(own).alias("gram_words"),
        F.xxhash64(F.collect_list("hash").over(own)).alias("gram"),
        F.bit_xor("check").over(own).alias("check"),
        F.reverse(F.collect_list("hash_before").over(_within("start", 1 - gram - window, 0))).alias("before"),
        F.last("following").over(own).alias("after"),
    ).where(F.col("gram_words") >= gram)
    smallest = F.min(F.struct("gram", (-F.col("at")).alias("back"))).over(_within("start", 0, window - 1))
    chosen_nearby = F.collect_list("chosen").over(_within("start", 1 - window, 0))
    return (
        grams.withColumn("chosen", -smallest["back"])
        .withColumn("selected", F.array_contains(chosen_nearby, F.col("at")))
        .where("selected")
        .select("id", "text_hash", "at", "lines", "gram", "check", "before", "after")
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_hash`` and ``spans`` (first and last line number) of what repeats earlier text.

    Each occurrence of a gram is extended both ways for as long as any earlier occurrence, by id
    and line, has the same lines there. Every deleted line has an equal one before it, so one copy
    of each always remains. Null ids come last.
    """
    written = scratch_path(docs.sparkSession, "line-fingerprints")
    line_fingerprints(docs, id_col, text_col).write.parquet(written)
    found = docs.sparkSession.read.parquet(written)
    repeated = found.groupBy("gram", "check").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "at")
    runs = (
        found.join(repeated, ["gram", "check"], "left_semi")
        .select("id", "text_hash", "gram", place.alias("place"), F.explode(_runs()).alias("run"))
        .select("id", "text_hash", "gram", "place", "run.*")
    )
    first = runs.groupBy("gram", "run").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    # As a stored table, so that Spark can split the join where one passage has very many places.
    stored = scratch_path(docs.sparkSession, "first-places")
    first.drop("places").write.parquet(stored)
    later = runs.join(docs.sparkSession.read.parquet(stored), ["gram", "run"]).where("place > first")
    return later.groupBy("id", "text_hash").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` without later repeats and ``removed``, the lines cut.

    A null text stays null and an empty one empty.
    """
    spans = repeated_lines(docs, id_col, text_col).withColumnsRenamed({"id": "span_id", "text_hash": "span_hash"})
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("text_hash"), whole_row(docs))
    text = F.col("row")[text_col]
    joined = rows.join(spans, (F.col("text_hash") == F.col("span_hash")) & F.col("id").eqNullSafe(F.col("span_id")), "left")
    numbers = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["from"], s["to"]))))
    cut = joined.withColumn("cut", numbers).withColumn("lines", F.when(F.col("cut").isNotNull(), _lines(text)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("cut"))
    left = F.array_join(F.transform(kept, lambda k: F.get(F.col("lines"), k)), "\n")
    return cut.select(
        "row", F.when(F.col("cut").isNull(), text).otherwise(left).alias("text"), F.coalesce(F.size("cut"), F.lit(0)).alias("removed")
    )


def cut_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without lines that repeat earlier ones; those left without any text are dropped."""
    cut = without_repeated_lines(docs).where("removed = 0 OR trim(text) <> ''")
    shorter = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return cut.select(F.when(F.col("removed") > 0, shorter).otherwise(F.col("row")).alias("row")).select("row.*")


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the text that stays and the number of lines that were cut."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return without_repeated_lines(docs).select("row.doc_id", "text", F.col("removed").cast("long").alias("removed_lines"))
