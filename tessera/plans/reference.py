"""Jobs over the reference tables: staff hierarchy, branch lists, party directory and
merchant name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.text import fold_name, norm_upper
from tessera.operators.graph import follow_parents
from tessera.session import cut_lineage
from tessera.sources.tables import Tables


def staff_chains(spark: SparkSession, root: str) -> DataFrame:
    return follow_parents(Tables(spark, root).staff, "staff_id", "manager_id")


def staff_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's chain of managers to the top: depth, path and chain status."""
    c = staff_chains(spark, root).withColumnRenamed("status", "chain_status")
    top = F.when(F.col("chain_status") != "cycle", F.element_at("path", -1))
    return c.select(
        "staff_id", top.alias("top_id"), (F.size("path") - 1).cast("int").alias("depth"), "chain_status", "path"
    )


def manager_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Direct and total reports of every employee with someone below, at any depth."""
    staff = Tables(spark, root).staff
    below = staff_chains(spark, root).select(
        F.col("staff_id").alias("y"), F.posexplode("path").alias("pos", "x")
    ).where(F.col("pos") > 0)
    totals = below.groupBy("x").agg(F.count_distinct("y").alias("total_reports"), F.max("pos").cast("int").alias("max_depth"))
    direct = staff.where(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("x")).agg(
        F.count(F.lit(1)).alias("direct_reports")
    )
    return totals.join(direct, "x", "left").select(
        F.col("x").alias("staff_id"), F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"), "total_reports", "max_depth"
    )


def branch_staff_list(spark: SparkSession, root: str, sep: str = "; ") -> DataFrame:
    """Per branch, its current staff names sorted (code point order, then staff_id) and joined."""
    s = Tables(spark, root).staff.where(F.col("branch_code").isNotNull() & F.col("left_on").isNull())
    g = s.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("n_staff"),
        F.sort_array(F.collect_list(F.struct(F.trim("full_name").alias("name"), F.col("staff_id")))).alias("_names"),
    )
    return g.select("branch_code", "n_staff", F.array_join(F.transform("_names", lambda x: x["name"]), sep).alias("staff_names"))


def party_directory(spark: SparkSession, root: str) -> DataFrame:
    """Merchants and staff stacked by column name; columns missing on a side stay null."""
    t = Tables(spark, root)
    m = t.merchants.select(
        F.lit("merchant").alias("party_type"), F.col("merchant_id").alias("party_id"),
        F.trim("merchant_name").alias("display_name"), "city", "country",
    )
    s = t.staff.select(
        F.lit("staff").alias("party_type"), F.col("staff_id").alias("party_id"), F.trim("full_name").alias("display_name"), "email"
    )
    return m.unionByName(s, allowMissingColumns=True).select("party_type", "party_id", "display_name", "city", "country", "email")


def normalized_merchants(merchants: DataFrame) -> DataFrame:
    return merchants.select("merchant_id", fold_name(F.col("merchant_name")).alias("name_norm"), norm_upper("country").alias("country_norm"))


def merchant_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Normalized merchant names and the canonical (smallest) id of each name+country group."""
    m = normalized_merchants(Tables(spark, root).merchants)
    grp = Window.partitionBy("name_norm", "country_norm")
    return m.select(
        "merchant_id", "name_norm", F.min("merchant_id").over(grp).alias("canonical_id"), F.count(F.lit(1)).over(grp).alias("n_ids")
    )


def deletion_variants(s: Column, k: int) -> Column:
    """All strings obtained from ``s`` by deleting at most ``k`` (1 or 2) characters,
    including ``s`` itself. Two strings within edit distance ``k`` always share one."""
    n = F.length(s)
    one = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, n)))
    variants = F.array_union(F.array(s), F.when(n > 0, one).otherwise(F.array()))
    if k >= 2:
        two = F.flatten(
            F.transform(
                one,
                lambda x: F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))),
                    lambda j: F.concat(F.substring(x, F.lit(1), j - 1), F.substring(x, j + 1, F.length(x))),
                ),
            )
        )
        variants = F.array_union(variants, F.when(n > 1, two).otherwise(F.array()))
    return F.array_distinct(variants)


def fuzzy_merchant_duplicates(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    """Pairs of merchants in one country whose normalized names are within ``max_edits``
    edits (Levenshtein over code points).

    Exact without comparing all pairs: names that close share a string obtainable by
    deleting at most ``max_edits`` characters from each, so candidates meet in an
    equi-join on (country, variant) and are then verified with ``levenshtein``.
    Names are matched once each; the merchants that carry them are joined afterwards.
    """
    m = cut_lineage(normalized_merchants(Tables(spark, root).merchants))
    names = m.select("name_norm", "country_norm").distinct()
    v = names.select("name_norm", "country_norm", F.explode(deletion_variants(F.col("name_norm"), max_edits)).alias("variant"))
    near = (
        v.withColumnRenamed("name_norm", "name_x")
        .join(v.withColumnRenamed("name_norm", "name_y"), ["country_norm", "variant"])
        .select("country_norm", "name_x", "name_y")
        .distinct()
        .withColumn("distance", F.levenshtein("name_x", "name_y").cast("int"))
        .where(F.col("distance") <= max_edits)
    )
    x = m.select("country_norm", F.col("name_norm").alias("name_x"), F.col("merchant_id").alias("merchant_id_a"))
    y = m.select("country_norm", F.col("name_norm").alias("name_y"), F.col("merchant_id").alias("merchant_id_b"))
    return (
        near.join(x, ["country_norm", "name_x"])
        .join(y, ["country_norm", "name_y"])
        .where("merchant_id_a < merchant_id_b")
        .select("merchant_id_a", "merchant_id_b", "distance", F.col("name_x").alias("name_a"), F.col("name_y").alias("name_b"))
    )
