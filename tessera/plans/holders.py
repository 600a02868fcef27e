"""Accounts of one holder under different spellings: record linkage with weights learned without labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import norm_lower
from tessera.session import cut_lineage

ATTRIBUTES = ("name", "email", "street", "postcode")
LEVELS = ("equal", "close", "differ")  # a name is close when only the order of its letters differs
# Records are compared when they share one of these pairs of values, so a value that very many share
# (a placeholder address, say) doesn't bring all of them together.
SHARED = (("letters", "email"), ("letters", "postcode"), ("letters", "street"), ("email", "street"))
ROUNDS = 50


def holder_records(accounts: DataFrame) -> DataFrame:
    """``account_id`` and the compared attributes of accounts; empty text counts as missing."""
    values = {"name": "holder_name", "email": "email", "street": "address.street", "postcode": "address.postcode"}
    cleaned = accounts.select("account_id", *(F.nullif(norm_lower(column), F.lit("")).alias(name) for name, column in values.items()))
    return cleaned.withColumn("letters", F.array_join(F.array_sort(F.split("name", "")), ""))


def _levels(attribute: str) -> Column:
    """How the records ``a`` and ``b`` agree in an attribute; null if either lacks it."""
    a, b = F.col(f"a.{attribute}"), F.col(f"b.{attribute}")
    unequal = F.when(F.col("a.letters") == F.col("b.letters"), "close").otherwise("differ") if attribute == "name" else F.lit("differ")
    return F.when(a == b, "equal").when(a != b, unequal)


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs ``account_a`` < ``account_b`` that share two values, with their level of agreement per attribute."""
    keys = [F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.xxhash64(F.lit(k), x, y)) for k, (x, y) in enumerate(SHARED)]
    keyed = records.withColumn("key", F.explode(F.array_compact(F.array(*keys))))
    both = keyed.alias("a").join(keyed.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.account_id") < F.col("b.account_id")))
    return both.select(F.col("a.account_id").alias("account_a"), F.col("b.account_id").alias("account_b"), *(_levels(x).alias(x) for x in ATTRIBUTES)).distinct()


def chance_agreement(records: DataFrame) -> dict[str, dict[str, float]]:
    """For each attribute, how likely two different records reach each level by chance."""

    def pairs(column: str) -> tuple[int, int]:
        counts = records.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("n"))
        row = counts.agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("equal"), F.sum("n").alias("n")).first()
        return row.equal or 0, max((row.n or 0) * ((row.n or 0) - 1), 1)

    found = {}
    for attribute in ATTRIBUTES:
        equal, everything = pairs(attribute)
        close = max(pairs("letters")[0] - equal, 0) if attribute == "name" else 0
        share = {"equal": (equal + 1) / (everything + 2), "close": (close + 1) / (everything + 2)}
        found[attribute] = share | {"differ": max(1 - sum(share.values()), share["equal"])}
    return found


def learn_weights(patterns: Sequence[tuple[Mapping[str, str | None], int]], n_pairs: float, chance: Mapping[str, Mapping[str, float]]):
    """Share of pairs with one holder, and how often these reach each level, by expectation maximisation.

    ``patterns`` has the levels of agreement that occur, with the number of candidate pairs; all other of
    the ``n_pairs`` pairs count as different holders. Missing values have no part in either.
    """
    own = {attribute: {"equal": 0.8, "close": 0.1, "differ": 0.1} for attribute in ATTRIBUTES}
    share = min(0.5, sum(n for _, n in patterns) / 2 / n_pairs)
    for _ in range(ROUNDS):
        chances = [probability(levels, share, own, chance) * n for levels, n in patterns]
        share = min(max(sum(chances) / n_pairs, 1e-15), 0.5)
        for attribute in ATTRIBUTES:
            seen = {level: sum(c for c, (levels, _) in zip(chances, patterns) if levels[attribute] == level) for level in LEVELS}
            # One pair is added to each level, so none becomes impossible.
            own[attribute] = {level: (n + 1) / (sum(seen.values()) + len(LEVELS)) for level, n in seen.items()}
    return share, own


def probability(levels: Mapping[str, str | None], share: float, own: Mapping, chance: Mapping) -> float:
    """Probability of one holder behind a pair with these levels of agreement."""
    odds = share / (1 - share)
    for attribute, level in levels.items():
        if level:
            odds *= own[attribute][level] / chance[attribute][level]
    return odds / (1 + odds)


def link_holders(accounts: DataFrame, least: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Pairs of accounts that one holder is behind with probability ``least`` or more, and the learned weights.

    ``accounts`` has ``account_id``, ``holder_name``, ``email`` and ``address``. The weights say for each
    attribute and level how often holders (``own``) and strangers (``chance``) reach it, and the bits of
    evidence in that.
    """
    spark = accounts.sparkSession
    records = cut_lineage(holder_records(accounts))
    pairs = cut_lineage(candidate_pairs(records))
    n, chance = records.count(), chance_agreement(records)
    # At most one row for each combination of levels.
    counted = [({x: row[x] for x in ATTRIBUTES}, row["count"]) for row in pairs.groupBy(*ATTRIBUTES).count().collect()]
    share, own = learn_weights(counted, max(n * (n - 1) / 2, 1), chance)
    scored = spark.createDataFrame(
        [(*levels.values(), probability(levels, share, own, chance)) for levels, _ in counted], ", ".join(f"{x} string" for x in ATTRIBUTES) + ", probability double"
    )
    same = reduce(Column.__and__, [F.col(f"p.{x}").eqNullSafe(F.col(f"s.{x}")) for x in ATTRIBUTES])
    linked = pairs.alias("p").join(F.broadcast(scored).alias("s"), same).where(F.col("probability") >= least)
    weights = [(x, level, own[x][level], chance[x][level], log2(own[x][level] / chance[x][level])) for x in ATTRIBUTES for level in LEVELS if x == "name" or level != "close"]
    return linked.select("account_a", "account_b", "probability"), spark.createDataFrame(weights, "attribute string, level string, own double, chance double, bits double")


def linkage_quality(found: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """One row with ``precision`` and ``recall`` of ``found`` against ``true_pairs`` (``account_a``, ``account_b``)."""
    marked = true_pairs.withColumn("is_true", F.lit(1)).join(found.withColumn("is_found", F.lit(1)), ["account_a", "account_b"], "full")
    hits = F.count_if(F.col("is_true").isNotNull() & F.col("is_found").isNotNull())
    return marked.agg(F.try_divide(hits, F.count("is_found")).alias("precision"), F.try_divide(hits, F.count("is_true")).alias("recall"))
