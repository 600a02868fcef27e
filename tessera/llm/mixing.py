"""Mixing overlapping sources to target weights by min-cost flow."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import read_documents, whole_row, word_count

# Weights go to the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words of the mix for each word of the corpus
MOST_REPEATS = 2
HASH_RANGES = 4_096
LAST_TURN = 2**63 - 1
PASSES = "array<struct<most: long, after: long, last: long>>"


def share_out(sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Target words of each source.

    ``share`` times all words are shared by weight. A target stops at ``most`` times its source's
    size, and what it could not take is shared again among the others. Null sorts last.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left, targets, open_names = share * sum(sizes.values()), {}, names
    while open_names:
        unit = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if unit * weight[name] >= most * sizes[name]]
        if not full:
            return targets | {name: unit * weight[name] for name in open_names}
        for name in full:
            targets[name] = float(most * sizes[name])
            left -= targets[name]
        open_names = [name for name in open_names if name not in targets]
    return targets


def cheapest_flow(supply: Mapping[Hashable, int], members: Mapping[Hashable, Sequence], quota: Mapping[Hashable, float], repeats: int = MOST_REPEATS) -> dict[Hashable, int]:
    """Words to take from each membership pattern so that the sources' quotas are met.

    A pattern offers its words ``repeats`` times, each time at a higher cost, to the sources it
    belongs to. Shortest augmenting paths fill the quotas at least cost, so no text is repeated
    while another of the source is unused.
    """
    arcs: list[list] = []  # end, room left, cost; the reverse arc follows each
    leaving: dict[Hashable, list[int]] = defaultdict(list)

    def connect(a: Hashable, b: Hashable, room: int, cost: int) -> None:
        for start, end, there, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[start].append(len(arcs))
            arcs.append([end, there, price])

    everything = sum(supply.values()) * repeats
    for pattern, words in supply.items():
        for turn in range(repeats):
            connect("start", ("pattern", pattern), words, turn)
        for source in members[pattern]:
            connect(("pattern", pattern), ("source", source), everything, 0)
    for source, words in quota.items():
        connect(("source", source), "end", round(words), 0)
    while True:
        cost, via, waiting = {"start": 0}, {}, deque(["start"])
        while waiting:
            here = waiting.popleft()
            for k in leaving[here]:
                end, room, price = arcs[k]
                if room and cost[here] + price < cost.get(end, float("inf")):
                    cost[end], via[end] = cost[here] + price, k
                    waiting.append(end)
        if "end" not in cost:
            break
        path, at = [], "end"
        while at != "start":
            path.append(via[at])
            at = arcs[via[at] ^ 1][0]
        room = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= room
            arcs[k ^ 1][1] += room
    taken: dict[Hashable, int] = {pattern: 0 for pattern in supply}
    for k in leaving["start"]:
        taken[arcs[k][0][1]] += arcs[k ^ 1][1]
    return taken


@dataclass
class Mix:
    """A mix that any task can apply: one row of decisions for each membership pattern."""

    decisions: DataFrame
    source_sizes: dict[str | None, int]
    targets: dict[str | None, float]

    def taken(self, rows: DataFrame) -> DataFrame:
        """``rows`` (``id``, ``sources``, ``size``, any more) with the words taken of each, repeats counted."""
        turn = _turn("id", "size")
        once_more = _selected("_passes", turn, F.col("size")) | (turn == F.col("_extra_turn"))
        # One row per membership pattern, built from a list that the planning already held.
        return (
            rows.withColumn("_pattern", _pattern("sources"))
            .join(F.broadcast(self.decisions), "_pattern", "left")
            .withColumn("taken", F.col("size") * (F.col("_rounds") + F.when(once_more, 1).otherwise(0)))
            .drop("_pattern", "_rounds", "_passes", "_extra_turn")
        )


def _turn(id_col: str, size_col: str) -> Column:
    """Seeded place of a document in the selection, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(size_col), F.lit("mix")), 1)


def _selected(passes: str, turn: Column, size: Column) -> Column:
    """Whether one of the passes took a document: one no larger than ``most``, after ``after`` and up to ``last``."""
    return F.exists(passes, lambda p: (size <= p["most"]) & (turn > p["after"]) & (turn <= p["last"]))


def _pattern(sources: str) -> Column:
    """The sources of a row as one key; null is a source of its own."""
    return F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("s")), {"ignoreNullFields": "false"})


def _next_pass(ranged: DataFrame, gaps: Mapping[str, tuple[int, int]]) -> dict[str, tuple[int | None, int]]:
    """One pass over the documents that fit: where it stops, and the words still missing then.

    ``gaps`` has the missing words of each pattern and the turn after which its pass begins. A pass
    takes documents up to the first that no longer fits, whose turn is returned; it is null when
    all fit. Patterns without any document that fits are left out.
    """
    state = ranged.sparkSession.createDataFrame([(p, gap, after) for p, (gap, after) in gaps.items()], "p string, gap long, after long")
    # One row for each pattern.
    fitting = ranged.join(F.broadcast(state), "p").where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("turn") > F.col("after")))
    up_to = F.sum("words").over(Window.partitionBy("p").orderBy("range"))
    # The range of each pattern in which its gap is full, and what is left when it begins.
    cut = (
        fitting.groupBy("p", "range")
        .agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
        .withColumn("up_to", up_to)
        .groupBy("p")
        .agg(
            F.min(F.when(F.col("up_to") > F.col("gap"), F.col("range"))).alias("range"),
            (F.first("gap") - F.coalesce(F.max(F.when(F.col("up_to") <= F.col("gap"), F.col("up_to"))), F.lit(0))).alias("left"),
        )
    )
    cuts = {r.p: (r.range, r.left) for r in cut.collect()}
    stops: dict[str, tuple[int | None, int]] = {p: (None, left) for p, (_, left) in cuts.items()}
    full = [(p, at, left) for p, (at, left) in cuts.items() if at is not None]
    if full:
        running = F.sum("size").over(Window.partitionBy("p").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow))
        inside = fitting.join(F.broadcast(ranged.sparkSession.createDataFrame(full, "p string, range long, left long")), ["p", "range"])
        stop = inside.withColumn("sum", running).groupBy("p").agg(
            F.min(F.when(F.col("sum") > F.col("left"), F.col("turn"))).alias("turn"),
            (F.first("left") - F.coalesce(F.max(F.when(F.col("sum") <= F.col("left"), F.col("sum"))), F.lit(0))).alias("left"),
        )
        stops |= {r.p: (r.turn, r.left) for r in stop.collect()}
    return stops


def plan_mix(rows: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS) -> Mix:
    """Decide how often each document of ``rows`` (``id``, ``sources``, ``size``) enters the mix.

    Sizes are summed by membership pattern, which leaves one row for each combination of sources
    that occurs, and the flow is solved on those. The whole rounds of a pattern take all its
    documents. The rest takes documents in a seeded order, passing over those that no longer fit.
    When none fits any more, the one document that fills the gap best is added, so whole documents
    come close to any target. Documents of equal id and size share their fate.
    """
    slim = rows.select("sources", _pattern("sources").alias("p"), _turn("id", "size").alias("turn"), "size").persist()
    patterns = slim.groupBy("p").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    sizes: dict[str | None, int] = defaultdict(int)
    for row in patterns:
        for source in set(row.sources):
            sizes[source] += row.size
    targets = share_out(sizes, weights, share, repeats)
    flow = cheapest_flow({r.p: r["size"] for r in patterns}, {r.p: sorted(set(r.sources), key=str) for r in patterns}, targets, repeats)
    rounds = {r.p: divmod(flow[r.p], r["size"]) if r["size"] else (0, 0) for r in patterns}
    spark = rows.sparkSession
    ranged = slim.withColumn("range", F.shiftrightunsigned("turn", 63 - (HASH_RANGES.bit_length() - 1)))
    missing = {p: left for p, (_, left) in rounds.items()}
    passes: dict[str, list[tuple[int, int, int]]] = {p: [] for p in rounds}
    open_gaps = {p: (left, -1) for p, left in missing.items() if left}
    while open_gaps:
        stops = _next_pass(ranged, open_gaps)
        for p, (stop, left) in stops.items():
            gap, after = open_gaps[p]
            passes[p].append((gap, after, LAST_TURN if stop is None else stop - 1))
            missing[p] = left
        open_gaps = {p: (left, stop) for p, (stop, left) in stops.items() if left and stop is not None}
    taken = spark.createDataFrame([(p, missing[p], passes[p]) for p in rounds], f"p string, gap long, passes {PASSES}")
    misfit = F.abs(F.col("size") - F.col("gap"))
    extra = (
        slim.join(F.broadcast(taken), "p")
        .where((misfit < F.col("gap")) & ~_selected("passes", F.col("turn"), F.col("size")))
        .groupBy("p")
        .agg(F.min(F.struct(misfit.alias("misfit"), "turn")).alias("best"))
    )
    extras = {r.p: r.best.turn for r in extra.collect()}
    slim.unpersist()
    decisions = spark.createDataFrame(
        [(p, whole, passes[p], extras.get(p, -1)) for p, (whole, _) in rounds.items()],
        f"_pattern string, _rounds long, _passes {PASSES}, _extra_turn long",
    )
    return Mix(decisions, dict(sizes), targets)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: documents of the plan, a repeated one as several rows, with their own columns.

    Documents without words add nothing to a mix and do not appear.
    """
    keyed = docs.select(F.col("doc_id").alias("id"), F.array("source").alias("sources"), word_count("text").alias("size"), whole_row(docs))
    mixed = plan_mix(keyed.select("id", "sources", "size")).taken(keyed)
    times = (F.col("taken") / F.col("size")).cast("int")
    return mixed.where("taken > 0").select("row", F.explode(F.sequence(F.lit(1), times)).alias("time")).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, beside the size and target of its source."""
    rows = read_documents(spark, root).select(
        F.col("doc_id").alias("id"), F.array("source").alias("sources"), "source", word_count("text").alias("size")
    )
    mix = plan_mix(rows)
    sources = spark.createDataFrame(
        [(name, size, mix.targets[name]) for name, size in mix.source_sizes.items()], "name string, source_size long, target double"
    )
    # One row per source.
    return (
        mix.taken(rows)
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")), "left")
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")
    )
