"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import lookup_spread, read_documents, text_or_empty, whole_row
from tessera.operators.graph import connected_components
from tessera.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
HASHES_AT_ONCE = 65_536
FANOUT = 16
QUERIES_AT_ONCE = 2_048
LARGEST_NODE = 4_096  # fingerprints below an upper node that one task searches


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of ``text``, as a signed integer.

    A bit is set when more than half of the word shingles have it set in their hash. A text with
    fewer words is one shingle, one without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(width))))
    total = len(tokens) - width + 1
    set_bits = np.zeros(64, dtype=np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    for start in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashes, dtype=np.uint64, count=min(HASHES_AT_ONCE, total - start))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, words) for text in texts], dtype="int64")

    return fingerprint(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each 64-bit pattern in the reflected Gray code, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over distinct fingerprints in Gray order.

    A node covers ``FANOUT`` neighbours and keeps the bits on which all of them agree; what a
    parent already keeps is masked out below it. On the way down a query adds up the bits in
    which it differs, and leaves a node with everything under it once the sum is too large.
    """

    def __init__(self, prints: np.ndarray):
        self.prints = prints[np.argsort(gray_rank(prints), kind="stable")]
        both, either = [self.prints], [self.prints]
        while len(both[-1]) > 1:
            starts = np.arange(0, len(both[-1]), FANOUT)
            both.append(np.bitwise_and.reduceat(both[-1], starts))
            either.append(np.bitwise_or.reduceat(either[-1], starts))
        shared = [~(a ^ o) for a, o in zip(both, either)]
        self.levels = []  # from the root down: pattern and mask of each node
        for depth in range(len(both) - 1, -1, -1):
            mask = shared[depth]
            if depth + 1 < len(both):
                mask = mask & ~np.repeat(shared[depth + 1], FANOUT)[: len(mask)]
            self.levels.append((both[depth], mask))

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of all pairs within ``max_bits``, for one block of queries after the other."""
        for first in range(0, len(self.prints), QUERIES_AT_ONCE):
            query = np.arange(first, min(first + QUERIES_AT_ONCE, len(self.prints)))
            node, differing = np.zeros_like(query), np.zeros(len(query), dtype=np.uint8)
            for depth, (pattern, mask) in enumerate(self.levels):
                if depth:
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    query, differing = np.repeat(query, FANOUT), np.repeat(differing, FANOUT)
                    there = node < len(pattern)
                    query, node, differing = query[there], node[there], differing[there]
                differing = differing + np.bitwise_count((self.prints[query] ^ pattern[node]) & mask[node])
                near = differing <= max_bits
                query, node, differing = query[near], node[near], differing[near]
            later = node > query
            yield query[later], node[later]


def _united(size: int, links: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` places, the first place that ``links`` connect it to."""
    root = np.arange(size)
    for a, b in links:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    return root


def _linked_in_groups(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by ``node``; a node's rows are gathered even when batches cut them."""
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch])
            last = rows["node"].iloc[-1] if len(rows) else None
            whole = rows["node"] != last
            kept = rows[~whole]
            yield from linked(rows[whole])
        if kept is not None:
            yield from linked(kept)

    def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return
        nodes, prints = rows["node"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
        edges = np.flatnonzero(np.diff(nodes)) + 1
        for group in np.split(prints, edges):
            if len(group) == 2:
                if np.bitwise_count(group[0] ^ group[1]) <= max_bits:
                    out.append((group, group[[0, 0]]))
                continue
            index = GrayIndex(group)
            root = _united(len(group), index.links(max_bits))
            tied = np.bincount(root, minlength=len(root))[root] > 1
            out.append((index.prints[tied], index.prints[root[tied]]))
        if out:
            yield pd.DataFrame({name: np.concatenate(part).view(np.int64) for name, part in zip(("print", "via"), zip(*out))})
            out.clear()

    out: list[tuple[np.ndarray, np.ndarray]] = []
    return run


def _deeper_nodes(rows: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    """Put each row into the nodes one level down.

    The bits that a row's node leaves free fall into ``blocks`` blocks. Near fingerprints differ in
    at most ``max_bits`` of these and agree on the others, so each choice of others is a node. Its
    free bits are cut in halves for the level below.
    """

    def mask(k: int) -> Column:
        return F.expr(f"shiftleft(shiftleft(1L, free[{k}].width) - 1L, free[{k}].start)")

    def halves(k: int) -> list[Column]:
        start, width = F.col("free")[k]["start"], F.col("free")[k]["width"]
        low = F.floor(width / 2).cast("int")
        return [F.struct(start.alias("start"), low.alias("width")), F.struct((start + low).alias("start"), (width - low).alias("width"))]

    nodes = []
    for left_free in combinations(range(blocks), max_bits):
        agreed = F.col("agreed")
        for k in set(range(blocks)) - set(left_free):
            agreed = agreed.bitwiseOR(mask(k))
        nodes.append(F.struct(agreed.alias("agreed"), F.array(*(half for k in left_free for half in halves(k))).alias("free")))
    placed = rows.select("print", F.explode(F.array(*nodes)).alias("n")).select("print", "n.*")
    return placed.withColumn("node", F.xxhash64("agreed", F.col("print").bitwiseAND(F.col("agreed"))))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, most: int = LARGEST_NODE) -> DataFrame:
    """Links between distinct fingerprints (``print``) that connect all within ``max_bits`` bits.

    The upper nodes of the index are spread over the cluster: a node is a pattern that
    fingerprints share under a mask, and one task builds the tree below it. Nodes of more than
    ``most`` fingerprints are split by further shared bits first. As fewer bits stay free at each
    level, no node can stay large. Returns ``print`` and ``via``, the fingerprint it is tied to.
    """
    blocks = max_bits + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    free = F.array(*(F.struct(F.lit(low).alias("start"), F.lit(high - low).alias("width")) for low, high in zip(cuts, cuts[1:])))
    rows, links = prints.select("print", F.lit(0).cast("long").alias("agreed"), free.alias("free")), None
    while True:
        nodes = _deeper_nodes(rows, blocks, max_bits)
        if links is not None:  # several large nodes can lead to the same one
            nodes = nodes.dropDuplicates(["node", "print"])
        sized = nodes.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("node")))
        found = (
            sized.where(F.col("size").between(2, most))
            .select("node", "print")
            .sortWithinPartitions("node")
            .mapInPandas(_linked_in_groups(max_bits), "print long, via long")
        )
        links = found if links is None else links.unionByName(found)
        rows, blocks = cut_lineage(sized.where(F.col("size") > most).select("print", "agreed", "free")), 2 * max_bits
        if rows.isEmpty():
            return links


def _groups(printed: DataFrame, max_bits: int) -> DataFrame:
    """``print``, ``copies`` (rows that have it), ``linked`` and ``first`` of its group, for distinct fingerprints.

    ``printed`` has ``print`` and ``place``, by which the first row of each group is chosen.
    """
    smallest = cut_lineage(printed.groupBy("print").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("copies")))
    tied = connected_components(near_links(smallest.select("print"), max_bits), "print", "via")
    groups = smallest.join(tied, "print", "left").withColumn("cluster", F.coalesce("cluster_id", "print"))
    named = groups.groupBy("cluster").agg(F.min("place").alias("first"))
    return groups.join(named, "cluster").select("print", "copies", F.col("cluster_id").isNotNull().alias("linked"), "first")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col``, ``print`` and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; the component
    is named by the smallest id that links reach. Null and empty texts have fingerprint 0 and are
    linked like any other. Ids that are all null give a null component.
    """
    printed = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("print")))
    groups = _groups(printed.select("print", F.struct(F.col("id").isNull().alias("no_id"), "id").alias("place")), max_bits)
    several = groups.where("copies > 1 OR linked").select("print", F.col("first.id").alias("component_id"))
    return lookup_spread(printed, several, ["print"], "id").select(
        F.col("id").alias(id_col), "print", F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, with its own columns.

    The smallest id stays, a null id comes last. Rows are told apart by id and text together, so
    different texts without an id or under one id are judged like any others.
    """
    row_key = [F.xxhash64(F.lit(seed), F.col(id_col).isNull(), id_col, text_or_empty(text_col)).alias(f"key{seed}") for seed in (1, 2)]
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), *row_key)
    printed = cut_lineage(docs.select(place.alias("place"), fingerprints(F.col(text_col), words).alias("print")))
    keepers = _groups(printed, max_bits).select("first.key1", "first.key2").distinct()
    kept = docs.select(*row_key, whole_row(docs)).join(keepers, ["key1", "key2"], "left_semi")
    # Of rows that repeat both id and text, one stays.
    repeat = F.row_number().over(Window.partitionBy("key1", "key2").orderBy("key1"))
    return kept.withColumn("repeat", repeat).where("repeat = 1").select("row.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
