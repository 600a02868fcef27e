"""Iterative graph jobs on DataFrames: connected components and parent-link walks.

Each round is a pair of joins and aggregations; the state is checkpointed into the
shared checkpoint folder every round, so lineage stays short and a lost executor only
recomputes the last round. The loop asks Spark for one number per round (how many rows
changed); no rows are collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Connected components of ``node`` values linked when they share a ``via`` value.

    Min-label propagation over the bipartite (node, via) graph with pointer jumping:
    every round a ``via`` takes the smallest label of its nodes, a node takes the
    smallest label of its ``via`` values, then jumps to its label's own label. Returns
    (node, cluster_id) where cluster_id is the smallest node of the component.
    """
    e = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    e = cut_lineage(e)
    labels = cut_lineage(e.select("n").distinct().withColumn("label", F.col("n")))
    while True:
        via_label = e.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl"))
        hooked = e.join(via_label, "v").groupBy("n").agg(F.min("vl").alias("label"))
        jumped = (
            hooked.alias("h")
            .join(hooked.alias("p"), F.col("h.label") == F.col("p.n"), "left")
            .select(F.col("h.n").alias("n"), F.least(F.col("h.label"), F.coalesce(F.col("p.label"), F.col("h.label"))).alias("label"))
        )
        new = cut_lineage(jumped)
        changed = new.alias("a").join(labels.alias("b"), "n").where(F.col("a.label") != F.col("b.label")).count()
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("cluster_id"))


def follow_parents(nodes: DataFrame, node: str, parent: str, steps: int = 8) -> DataFrame:
    """Walk each node's parent links to the top.

    Returns (node, path, status): ``path`` lists the nodes reached, starting with the
    node itself, without repeats; ``status`` is 'ok' when the walk ends at a null
    parent, 'orphan' when a parent id names no node, 'cycle' when it reaches a node
    already on the path.

    Every round walks ``steps`` links and stores the walks once. Finished walks are set
    aside, so a round handles only those that still go on.
    """
    links = nodes.select(F.col(node).alias("_at"), F.col(parent).alias("_next"))
    walks = nodes.select(
        F.col(node).alias("id"), F.array(F.col(node)).alias("path"), F.col(parent).alias("_cur"), F.lit(None).cast("string").alias("status")
    ).repartition("id")
    finished = []
    while True:
        for _ in range(steps):
            ended = (
                F.when(F.col("status").isNotNull(), F.col("status"))
                .when(F.col("_cur").isNull(), "ok")
                .when(F.col("_at").isNull(), "orphan")
                .when(F.array_contains("path", F.col("_cur")), "cycle")
            )
            # A finished walk has no current link, so later steps leave it as it is.
            walks = walks.join(links, F.col("_cur") == F.col("_at"), "left").withColumn("status", ended).select(
                "id",
                F.when(F.col("status").isNull(), F.concat("path", F.array("_cur"))).otherwise(F.col("path")).alias("path"),
                F.when(F.col("status").isNull(), F.col("_next")).alias("_cur"),
                "status",
            )
        walks = cut_lineage(walks)
        finished.append(walks.where(F.col("status").isNotNull()))
        walks = walks.where(F.col("status").isNull())
        if walks.isEmpty():
            break
    return reduce(DataFrame.unionAll, finished).select(F.col("id").alias(node), "path", "status")
