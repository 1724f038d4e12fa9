"""Graph algorithms as iterated DataFrame joins.

Connected components alternate large-star and small-star steps, which link
every node to the smallest node near it and settle in a number of passes
that grows with the logarithm of the graph's size. Co-purchase graphs never
materialise product pairs: each order links its products to the order's
smallest product, which connects exactly the same products.

PageRank runs power iterations on the weighted pair graph. Each pass is
stored in the shared checkpoint folder and the pass before it is deleted,
so plans and storage stay small and a lost executor costs one pass at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.scratch import Scratch


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an undirected graph.

    ``edges`` has two columns of one sortable type, in any direction;
    repeated edges and self-loops are allowed and rows with a null end are
    ignored. The component is the smallest node that can be reached. Runs
    until nothing changes. Every step is an aggregation or a join on a node,
    so a node with very many neighbours is split like any other skewed key.
    """
    scratch = Scratch(edges.sparkSession)
    left, right = edges.columns
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    given = scratch.store(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges_once = current = given.where("a > b")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before, last = state, current
        current = scratch.store(_small_star(_large_star(current)))
        if last is not edges_once:
            scratch.drop(last)
    linked = current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
    loops = given.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = loops.join(linked, "node", "left_anti")
    return linked.unionByName(alone)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("hub"))
    return both.where("b > a").join(hubs, "a").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    hubs = edges.groupBy("a").agg(F.min("b").alias("hub"))
    moved = edges.join(hubs, "a").where("b != hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
    return moved.unionByName(hubs.select("a", F.col("hub").alias("b"))).distinct()


def connected_components(items: DataFrame) -> DataFrame:
    """``product_key, component, component_size`` where the component is the
    smallest product key connected through shared orders."""
    hubs = items.groupBy("order_number").agg(F.min("product_key").alias("hub"))
    labels = components(items.join(hubs, "order_number").select("product_key", "hub"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("product_key"), "component", "component_size")


def pagerank(
    nodes: DataFrame, weighted_edges: DataFrame, damping: float = 0.85, relative_error: float = 1e-4
) -> DataFrame:
    """Stationary PageRank ``node, rank`` on an undirected weighted graph.

    ``nodes`` has ``node``; ``weighted_edges`` has ``a, b, w`` once per
    unordered pair. Rank mass of nodes without neighbours is spread evenly.

    After a pass that moved a total mass of ``delta``, the distance to the
    limit is at most ``delta * damping / (1 - damping)``, and no rank is
    below ``(1 - damping) / n``. Iterating until their ratio is below
    ``relative_error`` therefore bounds the relative error of every rank.
    """
    scratch = Scratch(nodes.sparkSession)
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    directed = weighted_edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        weighted_edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    out_weight = directed.groupBy("src").agg(F.sum("w").alias("total_w"))
    transitions = scratch.store(
        directed.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p"))
    )
    linked = transitions.select(F.col("src").alias("node"), F.lit(True).alias("linked")).distinct()
    ranks = scratch.store(nodes.select("node").join(linked, "node", "left").withColumn("rank", F.lit(1.0 / n)))
    loose = F.coalesce(F.sum(F.when(F.col("linked").isNull(), F.col("rank"))), F.lit(0.0))
    dangling = ranks.agg(loose).first()[0]
    target = relative_error * (1 - damping) ** 2 / (n * damping)
    # The mass that moves shrinks by the damping factor at least in every pass.
    for _ in range(math.ceil(math.log(target / 2) / math.log(damping)) + 1):
        flow = (
            transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        rank = F.lit((1 - damping) / n) + damping * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))
        last = ranks
        ranks = scratch.store(
            last.select("node", "linked", F.col("rank").alias("was")).join(flow, "node", "left").select(
                "node", "linked", rank.alias("rank"), F.abs(rank - F.col("was")).alias("moved")
            )
        )
        scratch.drop(last)
        delta, dangling = ranks.agg(F.sum("moved"), loose).first()
        if delta <= target:
            return ranks.select("node", "rank")
    raise ArithmeticError(f"ranks still move by {delta:g} a pass; {target:g} is needed for the relative error")
