"""Iterative graph algorithms as DataFrame loops.

Each iteration is a few joins and grouped aggregates; the working vector is
written to the shared checkpoint folder after every step, which keeps the
plan (and the recovery lineage) one iteration long. The loop stops on a
convergence test computed as one scalar aggregate over the written step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.sinks import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has ``node``; ``edges`` has ``src`` and ``dst`` (undirected).
    Each step takes the smallest label among a node's neighbours, then the label
    of that label, so long chains shrink by jumps. The loop ends when no label
    changes. Returns ``node``, ``component``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = materialize(nodes.select("node", F.col("node").alias("component")))
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "component")
        best = offers.groupBy("node").agg(F.min("component").alias("_offer"))
        stepped = labels.join(best, "node", "left").select(
            "node", "component", F.least("component", F.coalesce("_offer", "component")).alias("_step"))
        jumps = labels.select(F.col("node").alias("_step"), F.col("component").alias("_jump"))
        new = materialize(stepped.join(jumps, "_step", "left").select(
            "node", F.least("_step", F.coalesce("_jump", "_step")).alias("component"),
            (F.least("_step", F.coalesce("_jump", "_step")) < F.col("component")).alias("_changed")))
        labels = new.drop("_changed")
        if new.where("_changed").isEmpty():
            return labels


def coview_pagerank(incidence: DataFrame, damping: float = 0.85, tol: float = 1e-11) -> DataFrame:
    """PageRank of the item graph weighted by co-occurrence in groups, without building pairs.

    ``incidence`` holds distinct (``grp``, ``item``) rows. The edge weight
    w(a, b), a != b, is the number of groups holding both. With x(a) =
    rank(a) / W(a), W(a) the weight sum of a, and X(g) the sum of x over group
    g, the flow into b is the sum over b's groups of X(g) - x(b). So every
    iteration is two grouped sums over the incidence rows, and a group holding
    every item costs one row per item, not one per pair. Groups of one item
    bring no edges and are left out; the others, and the items, go by numbers.
    Ranks start near the result, in proportion to W. Rank held by items
    without edges is spread evenly. The change shrinks with every iteration
    until it is below ``tol`` or only rounding is left. Returns ``item``,
    ``groups``, ``rank``.
    """
    sizes = incidence.groupBy("grp").agg(F.count(F.lit(1)).alias("_n"))
    deg = materialize(incidence.join(sizes, "grp").groupBy("item")
                      .agg(F.count(F.lit(1)).alias("groups"), F.count(F.when(F.col("_n") > 1, 1)).alias("_linked"),
                           F.sum(F.col("_n") - 1).alias("_w")).withColumn("_item", F.monotonically_increasing_id()))
    n, weight, dangling = deg.agg(F.count(F.lit(1)), F.sum("_w"), F.count(F.when(F.col("_w") == 0, 1))).first()
    if n == 0:
        return deg.select("item", "groups", F.lit(None).cast("double").alias("rank"))
    dangling = (1.0 - damping) * dangling / n if weight else 1.0
    linked = materialize(sizes.where("_n > 1").select("grp", F.monotonically_increasing_id().alias("_grp")))
    inc = materialize(incidence.join(linked, "grp").join(deg.select("item", "_item"), "item").select("_grp", "_item"))
    start = (1.0 - damping) / n + damping * F.col("_w") / weight if weight else F.lit(1.0 / n)
    rank = deg.select("_item", "_linked", "_w", start.alias("rank"))
    last = float("inf")
    while True:
        cur = rank.withColumn("_x", F.when(F.col("_w") > 0, F.col("rank") / F.col("_w")).otherwise(0.0))
        group_sum = inc.join(cur.select("_item", "_x"), "_item").groupBy("_grp").agg(F.sum("_x").alias("_X"))
        inflow = inc.join(group_sum, "_grp").groupBy("_item").agg(F.sum("_X").alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = cur.join(inflow, "_item", "left").select(
            "_item", "_linked", "_w", F.col("rank").alias("_old"),
            (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0))
                                             - F.col("_linked") * F.col("_x"))).alias("rank"))
        new = materialize(new)
        delta, dangling = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))),
                                  F.sum(F.when(F.col("_w") == 0, F.col("rank")).otherwise(0.0))).first()
        rank = new.drop("_old")
        if delta is None or delta < tol or delta >= last:
            return deg.join(rank.select("_item", "rank"), "_item").select("item", "groups", "rank")
        last = delta
