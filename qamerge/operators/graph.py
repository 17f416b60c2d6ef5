"""Iterative graph algorithms on DataFrames of edges.

Every graph is partitioned by a group column (the archive): nodes and edges
of different archives never meet.  Each iteration is a handful of joins and
aggregations keyed by node; every few iterations the state is checkpointed
to the shared folder, which cuts the lineage (plans stay small, and a lost
executor recomputes from the last checkpoint, not from the first iteration).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamerge.session import shared_dir

CHECKPOINT_EVERY = 4
SMALLEST_GAIN = 1e-9  # above the rounding error of sums taken in different orders


def _cut(df: DataFrame, i: int) -> DataFrame:
    if i % CHECKPOINT_EVERY == 0:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def connected_components(edges: DataFrame, group: str = "g", max_iterations: int = 200) -> DataFrame:
    """Components of an undirected graph: (group, node, component = smallest node id).

    ``edges`` has columns (group, src, dst).  Minimum-label propagation with
    pointer jumping: each round every node takes the smallest label among
    itself and its neighbours, then the label of its label, so labels travel
    along shortcuts instead of one hop per round.  Rounds repeat until no
    label changes.
    """
    both = (edges.select(group, F.col("src").alias("node"), F.col("dst").alias("nbr"))
            .unionByName(edges.select(group, F.col("dst").alias("node"), F.col("src").alias("nbr")))
            .where(F.col("node") != F.col("nbr")).distinct())
    both = _cut(both, 0)
    labels = both.groupBy(group, "node").agg(F.least(F.col("node"), F.min("nbr")).alias("label"))
    labels = _cut(labels, 0)
    for _ in range(max_iterations):
        nbr_min = (both.join(labels.withColumnRenamed("node", "nbr").withColumnRenamed("label", "nbr_label"),
                             [group, "nbr"])
                   .groupBy(group, "node").agg(F.min("nbr_label").alias("m")))
        stepped = (labels.join(nbr_min, [group, "node"], "left")
                   .select(group, "node", F.least("label", "m").alias("label"), F.col("label").alias("old")))
        jumped = (stepped.join(stepped.select(group, F.col("node").alias("label"), F.col("label").alias("l2")),
                               [group, "label"], "left")
                  .select(group, "node", F.least("label", F.coalesce("l2", "label")).alias("label"), "old"))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    return labels.withColumnRenamed("label", "component")


def pagerank(edges: DataFrame, group: str = "g", damping: float = 0.85, tol: float = 1e-6,
             max_iterations: int = 500) -> DataFrame:
    """PageRank per group with uniform teleport and dangling mass spread over all nodes.

    ``edges`` has distinct (group, src, dst) with src != dst; nodes are the
    endpoints.  Iterates until the largest relative change of any rank is
    below ``tol``; the remaining error is then below about
    ``tol * damping / (1 - damping)`` (6e-6 for the defaults).  Ranks of each
    group sum to 1.  Tables of nodes are joined by merging: broadcasting them
    would pass each round's ranks through the driver.
    """
    nodes = (edges.select(group, F.col("src").alias("node"))
             .unionByName(edges.select(group, F.col("dst").alias("node"))).distinct())
    out_deg = edges.groupBy(group, F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    nodes = _cut(nodes.join(out_deg, [group, "node"], "left").fillna(0, ["deg"]), 0)
    sizes = nodes.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    edges = _cut(edges.join(out_deg.withColumnRenamed("node", "src"), [group, "src"]), 0)
    ranks = nodes.join(sizes, group).select(group, "node", "deg", "n", (F.lit(1.0) / F.col("n")).alias("rank"))
    ranks = _cut(ranks, 0)
    for _ in range(max_iterations):
        contrib = (edges.join(ranks.select(group, F.col("node").alias("src"), "rank").hint("merge"), [group, "src"])
                   .groupBy(group, F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") / F.col("deg")).alias("inflow")))
        dangling = ranks.where(F.col("deg") == 0).groupBy(group).agg(F.sum("rank").alias("dangling"))
        # One row per group: a bounded broadcast.
        new = (ranks.join(contrib.hint("merge"), [group, "node"], "left").join(F.broadcast(dangling), group, "left")
               .select(group, "node", "deg", "n",
                       (F.lit(1 - damping) / F.col("n")
                        + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                            + F.coalesce("dangling", F.lit(0.0)) / F.col("n"))).alias("rank"),
                       F.col("rank").alias("old")))
        new = new.checkpoint(eager=True)  # keeps the plan, and what each task reports about it, small
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("d")).first()["d"]
        ranks = new.drop("old")
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError("page ranks did not settle")
    return ranks.select(group, "node", "rank")


def label_propagation(weighted: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Communities of a weighted undirected graph by label propagation.

    ``weighted`` has (src, dst, weight).  A node wants the label with the
    largest total edge weight among its neighbours (ties by the smaller
    label) if that beats its own label.  In each round about half of the
    nodes, chosen by a hash of node and round, may switch; two neighbours that
    would swap labels for ever soon fall into different halves.  Rounds end
    when no node at all would gain from switching.
    """
    both = (weighted.select(F.col("src").alias("node"), F.col("dst").alias("nbr"), "weight")
            .unionByName(weighted.select(F.col("dst").alias("node"), F.col("src").alias("nbr"), "weight")))
    both = _cut(both, 0)
    labels = _cut(both.select("node").distinct().withColumn("label", F.col("node")), 0)
    for i in range(max_iterations):
        scores = (both.join(labels.select(F.col("node").alias("nbr"), F.col("label").alias("cand")), "nbr")
                  .groupBy("node", "cand").agg(F.sum("weight").alias("score")))
        own = F.coalesce(F.max(F.when(F.col("cand") == F.col("label"), F.col("score"))), F.lit(0.0))
        wishes = (scores.join(labels, "node").groupBy("node", "label")
                  .agg(F.min_by("cand", F.struct(-F.col("score"), F.col("cand"))).alias("best"),
                       (F.max("score") - own > SMALLEST_GAIN).alias("gains")).checkpoint(eager=True))
        if wishes.where("gains").isEmpty():
            return labels
        moves = F.col("gains") & (F.pmod(F.xxhash64("node", F.lit(i)), F.lit(2)) == 0)
        labels = wishes.select("node", F.when(moves, F.col("best")).otherwise(F.col("label")).alias("label"))
    raise RuntimeError("communities did not settle")
