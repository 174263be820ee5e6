"""Graph operators on DataFrames: connected components and weighted PageRank.

Both are iterative. Each round is a few joins and aggregates over edge and
node tables, and every round the working table is checkpointed to the
cluster's checkpoint folder, so the lineage stays short and a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    nb = _both_ways(edges)
    mins = nb.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (nb.where(F.col("b") > F.col("a")).join(mins, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    nb = _both_ways(edges)
    low = nb.where(F.col("b") <= F.col("a"))
    mins = low.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = low.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = mins.select("a", F.col("m").alias("b"))
    return linked.union(centre).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Component label (smallest node id) of every node of an undirected graph.

    ``edges`` has string columns ``a`` and ``b``. Alternating large-star and
    small-star steps (Kiveris et al., 2014) converge in a logarithmic number
    of rounds; each round ends with a checkpoint and a check for change.
    High-degree nodes only appear as join keys against one-row-per-node
    minimum tables, which adaptive execution splits when skewed.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.where(F.col("a") != F.col("b"))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
               .distinct().checkpoint())
    size = current.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        # Both are duplicate-free edge sets: equal sizes plus inclusion means no change.
        nxt_size = nxt.count()
        changed = nxt_size != size or nxt.exceptAll(current).limit(1).count() > 0
        current, size = nxt, nxt_size
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    nb = _both_ways(current)
    return nb.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")) \
        .select(F.col("a").alias("node"), "label")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_iter: int = 1000) -> DataFrame:
    """PageRank of a weighted directed graph; columns src, dst, w (bigint node ids).

    Teleport is uniform and a node without outgoing weight spreads its rank
    evenly over all nodes, so ranks sum to 1. Iterates until the largest
    relative change of a rank is below ``tol``; the remaining relative error
    is then within about ``tol * damping / (1 - damping)``. Every round writes
    its ranks to the checkpoint folder, so plans stay short however many
    rounds it takes; ranks that have not settled after ``max_iter`` rounds
    are an error.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    weights = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = (weights.select(F.col("src").alias("page"))
             .union(weights.select(F.col("dst").alias("page"))).distinct()
             .join(out_w.withColumnRenamed("src", "page"), "page", "left")
             .select("page", F.col("out_w").isNull().alias("dangling"))
             .checkpoint())
    links = (weights.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("rank"))
    ranks = nodes.select("page", "dangling", F.lit(1.0 / n).alias("rank"))
    for _ in range(max_iter):
        spread = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0] / n
        contrib = (links.join(ranks.select(F.col("page").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("page"))
                   .agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        new = ranks.withColumnRenamed("rank", "old").join(contrib, "page", "left").select(
            "page", "dangling", "old",
            ((1.0 - damping) / n + damping * (F.coalesce("c", F.lit(0.0)) + spread)).alias("rank")).checkpoint()
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        ranks = new.drop("old")
        if delta < tol:
            return ranks.select("page", "rank")
    raise RuntimeError(f"page ranks did not converge in {max_iter} rounds")
