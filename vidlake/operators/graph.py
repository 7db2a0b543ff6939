"""Iterative graph algorithms over edge DataFrames.

Each round is a few joins and aggregations over the edges; the state is
checkpointed to the shared checkpoint folder so lineage stays short and a lost
executor recomputes at most one round. The driver only sees a few numbers per
round (convergence tests).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = None) -> DataFrame:
    """Both directions of every edge, as (src, dst[, w])."""
    cols = [F.col(src).alias("src"), F.col(dst).alias("dst")]
    rev = [F.col(dst).alias("src"), F.col(src).alias("dst")]
    if weight:
        cols.append(F.col(weight).alias("w"))
        rev.append(F.col(weight).alias("w"))
    return edges.select(*cols).unionByName(edges.select(*rev))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are re-attached to the smallest node of its closed neighbourhood."""
    both = undirected(edges, "a", "b").select(F.col("src").alias("u"), F.col("dst").alias("v"))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are attached to the smallest of them."""
    both = undirected(edges, "a", "b").select(F.col("src").alias("u"), F.col("dst").alias("v"))
    lower = both.where(F.col("v") < F.col("u"))
    low = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = lower.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 1000) -> DataFrame:
    """(node, component) with component the smallest node id reachable from the node.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) converge in O(log^2 n) rounds
    whatever the diameter. The fixed point is a set of stars: every edge
    points from a node to its component's smallest node, each node has at most
    one such edge and no centre has one, which is tested exactly before each round.
    Only one count per round reaches the driver.
    """
    # A node without any neighbour is an edge to itself.
    start = (edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
             .where(F.col("a").isNotNull()).distinct().checkpoint())
    current = start.where("a != b")
    for _ in range(max_rounds):
        if _all_stars(current):
            labels = [current, start.select("a", "a"), start.select("b", "b")]
            return (reduce(DataFrame.union, labels).toDF("node", "component")
                    .groupBy("node").agg(F.min("component").alias("component")))
        current = _small_star(_large_star(current)).checkpoint()
    raise RuntimeError(f"components are not complete after {max_rounds} rounds")


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node points to one other at most, and never to one that points on."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("pointed_at"))
            .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("pointed_at"))))
    return (ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("pointed_at").alias("pointed_at"))
            .where("points + pointed_at > 1 and points > 0").agg(F.count(F.lit(1))).first()[0] == 0)


def _component_pagerank(total_nodes: int, damping: float, tolerance: float):
    """A pandas function solving PageRank inside one connected component.

    For a component of n nodes in a graph of N nodes, the global scores are
    n / N times the component's own PageRank, because the equations of
    different components do not interact.
    """
    import numpy as np
    import pandas as pd

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, idx = np.unique(np.concatenate([pdf["src"].to_numpy(), pdf["dst"].to_numpy()]),
                               return_inverse=True)
        n = len(nodes)
        src, dst = idx[:len(pdf)], idx[len(pdf):]
        w = pdf["w"].to_numpy(dtype=float)
        out = np.bincount(src, weights=w, minlength=n)
        p = w / out[src]
        x = np.full(n, 1.0 / n)
        for _ in range(100000):
            nxt = (1.0 - damping) / n + damping * np.bincount(dst, weights=p * x[src], minlength=n)
            done = np.max(np.abs(nxt - x) / nxt) <= tolerance * 1e-3
            x = nxt
            if done:
                break
        else:
            raise RuntimeError("PageRank of a component did not converge")
        return pd.DataFrame({"node": nodes, "score": x * (n / total_nodes)})

    return solve


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tolerance: float = 1e-9, max_iterations: int = 500,
             steps_per_check: int = 5, local_edges: int = 500_000) -> DataFrame:
    """Weighted PageRank on an undirected graph given as one row per edge.

    Components with at most ``local_edges`` directed edges are solved inside
    one task each (numpy power iteration over that component only); larger
    components are iterated across the cluster. Both give the exact fixed
    point of the same equations.
    """
    both = undirected(edges, src, dst, weight).checkpoint()
    comp = connected_components(edges, src, dst).checkpoint()
    total = comp.count()
    if total == 0:
        return comp.select("node", F.lit(0.0).alias("score"))
    tagged = both.join(comp.withColumnRenamed("node", "src"), "src")
    sizes = tagged.groupBy("component").agg(F.count(F.lit(1)).alias("edges"))
    small = sizes.where(F.col("edges") <= local_edges).select("component")
    local = (tagged.join(small, "component").select("component", "src", "dst", F.col("w").cast("double"))
             .groupBy("component")
             .applyInPandas(_component_pagerank(total, damping, tolerance), "node string, score double"))
    large_edges = tagged.join(small, "component", "left_anti").select("src", "dst", "w")
    if large_edges.limit(1).count() == 0:
        return local
    spread = _distributed_pagerank(large_edges, total, damping, tolerance, max_iterations, steps_per_check)
    return local.unionByName(spread)


def _distributed_pagerank(both: DataFrame, total: int, damping: float, tolerance: float,
                          max_iterations: int, steps_per_check: int) -> DataFrame:
    """PageRank iterated across the cluster on the given directed edge list (both directions)."""
    out_w = both.groupBy("src").agg(F.sum("w").alias("w_total"))
    trans = (both.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("w_total")).alias("p"))
             .checkpoint())
    nodes = trans.select(F.col("src").alias("node")).distinct().checkpoint()
    n = total
    scores = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    base = (1.0 - damping) / n

    def step(current: DataFrame) -> DataFrame:
        # Every node has at least one edge, so every node receives a contribution.
        return (trans.join(current.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.col("score"))).alias("score")))

    done = 0
    rounds = 0
    while done < max_iterations:
        current = scores
        for _ in range(steps_per_check - 1):
            current = step(current)
        new = step(current).join(current.withColumnRenamed("score", "old"), "node")
        rounds += 1
        new = new.checkpoint() if rounds % 4 == 0 else new.cache()
        worst = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0]
        scores.unpersist()
        scores = new.select("node", "score")
        done += steps_per_check
        if worst is None or worst <= tolerance:
            return scores
    raise RuntimeError(f"PageRank did not converge in {max_iterations} steps")
