"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.shared import saved


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over one batch of links: (node, smallest node of its group), without the roots.

    The result links the same nodes with at most one row per node, whatever the number of links.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(ends[:len(a)].tolist(), ends[len(a):].tolist(), strict=True):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    roots = np.array([root(x) for x in range(len(nodes))], np.int64)
    inner = roots != np.arange(len(nodes))
    return nodes[inner], nodes[roots[inner]]


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of integers to ``(node, component)``: the smallest node that each can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then every node hands its smaller neighbours (and itself) there too.
    Each step is a minimum per key and a join, so a node with very many links is pre-aggregated
    and its join can be split; the rounds grow with the logarithm of the longest chain. Only
    linked nodes are returned. Null ends and links of a node to itself are ignored.
    """
    down = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                              (F.col("a") != F.col("b")).alias("link"))
                 .where("link").select("a", "b").distinct())
    before = None
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = saved(large.where("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(lowest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(lowest.select("a", F.col("least").alias("b"))))
        down = saved(small.distinct())
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
