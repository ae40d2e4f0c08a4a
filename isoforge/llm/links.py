"""Connected components of a table of links, by contracting the graph round after round."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoforge.llm.store import settle


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links a-b: the smallest node of each node's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if np.array_equal(low, root[a]) and np.array_equal(low, root[b]):
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its least node.

    Every round, each node joins its neighbour that comes first in a hashed order, and the
    nodes that remain keep the links between them. The hashed order keeps chains short,
    whatever the node numbers are. A link with a null end counts for nothing.
    """
    both = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
    links = settle(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        first = links.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("order"), "b")).alias("first"))
        joins = (F.col("first.order") < F.xxhash64("a")) | ((F.col("first.order") == F.xxhash64("a")) & (F.col("first.b") < F.col("a")))
        step = settle(first.select(F.col("a").alias("node"), F.when(joins, F.col("first.b")).otherwise(F.col("a")).alias("root")), "step")
        onward = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        step = settle(step.join(onward, "root").select("node", F.col("next").alias("root")), "steps")
        steps.append(step)
        to_a = step.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = links.join(to_a, "a").join(to_b, "b").filter("root_a <> root_b")
        links = settle(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    names = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        names = names.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    names = settle(names, "components")
    return names.join(names.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
