"""Connected components: over links in a table, and over links held in arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import written


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number reachable from each of the numbers 0 to size - 1 by the links a-b."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node in links (a, b): the smallest node that it reaches.

    Each round ties all neighbours of a node to the smallest of them, first the larger ones, then the
    smaller ones, until every node points at its component. A node's neighbours are never gathered:
    the smallest comes from an aggregate that combines before the shuffle, and AQE splits the join.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node")).where("b != low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        links = written(smaller.union(least.select("a", "low")).where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tied = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tied.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
