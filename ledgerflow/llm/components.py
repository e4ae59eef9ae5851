"""Connected components of very large graphs, as joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``size`` nodes reaches over the given links."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, further := root[root]):
            root = further


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``, long).

    ``component`` is the smallest node reachable.  Links are rewired towards
    smaller neighbours in rounds until every component is a star around its
    smallest node.  Each round is written to the shared folder, so a lost
    executor costs one round at most, and minima are aggregated before the
    shuffle, so a node with very many links is no burden.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high > low").distinct(), "links")
    while not _all_stars(edges):
        nearest = (edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
                   .union(edges.select(F.col("high"), F.col("low")))
                   .groupBy("node").agg(F.min("other").alias("least")))
        lifted = (edges.join(nearest, edges.low == nearest.node)
                  .select("high", F.least("least", "low").alias("low")).distinct())
        centre = lifted.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        joined = lifted.join(centre, lifted.high == centre.node)
        edges = materialize(
            joined.select("high", F.col("least").alias("low"))
            .union(joined.where("low > least").select(F.col("low"), F.col("least")))
            .distinct(), "links")
    centres = edges.select(F.col("low").alias("node")).distinct()
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(centres.select("node", F.col("node").alias("component"))))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = (edges.select(F.col("high").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
            .union(edges.select(F.col("low"), F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("below").alias("below"), F.sum("above").alias("above"))
            .where("below > 1 OR (below > 0 AND above > 0)").isEmpty())
