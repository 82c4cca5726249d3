"""Connected components of a graph too large for one machine.

The method alternates two steps (large-star and small-star): every node's larger, then
smaller neighbours are linked to its smallest neighbour, until each component is a star
around its smallest node. The number of rounds grows with the logarithm of the longest
path, and each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours, and itself, to its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = around.where("b > a") if larger else around
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Repeated edges, loops and either direction are fine. Without edges the result is empty.
    """
    stars = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    # done once every node has one link only and no root has a link of its own
    while not stars.groupBy("a").count().where("count > 1").isEmpty() or not stars.join(stars.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
        stars = stored(_star(_star(stars, larger=True), larger=False))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
