"""Connected components of a large graph by alternating star operations.

Each round links every node's neighbours to its smallest neighbour, first the
larger ones, then the smaller ones. The edges turn into stars around the smallest
node of each component in a number of rounds that grows with the logarithm of the
graph's size. Every round is a few joins and aggregations over the edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycoflow.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """Per node: the smallest of it and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(_smallest(both), "a").where("b > a")
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges lead from larger to smaller nodes."""
    linked = edges.join(_smallest(edges), "a")
    own = linked.select("a", F.col("low").alias("b"))
    return own.union(linked.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b`` of one integer type).

    ``component`` is the smallest node that can be reached. Loops and repeated
    edges do no harm; edges with a null end are ignored. Without edges there are no rows.
    """
    nodes = edges.where("a = b").select("a", "b").distinct()
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        edges = materialize(small_star(large_star(edges)))
        # Stars are reached when a round changes nothing.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.union(roots).union(nodes.toDF("node", "component")).groupBy("node").agg(F.min("component").alias("component"))
