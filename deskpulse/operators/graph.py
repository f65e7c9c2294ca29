"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.plans.storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns of one orderable type; direction, repeated
    edges and loops mean nothing, and edges with a null end are ignored.
    Returns ``node, component``, one row per node.

    Each round links every node's larger neighbours to its smallest one,
    then does the same with the smaller neighbours. The graph turns into
    stars around the smallest nodes in a number of rounds that grows with
    the logarithm of the longest chain. Every round's edges are written to
    the shared folder, so a lost executor costs one round at most.
    """
    a, b = edges.columns
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a is not null and b is not null")
    loops = pairs.filter("a = b").select("a").distinct()
    stars = staged(
        pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        stars = staged(_link_smaller(_link_larger(stars)), "components")
    ends = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return ends.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, each with the node's smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, each with the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", "low")).distinct()
