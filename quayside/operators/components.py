"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import stored


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over the links ``a``, ``b``.

    Nodes may be of any type that has an order. Every round points each node's larger
    neighbours, then its smaller ones, to the smallest node next to it, until all edges lead
    from a node to its root. The number of rounds grows with the logarithm of the longest
    chain; each one needs only grouped minima and joins, and its edges are stored, so a lost
    executor costs one round at most. Nodes without a link to another one are left out.
    """
    edges = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while (now := _summary(edges)) != before:
        before = now
        edges = stored(_towards_minimum(_larger_neighbours(edges)), "links")
    roots = edges.select("root").distinct().select(F.col("root").alias("node"), "root")
    return edges.unionByName(roots)


def _summary(edges: DataFrame) -> tuple:
    hashes = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashes)).first())


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("smallest"))
    return both.filter("root > node").join(smallest, "node").select(
        F.col("root").alias("node"), F.least("node", "smallest").alias("root")).distinct()


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Each node's smaller neighbours and the node itself, linked to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    neighbours = edges.join(smallest, "node").filter("root > smallest").select(
        F.col("root").alias("node"), F.col("smallest").alias("root"))
    return neighbours.unionByName(smallest.withColumnRenamed("smallest", "root")).distinct()
