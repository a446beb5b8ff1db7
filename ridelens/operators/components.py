"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link; the root is its component's smallest node.

    ``links`` has columns ``a`` and ``b``. Each round points every node at the smallest node
    known among its neighbours, so the number of rounds grows with the logarithm of the
    longest chain. Rounds are written to shared storage; nothing is collected.
    """
    edges = materialize(directed(links), "links")
    before = None
    while True:
        edges = materialize(small_star(large_star(edges)), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return directed(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return directed(moved.unionByName(smallest.select("a", F.col("m").alias("b"))))
