"""Connected components of links between documents, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import stage


def lowest_neighbours(edges: DataFrame) -> DataFrame:
    """Per node, the lowest of itself and its neighbours in rows (node, other).

    Written, so that a join with the edges can split a node with many of them over several tasks.
    """
    return stage(edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest")), "lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    Takes rows (a, b) and returns (id, component) for every id in them.
    Alternating star steps tie each node's larger, then its smaller
    neighbours to the lowest of them, until every component is one star.  The
    number of rounds grows with the logarithm of the longest chain, and no
    task holds a node's links.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    while not stars(edges):
        both = edges.union(edges.select("other", "node"))
        larger = both.where("other > node").join(lowest_neighbours(both), "node")
        larger = larger.select(F.col("other").alias("node"), F.col("lowest").alias("other")).where("node != other")
        joined = larger.join(lowest_neighbours(larger), "node")
        smaller = joined.select(F.explode(F.array("node", "other")).alias("node"), F.col("lowest").alias("other"))
        edges = stage(smaller.where("node != other").distinct(), "links")
    tied = edges.select(F.col("node").alias("id"), F.col("other").alias("component"))
    return tied.union(tied.select("component", "component").distinct())


def stars(edges: DataFrame) -> bool:
    """Whether each ``node`` has one edge and none is the ``other`` of an edge."""
    ends = edges.selectExpr("node as id", "1 as up").union(edges.selectExpr("other", "0"))
    counted = ends.groupBy("id").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return counted.where("up > 0 and n > 1").isEmpty()
