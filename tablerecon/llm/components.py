"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.common import stored


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of
    ``links`` (columns ``a`` and ``b``, both of one orderable type).

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node around, until every component is a star. The number of
    rounds grows with the logarithm of the longest path. Links from a node to
    itself are ignored, so a node without others does not appear.
    """
    edges = stored(_ordered(links), "links")
    while True:
        large = _toward_smallest(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), larger=True)
        small = stored(_toward_smallest(large, larger=False), "links")
        # Every component is a star once no node is both a root and a leaf
        # and no leaf has two roots.
        leaves = small.groupBy("a").agg(F.count(F.lit(1)).alias("roots"))
        open_leaf = leaves.filter("roots > 1").select("a").unionByName(
            small.select(F.col("b").alias("a")).join(leaves.select("a"), "a", "left_semi")
        )
        if open_leaf.isEmpty():
            break
        edges = small
    return small.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        small.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the smallest of them and ``a``:
    those larger than ``a``, or (given only smaller neighbours) all and ``a``."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    found = edges.join(smallest, "a")
    if larger:
        return _ordered(found.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
    return _ordered(found.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.select("a", F.col("m").alias("b"))))
