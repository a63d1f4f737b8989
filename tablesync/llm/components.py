"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import settle


def _to_smallest(pairs: DataFrame, above_only: bool) -> DataFrame:
    """Link the neighbours of every node, given as (node, other), to the smallest of them and the node.

    The smallest neighbour is found by a partial aggregate and joined back.  The
    join's rows are two ids each, and adaptive execution splits a node that has
    very many of them over several tasks.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = pairs.join(least, "node")
    moved = joined.where(F.col("other") > F.col("node")) if above_only else joined
    links = moved.select(F.col("other").alias("node"), F.col("least").alias("other"))
    if not above_only:
        links = links.union(least.select("node", F.col("least").alias("other")))
    return links.where(F.col("node") != F.col("other")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The linked nodes with the smallest node that each can reach: ``node``, ``root``.

    ``links`` has two columns of ids, in any order and possibly repeated; rows
    with a null or with two equal ids say nothing.  Alternates between linking
    each node's larger neighbours and its smaller ones to its smallest
    neighbour until all links point at a root, which takes a number of passes
    that grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = settle(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    )

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % (1 << 40))).first())

    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = settle(_to_smallest(_to_smallest(both, above_only=True), above_only=False))
    return edges.select("node", F.col("other").alias("root")).union(edges.select(F.col("other"), F.col("other")).distinct())
