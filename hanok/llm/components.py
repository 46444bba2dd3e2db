"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hanok.llm.tables import discard, join_spread, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component`` (its smallest node).

    ``links`` holds pairs of 64-bit ids; direction, repeats and self-links do
    not matter, and pairs with a null are ignored.  An empty table gives an
    empty result.

    Each round first moves the larger neighbours of a node to the smallest one,
    then the smaller ones, until every component is a star around its smallest
    node.  The number of rounds grows with the logarithm of the graph's size.
    Rounds are stored in the shared checkpoint folder, and joins are salted, so
    neither long chains nor nodes with very many neighbours gather in a task.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).cast("long").alias("high"), F.least(a, b).cast("long").alias("low")
    )
    pairs = stored(pairs.distinct(), "components")
    before = _state(pairs)
    while before[0]:
        last, pairs = pairs, stored(_small_star(_large_star(pairs)), "components")
        discard(last)
        now = _state(pairs)
        if now == before:
            break
        before = now
    members = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(pairs.select("low", "low").distinct())


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node itself."""
    both = pairs.select(F.col("low").alias("node"), F.col("high").alias("other")).union(pairs)
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    found = join_spread(pairs, smallest.withColumnRenamed("node", "low"), ["low"], "high")
    return found.select("high", F.col("root").alias("low"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    smallest = pairs.groupBy("high").agg(F.min("low").alias("root"))
    moved = join_spread(pairs, smallest, ["high"], "low").where("low != root")
    moved = moved.select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(smallest.select("high", F.col("root").alias("low"))).distinct()
