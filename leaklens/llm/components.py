"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaklens.llm.groups import look_up, stored, with_group


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``; 64-bit hashes); equal roots mean connected.

    Every round merges each node into its smallest neighbour and drops the links
    that become loops.  Nodes are hashes, so their order is random and a round
    removes a constant share of them, also along chains: the number of rounds
    grows with the logarithm of the number of nodes.
    """
    # Stored as files: a checkpoint would carry the plan's constraints along, and they double every round.
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    merged = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        both = with_group(both, ["a"], "b", F.min("b").alias("to_a"))
        both = with_group(both, ["b"], "a", F.min("a").alias("to_b"))
        both = stored(both.select("a", "b", F.least("a", "to_a").alias("to_a"), F.least("b", "to_b").alias("to_b")), "links")
        merged.append(both.groupBy(F.col("a").alias("node")).agg(F.first("to_a").alias("root")))
        left = both.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = stored(left.distinct(), "links")
    if not merged:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merged.pop()
    while merged:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        roots = stored(look_up(merged.pop(), "root", above, "node").select("node", F.coalesce("above", "root").alias("root")), "roots")
    return roots
