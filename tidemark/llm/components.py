"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``; any order, repeats allowed).

    Returns ``node`` and ``component``, the smallest node reachable. Alternates two
    steps until nothing changes, a few rounds even for long chains: every node links
    its larger neighbours to its smallest one, then its smaller ones. Each round is
    written to a table, and Spark can split the join of a node with very many neighbours.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a != b").select(larger, smaller).distinct(), "edges")
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        linked = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = stored(linked, "edges")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
        others = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(others.union(least.select("a", "least")).distinct(), "edges")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
