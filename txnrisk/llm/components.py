"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txnrisk.llm.tables import forget, saved


def fingerprint(edges: DataFrame) -> Row:
    """Number of distinct edges and the sum of their hashes, bit by bit: the same for the same edges."""
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of ``links`` (a, b: long) can reach.

    Every round links a node's neighbours to the smallest of them instead, first
    the larger ones, then the smaller ones and the node itself, until each
    component is a star around its smallest node. That takes about the logarithm
    of the longest path, and every round's links are written out.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(down, "a").where("b > m").select("b", "m").union(down).toDF("a", "b").distinct()
        after = saved(smaller.where("a <> b"), "links")
        found = fingerprint(after)
        forget(edges)
        if found == before:
            return after.select(F.col("a").alias("node"), F.col("b").alias("label")).union(after.select("b", "b").distinct())
        edges, before = after, found
