"""Connected components of a link table of any size, by joins and sums that never gather a node's links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b): root is the smallest node that can be reached, itself included.

    Links turn into stars around the smallest neighbour, alternately over the larger and the smaller neighbours, until
    nothing changes, which takes about the logarithm of the longest path. Each round is checkpointed, so lineage stays
    short and a lost executor costs no more than its tasks. Links of a node with itself and null nodes are ignored.
    """
    links = links.select("a", "b").where("a <> b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.union(low.select("a", "least")).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
