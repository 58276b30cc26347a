"""Connected groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.session import checkpoint_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, smallest) for every node of ``links`` (a, b): the smallest node that can be reached from it, itself included.

    Each node takes the smallest label among its neighbours, then the label of the node that its label names, which doubles
    the distance that labels travel in a round. Links are read both ways; a null end makes no link.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a is not null and b is not null")
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = links.select(F.col("a").alias("node")).distinct().withColumn("smallest", F.col("node"))
    while True:
        near = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("smallest").alias("near"))
        taken = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("smallest", "near").alias("via"), F.col("smallest").alias("old"))
        further = taken.select(F.col("node").alias("via"), F.col("via").alias("smallest"))
        moved = taken.join(further, "via").select("node", "old", "smallest").checkpoint()
        labels = moved.select("node", "smallest")
        if moved.where("old <> smallest").isEmpty():
            return labels
