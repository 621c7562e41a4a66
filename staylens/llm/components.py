"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b) with the smallest node it is connected to.

    Each round, every node joins its smallest neighbour, and the links between the merged
    nodes go on to the next round, so chains shrink as fast as stars.  Rounds are cut off
    from each other by checkpoints.  Returns ``node`` and ``label``; null ends are ignored.
    """
    shared_root(links.sparkSession)
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy("a").agg(F.min("b").alias("up")).select(
            F.col("a").alias("child"), F.least("a", "up").alias("up"))
        # Two steps up at once.
        above = parents.select(F.col("child").alias("up"), F.col("up").alias("top"))
        parents = parents.join(above, "up").select("child", "top").checkpoint()
        labels = (labels.join(parents, F.col("label") == F.col("child"), "left")
                  .select("node", F.coalesce("top", "label").alias("label")).checkpoint())
        ends = parents.select(F.col("child").alias("b"), F.col("top").alias("other"))
        links = (links.join(parents, F.col("a") == F.col("child")).select(F.col("top").alias("a"), "b")
                 .join(ends, "b").select("a", F.col("other").alias("b"))
                 .where("a != b").distinct().checkpoint())
    return labels
