"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuline.llm.shared_tables import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): columns ``id``, ``component_id``.

    Every round a node takes the smallest label among itself and its neighbours, then the label
    of that label, so the number of rounds grows with the logarithm of the longest chain. Labels
    are checkpointed after each round; nothing but one count comes to the driver."""
    both = checkpointed(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).select(F.col("a").alias("id"), "label"))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        least = labels.join(near, labels["id"] == near["a"]).select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        target = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        moved = checkpointed(least.join(target, "label").select("id", "old", F.least("label", "further").alias("label")))
        if moved.where(F.col("label") != F.col("old")).isEmpty():
            return moved.select("id", F.col("label").alias("component_id"))
        labels = moved.select("id", "label")
