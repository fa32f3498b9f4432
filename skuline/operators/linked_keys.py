"""Keys that belong together because their rows share identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuline.session import work_root


def linked_keys(rows: DataFrame, key: str, identifiers: Sequence[str]) -> DataFrame:
    """The group of every distinct non-NULL key: columns ``key`` and ``group_key``, the lowest key of the group.

    Two keys are linked if rows of theirs hold the same value in the same identifier column; NULL
    links nothing. Groups follow links over any number of steps. Each pass gives a key the lowest group
    known to any key that shares an identifier with it, then the group of that group, so long chains shrink
    quickly. Only distinct (key, identifier) rows are shuffled, and each pass is checkpointed."""
    work_root(rows.sparkSession)  # names the checkpoint folder
    values = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(identifiers)])
    keyed = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.explode(values).alias("identifier"))
    held = keyed.select("key", "identifier.*").distinct().checkpoint()
    links = held.where(F.col("value").isNotNull())
    groups = held.select("key", F.col("key").alias("group_key")).distinct()
    while True:
        lowest = links.join(groups, "key").groupBy("place", "value").agg(F.min("group_key").alias("lowest"))
        near = links.join(lowest, ["place", "value"]).groupBy("key").agg(F.min("lowest").alias("lowest"))
        moved = groups.join(near, "key", "left").select("key", F.col("group_key").alias("old"), F.least("group_key", "lowest").alias("group_key"))
        further = groups.select(F.col("key").alias("group_key"), F.col("group_key").alias("further"))
        moved = moved.join(further, "group_key").select("key", "old", F.least("group_key", "further").alias("group_key")).checkpoint()
        groups = moved.select("key", "group_key")
        if moved.where(F.col("group_key") != F.col("old")).isEmpty():
            return groups.withColumnRenamed("key", key)
