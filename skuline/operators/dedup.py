"""Deduplication: exact repeats and first row per key under an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuline.session import new_run_dir


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (NULL equals NULL)."""
    return df.distinct()


def distinct_where_repeated(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove exact duplicate rows where few rows share their values of ``names`` with another row.

    Those values are found first, in a job of its own over these columns alone, and stored. All other rows
    cannot have a duplicate and stay where they are, if Spark finds the stored values few enough to send to every task.
    """
    path = new_run_dir(df.sparkSession, "repeated-values")
    shared = F.struct(*names).alias("__shared")  # never NULL, so that NULL equals NULL
    df.groupBy(*names).count().where("count > 1").select(shared).write.parquet(path)
    repeated = df.sparkSession.read.parquet(path)
    rows = df.withColumn("__shared", shared)
    single = rows.join(repeated, "__shared", "left_anti").select(*df.columns)
    return single.unionByName(rows.join(repeated, "__shared", "left_semi").select(*df.columns).distinct())


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order``.

    ``order`` must state its NULL placement (for example ``F.col("row_idx").asc_nulls_last()``);
    rows still tied keep any one of them. NULL keys form their own group. Spark plans the
    ``row_number() = 1`` filter as a window group limit that also runs before the shuffle, so
    a key with millions of repeats is cut down map-side instead of landing whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
