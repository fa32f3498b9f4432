"""Intermediate tables of multi-step operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuline.session import new_run_dir, work_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet under the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and Spark knows their size."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a narrow frame that an iteration reads again and again."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()
