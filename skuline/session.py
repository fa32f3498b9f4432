"""Session-level helpers: shared work folder, settings and table reads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Codec of stored tables. Product texts repeat a lot, and this one takes about a third less space than Spark's default.
STORED_COMPRESSION = "zstd"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, markers and checkpoints of this library.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session without that
    setting (tests, a laptop) gets a fresh temporary folder, which is then recorded as the
    session's checkpoint folder so every later call agrees on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="skuline-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work root for one run of one job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{purpose}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the catalog's source tables stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
