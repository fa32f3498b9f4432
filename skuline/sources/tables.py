"""Publishing results as catalog tables and views.

Tables are written as Parquet under the shared work folder and registered in the session
catalog as external tables. Every publish writes a fresh versioned folder first and only then
re-points the catalog entry, so a failed write leaves the previous table readable. Earlier
versions are left in place; nothing here deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skuline.session import STORED_COMPRESSION, work_root

# Catalog layers (databases) the catalog's jobs write to.
LAYERS = ("staging", "core", "snapshots")


def warehouse_dir(spark: SparkSession) -> str:
    return f"{work_root(spark)}/warehouse"


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create a database under the work folder if it does not exist."""
    location = f"{warehouse_dir(spark)}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def ensure_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
    for layer in layers:
        ensure_database(spark, layer)


def new_version_path(spark: SparkSession, database: str, table: str) -> str:
    return f"{warehouse_dir(spark)}/{database}.db/{table}/v-{uuid.uuid4().hex}"


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    partitioned_by: tuple[str, ...] = (),
    schema: T.StructType | None = None,
) -> DataFrame:
    """Point ``database.table`` at Parquet files under ``path`` (replacing the old entry).

    Passing the ``schema`` saves reading the files' footers to infer it.
    """
    ensure_database(spark, database)
    full = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    if schema is not None and not partitioned_by:
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet", schema=schema)
    else:
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
    if partitioned_by:
        spark.sql(f"MSCK REPAIR TABLE {full}")
    return spark.table(full)


def publish_table(df: DataFrame, database: str, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``database.table`` with ``df``: write a new version, then switch the catalog entry."""
    spark = df.sparkSession
    path = new_version_path(spark, database, table)
    writer = df.write.mode("errorifexists").option("compression", STORED_COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return register_table(spark, database, table, path, partition_by, schema=df.schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view that is re-evaluated on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
