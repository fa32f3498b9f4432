"""Table copies: development copies, year-end copies, throwaway prototypes and dated backups.

A warehouse can clone a database without copying data; here every copy is an ordinary
distributed read-and-write job, so a copy costs a full scan and write of its source but is
then fully independent of it. Point-in-time copies select by *business* time (the validity
columns of a type-2 table); :func:`storage_time_travel_copy` covers storage-time copies of
tables kept as versioned snapshots.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuline.operators.history import as_of
from skuline.sources.tables import ensure_database, publish_table, warehouse_dir

BACKUP_KEEP_DAYS = 7


def copy_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str) -> DataFrame:
    """Make ``database`` hold independent copies of exactly these tables; verify each copy's row count.

    Other tables it held leave the catalog; their files stay. Tables whose files would go
    with them stop the copy before it starts. Returns one (table_name, row_count) row per table. Raises when a copy's row count differs
    from its source's.
    """
    ensure_database(spark, database)
    left_over = [t for t in spark.catalog.listTables(database) if not t.isTemporary and t.name not in {n.lower() for n in tables}]
    if managed := [t.name for t in left_over if t.tableType == "MANAGED"]:
        raise ValueError(f"{database} holds managed tables that are not in the copy: {managed}")
    for old in left_over:
        spark.sql(f"DROP {'VIEW' if old.tableType == 'VIEW' else 'TABLE'} `{database}`.`{old.name}`")
    rows = []
    for name, source in tables.items():
        copy = publish_table(source, database, name)
        expected, got = source.count(), copy.count()
        if expected != got:
            raise RuntimeError(f"copy of {name} has {got} rows, source has {expected}")
        rows.append((name, got))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def year_end_instant(year: int) -> dt.datetime:
    return dt.datetime(year, 12, 31, 23, 59, 59)


def year_end_copy(dimension: DataFrame, year: int, table: str = "product_dimension") -> DataFrame:
    """Store the versions valid at the last second of ``year`` as ``eoy_<year>.<table>``."""
    return publish_table(as_of(dimension, year_end_instant(year)), f"eoy_{year}", table)


def prototype_copy(spark: SparkSession, source: DataFrame, column: str = "rating", data_type: str = "decimal(3,2)") -> DataFrame:
    """Try a schema change on a throwaway copy: copy into a scratch schema, add a NULL column.

    The scratch schema is created by this call and dropped (with its files) before returning;
    the result is kept as a reliable checkpoint so it can still be read afterwards. The source
    is never written.
    """
    scratch = f"prototype_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{scratch}` LOCATION '{warehouse_dir(spark)}/{scratch}.db'")
    try:
        source.write.saveAsTable(f"`{scratch}`.`dimension`")
        spark.sql(f"ALTER TABLE `{scratch}`.`dimension` ADD COLUMNS ({column} {data_type})")
        result = spark.table(f"`{scratch}`.`dimension`").checkpoint(eager=True)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS `{scratch}` CASCADE")
    return result


# ---------------------------------------------------------------- dated backups


def _backup_table(spark: SparkSession, database: str, table: str, schema: T.StructType) -> str:
    ensure_database(spark, database)
    full = f"`{database}`.`{table}`"
    if not spark.catalog.tableExists(f"{database}.{table}"):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = f"{warehouse_dir(spark)}/{database}.db/{table}"
        spark.sql(
            f"CREATE TABLE {full} ({cols}, backup_date string) USING parquet PARTITIONED BY (backup_date) "
            f"LOCATION '{location}'"
        )
    return full


def take_backup(spark: SparkSession, source: DataFrame, day: dt.date, database: str = "backups", table: str = "product_history") -> None:
    """Store ``source`` as the backup dated ``day``; other days' backups are untouched."""
    full = _backup_table(spark, database, table, source.schema)
    view = f"__backup_source_{uuid.uuid4().hex[:8]}"
    source.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {full} PARTITION (backup_date='{day.isoformat()}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def backup_dates(spark: SparkSession, database: str = "backups", table: str = "product_history") -> list[dt.date]:
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return []
    parts = spark.sql(f"SHOW PARTITIONS `{database}`.`{table}`").collect()
    return sorted(dt.date.fromisoformat(p[0].split("=", 1)[1]) for p in parts)


def expire_backups(spark: SparkSession, run_day: dt.date, keep_days: int = BACKUP_KEEP_DAYS,
                   database: str = "backups", table: str = "product_history") -> list[dt.date]:
    """Remove every backup dated ``keep_days`` or more days before ``run_day`` (not only the one
    exactly that old, so a missed day leaks nothing). Returns the removed dates.

    The partitions leave the catalog; their files are left to the storage's lifecycle rules.
    """
    cutoff = run_day - dt.timedelta(days=keep_days)
    removed = [d for d in backup_dates(spark, database, table) if d <= cutoff]
    for d in removed:
        spark.sql(f"ALTER TABLE `{database}`.`{table}` DROP IF EXISTS PARTITION (backup_date='{d.isoformat()}')")
    return removed


def read_backup(spark: SparkSession, day: dt.date, database: str = "backups", table: str = "product_history") -> DataFrame:
    t = spark.table(f"`{database}`.`{table}`")
    return t.where(F.col("backup_date") == day.isoformat()).drop("backup_date")


def backup_counts(spark: SparkSession, database: str = "backups", table: str = "product_history") -> DataFrame:
    """(backup_date, row_count) of every kept backup."""
    t = spark.table(f"`{database}`.`{table}`")
    return t.groupBy(F.col("backup_date").cast("date").alias("backup_date")).agg(F.count(F.lit(1)).alias("row_count"))


def stored_backups(spark: SparkSession, run_day: dt.date, keep_days: int = BACKUP_KEEP_DAYS,
                   database: str = "backups", table: str = "product_history") -> DataFrame:
    """What storage holds, whatever the catalog lists: one row per backup date with files.

    ``row_count`` and ``stored_bytes`` cover these files; ``is_listed`` says whether the catalog knows the backup and
    ``is_expired`` whether it is ``keep_days`` or more days old on ``run_day``. Folders of expired backups can be
    given to the storage's clean-up; this library removes no files of earlier runs. ``path`` is that folder.
    """
    files = spark.read.parquet(f"{warehouse_dir(spark)}/{database}.db/{table}").select(
        F.col("backup_date").cast("date").alias("backup_date"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    )
    each = files.groupBy("backup_date", "file", "size").agg(F.count(F.lit(1)).alias("rows"))
    held = each.groupBy("backup_date").agg(
        F.sum("rows").alias("row_count"), F.sum("size").alias("stored_bytes"), F.min(F.regexp_replace("file", "/[^/]*$", "")).alias("path")
    )
    listed = backup_dates(spark, database, table)
    return held.select(
        "backup_date", "row_count", "stored_bytes",
        F.col("backup_date").isin(listed).alias("is_listed"),
        (F.date_diff(F.lit(run_day), "backup_date") >= keep_days).alias("is_expired"),
        "path",
    )


def restore_backup(spark: SparkSession, day: dt.date, live_database: str, live_table: str,
                   database: str = "backups", table: str = "product_history") -> DataFrame:
    """Replace the live table with the backup dated ``day``.

    The backup is read in full into a new version of the live table before the catalog entry
    is switched, so a failed restore leaves the live table as it was.
    """
    return publish_table(read_backup(spark, day, database, table), live_database, live_table)


def run_backup_rotation(spark: SparkSession, source: DataFrame, run_day: dt.date, **where) -> list[dt.date]:
    """One daily run: take today's backup, then expire old ones."""
    take_backup(spark, source, run_day, **where)
    return expire_backups(spark, run_day, **where)


# ---------------------------------------------------------------- storage time travel


def storage_time_travel_copy(spark: SparkSession, snapshots_path: str, at: dt.datetime, target_database: str,
                             target_table: str) -> DataFrame:
    """Copy a table as it was *stored* at ``at``, whatever its content.

    ``snapshots_path`` holds versions written by :func:`write_snapshot` (``version_ts=...``
    partitions); the copy takes the latest version written at or before ``at``.
    """
    versions = spark.read.parquet(snapshots_path)
    latest = (
        versions.where(F.col("version_ts") <= F.lit(at.isoformat(sep=" ")).cast("timestamp"))
        .agg(F.max("version_ts"))
        .scalar()
    )
    chosen = versions.where(F.col("version_ts") == latest).drop("version_ts")
    return publish_table(chosen, target_database, target_table)


def write_snapshot(df: DataFrame, snapshots_path: str, at: dt.datetime) -> None:
    """Keep one stored version of a table, stamped with its storage time."""
    (
        df.withColumn("version_ts", F.lit(at.isoformat(sep=" ")).cast("timestamp"))
        .write.mode("append")
        .partitionBy("version_ts")
        .parquet(snapshots_path)
    )


def managed_objects(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(object, row_count) for the listed ``database.table`` names that exist."""
    rows = []
    for name in names:
        db, table = name.split(".", 1)
        if spark.catalog.tableExists(f"{db}.{table}"):
            rows.append((name, spark.table(f"`{db}`.`{table}`").count()))
    return spark.createDataFrame(rows, "object string, row_count bigint")
