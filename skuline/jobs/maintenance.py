"""The maintenance runs: development copy, year-end copy, prototype, backups and restores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skuline.jobs import copies
from skuline.plans.dimensions import (
    HISTORY_COLUMNS,
    PRODUCT_SCD2_FROM_SNAPSHOT_SQL,
    PRODUCT_SCD2_WINDOW_SQL,
    merged_history,
    snapshot_dimension,
    window_dimension,
)
from skuline.plans.staging import DEFAULT_RUN_TS
from skuline.session import read_table
from skuline.sources.tables import publish_table

# The catalog's source tables copied by the development copy.
CATALOG_TABLES = ["product_feed", "product_history", "feed_files", "stores", "store_stock", "promotions", "brands"]
YEAR_END_YEAR = 2024


def dev_database_copy(spark: SparkSession, source_dir: str, database: str = "dev") -> DataFrame:
    """Replace the development database with independent copies of the seven catalog tables."""
    tables = {name: read_table(spark, source_dir, name) for name in CATALOG_TABLES}
    return copies.copy_tables(spark, tables, database)


def year_end_copy(spark: SparkSession, source_dir: str, year: int = YEAR_END_YEAR) -> DataFrame:
    """The window dimension as it stood at the last second of ``year``, stored as ``eoy_<year>``."""
    return copies.year_end_copy(window_dimension(spark, source_dir, DEFAULT_RUN_TS), year)


def prototype_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot dimension copied to a throwaway schema with a NULL ``rating decimal(3,2)``."""
    return copies.prototype_copy(spark, snapshot_dimension(spark, source_dir, DEFAULT_RUN_TS))


def daily_backup_rotation(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 3, 1),
                          last: dt.date = dt.date(2025, 3, 10), missed: tuple[dt.date, ...] = (dt.date(2025, 3, 6),),
                          database: str = "backups") -> DataFrame:
    """Daily backups of the history from ``first`` to ``last`` (``missed`` days skipped), each
    run expiring backups seven or more days old; returns the backups kept at the end. Later runs find
    the earlier ones' backups in the same ``database``."""
    history = read_table(spark, source_dir, "product_history")
    day = first
    while day <= last:
        if day not in missed:
            copies.run_backup_rotation(spark, history, day, database=database, table="product_history")
        day += dt.timedelta(days=1)
    return copies.backup_counts(spark, database=database, table="product_history")


def backup_storage_report(spark: SparkSession, source_dir: str, run_day: dt.date = dt.date(2025, 3, 2),
                          earlier_backups: tuple[dt.date, ...] = (dt.date(2025, 2, 20), dt.date(2025, 2, 24), dt.date(2025, 3, 1)),
                          database: str = "stored_backups") -> DataFrame:
    """Back the history up on some days, expire what is seven or more days old, and report what storage holds after it.

    Expired backups leave the catalog; the report names the files they leave behind, see :func:`copies.stored_backups`."""
    history = read_table(spark, source_dir, "product_history")
    for day in earlier_backups:
        copies.take_backup(spark, history, day, database=database)
    copies.run_backup_rotation(spark, history, run_day, database=database)
    return copies.stored_backups(spark, run_day, database=database)


def backup_restore(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2025, 3, 1), database: str = "restore_backups") -> DataFrame:
    """Back up the live history, change it with a merge, then restore the backup over it."""
    live = publish_table(read_table(spark, source_dir, "product_history").select(*HISTORY_COLUMNS), "snapshots", "product_history_live")
    copies.take_backup(spark, live, day, database=database, table="product_history")
    publish_table(merged_history(spark, source_dir), "snapshots", "product_history_live")
    return copies.restore_backup(spark, day, "snapshots", "product_history_live", database=database, table="product_history")


def maintenance_copy_chain(spark: SparkSession, source_dir: str, run_day: dt.date = dt.date(2025, 3, 2),
                           earlier_backups: tuple[dt.date, ...] = (dt.date(2025, 2, 20), dt.date(2025, 2, 26)),
                           database: str = "maintenance_backups") -> DataFrame:
    """Development copy, year-end copy, throwaway prototype and dated backup with pruning.

    A failing step does not stop the later ones; the result lists the objects that exist
    afterwards with their row counts (failed steps are reported as ``failed:<step>`` rows
    with a NULL count).
    """
    history = read_table(spark, source_dir, "product_history")
    for d in earlier_backups:
        copies.take_backup(spark, history, d, database=database, table="product_history")
    failures = []
    steps = [
        ("dev_copy", lambda: dev_database_copy(spark, source_dir)),
        ("year_end_copy", lambda: year_end_copy(spark, source_dir, YEAR_END_YEAR)),
        ("prototype", lambda: prototype_copy(spark, source_dir)),
        ("backup", lambda: copies.run_backup_rotation(spark, history, run_day, database=database, table="product_history")),
    ]
    for name, step in steps:
        try:
            step()
        except Exception:  # keep going; the step is reported as failed
            failures.append(name)
    objects = [f"dev.{t}" for t in CATALOG_TABLES] + [f"eoy_{YEAR_END_YEAR}.product_dimension"]
    report = copies.managed_objects(spark, objects)
    kept = copies.backup_counts(spark, database=database, table="product_history")
    backups = kept.selectExpr("concat('backup_', cast(backup_date as string), '.product_history') as object", "row_count")
    out = report.unionByName(backups)
    if failures:
        out = out.unionByName(spark.createDataFrame([(f"failed:{f}", None) for f in failures], "object string, row_count bigint"))
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Row counts of the seven copied tables.
DEV_DATABASE_COPY_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in CATALOG_TABLES)

# The restored history equals the original one.
BACKUP_RESTORE_SQL = "SELECT * FROM product_history"

# Backups kept after the ten-day rotation with one missed day.
DAILY_BACKUP_ROTATION_SQL = """
SELECT CAST(d AS DATE) AS backup_date, (SELECT count(*) FROM product_history) AS row_count
FROM (VALUES ('2025-03-04'), ('2025-03-05'), ('2025-03-07'), ('2025-03-08'), ('2025-03-09'), ('2025-03-10')) t(d)"""

# Window dimension versions valid at the last second of 2024.
YEAR_END_COPY_SQL = f"""SELECT * FROM ({PRODUCT_SCD2_WINDOW_SQL}) w
WHERE valid_from <= TIMESTAMP '2024-12-31 23:59:59' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-12-31 23:59:59')"""

# Snapshot dimension with a NULL rating column.
PROTOTYPE_COPY_SQL = f"SELECT *, CAST(NULL AS DECIMAL(3,2)) AS rating FROM ({PRODUCT_SCD2_FROM_SNAPSHOT_SQL}) s"

# Objects left by the maintenance chain with their row counts.
MAINTENANCE_COPY_CHAIN_SQL = (
    " UNION ALL ".join(f"SELECT 'dev.{t}' AS object, count(*) AS row_count FROM {t}" for t in CATALOG_TABLES)
    + f" UNION ALL SELECT 'eoy_2024.product_dimension', count(*) FROM ({YEAR_END_COPY_SQL}) y"
    + " UNION ALL SELECT 'backup_2025-02-26.product_history', count(*) FROM product_history"
    + " UNION ALL SELECT 'backup_2025-03-02.product_history', count(*) FROM product_history"
)

# Backups in storage after a run on 2025-03-02: the expired one is no longer listed, its files are still there.
BACKUP_STORAGE_REPORT_SQL = """
SELECT CAST(d AS DATE) AS backup_date, (SELECT count(*) FROM product_history) AS row_count, listed AS is_listed, NOT listed AS is_expired
FROM (VALUES ('2025-02-20', false), ('2025-02-24', true), ('2025-03-01', true), ('2025-03-02', true)) t(d, listed)"""
