"""Publishing keeps the previous table on failure; copies are independent; prototypes vanish."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skuline.jobs import copies, maintenance
from skuline.sources.tables import publish_table
from tests.compare import assert_same, duck, rows_of


def test_failed_publish_keeps_previous_version(spark):
    good = spark.createDataFrame([(1,), (2,)], "x int")
    publish_table(good, "core", "publish_probe")
    # an integer overflow under ANSI fails the write while it runs
    bad = spark.createDataFrame([(2147483647,)], "x int").select((F.col("x") + F.lit(1)).alias("x"))
    with pytest.raises(Exception):
        publish_table(bad, "core", "publish_probe")
    assert rows_of(spark.table("core.publish_probe")) == rows_of(good)


def test_copy_is_independent_of_later_source_writes(spark):
    source = publish_table(spark.createDataFrame([(1, "a")], "id int, v string"), "core", "copy_source")
    copied = copies.copy_tables(spark, {"copy_source": source}, "dev_probe")
    assert {tuple(r) for r in copied.collect()} == {("copy_source", 1)}
    publish_table(spark.createDataFrame([(9, "z"), (8, "y")], "id int, v string"), "core", "copy_source")
    assert rows_of(spark.table("dev_probe.copy_source")) == rows_of(spark.createDataFrame([(1, "a")], "id int, v string"))


def test_prototype_adds_null_column_and_drops_scratch(spark):
    before = {d.name for d in spark.catalog.listDatabases()}
    source = spark.createDataFrame([(1, "a")], "id int, v string")
    out = copies.prototype_copy(spark, source)
    assert out.columns == ["id", "v", "rating"] and dict(out.dtypes)["rating"] == "decimal(3,2)"
    assert [r.rating for r in out.collect()] == [None]
    assert {d.name for d in spark.catalog.listDatabases()} == before
    assert source.columns == ["id", "v"]


def test_storage_report_names_backups_that_the_catalog_dropped(spark, odd_dir):
    for _ in range(2):  # a second run on the same day leaves the same backups
        found = maintenance.backup_storage_report(spark, odd_dir)
        assert_same(found.drop("stored_bytes", "path"), duck(odd_dir), maintenance.BACKUP_STORAGE_REPORT_SQL)
    rows = found.collect()
    assert all(r.stored_bytes > 0 and r.path.endswith(f"backup_date={r.backup_date}") for r in rows)
