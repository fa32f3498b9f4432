"""No delivery is lost on its way into the kept history, whenever and however often it arrives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skuline.functions.cleaning import parse_feed_time, whole_number
from skuline.plans.analytics import feed_file_reconciliation


@pytest.fixture
def source(spark, sf0001, tmp_path):
    """A folder of source tables whose feed holds the lines a test asks for."""
    template = spark.read.parquet(os.path.join(sf0001, "product_feed.parquet"))
    history = spark.read.parquet(os.path.join(sf0001, "product_history.parquet"))
    history.limit(0).write.parquet(str(tmp_path / "product_history.parquet"))

    def feed(*lines):
        rows = [{c: None for c in template.columns} | {"index": "1", "product_id": p, "scraped_at": t, "price": "1", "feed_file": f} for p, t, f in lines]
        spark.createDataFrame(rows, template.schema).write.mode("overwrite").parquet(str(tmp_path / "product_feed.parquet"))
        return str(tmp_path)

    return feed


def keys(history):
    return sorted(r.product_nk for r in history.select("product_nk").collect())


FIRST = ("a", "2024-06-02 08:00:00", "in/dt=2024-06-02/1.csv.gz")
SAME_DAY = ("b", "2024-06-02 09:00:00", "in/dt=2024-06-02/2.csv.gz")
EARLIER_DAY = ("c", "2024-06-01 09:00:00", "in/dt=2024-06-01/1.csv.gz")
UNDATED = ("d", "2024-06-03 09:00:00", "in/late/1.csv.gz")
NEXT_DAY = ("e", "2024-06-04 09:00:00", "in/dt=2024-06-04/1.csv.gz")


def test_number_with_a_final_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("-3",)], "x string")
    assert [r[0] for r in df.select(whole_number(F.col("x"))).collect()] == [12, None, -3]


def test_time_with_a_final_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2024-06-01 08:00:00",), ("2024-06-01 08:00:00\n",), ("2024-06-01Z\n",)], "x string")
    assert [r[0] for r in df.select(parse_feed_time("x")).collect()] == [dt.datetime(2024, 6, 1, 8), None, None]


def test_reconciliation_names_the_missing_side(spark, source):
    folder = source(FIRST, NEXT_DAY)
    listed = [(FIRST[2], "2024-06-02"), ("in/dt=2024-06-05/1.csv.gz", "2024-06-05"), ("in/x.tmp", "2024-06-05")]
    spark.createDataFrame(listed, "file_path string, feed_date string").write.parquet(f"{folder}/feed_files.parquet")
    found = {r.file_path: r.missing_from for r in feed_file_reconciliation(spark, folder).collect()}
    assert found == {FIRST[2]: None, NEXT_DAY[2]: "listing", "in/dt=2024-06-05/1.csv.gz": "delivery", "in/x.tmp": None}
