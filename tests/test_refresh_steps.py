"""The daily refresh stores each line once and shuffles whole rows as seldom as it can."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from skuline.jobs.refresh import latest_rows
from skuline.operators.dedup import distinct_where_repeated
from skuline.operators.history import latest_per_key, scd2_window
from skuline.plans.staging import ATTRIBUTES, stage_products
from skuline.session import work_root
from skuline.sources.csv_feed import FEED_COLUMNS, reload_raw_table
from tests.compare import rows_of


def stored_lines(spark) -> int:
    """Rows in all Parquet files of the work folder that hold product titles."""
    files = [os.path.join(d, f) for d, _, names in os.walk(work_root(spark)) for f in names if f.endswith(".parquet")]
    return sum(spark.read.parquet(f).where("title = 'made-up lamp'").count() for f in files if "title" in spark.read.parquet(f).columns)


def test_reload_stores_accepted_lines_once(spark, tmp_path):
    # made-up lines: three good ones and one with an unreadable index
    header = ",".join(FEED_COLUMNS) + "\n"
    lines = [f"{i},,made-up lamp" + "," * 12 + "\n" for i in ("1", "2", "3", "x")]
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress((header + "".join(lines)).encode()))
    before = stored_lines(spark)
    raw = reload_raw_table(spark, str(tmp_path))
    assert sorted(int(r["index"]) for r in raw.collect()) == [1, 2, 3]
    assert [(r["index"], r["file"]) for r in spark.table("staging.raw_products_rejects").collect()] == [("x", "a.csv.gz")]
    assert stored_lines(spark) - before == 3 + 2  # the rejected line is in the quarantine too


def test_reload_of_rejected_lines_only(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress((",".join(FEED_COLUMNS) + "\nx" + "," * 14 + "\n").encode()))
    assert reload_raw_table(spark, str(tmp_path)).count() == 0
    assert spark.table("staging.raw_products_rejects").count() == 1


def test_distinct_rows_move_only_where_values_repeat(spark):
    rows = [(None, 1, "a"), (None, 1, "a"), ("k", None, "b"), ("k", None, "c"), ("k", 2, "d"), ("l", 2, "d"), ("l", 2, "d")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = distinct_where_repeated(df, ["k", "t"])
    assert rows_of(got) == rows_of(df.distinct())
    plan = got.select("*")._jdf.queryExecution().executedPlan().toString()
    # the one shuffle is that of the rows whose values repeat
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("LeftAnti") < plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_current_versions_are_the_latest_rows(spark):
    # made-up lines: ties in time with and without a row number, a repeated line, two products
    lines = [("1", "b", "p", "2024-05-01 00:00:00"), ("2", "a", "p", "2024-05-01 00:00:00"), ("9", "z", "p", "2024-04-01 00:00:00"),
             ("x", "d", "q", "2024-05-02 00:00:00"), ("y", "c", "q", "2024-05-02 00:00:00"), ("y", "c", "q", "2024-05-02 00:00:00")]
    given = spark.createDataFrame(lines, "index string, title string, product_id string, scraped_at string")
    staged = stage_products(given.select("*", *[F.lit(None).cast("string").alias(c) for c in FEED_COLUMNS if c not in given.columns]))
    columns = ["product_nk", *ATTRIBUTES, "updated_at"]
    current = latest_rows(scd2_window(staged, ATTRIBUTES, dt.datetime(2025, 3, 2)))
    assert rows_of(current.select(*columns)) == rows_of(latest_per_key(staged).select(*columns))
