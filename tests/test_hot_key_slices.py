"""Cutting keys into slices gives exactly the single-window results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skuline.operators.checks import no_overlaps
from skuline.operators.sequence import with_neighbors, with_running_sum, with_slices
from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_root
from tests.registry import CHECKED

SLICED = {"product_scd2_window", "product_scd2_window_lagged", "overlapping_versions", "missing_row_indexes",
          "feed_index_sequence_breaks", "price_change_events", "product_change_log", "overlapping_promotions"}


@pytest.mark.parametrize("name,fn,sql", [c for c in CHECKED if c[0] in SLICED], ids=lambda c: c if isinstance(c, str) else "")
def test_sliced_queries(spark, name, fn, sql):
    src = os.path.join(data_root(), "odd")
    assert_same(fn(spark, src), duck(src), sql, name)


def test_neighbors_match_plain_window(spark):
    # one hot key with 60 rows (ties included), a NULL key and a small key
    rows = [("hot", i // 2 * 3_000, f"v{i}") for i in range(60)] + [(None, 30_000, "n1"), (None, 1, "n2"), ("cold", 5, "c"), ("cold", None, "d")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = with_neighbors(df, ["k"], ["t"], ["t", "v"])
    w = Window.partitionBy("k").orderBy("t", "v")
    want = df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("t", "v")],
                     *[F.lead(c).over(w).alias(f"next_{c}") for c in ("t", "v")])
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_running_sum_matches_plain_window(spark):
    rows = [("hot", i * 3_000, i % 3) for i in range(50)] + [("cold", 1, 5), ("cold", 20_000, 7), (None, 5, 1), (None, 90_000, 1)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = with_running_sum(df, ["k"], ["t"], "v", "acc")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("acc", F.sum("v").over(w))
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_no_overlaps_cases(spark):
    # touching, intersecting, identical and open intervals of one key
    rows = [
        ("a", "2024-01-01", "2024-01-02"), ("a", "2024-01-02", "2024-01-03"),  # touching: no row
        ("b", "2024-01-01", "2024-01-05"), ("b", "2024-01-03", "2024-01-07"),  # intersecting: 2 rows
        ("c", "2024-01-01", "2024-01-05"), ("c", "2024-01-01", "2024-01-05"),  # identical: no row
        ("d", "2024-01-01", None), ("d", "2024-02-01", "2024-03-01"),          # open end: 2 rows
    ]
    df = spark.createDataFrame(rows, "k string, vf string, vt string").select(
        "k", F.col("vf").cast("timestamp_ntz").alias("valid_from"), F.col("vt").cast("timestamp_ntz").alias("valid_to")
    )
    out = no_overlaps(df, "k")
    assert sorted(r["k"] for r in out.collect()) == ["b", "b", "d", "d"]


def test_one_key_with_a_third_of_the_rows_is_spread(spark):
    # 90,000 made-up rows: one key holds a third, the rest spread over 6,000 keys; one number lies far out
    n = 90_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 6000).cast("string")).alias("k"),
        F.when(F.col("id") == 0, 10**15).otherwise(F.col("id") * 7 % 100_003).alias("t"),
    )
    assert with_slices(df, ["k"], "t").groupBy("__key", "__slice").count().agg(F.max("count")).first()[0] < 4_000
    got = with_neighbors(df, ["k"], ["t"], ["t"])
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("*", F.lag("t").over(w).alias("prev_t"), F.lead("t").over(w).alias("next_t"))
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_an_open_end_leaves_the_other_slices_small(spark):
    # made-up versions: one every ten minutes, and one that ends in the year 9999
    minutes = spark.range(20_000).select(F.lit("hot").alias("k"), F.timestamp_add("MINUTE", F.col("id").cast("int") * 10, F.lit("2024-01-01").cast("timestamp_ntz")).alias("t"))
    df = minutes.union(spark.sql("SELECT 'hot', TIMESTAMP_NTZ '9999-12-31 00:00:00'"))
    assert with_slices(df, ["k"], "t").groupBy("__key", "__slice").count().agg(F.max("count")).first()[0] == 144


def test_no_overlaps_with_many_repeats(spark):
    # made-up intervals: one interval repeated 300 times overlapping a second one repeated twice
    rows = [("k", "2024-01-01", "2024-01-05")] * 300 + [("k", "2024-01-03", None)] * 2
    df = spark.createDataFrame(rows, "k string, vf string, vt string").select(
        "k", F.col("vf").cast("timestamp_ntz").alias("valid_from"), F.col("vt").cast("timestamp_ntz").alias("valid_to")
    )
    out = no_overlaps(df, "k")
    # every ordered pair of rows from different groups: 300 * 2 each way
    assert out.count() == 2 * 300 * 2
