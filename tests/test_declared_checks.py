"""Declared checks and stored brand summaries, with hand-written answers."""

from __future__ import annotations

import pytest

from skuline.operators.declared_checks import Check, run_checks, store_violations
from skuline.plans.feed import rolling_top_brands

SHELVES = [(1, "a", 5), (1, "b", -1), (2, "b", -2), (2, "c", None), (None, "c", -3), (3, "a", 1), (3, "a", 1)]


def test_declared_checks_count_and_store_what_they_say(spark, tmp_path):
    tables = {"shelves": spark.createDataFrame(SHELVES, "store long, product string, on_hand int"), "none": spark.createDataFrame([], "x int")}
    checks = [
        Check("negative", "shelves", "on_hand < 0", error_if=">3"),
        Check("stores", "shelves", "on_hand < 0 OR on_hand IS NULL", distinct="store", warn_if=">=2", error_if=">=3"),
        Check("only b", "shelves", "on_hand < 0", where="product = 'b'"),
        Check("again", "shelves", repeats_of="store", where="product <> 'c'"),
        Check("rows", "none", warn_if="<1", error_if="<0"),
    ]
    assert {tuple(r) for r in run_checks(tables, checks).collect()} == {
        ("negative", 3, True, False), ("stores", 2, True, False), ("only b", 2, True, True), ("again", 2, True, True), ("rows", 0, True, False)
    }
    store_violations(tables, checks, str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored" / "shelves")).groupBy("check_name").count().collect()
    assert dict(map(tuple, stored)) == {"negative": 3, "stores": 4, "only b": 2, "again": 4}
    with pytest.raises(ValueError):
        run_checks(tables, [checks[0], checks[0]])


def test_windows_are_answered_from_stored_summaries(spark, sf0001, tmp_path):
    """Made-up lines; once a day is summarised, its old lines are not needed any more."""
    template = spark.read.parquet(f"{sf0001}/product_feed.parquet")

    def deliver(*lines):
        rows = [{c: None for c in template.columns} | {"brand": b, "price": "1", "feed_file": f"in/dt={d}/1.csv.gz"} for d, b, n in lines for _ in range(n)]
        spark.createDataFrame(rows, template.schema).write.mode("overwrite").parquet(str(tmp_path / "product_feed.parquet"))
        found = rolling_top_brands(spark, str(tmp_path), str(tmp_path / "summaries")).collect()
        return {(str(r.delivery_date), r.rank_no): (r.brand, r.row_count) for r in found}

    first = deliver(("2024-05-01", "x", 3), ("2024-05-01", "y", 3), ("2024-05-02", "y", 1))
    assert first == {("2024-05-01", 1): ("x", 3), ("2024-05-01", 2): ("y", 3), ("2024-05-02", 1): ("y", 4), ("2024-05-02", 2): ("x", 3)}
    later = deliver(("2024-05-30", "z", 2), ("2024-05-31", "z", 5))
    assert later == first | {
        ("2024-05-30", 1): ("y", 4), ("2024-05-30", 2): ("x", 3), ("2024-05-30", 3): ("z", 2),
        ("2024-05-31", 1): ("z", 7), ("2024-05-31", 2): ("y", 1),
    }
