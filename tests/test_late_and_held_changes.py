"""Changes that arrive late, and days that fail their checks, with hand-written answers."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from skuline.jobs.audit import publish_clean_days
from skuline.operators.history import backfill_changes
from skuline.plans.dimensions import HISTORY_COLUMNS

HISTORY = "product_nk string, price int, valid_from timestamp_ntz, valid_to timestamp_ntz"
CHANGES = "row_idx long, product_nk string, price int, updated_at timestamp_ntz"


def day(n):
    return dt.datetime(2024, 5, n)


def versions(df):
    rows = sorted((r.product_nk, r.valid_from.day, r.valid_to and r.valid_to.day, r.price, r.is_current, r.origin) for r in df.collect())
    return [r[:4] + r[5:] for r in rows if r[4] == (r[2] is None)]


def test_changes_are_inserted_at_their_own_time(spark):
    history = [
        ("a", 1, day(1), day(5)), ("a", 5, day(5), day(9)), ("a", 9, day(9), None),
        ("twice open", 2, day(2), None), ("twice open", 4, day(4), None),
        ("repeated", 3, day(3), None), ("repeated", 3, day(3), None),
        ("untouched", 1, day(1), day(2)), ("untouched", 2, day(2), None),
    ]
    changes = [(7, "a", 70, day(7)), (6, "a", 60, day(7)), (1, "a", 50, day(5)), (None, "new", 8, day(8)), (2, None, 1, day(1))]
    want = [
        ("a", 1, 5, 1, "history"), ("a", 5, 7, 5, "history"), ("a", 7, 9, 60, "feed"), ("a", 9, None, 9, "history"),
        ("new", 8, None, 8, "feed"), ("repeated", 3, None, 3, "history"),
        ("twice open", 2, 4, 2, "history"), ("twice open", 4, None, 4, "history"),
        ("untouched", 1, 2, 1, "history"), ("untouched", 2, None, 2, "history"),
    ]
    kept = spark.createDataFrame(history, HISTORY)
    assert versions(backfill_changes(kept, spark.createDataFrame(changes, CHANGES), ["price"])) == want
    assert versions(backfill_changes(kept.limit(0), spark.createDataFrame(changes[3:4], CHANGES), ["price"])) == [("new", 8, None, 8, "feed")]


def test_order_of_late_deliveries_does_not_matter(spark):
    start = spark.createDataFrame([("a", 1, day(1), None)], HISTORY)
    deliveries = [(1, "a", 3, day(3)), (1, "a", 9, day(9)), (1, "a", 6, day(6))]
    results = set()
    for order in itertools.permutations(deliveries):
        history = start
        for change in order:
            history = backfill_changes(history.select(*start.columns), spark.createDataFrame([change], CHANGES), ["price"])
        results.add(tuple(r[:4] for r in versions(history)))
    assert results == {(("a", 1, 3, 1), ("a", 3, 6, 3), ("a", 6, 9, 6), ("a", 9, None, 9))}


def test_failing_day_is_held_and_later_days_go_on(spark, sf0001):
    """Made-up lines: the second day has one without any identifier."""
    template = spark.read.parquet(f"{sf0001}/product_feed.parquet")
    lines = [("a", 1), ("b", 1), ("a", 2), (None, 2), ("a", 3), ("a", 3), ("c", None)]
    rows = [
        {c: None for c in template.columns}
        | {"index": str(i), "product_id": p, "price": str(n), "scraped_at": f"2024-06-0{n} 08:00:00", "feed_file": f"in/dt=2024-06-0{n}/1.csv.gz" if n else "in/undated.csv.gz"}
        for i, (p, n) in enumerate(lines)
    ]
    history = spark.read.parquet(f"{sf0001}/product_history.parquet").select(*HISTORY_COLUMNS)
    started = history.where("valid_to is null").limit(1).withColumn("product_nk", F.lit("a"))
    started = started.withColumns({c: F.lit(dt.datetime(2024, 5, 1)).cast("timestamp_ntz") for c in ("updated_at", "valid_from")}).checkpoint()
    twice = started.unionByName(started)
    log = {r.delivery_date.day: tuple(r)[1:] for r in publish_clean_days(spark, spark.createDataFrame(rows, template.schema), twice).collect()}
    assert log == {1: (2, 0, True, 2, 2), 2: (2, 1, False, 0, 0), 3: (2, 0, True, 1, 1)}
    merged = spark.table("snapshots.product_history_audited")
    assert merged.count() == 2 + sum(counts[4] for counts in log.values())
    assert sorted(r["index"] for r in spark.table("staging.held_deliveries").collect()) == ["2", "3"]
