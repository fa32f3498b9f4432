"""Check reports: stored failures, and the gate that stops a daily run."""

from __future__ import annotations

import datetime as dt
import gzip

from skuline.jobs.refresh import daily_refresh
from skuline.operators.declared_checks import Check
from skuline.plans import quality
from skuline.sources import csv_feed


def rows(report):
    return sorted(tuple(r) for r in report.collect())


def test_stored_failures_give_the_same_report(spark, odd_dir, tmp_path):
    counted = rows(quality.quality_report(spark, odd_dir))
    assert rows(quality.quality_report(spark, odd_dir, str(tmp_path))) == counted
    (run,) = tmp_path.iterdir()
    stored = {name: spark.read.parquet(str(run / name)).count() for name in quality.GROUPED_CHECKS}
    for table in {check.table for check in quality.QUALITY_CHECKS}:
        stored |= dict(map(tuple, spark.read.parquet(str(run / table)).groupBy("check_name").count().collect()))
    distinct = {check.name for check in quality.QUALITY_CHECKS if check.distinct}
    for name, failures, *_ in counted:
        found = stored.pop(name, 0)
        assert found >= failures > 0 if name in distinct else found == failures
    assert not stored


def test_staging_gate_stops_the_run(spark, odd_dir, tmp_path, monkeypatch):
    # a made-up delivery of one product
    day = tmp_path / "in" / "dt=2024-05-01"
    day.mkdir(parents=True)
    line = ["0", "https://shop.example/p", "Lamp", "", "", "A1", "", "", "Lumen", "9.50", "USD", "InStock", "u1", "2024-05-01 10:00:00", "dt=2024-05-01/feed.csv.gz"]
    with gzip.open(day / "feed.csv.gz", "wt") as out:
        out.write(",".join(csv_feed.FEED_COLUMNS) + "\n" + ",".join(line) + "\n")
    monkeypatch.setattr(quality, "STAGING_CHECKS", (*quality.STAGING_CHECKS[:2], Check("accepted_range_price", "staged_feed", "price < 10")))
    no_history = spark.read.parquet(f"{odd_dir}/product_history.parquet").limit(0)
    run = str(tmp_path / "in"), str(tmp_path / "store"), dt.datetime(2024, 5, 2), no_history
    stopped = daily_refresh(spark, *run)
    assert stopped is None and not (tmp_path / "store").exists()
    failed = spark.table("core.check_results").where("should_error").select("check_name", "failures")
    assert rows(failed) == [("accepted_range_price", 1)]
    monkeypatch.undo()
    passed = daily_refresh(spark, *run)
    assert [r.product_nk for r in passed.collect()] == ["A1"]
