"""The daily build: load deliveries, stage, check, update history, rebuild dimensions, report."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuline.jobs.replay import HistoryStore
from skuline.operators.dedup import distinct_where_repeated
from skuline.operators.history import scd2_from_snapshot, scd2_window
from skuline.plans.dimensions import HISTORY_COLUMNS
from skuline.plans.quality import dimension_checks, staging_checks
from skuline.plans.staging import ATTRIBUTES, STAGED_VIEW, stage_products
from skuline.sources import csv_feed
from skuline.sources.tables import publish_table, publish_view

T = TypeVar("T")


def run_concurrently(*steps: Callable[[], T]) -> list[T]:
    """Run independent steps from separate threads so their Spark jobs share the cluster;
    results come back in order and the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def latest_rows(window_dim: DataFrame) -> DataFrame:
    """The staged row of each product that a merge takes from a batch, read off the window dimension built from that batch.

    Both choose the latest time and break ties alike, so the merge need not shuffle all staged rows again.
    """
    return window_dim.where("is_current").select(
        F.lit(None).cast("bigint").alias("row_idx"), "product_nk", *ATTRIBUTES, F.col("valid_from").alias("updated_at")
    )


def daily_refresh(
    spark: SparkSession,
    deliveries_root: str,
    history_store: str,
    run_ts: dt.datetime,
    initial_history: DataFrame | None = None,
    files: list[str] | None = None,
) -> DataFrame | None:
    """One daily run. Returns the new snapshot dimension, or ``None`` when there was no input
    file or the staging gate failed.

    Steps: reload the raw table from the delivered files (bad lines quarantined); stage it as
    the view ``stg_products``; quarantine rows without a natural key into
    ``staging.stg_products_null_key``; run the staging checks on the rest and stop if any fails
    at error level; rebuild ``core.dim_product_scd2_window`` from the rest; merge the rest as one
    batch into the history kept at ``history_store`` (started from ``initial_history`` the first
    time); rebuild ``core.dim_product_scd2_from_snapshot``; run the
    dimension checks; publish every check result as ``core.check_results``.

    The history store commits each run's batch as a delta (the versions it closed plus the
    open set), so a run writes in proportion to the number of products, never the whole
    history. Every run is merged, also a second one on a day; rows merged before change nothing.
    """
    raw = csv_feed.reload_raw_table(spark, deliveries_root, files)
    if raw is None:
        return None
    staged = publish_view(stage_products(raw, run_ts), STAGED_VIEW)
    publish_table(staged.where(F.col("product_nk").isNull()), "staging", "stg_products_null_key")
    keyed = staged.where(F.col("product_nk").isNotNull())

    staging_report = staging_checks(keyed)
    gate = staging_report.where(F.col("should_error")).count()
    if gate:
        publish_table(staging_report, "core", "check_results")
        return None

    store = HistoryStore(spark, history_store, HISTORY_COLUMNS)

    def start_history() -> None:
        if initial_history is not None:
            store.initialize(initial_history)

    def window_side() -> DataFrame:
        return publish_table(scd2_window(keyed, ATTRIBUTES, run_ts), "core", "dim_product_scd2_window")

    # the two steps share no output, so their Spark jobs run side by side
    _, window_dim = run_concurrently(start_history, window_side)
    store.apply(uuid.uuid4().hex, latest_rows(window_dim))
    merged = publish_view(store.history(), "product_snapshot")
    snapshot_dim = publish_table(
        scd2_from_snapshot(merged, ATTRIBUTES, run_ts, distinct=lambda rows: distinct_where_repeated(rows, ["product_nk", "valid_from"])),
        "core", "dim_product_scd2_from_snapshot",
    )
    report = staging_checks(keyed).unionByName(dimension_checks(window_dim, snapshot_dim))
    publish_table(report, "core", "check_results")
    return snapshot_dim


def strict_load_and_build(
    spark: SparkSession,
    deliveries_root: str,
    history: DataFrame,
    run_ts: dt.datetime,
    raw_table_path: str | None = None,
) -> DataFrame:
    """The build job: strict append load, staging, both dimensions and all project checks.

    Returns eleven (check_name, failures, should_warn, should_error) rows: the three staging
    checks over the staged rows of accepted files, then the eight dimension checks. The staged
    view, both dimension tables and the check results are published.
    """
    raw = csv_feed.strict_append(spark, deliveries_root, table_path=raw_table_path)
    staged = publish_view(stage_products(raw, run_ts), STAGED_VIEW)
    window_dim, snapshot_dim = run_concurrently(
        lambda: publish_table(scd2_window(staged, ATTRIBUTES, run_ts), "core", "dim_product_scd2_window"),
        lambda: publish_table(scd2_from_snapshot(history, ATTRIBUTES, run_ts), "core", "dim_product_scd2_from_snapshot"),
    )
    report = staging_checks(staged).unionByName(dimension_checks(window_dim, snapshot_dim))
    return publish_table(report, "core", "check_results")
