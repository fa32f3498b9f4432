"""Physical plans: no Python evaluation, no cartesian products, bounded shuffles, pushdown."""

from __future__ import annotations

import pytest

from skuline.plans import dimensions, feed, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("fn", [dimensions.window_dimension, dimensions.merged_history, quality.overlapping_versions,
                                quality.dimension_check_report, feed.missing_row_indexes, feed.tracking_source_counts])
def test_no_python_or_cartesian(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    assert not any(op in text for op in FORBIDDEN), text


def test_window_dimension_shuffles(spark, sf001):
    lines = plan_text(dimensions.window_dimension(spark, sf001)).splitlines()
    scans = [i + 1 for i, line in enumerate(lines) if "FileScan" in line]
    rows, times, edges = ("\n".join(lines[a:b]) for a, b in zip([0, *scans], scans, strict=False))
    # whole rows: one shuffle, to drop repeated (key, time) rows (reduced map-side first)
    assert rows.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in rows
    # distinct times, dealt by slice and then like the rows; edge times of the slices: no attributes in any of them
    assert times.count("Exchange hashpartitioning") == 3
    assert edges.count("Exchange hashpartitioning") == 2
    assert len(scans) == 3 and "description" not in times + edges


def test_projection_reaches_the_scan(spark, sf001):
    df = quality.history_time_mismatch(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "description" not in text.split("ReadSchema")[-1].split("\n")[0]
