"""Property: replaying batches through the snapshot merge equals the window rebuild."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skuline.operators import checks
from skuline.operators.history import scd2_window, snapshot_merge
from tests.compare import rows_of

BASE = dt.datetime(2024, 1, 1)
HISTORY_SCHEMA = (
    "product_nk string, price int, updated_at timestamp_ntz, scd_updated_at timestamp_ntz, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, scd_id string"
)
versions_of_a_key = st.lists(st.tuples(st.integers(0, 500), st.integers(1, 99)), min_size=1, max_size=5, unique_by=lambda v: v[0])
feeds = st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), versions_of_a_key, min_size=1, max_size=4)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds)
def test_replay_equals_window_rebuild(spark, feed):
    rows, batches = [], {}
    for key, versions in feed.items():
        for i, (hours, price) in enumerate(sorted(versions)):
            row = (key, BASE + dt.timedelta(hours=hours), i, price)
            rows.append(row)
            batches.setdefault(i, []).append(row)  # batch i holds the i-th version of every key
    schema = "product_nk string, updated_at timestamp_ntz, row_idx bigint, price int"
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for i in sorted(batches):
        history = spark.createDataFrame(snapshot_merge(history, spark.createDataFrame(batches[i], schema), ["price"]).collect(), HISTORY_SCHEMA)
    window = scd2_window(spark.createDataFrame(rows, schema), ["price"], BASE)
    cols = ["product_nk", "valid_from", "valid_to", "price"]
    assert rows_of(history.select(*cols)) == rows_of(window.select(*cols))
    # a rerun of the last batch changes nothing
    again = snapshot_merge(history, spark.createDataFrame(batches[max(batches)], schema), ["price"])
    assert rows_of(again) == rows_of(history)
    # the replayed history has unique (key, start), one current row per key and no overlaps
    assert checks.unique_combination(history, ["product_nk", "valid_from"]).count() == 0
    dim = history.withColumn("is_current", history["valid_to"].isNull())
    assert checks.single_current_per_key(dim, "product_nk").count() == 0
    assert checks.no_overlaps(history, "product_nk").count() == 0
