"""Generic operators on small inline tables, each with passing and failing input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skuline.operators import checks, reshape
from skuline.operators.history import as_of, scd2_window, snapshot_merge
from tests.compare import rows_of

ATTR = ["price"]


def ts(s):
    return dt.datetime.fromisoformat(s)


def staged(spark, rows):
    return spark.createDataFrame(rows, "product_nk string, updated_at timestamp_ntz, row_idx bigint, price int")


def test_scd2_window_bounds_and_tiebreak(spark):
    rows = [("k", ts("2024-01-01"), 1, 10), ("k", ts("2024-01-02"), 5, 20), ("k", ts("2024-01-02"), 2, 21),
            ("k", ts("2024-01-03"), None, 30)]
    out = scd2_window(staged(spark, rows), ATTR, ts("2025-01-01")).orderBy("valid_from").collect()
    assert [(r.price, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current) for r in out] == [
        (10, 1, 2, False), (21, 2, 3, False), (30, 3, None, True)]
    lagged = scd2_window(staged(spark, rows), ATTR, ts("2025-01-01"), bounds="lagged").orderBy("price").collect()
    assert [(r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in lagged] == [(1, 2), (1, 3), (2, None)]
    assert len({r.dim_product_sk for r in lagged}) == 3


def history_of(spark, rows):
    return spark.createDataFrame(rows, "product_nk string, price int, updated_at timestamp_ntz, scd_updated_at timestamp_ntz, "
                                       "valid_from timestamp_ntz, valid_to timestamp_ntz, scd_id string")


def test_snapshot_merge_rules(spark):
    t1, t2 = ts("2024-01-01"), ts("2024-02-01")
    hist = history_of(spark, [("old", 1, t1, t1, t1, None, "a"), ("same", 2, t2, t2, t2, None, "b"), ("absent", 3, t1, t1, t1, None, "c")])
    batch = staged(spark, [("old", t2, 1, 5), ("same", t2, 1, 9), ("new", t1, 1, 7), ("older", t1, 1, 1), (None, t2, 1, 0)])
    batch = batch.unionByName(staged(spark, [("older", ts("2023-01-01"), 2, 4)]))
    merged = snapshot_merge(hist, batch, ATTR)
    got = {(r.product_nk, r.price, r.valid_to) for r in merged.collect()}
    assert got == {("old", 1, t2), ("old", 5, None), ("same", 2, None), ("absent", 3, None), ("new", 7, None), ("older", 1, None)}
    # merging the same batch again changes nothing
    assert rows_of(snapshot_merge(merged, batch, ATTR)) == rows_of(merged)


def test_as_of_boundary(spark):
    t1, t2 = ts("2024-01-01"), ts("2024-02-01")
    hist = history_of(spark, [("k", 1, t1, t1, t1, t2, "a"), ("k", 2, t2, t2, t2, None, "b")])
    assert [r.price for r in as_of(hist, t2).collect()] == [2]


def test_pivot_and_unpivot(spark):
    stock = spark.createDataFrame([(7, "in_stock", 4), (7, "low", 16), (7, "low", 16), (8, None, 1)], "store int, status string, units int")
    out = {r["store"]: (r["in_stock"], r["low"]) for r in reshape.pivot(stock, ["store"], "status", ["in_stock", "low"]).collect()}
    assert out == {7: (1, 2), 8: (0, 0)}
    shelf = spark.createDataFrame([("a", 5), ("a", 5), ("a", 15)], "aisle string, units int")
    for agg, answer in [("avg", 10), ("min", 5), ("max", 15), ("sum", 20), ("count", 2)]:
        found = reshape.pivot(shelf, ["aisle"], "aisle", ["a"], agg=agg, then_value=F.col("units"), distinct=True).first()
        assert found[1] == answer, agg
    assert reshape.slugify("Blue's Color-2") == "blues_color_2" and reshape.slugify("9 lives") == "_9_lives"
    wide = spark.createDataFrame([(1, "a", None, True)], "id int, Name string, note string, flag boolean")
    long = reshape.unpivot(wide, exclude=["id"])
    assert {(r.field_name, r.value) for r in long.collect()} == {("Name", "a"), ("note", None), ("flag", "true")}


def test_union_relations_types_first_seen(spark):
    a = spark.createDataFrame([(1, "x", "n/a")], "id int, name string, weight string")
    b = spark.createDataFrame([(2, "cup", 7)], "id int, category string, weight int")
    out = reshape.union_relations([("a", a), ("b", b)])
    assert out.columns == ["_dbt_source_relation", "id", "name", "weight", "category"]
    assert dict(out.dtypes)["weight"] == "string"
    assert {tuple(r) for r in out.collect()} == {("a", 1, "x", "n/a", None), ("b", 2, None, "7", "cup")}
    with pytest.raises(ValueError):
        reshape.union_relations([("a", a)], include=["id"], exclude=["name"])


def test_star_and_series(spark):
    df = spark.createDataFrame([(1, 2, 3)], "field_1 int, FIELD_2 int, field_3 int")
    assert reshape.star(df, ["field_2"], prefix="p_").columns == ["p_field_1", "p_field_3"]
    assert [r[0] for r in reshape.generate_series(spark, 3).collect()] == [1, 2, 3]
    days = reshape.date_spine(spark, "day", dt.date(2024, 1, 1), dt.date(2024, 1, 10))
    assert days.count() == 9 and days.columns == ["date_day"]
    months = reshape.date_spine(spark, "month", dt.date(2024, 1, 31), dt.date(2024, 4, 1))
    assert [str(r[0]) for r in months.collect()] == ["2024-01-31", "2024-02-29", "2024-03-31"]


def test_row_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (2, None, 99.99), (3, " ", 100.0), (4, "", None)], "id int, s string, p double")
    assert checks.not_null(df, "s").count() == 1
    assert checks.not_empty_string(df, "s").count() == 2
    assert checks.not_empty_string(df, "s", trim_whitespace=False).count() == 1
    assert [r.id for r in checks.accepted_range(df, "p", 0, 100, inclusive=False).collect()] == [3]
    assert checks.accepted_range(df, "p", 0, 100).count() == 0
    assert checks.expression_is_true(df, "p < 100").count() == 1
    assert checks.accepted_values(df, "s", ["a", " ", ""]).count() == 0
    assert {r.value_field for r in checks.not_accepted_values(df, "s", ["a", "zz"]).collect()} == {"a"}


def test_grouped_checks(spark):
    df = spark.createDataFrame([("g1", 1), ("g1", 1), ("g2", 1), ("g2", 2), ("g3", None)], "g string, v int")
    assert [r.g for r in checks.at_least_one(df, "v", ["g"]).collect()] == ["g3"]
    assert {r.g for r in checks.not_constant(df, "v", ["g"]).collect()} == {"g1"}
    assert {r.g for r in checks.not_null_proportion(df, "v", 0.5, 1.0, ["g"]).collect()} == {"g3"}
    assert checks.unique_combination(df, ["g", "v"]).count() == 1
    assert checks.unique(df, "g").count() == 2
    empty = df.limit(0)
    assert checks.at_least_one(empty, "v").count() == 1 and checks.not_null_proportion(empty, "v", 0.5).count() == 0


def test_table_comparisons(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (3, "w")], "k int, v string")
    rc = {r.k: (r.count_a, r.count_b, r.diff_count) for r in checks.equal_rowcount(a, b, ["k"]).collect()}
    assert rc == {1: (2, 1, 1), 2: (1, None, None), 3: (None, 1, None)}
    fr = {r.k: r.row_count_delta for r in checks.fewer_rows_than(a, b, ["k"]).collect()}
    assert fr == {1: 1, 2: 0, 3: 0}
    eq = {(r.which_diff, r.k) for r in checks.equality(a, b).collect()}
    assert eq == {("a_minus_b", 1), ("a_minus_b", 2), ("b_minus_a", 3)}
    card = {(r.k, r.num_rows) for r in checks.cardinality_equality(a, "k", b, "k").collect()}
    assert card == {(1, 2), (2, 1), (1, 1), (3, 1)}
    child = spark.createDataFrame([(1,), (5,), (None,)], "id int")
    assert [r.id for r in checks.relationships_where(child, "id", a, "k").collect()] == [5]


def test_ordered_checks(spark):
    seq = spark.createDataFrame([(1, 2), (1, 4), (1, 7), (2, 3), (2, 3)], "g int, v int")
    bad = {(r.g, r.v) for r in checks.sequential_values(seq, "v", interval=2, group_by=["g"]).collect()}
    assert bad == {(1, 7), (2, 3)}
    rng = spark.createDataFrame([(1, 0, 5), (1, 5, 9), (1, 8, 12), (2, 4, 4)], "g int, lo int, hi int")
    out = {(r.g, r.lo) for r in checks.mutually_exclusive_ranges(rng, "lo", "hi", ["g"]).collect()}
    assert out == {(1, 5), (2, 4)}
    assert checks.mutually_exclusive_ranges(rng.where("g = 1 AND lo < 8"), "lo", "hi", ["g"], gaps="not_allowed").count() == 0


def test_check_report_thresholds(spark):
    counts = spark.createDataFrame([("a", 0), ("b", 5), ("c", 150)], "check_name string, failures long")
    got = {r.check_name: (r.should_warn, r.should_error) for r in checks.verdicts(counts, ">0", ">100").collect()}
    assert got == {"a": (False, False), "b": (True, False), "c": (True, True)}


def test_single_current_and_recency(spark):
    df = spark.createDataFrame([("k1", True), ("k2", True), ("k2", True), ("k3", False)], "k string, is_current boolean")
    assert {(r.k, r.cnt) for r in checks.single_current_per_key(df, "k").collect()} == {("k2", 2), ("k3", 0)}
    obs = spark.createDataFrame([(1, ts("2025-01-01")), (2, ts("2025-02-28"))], "s int, t timestamp_ntz")
    assert [r.s for r in checks.recency(obs, "t", "day", 30, ts("2025-03-02"), group_by=["s"]).collect()] == [1]


def test_union_by_prefix_and_pattern(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS drops_test")
    for name, rows in [("feed_0301", [(1, "cup")]), ("feed_0302", [(2, "jar")]), ("feedback", [(3, "lid")])]:
        spark.createDataFrame(rows, "product int, title string").write.mode("overwrite").saveAsTable(f"drops_test.{name}")
    out = reshape.union_by_prefix(spark, "drops_test", "feed_")
    assert {(r._dbt_source_relation, r["product"]) for r in out.collect()} == {("drops_test.feed_0301", 1), ("drops_test.feed_0302", 2)}
    assert reshape.union_by_pattern(spark, "DROPS%", "feed%", exclude="%0302").count() == 2


def test_column_values_and_single_value(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("a", 1), ("c", 1)], "field string, keep int")
    top = reshape.column_values(df, "field", max_records=2, where="keep = 1")
    assert [r.field for r in top.collect()] == ["a", "c"]
    assert [r.field for r in reshape.table_column_values(spark, "no_such_table", "field", default=["x"]).collect()] == ["x"]
    val = reshape.single_value(df.where("keep = 5").select("field"), default="none")
    assert spark.range(1).select(val).first()[0] == "none"


def test_fused_merge_equals_change_rows_applied(spark):
    from skuline.operators.history import apply_snapshot_changes, snapshot_changes

    t1, t2, t3 = ts("2024-01-01"), ts("2024-02-01"), ts("2024-03-01")
    # two open versions of one key: one older and one newer than the batch
    hist = history_of(spark, [("two", 1, t1, t1, t1, None, "x"), ("two", 2, t3, t3, t3, None, "y"),
                              ("one", 3, t1, t1, t1, None, "z"), ("one", 3, t1, t1, t1, None, "z")])
    batch = staged(spark, [("two", t2, 1, 9), ("one", t2, 1, 8), ("fresh", t1, 1, 7)])
    fused = snapshot_merge(hist, batch, ATTR)
    applied = apply_snapshot_changes(hist, snapshot_changes(hist, batch, ATTR))
    assert rows_of(fused) == rows_of(applied)


def test_reports_store_violations_per_run(spark, sf001, tmp_path):
    from skuline.plans import quality

    report = quality.staging_check_report(spark, sf001, store_failures_to=str(tmp_path))
    assert report.count() == 3
    runs = list(tmp_path.iterdir())
    assert len(runs) == 1 and {p.name for p in runs[0].iterdir()} == {
        "not_null_product_nk", "not_null_updated_at", "accepted_range_price"}
