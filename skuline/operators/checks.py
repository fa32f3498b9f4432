"""Data-quality checks. Each check returns a DataFrame of violations; an empty result passes.

NULL usually passes: a predicate that is NULL selects nothing. The failure count of a check
is its row count unless stated otherwise, and :func:`check_report` turns counts into verdicts.
Grouped checks aggregate with map-side combine; ordered checks use the skew-safe scans of
:mod:`skuline.operators.sequence`, so one hot key or an ungrouped check never lands whole in
one task.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuline.functions.cleaning import ntz_literal
from skuline.operators.sequence import with_neighbors, with_running_sum
from skuline.session import work_root

OPEN_END_TEXT = "9999-12-31 00:00:00"


# ---------------------------------------------------------------- row-level checks


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows outside the bounds; each bound is optional and may be a Column expression."""
    c = F.col(column)
    cond = F.lit(False)
    if min_value is not None:
        lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
        cond = cond | ~(c >= lo if inclusive else c > lo)
    if max_value is not None:
        hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
        cond = cond | ~(c <= hi if inclusive else c < hi)
    return df.where(cond)


def expression_is_true(df: DataFrame, expression: Column | str, column_name: str | None = None) -> DataFrame:
    """Rows where the predicate is false (NULL passes)."""
    e = F.expr(f"{column_name} {expression}") if column_name and isinstance(expression, str) else (
        F.expr(expression) if isinstance(expression, str) else expression
    )
    return df.where(~e)


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming spaces by default); NULL passes."""
    c = F.col(column)
    return df.where((F.trim(c) if trim_whitespace else c) == F.lit(""))


def assert_equal(df: DataFrame, actual: str, expected: str, null_safe: bool = False) -> DataFrame:
    """Rows where two columns differ; ``null_safe`` also flags a NULL on one side only."""
    a, b = F.col(actual), F.col(expected)
    return df.where(~a.eqNullSafe(b) if null_safe else a != b)


# ---------------------------------------------------------------- value-set checks


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once: ``unique_field``, ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` held by more than one row; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).drop("__n")


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside the allow list, with their row counts: ``value_field``, ``n_records``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values found on a deny list: ``value_field``."""
    c = F.col(column)
    return df.where(c.isin(list(values))).select(c.alias("value_field")).distinct()


# ---------------------------------------------------------------- grouped checks


def _groups(group_by: Sequence[str] | None) -> list:
    return list(group_by) if group_by else [F.lit(1).alias("__all")]


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] | None = None, with_row_count: bool = False) -> DataFrame:
    """Groups with no non-NULL value; ungrouped, an empty table fails too.

    ``with_row_count`` adds each failing group's number of rows as ``row_count``.
    """
    aggs = [F.count(column).alias(f"{column}_count")]
    if with_row_count:
        aggs.append(F.count(F.lit(1)).alias("row_count"))
    grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    return grouped.where(F.col(f"{column}_count") == 0)


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] | None = None) -> DataFrame:
    """Groups holding exactly one distinct non-NULL value, with that value."""
    return (
        df.groupBy(*_groups(group_by))
        .agg(F.count_distinct(column).alias("__distinct"), F.min(column).alias(column))
        .where(F.col("__distinct") == 1)
        .drop("__distinct", "__all")
    )


def not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by: Sequence[str] | None = None
) -> DataFrame:
    """Groups whose share of non-NULL values is outside ``[at_least, at_most]``."""
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    return (
        df.groupBy(*_groups(group_by))
        .agg(share.alias("non_null_proportion"))
        .where((F.col("non_null_proportion") < at_least) | (F.col("non_null_proportion") > at_most))
        .drop("__all")
    )


def recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    run_ts: dt.datetime,
    ignore_time_component: bool = False,
    group_by: Sequence[str] | None = None,
) -> DataFrame:
    """Groups whose latest ``field`` is before ``run_ts`` minus the interval."""
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), ntz_literal(run_ts))
    latest = F.max(field)
    if ignore_time_component:
        threshold = F.to_date(threshold)
        latest = F.to_date(latest)
    return (
        df.groupBy(*_groups(group_by))
        .agg(latest.alias("most_recent"))
        .select("*", threshold.alias("threshold"))
        .where(F.col("most_recent") < F.col("threshold"))
        .drop("__all")
    )


def relationships_where(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    field: str,
    from_condition: Column | str | None = None,
    to_condition: Column | str | None = None,
) -> DataFrame:
    """Child rows (non-NULL key) whose key has no parent row, each side filtered first."""
    c = child.where(F.col(column).isNotNull())
    if from_condition is not None:
        c = c.where(from_condition)
    p = parent
    if to_condition is not None:
        p = p.where(to_condition)
    p = p.where(F.col(field).isNotNull()).select(F.col(field).alias("__parent_key")).distinct()
    return c.join(p, c[column] == p["__parent_key"], "left_anti")


def single_current_per_key(df: DataFrame, key: str, flag: str = "is_current") -> DataFrame:
    """Keys with zero or several current rows: ``k``, ``cnt``."""
    return (
        df.groupBy(F.col(key).alias("k"))
        .agg(F.sum(F.when(F.col(flag), 1).otherwise(0)).cast("bigint").alias("cnt"))
        .where(F.col("cnt") != 1)
    )


# ---------------------------------------------------------------- comparisons between tables


def _group_counts(df: DataFrame, group_by: Sequence[str] | None, name: str) -> DataFrame:
    # grouping by a constant: an empty table gives no row, as in the SQL form
    return df.groupBy(F.lit(1).alias("__id"), *(group_by or [])).agg(F.count(F.lit(1)).alias(name))


def _compare_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str] | None, strict: bool) -> DataFrame:
    ca = _group_counts(a, group_by, "count_a")
    cb = _group_counts(b, group_by, "count_b")
    keys = ["__id", *(group_by or [])]
    eq = [ca[k].eqNullSafe(cb[k]) if strict else ca[k] == cb[k] for k in keys]
    joined = ca.join(cb, functools.reduce(lambda x, y: x & y, eq), "full")
    out = joined.select(*[F.coalesce(ca[k], cb[k]).alias(k) for k in (group_by or [])], "count_a", "count_b")
    if strict:
        out = out.withColumns({"count_a": F.coalesce("count_a", F.lit(0)), "count_b": F.coalesce("count_b", F.lit(0))})
    return out


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] | None = None, strict: bool = False) -> DataFrame:
    """Row counts of both tables per group with ``diff_count`` (NULL where a side is missing)."""
    out = _compare_counts(a, b, group_by, strict)
    return out.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str] | None = None, strict: bool = False) -> DataFrame:
    """Per group, ``row_count_delta``: the excess of ``a`` over ``b``, 1 when equal, else 0."""
    out = _compare_counts(a, b, group_by, strict)
    delta = (
        F.when(F.col("count_a") > F.col("count_b"), F.col("count_a") - F.col("count_b"))
        .when(F.col("count_a") == F.col("count_b"), F.lit(1))
        .otherwise(F.lit(0))
    )
    return out.withColumn("row_count_delta", delta.cast("bigint"))


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str, out_col: str | None = None) -> DataFrame:
    """(value, ``num_rows``) pairs found on one side only."""
    name = out_col or column
    sides = a.select(F.col(column).alias(name), F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        b.select(F.col(field).alias(name), F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    counts = sides.groupBy(name).agg(F.sum("__a").alias("__a"), F.sum("__b").alias("__b")).where("__a != __b")
    return counts.select(name, F.explode(F.filter(F.array("__a", "__b"), lambda n: n > 0)).alias("num_rows"))


def equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] | None = None,
    precision: int | None = None,
) -> DataFrame:
    """Symmetric set difference tagged by ``which_diff`` (``a_minus_b`` / ``b_minus_a``).

    Duplicate counts are ignored. ``precision`` rounds float and decimal columns first.
    """
    if compare_columns and exclude_columns:
        raise ValueError("pass either compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        excl = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in a.columns if c.lower() not in excl]
        other = [c for c in b.columns if c.lower() not in excl]
        if sorted(c.lower() for c in cols) != sorted(c.lower() for c in other):
            raise ValueError("the two tables have different columns")

    def prep(df: DataFrame) -> DataFrame:
        exprs = []
        for c in cols:
            dtype = df.schema[c].dataType
            if precision and isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
                exprs.append(F.round(F.col(c).cast(T.DecimalType(38, precision)), precision).alias(c))
            else:
                exprs.append(F.col(c))
        return df.select(*exprs)

    sides = prep(a).withColumn("__in_a", F.lit(True)).unionByName(prep(b).withColumn("__in_a", F.lit(False)))
    found = sides.groupBy(*cols).agg(F.bool_or("__in_a").alias("__a"), F.bool_and("__in_a").alias("__only_a"))
    return found.where("__only_a or not __a").select(F.when(F.col("__a"), "a_minus_b").otherwise("b_minus_a").alias("which_diff"), *cols)


def equality_failures(name: str, differences: DataFrame) -> DataFrame:
    """One (check_name, failures) row for the output of :func:`equality`: its rows plus the imbalance of the sides."""
    only_a, only_b = (F.count_if(F.col("which_diff") == side) for side in ("a_minus_b", "b_minus_a"))
    return differences.agg((only_a + only_b + F.abs(only_a - only_b)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")


# ---------------------------------------------------------------- ordered checks


def sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    group_by: Sequence[str] | None = None,
) -> DataFrame:
    """Rows whose value is not the previous one plus the step; the first row passes."""
    keys = list(group_by or [])
    work = df if keys else df.withColumn("__all", F.lit(1))
    keys = keys or ["__all"]
    out = with_neighbors(work, keys, [column], [column], prev_prefix="previous_", next_prefix=None)
    prev = F.col(f"previous_{column}")
    expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev) if datepart else prev + F.lit(interval)
    return out.where(prev.isNotNull() & ~(F.col(column) == expected)).drop("__all")


def mutually_exclusive_ranges(
    df: DataFrame,
    lower_bound: str,
    upper_bound: str,
    partition_by: Sequence[str] | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Ranges that are inverted or clash with the next range of the same partition.

    ``gaps``: ``allowed`` needs upper <= next lower, ``not_allowed`` needs equality and
    ``required`` needs upper < next lower. A NULL bound fails. Adds ``next_lower_bound``.
    """
    op = {"allowed": "<=", "not_allowed": "=", "required": "<"}[gaps]
    keys = list(partition_by or [])
    work = df if keys else df.withColumn("__all", F.lit(1))
    keys = keys or ["__all"]
    order = [lower_bound, upper_bound, *tiebreak]
    out = with_neighbors(work, keys, order, order, prev_prefix=None, next_prefix="__next_")
    lo, hi, nxt = F.col(lower_bound), F.col(upper_bound), F.col(f"__next_{lower_bound}")
    inverted = (lo >= hi) if not zero_length_range_allowed else (lo > hi)
    clash = {"<=": hi <= nxt, "=": hi == nxt, "<": hi < nxt}[op]
    bad = lo.isNull() | hi.isNull() | inverted | (nxt.isNotNull() & ~clash)
    out = out.withColumnRenamed(f"__next_{lower_bound}", "next_lower_bound")
    return out.where(bad).drop(*[c for c in out.columns if c.startswith("__next_")], "__all")


def no_overlaps(
    df: DataFrame,
    key: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Ordered pairs of rows of one key whose ``[from, to)`` intervals intersect.

    An open end reads as 9999-12-31; touching and identical intervals give no row; each pair
    appears in both orders. Output: ``k, vf, vt, other_vf, other_vt``.

    Rather than joining every version of a key with every other (quadratic for a product
    with millions of versions), repeated intervals are first collapsed into one row with a
    count (identical intervals never pair), the distinct intervals are numbered in start order
    and each looks up only the intervals that start after it and before its end: the numbers
    and the "starts before my end" counts come from skew-safe running counts, and candidates
    are generated as number ranges and joined back on (key, number), which is unique. Each
    pair found is finally repeated by the product of the two counts. Work follows the number
    of distinct intervals and of output rows.
    """
    end = F.coalesce(F.col("vt"), F.lit(OPEN_END_TEXT).cast(df.schema[valid_from].dataType))
    iv = (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("k"), F.col(valid_from).alias("vf"), F.col(valid_to).alias("vt"))
        .agg(F.count(F.lit(1)).alias("m"))
        .select("k", "vf", "vt", end.alias("ve"), "m", F.lit(1).alias("one"))
    )
    # the narrow interval table is read by several passes below; a reliable checkpoint in the
    # shared work folder computes the (possibly long) input plan once and cuts its lineage
    work_root(df.sparkSession)
    iv = iv.checkpoint(eager=True)
    # rows tied on (vf, ve) never pair with each other, so their numbering order does not matter
    ranked = with_running_sum(iv, ["k"], ["vf", "ve"], "one", "rank").drop("one")
    # starts (kind 1) and end queries (kind 0); at equal times queries sort first, so a query
    # counts only the starts strictly before its end
    events = ranked.select("k", F.col("vf").alias("t"), F.lit(1).alias("kind"), "rank").unionByName(
        ranked.select("k", F.col("ve").alias("t"), F.lit(0).alias("kind"), "rank")
    )
    counted = with_running_sum(events, ["k"], ["t", "kind", "rank"], "kind", "before_end")
    ends = counted.where(F.col("kind") == 0).select("k", "rank", "before_end")
    a = ranked.join(ends, ["k", "rank"]).where(F.col("before_end") > F.col("rank"))
    cand = a.select(
        "k", F.col("vf").alias("a_vf"), F.col("vt").alias("a_vt"), F.col("ve").alias("a_ve"), F.col("m").alias("a_m"),
        F.explode(F.sequence(F.col("rank") + 1, F.col("before_end"))).alias("rank"),
    )
    b = ranked.select(
        "k", "rank", F.col("vf").alias("b_vf"), F.col("vt").alias("b_vt"), F.col("ve").alias("b_ve"), F.col("m").alias("b_m")
    )
    pairs = cand.join(b, ["k", "rank"]).where(
        (F.col("a_vf") < F.col("b_ve"))
        & (F.col("a_ve") > F.col("b_vf"))
        & ~((F.col("a_vf") == F.col("b_vf")) & (F.col("a_ve") == F.col("b_ve")))
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("a_m") * F.col("b_m"))).alias("__copy")
    forward = pairs.select("k", F.col("a_vf").alias("vf"), F.col("a_vt").alias("vt"), F.col("b_vf").alias("other_vf"),
                           F.col("b_vt").alias("other_vt"), copies)
    backward = pairs.select("k", F.col("b_vf").alias("vf"), F.col("b_vt").alias("vt"), F.col("a_vf").alias("other_vf"),
                            F.col("a_vt").alias("other_vt"), copies)
    return forward.unionByName(backward).drop("__copy")


def overlap_failures(
    name: str, df: DataFrame, key: str, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """One (check_name, failures) row: how many rows :func:`no_overlaps` would give, counted without building any.

    Two intervals intersect if each starts before the other ends. For intervals that do not end before they start,
    at least one of the two always holds, so per key the ordered pairs for which both hold number
    ``2 * p - n * n``, where ``n`` counts the rows and ``p`` the pairs in which the first starts before the second
    ends. A running count of starts over the distinct bounds gives ``p``. Rows with identical bounds are taken out
    at the end. Keys with an interval that ends before it starts are counted by their pairs.
    """
    end = F.coalesce(F.col(valid_to), F.lit(OPEN_END_TEXT).cast(df.schema[valid_from].dataType))
    work_root(df.sparkSession)
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(valid_from).alias("vf"), end.alias("ve"))
    intervals = rows.groupBy("k", "vf", "ve").agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("m")).checkpoint()
    reversed_keys = intervals.where("ve < vf").select("k").distinct()
    proper = intervals.join(reversed_keys, "k", "left_anti")

    bound = F.explode(F.array(
        F.struct(F.col("vf").alias("t"), F.col("m").alias("starts"), F.lit(0).cast("decimal(19,0)").alias("ends")),
        F.struct(F.col("ve").alias("t"), F.lit(0).cast("decimal(19,0)").alias("starts"), F.col("m").alias("ends")),
    ))
    bounds = proper.select("k", bound.alias("b")).groupBy("k", "b.t").agg(F.sum("b.starts").cast("decimal(19,0)").alias("starts"), F.sum("b.ends").cast("decimal(19,0)").alias("ends"))
    counted = with_running_sum(bounds, ["k"], ["t"], "starts", "started")
    started_before = (F.col("started") - F.col("starts")).cast("decimal(19,0)")
    per_key = counted.groupBy("k").agg(F.sum(F.col("ends") * started_before).alias("p"), F.sum("starts").cast("decimal(19,0)").alias("n"))
    square = F.col("m") * F.col("m")
    same = proper.agg(F.sum(F.when(F.col("ve") > F.col("vf"), square).otherwise(-square)).alias("same"))
    pairs = per_key.agg(F.sum(2 * F.col("p") - F.col("n") * F.col("n")).alias("pairs"))
    both = pairs.unionByName(same.select((-F.col("same")).alias("pairs")))
    total = both.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("failures"))
    if not reversed_keys.isEmpty():
        odd = df.join(reversed_keys.select(F.col("k").alias(key)), key, "left_semi")
        total = total.unionByName(count_rows(name, no_overlaps(odd, key, valid_from, valid_to)).select("failures")).agg(F.sum("failures").alias("failures"))
    return total.select(F.lit(name).alias("check_name"), "failures")


# ---------------------------------------------------------------- reports


def threshold_met(failures: Column, rule: str) -> Column:
    """A verdict from a threshold rule such as ``'!=0'``, ``'>100'`` or ``'>=10'``."""
    rule = rule.replace(" ", "")
    for op in ("!=", ">=", "<=", "==", ">", "<", "="):
        if rule.startswith(op):
            n = F.lit(int(rule[len(op):]))
            return {"!=": failures != n, ">=": failures >= n, "<=": failures <= n, "==": failures == n,
                    "=": failures == n, ">": failures > n, "<": failures < n}[op]
    raise ValueError(f"bad threshold rule {rule!r}")


def verdicts(counts: DataFrame, warn_if: str = "!=0", error_if: str = "!=0") -> DataFrame:
    """Add ``should_warn`` and ``should_error`` to a (check_name, failures) frame."""
    f = F.col("failures")
    return counts.select("check_name", f.cast("bigint").alias("failures"),
                         threshold_met(f, warn_if).alias("should_warn"), threshold_met(f, error_if).alias("should_error"))


def count_rows(name: str, violations: DataFrame) -> DataFrame:
    """One (check_name, failures) row: the violation count."""
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")


def sum_column(name: str, violations: DataFrame, column: str) -> DataFrame:
    """One (check_name, failures) row: the sum of a column (missing values as 0)."""
    return violations.agg(F.coalesce(F.sum(F.coalesce(F.col(column), F.lit(0))), F.lit(0)).alias("failures")).select(
        F.lit(name).alias("check_name"), "failures"
    )


def row_level_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Several row-level checks over one table in a single scan: (check_name, failures) rows."""
    agg = df.agg(*[F.count_if(p).alias(f"c{i}") for i, p in enumerate(predicates.values())])
    stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(predicates))
    return agg.selectExpr(f"stack({len(predicates)}, {stack}) as (check_name, failures)")


def check_report(counts: Sequence[DataFrame], warn_if: str = "!=0", error_if: str = "!=0") -> DataFrame:
    """Stack (check_name, failures) frames and add verdicts."""
    stacked = functools.reduce(DataFrame.unionByName, counts)
    return verdicts(stacked, warn_if, error_if)
