"""Ordered scans per key that no busy key can overload: previous and next row, running sums.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task. In the
product feed one product holds about a tenth of all rows. Here every key is cut into slices of a
fixed width of its ordering column, one day or some thousand numbers. The window runs per (key,
slice); one narrow row per slice then carries its edge values, or its total, to the
slices after it. Results are exactly those of the single window.

All keys take the same way at every size: nothing is counted first, and one outlying value only
makes a slice of its own. Key columns may be NULL; NULL forms its own group, as in a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Width of a slice where the ordering column holds numbers; times are cut by day.
NUMBERS_PER_SLICE = 10_000

# What rows are dealt by. As a structure the key is never NULL, so windows and joins need the same shuffle.
_PARTS = ["__key", "__slice"]


def with_slices(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``__key``, a structure of ``keys``, and ``__slice``, a number that never decreases along
    ``order_col``; NULLs lie in a slice before all others."""
    data_type = df.schema[order_col].dataType
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        number = F.datediff(F.col(order_col).cast("date"), F.lit("1970-01-01").cast("date"))
    elif isinstance(data_type, T.NumericType):
        number = F.floor(F.col(order_col) / NUMBERS_PER_SLICE)
    else:
        raise TypeError(f"cannot slice by a column of type {data_type.simpleString()}")
    return df.withColumns({"__key": F.struct(*keys), "__slice": F.coalesce(number.cast("long"), F.lit(-(2**63)))})


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prev_prefix: str | None = "prev_",
    next_prefix: str | None = "next_",
    edges: DataFrame | None = None,
) -> DataFrame:
    """Add the previous and/or next row's ``carry`` columns within each key.

    Rows are ordered by ``order`` ascending (NULLs first), then by the carried columns, so ties
    resolve the same way everywhere. Output columns are ``prev_prefix + c`` and
    ``next_prefix + c``; pass ``None`` to skip a direction. The first row of a key has NULL
    previous values and the last row NULL next values. ``edges`` may name a cheaper frame with the
    same first and last values in every slice, for example the input before repeated rows went.
    """
    carry = list(dict.fromkeys(carry))
    sort_cols = list(dict.fromkeys([*order, *carry]))
    rows = with_slices(df, keys, order[0])
    row = F.struct(*sort_cols)
    summary = with_slices(df if edges is None else edges, keys, order[0]).groupBy(*_PARTS).agg(F.min(row).alias("first"), F.max(row).alias("last"))
    by_slice = Window.partitionBy("__key").orderBy("__slice")
    summary = summary.select(*_PARTS, F.lag("last").over(by_slice).alias("__last_before"), F.lead("first").over(by_slice).alias("__first_after"))

    inside = Window.partitionBy(*_PARTS).orderBy(*[F.col(c).asc_nulls_first() for c in sort_cols])
    neighbors = []
    for prefix, step, edge in ((prev_prefix, F.lag, "__last_before"), (next_prefix, F.lead, "__first_after")):
        if prefix is not None:
            near = f"{edge}_inside"
            rows = rows.withColumn(near, step(F.struct(*carry)).over(inside))
            neighbors += [F.when(F.col(near).isNotNull(), F.col(near)[c]).otherwise(F.col(edge)[c]).alias(prefix + c) for c in carry]
    return rows.join(summary, _PARTS, "left").select(*df.columns, *neighbors)


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str, out_col: str) -> DataFrame:
    """Add the inclusive running sum of ``value`` per key in ``order`` (ascending, NULLs first).

    ``order`` must give a total order for the result to be deterministic; the sum of 1 is the
    row number.
    """
    value = F.col(value) if isinstance(value, str) else value
    rows = with_slices(df.withColumn("__value", value), keys, order[0])
    before = Window.partitionBy("__key").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*_PARTS).agg(F.sum("__value").alias("total"))
    offsets = totals.select(*_PARTS, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*_PARTS).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = rows.withColumn("__inside", F.sum("__value").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.join(offsets, _PARTS, "left").select(*df.columns, (F.col("__inside") + F.col("__offset")).alias(out_col))


def with_latest(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, carry: Sequence[str]) -> DataFrame:
    """Add ``carry`` of the latest row of ``versions`` with the event's key and a time not after the event's.

    An as-of join: both sides are dealt by key and slice, and each slice learns the latest version before
    it, so no task holds all events of a busy key. Every event stays; without such a version, key or time
    the added columns are NULL. Of versions with equal key and time that with the highest ``carry`` counts.
    """
    known = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    version = F.struct(F.col(version_time).alias("at"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    known = known.select(F.col(key).alias("k"), F.col(version_time).alias("at"), version.alias("version"))
    happened = events.select(F.col(key).alias("k"), F.col(event_time).alias("at"), F.struct(*events.columns).alias("event"))
    rows = with_slices(known.unionByName(happened, allowMissingColumns=True), ["k"], "at")

    by_slice = Window.partitionBy("__key").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy(*_PARTS).agg(F.max("version").alias("latest"))
    before = latest.select(*_PARTS, F.max("latest").over(by_slice).alias("before"))
    inside = Window.partitionBy(*_PARTS).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("inside", F.max("version").over(inside)).where(F.col("event").isNotNull()).join(before, _PARTS, "left")
    chosen = F.coalesce("inside", "before")
    return found.select("event.*", *[chosen[f"c{i}"].alias(c) for i, c in enumerate(carry)])
