"""Type-2 history: the window rebuild, the snapshot merge and point-in-time reads.

All functions are generic over the key, time and attribute columns and return DataFrames. Only
:func:`backfill_changes` runs Spark jobs itself, to find the keys that it has to rebuild.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuline.functions.cleaning import ntz_literal
from skuline.functions.keys import as_key_text, concat_key, surrogate_key
from skuline.operators.dedup import distinct_rows, first_per_key
from skuline.operators.sequence import with_neighbors
from skuline.session import work_root

def _ts_key_text(c: str) -> F.Column:
    return as_key_text(F.col(c), T.TimestampNTZType())


def _then_by(df: DataFrame, used: Sequence[str]) -> list:
    """Remaining columns as a final tie-break, so reruns keep the same row."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in used and _orderable(df.schema[c].dataType)]


def _orderable(t: T.DataType) -> bool:
    return not isinstance(t, T.MapType)


def versions_per_time(staged: DataFrame, key: str, time_col: str, tiebreak: str, prefer: Sequence[Column] = ()) -> DataFrame:
    """One row per (key, time): the row with the lowest ``tiebreak`` (NULL last), then the first by
    ``prefer``, then the smallest remaining columns, so the choice among full ties is repeatable."""
    used = [key, time_col, tiebreak]
    return first_per_key(staged, [key, time_col], [F.col(tiebreak).asc_nulls_last(), *prefer, *_then_by(staged, used)])


def scd2_window(
    staged: DataFrame,
    attributes: Sequence[str],
    run_ts: dt.datetime,
    key: str = "product_nk",
    time_col: str = "updated_at",
    tiebreak: str = "row_idx",
    bounds: str = "contiguous",
    sk_col: str = "dim_product_sk",
) -> DataFrame:
    """Stateless type-2 dimension rebuilt from every staged row.

    One version per (key, time), the lowest ``tiebreak`` winning. ``bounds='contiguous'``
    gives ``[t_i, t_{i+1})``; ``bounds='lagged'`` starts each version at the previous change
    time, so versions of one key overlap (``[t1,t2), [t1,t3), [t2,NULL)``) and the key hashes
    the raw previous time. Consecutive versions with equal attributes are not merged.

    Neighbouring times are found from keys and times alone; whole rows are shuffled once.
    """
    if bounds not in ("contiguous", "lagged"):
        raise ValueError("bounds must be 'contiguous' or 'lagged'")
    lagged = bounds == "lagged"
    # a structure is never NULL, so rows and times are dealt alike and the join moves no row again
    version = F.struct(key, time_col).alias("__version")
    rows = staged.select(version, *[c for c in staged.columns if c not in (key, time_col)])
    order = [F.col(tiebreak).asc_nulls_last(), *_then_by(staged, [key, time_col, tiebreak])]
    versions = first_per_key(rows, ["__version"], order).select("__version", "__version.*", *attributes)
    times = with_neighbors(
        staged.select(key, time_col).distinct(),
        [key],
        [time_col],
        [time_col],
        prev_prefix="prev_" if lagged else None,
        next_prefix="next_",
        edges=staged.select(key, time_col),
    )
    neighbored = versions.join(times.select(version, *times.columns[2:]).hint("merge"), "__version")
    if lagged:
        valid_from = F.coalesce(F.col(f"prev_{time_col}"), F.col(time_col))
        sk = surrogate_key(F.col(key), _ts_key_text(f"prev_{time_col}"))
    else:
        valid_from = F.col(time_col)
        sk = surrogate_key(F.col(key), _ts_key_text(time_col))
    return neighbored.select(
        sk.alias(sk_col),
        key,
        *attributes,
        valid_from.alias("valid_from"),
        F.col(f"next_{time_col}").alias("valid_to"),
        F.col(f"next_{time_col}").isNull().alias("is_current"),
        ntz_literal(run_ts).alias("loaded_at"),
    )


def latest_per_key(staged: DataFrame, key: str = "product_nk", time_col: str = "updated_at", tiebreak: str = "row_idx") -> DataFrame:
    """One row per non-NULL key: latest time, then lowest ``tiebreak`` (NULL last), then the
    smallest remaining columns."""
    used = [key, time_col, tiebreak]
    return first_per_key(
        staged.where(F.col(key).isNotNull()),
        [key],
        [F.col(time_col).desc(), F.col(tiebreak).asc_nulls_last(), *_then_by(staged, used)],
    )


CHANGE_TYPE = "change_type"


def snapshot_changes(
    history: DataFrame,
    batch: DataFrame,
    attributes: Sequence[str],
    key: str = "product_nk",
    time_col: str = "updated_at",
    tiebreak: str = "row_idx",
) -> DataFrame:
    """Change rows of one batch against the open versions of a type-2 history.

    The batch is reduced to one row per key (latest time, then lowest ``tiebreak``); NULL keys
    are rejected. ``update`` rows name an open version (``scd_id``, key and time) to close at
    the batch time (in ``valid_to``); ``insert`` rows are new open versions, one per batch key
    that has no open version or had one closed. Equal or older batch times give no change.
    Columns: ``change_type`` followed by the history's columns.

    Only the open versions (one or two per key) meet the batch in a join; closed versions are
    never read, so the cost follows the number of keys, not the history's length.
    """
    b = latest_per_key(batch, key, time_col, tiebreak).select(key, *attributes, F.col(time_col).alias("__bt"))
    open_rows = history.where(F.col("valid_to").isNull())
    cols = history.columns
    bk = b.select(F.col(key).alias("__bk"), "__bt")
    joined = open_rows.join(bk, open_rows[key] == bk["__bk"], "left")
    closes = F.col("__bt").isNotNull() & (F.col(time_col) < F.col("__bt"))
    updates = joined.where(closes).select(
        F.lit("update").alias(CHANGE_TYPE),
        *[F.col("__bt").alias(c) if c == "valid_to" else F.col(c) for c in cols],
    )
    # per key with open versions: was any of them closed by this batch?
    open_keys = joined.groupBy(open_rows[key].alias("__ok")).agg(F.max(closes).alias("__any_closed"))
    opens_version = b.join(open_keys, b[key] == open_keys["__ok"], "left").where(
        F.col("__ok").isNull() | F.col("__any_closed")
    )
    inserts = opens_version.select(
        F.lit("insert").alias(CHANGE_TYPE),
        key,
        *attributes,
        F.col("__bt").alias(time_col),
        F.col("__bt").alias("scd_updated_at"),
        F.col("__bt").alias("valid_from"),
        F.lit(None).cast(T.TimestampNTZType()).alias("valid_to"),
        surrogate_key(F.col(key), as_key_text(F.col("__bt"), T.TimestampNTZType())).alias("scd_id"),
    )
    return updates.unionByName(inserts.select(CHANGE_TYPE, *cols))


def apply_snapshot_changes(
    history: DataFrame, changes: DataFrame, key: str = "product_nk", time_col: str = "updated_at"
) -> DataFrame:
    """Apply change rows to a history: ``update`` and ``delete`` rows close the open versions
    they name (by ``scd_id``, key and time) at their ``valid_to``; ``insert`` rows are added.
    Every history row is kept; closed versions pass through without a join."""
    names = ["scd_id", key, time_col]
    closing = (
        changes.where(F.col(CHANGE_TYPE).isin("update", "delete"))
        .groupBy(*[F.col(c).alias(f"__c_{c}") for c in names])
        .agg(F.min("valid_to").alias("__close"))
    )
    open_rows = history.where(F.col("valid_to").isNull())
    cond = None
    for c in names:
        part = open_rows[c].eqNullSafe(closing[f"__c_{c}"])
        cond = part if cond is None else cond & part
    cols = history.columns
    open_after = open_rows.join(closing, cond, "left").select(
        *[F.coalesce(F.col("__close"), F.col("valid_to")).alias(c) if c == "valid_to" else open_rows[c] for c in cols]
    )
    inserts = changes.where(F.col(CHANGE_TYPE) == "insert").select(*cols)
    return history.where(F.col("valid_to").isNotNull()).unionByName(open_after).unionByName(inserts)


def snapshot_merge(
    history: DataFrame,
    batch: DataFrame,
    attributes: Sequence[str],
    key: str = "product_nk",
    time_col: str = "updated_at",
    tiebreak: str = "row_idx",
) -> DataFrame:
    """Merge one batch into a type-2 history with the timestamp strategy.

    An open version whose time is earlier than its key's batch time is closed at the batch
    time; a batch key with no open version, or whose open version was closed, opens a new one.
    Equal or older batch times change nothing and keys absent from the batch stay open, so
    merging the same batch twice gives the same history. The result equals
    ``apply_snapshot_changes(history, snapshot_changes(history, batch, ...))``; this fused form
    closes the open versions straight from the one join with the batch, saving a second join.
    """
    b = latest_per_key(batch, key, time_col, tiebreak).select(key, *attributes, F.col(time_col).alias("__bt"))
    open_rows = history.where(F.col("valid_to").isNull())
    cols = history.columns
    bk = b.select(F.col(key).alias("__bk"), "__bt")
    joined = open_rows.join(bk, open_rows[key] == bk["__bk"], "left")
    closes = F.col("__bt").isNotNull() & (F.col(time_col) < F.col("__bt"))
    open_after = joined.select(
        *[F.when(closes, F.col("__bt")).otherwise(F.col("valid_to")).alias(c) if c == "valid_to" else F.col(c) for c in cols]
    )
    open_keys = joined.groupBy(open_rows[key].alias("__ok")).agg(F.max(closes).alias("__any_closed"))
    opens_version = b.join(open_keys, b[key] == open_keys["__ok"], "left").where(
        F.col("__ok").isNull() | F.col("__any_closed")
    )
    inserts = opens_version.select(
        key,
        *attributes,
        F.col("__bt").alias(time_col),
        F.col("__bt").alias("scd_updated_at"),
        F.col("__bt").alias("valid_from"),
        F.lit(None).cast(T.TimestampNTZType()).alias("valid_to"),
        surrogate_key(F.col(key), as_key_text(F.col("__bt"), T.TimestampNTZType())).alias("scd_id"),
    )
    return history.where(F.col("valid_to").isNotNull()).unionByName(open_after).unionByName(inserts.select(*cols))


def scd2_from_snapshot(
    history: DataFrame,
    attributes: Sequence[str],
    run_ts: dt.datetime,
    key: str = "product_nk",
    sk_col: str = "dim_product_sk",
    distinct: Callable[[DataFrame], DataFrame] = distinct_rows,
) -> DataFrame:
    """Dimension read off a kept history: distinct versions, concatenation key, current flag. ``distinct`` drops the repeats."""
    versions = distinct(history.select(key, *attributes, "valid_from", "valid_to"))
    return versions.select(
        concat_key(F.col(key), _ts_key_text("valid_from")).alias(sk_col),
        key,
        *attributes,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        ntz_literal(run_ts).alias("loaded_at"),
    )


def as_of(versions: DataFrame, t: dt.datetime) -> DataFrame:
    """Rows valid at business time ``t``: ``valid_from <= t`` and (open or ``valid_to > t``)."""
    at = ntz_literal(t)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def replay_batches(
    history: DataFrame,
    batches: DataFrame,
    attributes: Sequence[str],
    batch_col: str,
    key: str = "product_nk",
    time_col: str = "updated_at",
    tiebreak: str = "row_idx",
) -> DataFrame:
    """The history after merging ``batches`` one ``batch_col`` value at a time, in order.

    Gives exactly what repeated :func:`snapshot_merge` calls give, in one set-based job (a
    backfill of a year of deliveries costs a few shuffles, not one job per day). Per key:

    * each batch is reduced to one row (latest time, then lowest ``tiebreak``);
    * a batch row is accepted when its time is later than every earlier batch time of the key
      and than the earliest open version it starts from (any time when none is open); the
      accepted times therefore rise strictly;
    * an accepted row opens a version that the next accepted row closes;
    * an open history row is closed by the first accepted time later than its own.

    The per-key ordering runs over at most one row per batch, so a product with millions of
    feed rows still contributes only one row per batch to that window.
    """
    return replay_with_batches(history, batches, attributes, batch_col, key, time_col, tiebreak).drop("opened_by", "closed_by")


def replay_with_batches(
    history: DataFrame,
    batches: DataFrame,
    attributes: Sequence[str],
    batch_col: str,
    key: str = "product_nk",
    time_col: str = "updated_at",
    tiebreak: str = "row_idx",
) -> DataFrame:
    """:func:`replay_batches` with two more columns, ``opened_by`` and ``closed_by``: the batches that
    opened and closed a version, NULL where the starting history had it open or closed already."""
    used = [key, time_col, tiebreak, batch_col]
    order = [F.col(time_col).desc(), F.col(tiebreak).asc_nulls_last(), *_then_by(batches, used)]
    per_batch = first_per_key(batches.where(F.col(key).isNotNull()), [key, batch_col], order).select(
        key, batch_col, *attributes, time_col
    )
    open_rows = history.where(F.col("valid_to").isNull())
    start = open_rows.groupBy(F.col(key).alias("__sk")).agg(F.min(time_col).alias("__m0"))
    ordered = Window.partitionBy(key).orderBy(batch_col)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    scored = per_batch.join(start, per_batch[key] == start["__sk"], "left").select(
        *per_batch.columns, "__m0", F.max(time_col).over(earlier).alias("__prev_max")
    )
    bar = F.greatest(F.col("__m0"), F.col("__prev_max"))  # NULLs ignored; NULL when neither exists
    accepted = scored.where(bar.isNull() | (F.col(time_col) > bar)).select(key, batch_col, *attributes, time_col)
    versions = accepted.select(
        key,
        *attributes,
        F.col(time_col),
        F.col(time_col).alias("scd_updated_at"),
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(Window.partitionBy(key).orderBy(time_col)).alias("valid_to"),
        surrogate_key(F.col(key), as_key_text(F.col(time_col), T.TimestampNTZType())).alias("scd_id"),
        F.col(batch_col).alias("opened_by"),
        F.lead(batch_col).over(Window.partitionBy(key).orderBy(time_col)).alias("closed_by"),
    )
    # the first accepted time after an open version's own time closes it; that depends only on
    # (key, time), so it is found once per distinct pair and joined back
    acc_t = accepted.select(F.col(key).alias("__ak"), F.col(time_col).alias("__at"), F.col(batch_col).alias("__ab"))
    pairs = open_rows.select(F.col(key).alias("__ok"), F.col(time_col).alias("__ot")).distinct()
    close_at = (
        pairs.join(acc_t, (F.col("__ok") == F.col("__ak")) & (F.col("__at") > F.col("__ot")))
        .groupBy("__ok", "__ot")
        .agg(F.min(F.struct("__at", "__ab")).alias("__close"))
    )
    cols = history.columns
    no_batch = F.lit(None).cast(batches.schema[batch_col].dataType)
    closed_open = open_rows.join(
        close_at, (open_rows[key] == close_at["__ok"]) & (open_rows[time_col] == close_at["__ot"]), "left"
    ).select(
        *[F.coalesce(F.col("valid_to"), F.col("__close.__at")).alias(c) if c == "valid_to" else open_rows[c] for c in cols],
        no_batch.alias("opened_by"),
        F.col("__close.__ab").alias("closed_by"),
    )
    closed_before = history.where(F.col("valid_to").isNotNull()).select(*cols, no_batch.alias("opened_by"), no_batch.alias("closed_by"))
    return closed_before.unionByName(closed_open).unionByName(versions.select(*cols, "opened_by", "closed_by"))


def keys_to_rebuild(history: DataFrame, new_times: DataFrame, key: str = "product_nk") -> DataFrame:
    """Keys that have a row in ``new_times``, or whose versions in ``history`` repeat or do not each end where the next begins.

    Only the key and the two bounds of the history's versions are shuffled."""
    starts = history.groupBy(key, "valid_from").agg(F.count(F.lit(1)).alias("n"), F.min("valid_to").alias("valid_to"))
    ordered = with_neighbors(starts, [key], ["valid_from"], ["valid_from"], prev_prefix=None, next_prefix="next_")
    broken = ordered.where((F.col("n") > 1) | ~F.col("valid_to").eqNullSafe(F.col("next_valid_from")))
    return new_times.select(key).unionByName(broken.select(key)).distinct()


def backfill_changes(
    history: DataFrame,
    changes: DataFrame,
    attributes: Sequence[str],
    key: str = "product_nk",
    time_col: str = "updated_at",
    tiebreak: str = "row_idx",
    prefer: Sequence[Column] = (),
) -> DataFrame:
    """The history with changes inserted at their own time, however late they were delivered.

    A merge ignores a change older than a key's open version; here it becomes a version between its
    neighbours. Each (key, change time) of either side gives one version that lasts until the key's next
    one. Where both sides have a time, the history's row counts; of several changes at one time, that with
    the lowest ``tiebreak``, and of rows still tied the first by ``prefer``. Changes without a key are ignored. Output: key, attributes, ``valid_from``,
    ``valid_to``, ``is_current`` and ``origin`` ('history' or 'feed').

    Only keys with a new time, and keys whose versions overlap, repeat or leave gaps, are built anew; all other rows
    pass through as they are.
    """
    known = history.select(key, "valid_from").distinct()
    timed = changes.where(F.col(key).isNotNull()).withColumn("valid_from", F.col(time_col))
    new_times = timed.select(key, "valid_from").distinct().join(known, [key, "valid_from"], "left_anti")
    work_root(history.sparkSession)
    new_times = new_times.checkpoint()
    rebuilt_keys = keys_to_rebuild(history, new_times, key).checkpoint()

    columns = [key, *attributes, "valid_from"]
    kept = history.join(rebuilt_keys, key, "left_anti").select(*columns, "valid_to", F.lit("history").alias("origin"))
    old = history.join(rebuilt_keys, key, "left_semi").select(*columns)
    old = first_per_key(old, [key, "valid_from"], [*prefer, *[F.col(a).asc_nulls_last() for a in attributes]])
    new = versions_per_time(timed.join(new_times, [key, "valid_from"], "left_semi"), key, "valid_from", tiebreak, prefer)
    versions = old.withColumn("origin", F.lit("history")).unionByName(new.select(*columns, F.lit("feed").alias("origin")))
    bounded = with_neighbors(versions, [key], ["valid_from"], ["valid_from"], prev_prefix=None, next_prefix="next_")
    rebuilt = bounded.select(*columns, F.col("next_valid_from").alias("valid_to"), "origin")
    return kept.unionByName(rebuilt).select(*columns, "valid_to", F.col("valid_to").isNull().alias("is_current"), "origin")
