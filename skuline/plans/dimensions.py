"""Product dimensions: window rebuild, snapshot merge, snapshot dimension and as-of reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuline.operators.history import as_of, backfill_changes, scd2_from_snapshot, scd2_window, snapshot_changes, snapshot_merge
from skuline.plans.staging import ATTRIBUTES, DEFAULT_RUN_TS, STAGED_PRODUCTS_SQL, staged_feed
from skuline.session import read_table
from skuline.sources.tables import publish_table

HISTORY_COLUMNS = ["product_nk", *ATTRIBUTES, "updated_at", "scd_updated_at", "valid_from", "valid_to", "scd_id"]
DEFAULT_AS_OF = dt.datetime(2023, 12, 31, 23, 59, 59)


def window_dimension(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, bounds: str = "contiguous") -> DataFrame:
    """The window-rebuilt dimension over the staged feed (not published)."""
    return scd2_window(staged_feed(spark, source_dir, run_ts), ATTRIBUTES, run_ts, bounds=bounds)


def snapshot_dimension(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The dimension read off the kept history (not published)."""
    return scd2_from_snapshot(read_table(spark, source_dir, "product_history"), ATTRIBUTES, run_ts)


def product_scd2_window(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild the window dimension with contiguous bounds and replace ``core.dim_product_scd2_window``."""
    return publish_table(window_dimension(spark, source_dir, run_ts), "core", "dim_product_scd2_window")


def product_scd2_window_lagged(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The window dimension with lagged bounds (each version starts at the previous change)."""
    return publish_table(
        window_dimension(spark, source_dir, run_ts, bounds="lagged"), "core", "dim_product_scd2_window_lagged"
    )


def product_scd2_from_snapshot(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Replace ``core.dim_product_scd2_from_snapshot`` with the dimension of the kept history."""
    return publish_table(snapshot_dimension(spark, source_dir, run_ts), "core", "dim_product_scd2_from_snapshot")


def merged_history(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The kept history with the whole staged feed merged in as one batch (not written)."""
    history = read_table(spark, source_dir, "product_history").select(*HISTORY_COLUMNS)
    return snapshot_merge(history, staged_feed(spark, source_dir, run_ts), ATTRIBUTES)


def snapshot_merge_batch(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Merge the staged feed as one batch into the history and write it to a new location.

    The previous history is only read; the merged one is published as
    ``snapshots.product_snapshot`` once its write has succeeded.
    """
    return publish_table(merged_history(spark, source_dir, run_ts), "snapshots", "product_snapshot")


def late_change_backfill(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The kept history with every change of the feed at its own time, also those that came too late for the daily merge.

    Of rows that nothing else tells apart, that with the highest price counts.
    Published as ``snapshots.product_history_backfilled``; the kept history is only read.
    """
    history = read_table(spark, source_dir, "product_history")
    corrected = backfill_changes(history, staged_feed(spark, source_dir, run_ts), ATTRIBUTES, prefer=[F.col("price").desc_nulls_last()])
    return publish_table(corrected, "snapshots", "product_history_backfilled")


def product_as_of(spark: SparkSession, source_dir: str, t: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The history version of every product valid at business time ``t`` (repeats collapse)."""
    history = read_table(spark, source_dir, "product_history").select(*HISTORY_COLUMNS)
    return as_of(history.distinct(), t)


_TS = "TIMESTAMP '2025-03-02 00:00:00'"
_VERSIONS_SQL = f"""
WITH staged AS ({STAGED_PRODUCTS_SQL}),
versions AS (
  SELECT * FROM staged
  QUALIFY row_number() OVER (PARTITION BY product_nk, updated_at ORDER BY row_idx ASC NULLS LAST, url ASC NULLS LAST, title ASC NULLS LAST, images ASC NULLS LAST, description ASC NULLS LAST, product_id ASC NULLS LAST, sku ASC NULLS LAST, gtin13 ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, currency ASC NULLS LAST, availability ASC NULLS LAST, uniq_id ASC NULLS LAST, loaded_at ASC NULLS LAST) = 1
),
bounded AS (
  SELECT *, lag(updated_at) OVER (PARTITION BY product_nk ORDER BY updated_at) AS prev_t,
         lead(updated_at) OVER (PARTITION BY product_nk ORDER BY updated_at) AS next_t
  FROM versions
)"""
_ATTR_SQL = ", ".join(ATTRIBUTES)

# Window dimension with contiguous bounds.
PRODUCT_SCD2_WINDOW_SQL = f"""{_VERSIONS_SQL}
SELECT md5(coalesce(product_nk, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS dim_product_sk,
       product_nk, {_ATTR_SQL}, updated_at AS valid_from, next_t AS valid_to,
       next_t IS NULL AS is_current, {_TS} AS loaded_at
FROM bounded"""

# Window dimension with lagged bounds.
PRODUCT_SCD2_WINDOW_LAGGED_SQL = f"""{_VERSIONS_SQL}
SELECT md5(coalesce(product_nk, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime(prev_t, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS dim_product_sk,
       product_nk, {_ATTR_SQL}, coalesce(prev_t, updated_at) AS valid_from, next_t AS valid_to,
       next_t IS NULL AS is_current, {_TS} AS loaded_at
FROM bounded"""

# Dimension read off the kept history.
PRODUCT_SCD2_FROM_SNAPSHOT_SQL = f"""
WITH d AS (SELECT DISTINCT product_nk, {_ATTR_SQL}, valid_from, valid_to FROM product_history)
SELECT md5(coalesce(product_nk, '') || coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '')) AS dim_product_sk,
       product_nk, {_ATTR_SQL}, valid_from, valid_to, valid_to IS NULL AS is_current, {_TS} AS loaded_at
FROM d"""

# History versions valid at 2023-12-31 23:59:59.
PRODUCT_AS_OF_SQL = f"""
SELECT DISTINCT {", ".join(HISTORY_COLUMNS)} FROM product_history
WHERE valid_from <= TIMESTAMP '2023-12-31 23:59:59'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2023-12-31 23:59:59')"""

# One staged batch merged into the kept history.
SNAPSHOT_MERGE_BATCH_SQL = f"""
WITH staged AS ({STAGED_PRODUCTS_SQL}),
b AS (
  SELECT * FROM staged WHERE product_nk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_nk ORDER BY updated_at DESC, row_idx ASC NULLS LAST, url ASC NULLS LAST, title ASC NULLS LAST, images ASC NULLS LAST, description ASC NULLS LAST, product_id ASC NULLS LAST, sku ASC NULLS LAST, gtin13 ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, currency ASC NULLS LAST, availability ASC NULLS LAST, uniq_id ASC NULLS LAST, loaded_at ASC NULLS LAST) = 1
),
h AS (SELECT {", ".join(HISTORY_COLUMNS)} FROM product_history),
closed AS (
  SELECT h.product_nk, {", ".join("h." + a for a in ATTRIBUTES)}, h.updated_at, h.scd_updated_at, h.valid_from,
         CASE WHEN h.valid_to IS NULL AND b.updated_at > h.updated_at THEN b.updated_at ELSE h.valid_to END AS valid_to,
         h.scd_id
  FROM h LEFT JOIN b ON h.product_nk = b.product_nk
),
flags AS (
  SELECT h.product_nk, bool_or(b.updated_at > h.updated_at) AS any_closed
  FROM h LEFT JOIN b ON h.product_nk = b.product_nk
  WHERE h.valid_to IS NULL GROUP BY h.product_nk
),
inserts AS (
  SELECT b.product_nk, {", ".join("b." + a for a in ATTRIBUTES)}, b.updated_at, b.updated_at AS scd_updated_at,
         b.updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
         md5(b.product_nk || '-' || strftime(b.updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id
  FROM b LEFT JOIN flags f ON b.product_nk = f.product_nk
  WHERE f.product_nk IS NULL OR f.any_closed
)
SELECT * FROM closed UNION ALL SELECT * FROM inserts"""


def snapshot_change_rows(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The change rows the staged feed would apply to the kept history, before applying them:
    ``update`` rows name open versions to close (with the closing time in ``valid_to``),
    ``insert`` rows are the new open versions. Lets a data team audit a merge first."""
    history = read_table(spark, source_dir, "product_history").select(*HISTORY_COLUMNS)
    return snapshot_changes(history, staged_feed(spark, source_dir, run_ts), ATTRIBUTES)


# Change rows of the staged feed against the kept history.
SNAPSHOT_CHANGE_ROWS_SQL = SNAPSHOT_MERGE_BATCH_SQL.split("closed AS (")[0] + f"""
flags AS (
  SELECT h.product_nk, bool_or(b.updated_at > h.updated_at) AS any_closed
  FROM h LEFT JOIN b ON h.product_nk = b.product_nk
  WHERE h.valid_to IS NULL GROUP BY h.product_nk
)
SELECT 'update' AS change_type, h.product_nk, {", ".join("h." + a for a in ATTRIBUTES)}, h.updated_at, h.scd_updated_at,
       h.valid_from, b.updated_at AS valid_to, h.scd_id
FROM h JOIN b ON h.product_nk = b.product_nk
WHERE h.valid_to IS NULL AND b.updated_at > h.updated_at
UNION ALL
SELECT 'insert', b.product_nk, {", ".join("b." + a for a in ATTRIBUTES)}, b.updated_at, b.updated_at, b.updated_at,
       CAST(NULL AS TIMESTAMP), md5(b.product_nk || '-' || strftime(b.updated_at, '%Y-%m-%d %H:%M:%S.%f'))
FROM b LEFT JOIN flags f ON b.product_nk = f.product_nk
WHERE f.product_nk IS NULL OR f.any_closed"""

# Every change time of the history and the feed as a version that lasts until the key's next one.
LATE_CHANGE_BACKFILL_SQL = f"""
WITH staged AS ({STAGED_PRODUCTS_SQL}),
changes AS (
  SELECT product_nk, {_ATTR_SQL}, valid_from, 'history' AS origin, NULL AS row_idx FROM product_history
  UNION ALL
  SELECT product_nk, {_ATTR_SQL}, updated_at, 'feed', row_idx FROM staged WHERE product_nk IS NOT NULL),
versions AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY product_nk, valid_from ORDER BY origin DESC, row_idx ASC NULLS LAST, price DESC NULLS LAST,
    {", ".join(a + " ASC NULLS LAST" for a in ATTRIBUTES)}) = 1)
SELECT product_nk, {_ATTR_SQL}, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, origin
FROM versions WINDOW w AS (PARTITION BY product_nk ORDER BY valid_from)"""
