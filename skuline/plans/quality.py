"""The catalog's data-quality queries and reports."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuline.functions.cleaning import ntz_literal
from skuline.jobs.replay import HISTORY_REPLAY_BY_DAY_SQL, replayed_history
from skuline.operators import checks
from skuline.operators.declared_checks import Check, run_checks, store_violations
from skuline.operators.history import scd2_from_snapshot
from skuline.plans.dimensions import (
    PRODUCT_SCD2_WINDOW_SQL,
    snapshot_dimension,
    window_dimension,
)
from skuline.plans.staging import ATTRIBUTES, DEFAULT_RUN_TS, STAGED_PRODUCTS_SQL, staged_feed
from skuline.session import new_run_dir, read_table, work_root

# Availability values a staged product may carry.
ALLOWED_AVAILABILITY = ["instock", "outofstock", "limitedavailability", "preorder", "backorder", "discontinued"]
# Currency codes that must not appear after staging.
DENIED_CURRENCIES = ["EUR", "XXX", ""]
# Shelf observations older than this are not checked against the feed.
# Declared checks of staged products and of both dimensions: any failure is an error.
STAGING_CHECKS = (
    Check("not_null_product_nk", "staged_feed", "product_nk IS NULL"),
    Check("not_null_updated_at", "staged_feed", "updated_at IS NULL"),
    Check("accepted_range_price", "staged_feed", "NOT price >= 0"),
)
DIMENSION_CHECKS = (
    Check("w_not_null_product_nk", "window_dimension", "product_nk IS NULL"),
    Check("w_not_null_dim_product_sk", "window_dimension", "dim_product_sk IS NULL"),
    Check("s_not_null_product_nk", "snapshot_dimension", "product_nk IS NULL"),
    Check("s_not_null_is_current", "snapshot_dimension", "is_current IS NULL"),
)


def _in_list(column: str, values: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(repr(v) for v in values)})"


# Declared checks of the quality report.
QUALITY_CHECKS = (
    Check("missing_key_rows", "staged_feed", "product_nk IS NULL", error_if=">100"),
    Check("unexpected_availability_values", "staged_feed", f"NOT {_in_list('availability', ALLOWED_AVAILABILITY)}", distinct="availability", error_if=">100"),
    Check("denied_currency_values", "staged_feed", _in_list("currency", DENIED_CURRENCIES), distinct="currency", error_if=">100"),
    Check("blank_title_rows", "staged_feed", "trim(title) = ''", error_if=">100"),
    Check("promotion_discount_out_of_range", "promotions", "NOT discount_pct > 0 OR NOT discount_pct < 100", error_if=">100"),
    Check("inverted_promotion_dates", "promotions", "NOT (ends_at IS NULL OR ends_at > starts_at)", error_if=">100"),
)
ORPHAN_STOCK_SINCE = dt.datetime(2024, 6, 1)
STALE_STOCK_DAYS = 30


# ---------------------------------------------------------------- staged feed checks


def missing_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows with no natural key (all three identifiers blank or missing)."""
    return checks.not_null(staged_feed(spark, source_dir), "product_nk")


def unexpected_availability_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged availability values outside the allowed list, with row counts."""
    return checks.accepted_values(staged_feed(spark, source_dir), "availability", ALLOWED_AVAILABILITY)


def denied_currency_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denied currency codes present in the staged feed."""
    return checks.not_accepted_values(staged_feed(spark, source_dir), "currency", DENIED_CURRENCIES)


def blank_title_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feed rows whose title is empty after trimming spaces."""
    feed = read_table(spark, source_dir, "product_feed")
    return checks.not_empty_string(feed, "title").select("feed_file", "index", "title")


def constant_price_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose staged rows show exactly one distinct non-NULL price."""
    return checks.not_constant(staged_feed(spark, source_dir), "price", ["product_nk"]).select("product_nk", "price")


def sparse_gtin_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands where under 90% of staged rows carry a GTIN."""
    return checks.not_null_proportion(staged_feed(spark, source_dir), "gtin13", 0.9, 1.0, ["brand"])


def brands_without_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands whose staged rows never carry a readable price, with their row counts."""
    return checks.at_least_one(staged_feed(spark, source_dir), "price", ["brand"], with_row_count=True).select(
        "brand", "row_count"
    )


def orphan_stock_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shelf observations since June 2024 naming a product the staged feed does not know."""
    stock = read_table(spark, source_dir, "store_stock")
    return checks.relationships_where(
        stock, "product_id", staged_feed(spark, source_dir), "product_nk",
        from_condition=F.col("observed_at") >= ntz_literal(ORPHAN_STOCK_SINCE),
    ).select("product_id")


def stale_store_stock(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Stores whose latest shelf observation is over 30 days older than the run time."""
    stock = read_table(spark, source_dir, "store_stock")
    return checks.recency(stock, "observed_at", "day", STALE_STOCK_DAYS, run_ts, group_by=["store_id"])


# ---------------------------------------------------------------- promotions


def promotion_discount_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions whose discount is not strictly between 0 and 100 percent."""
    return checks.accepted_range(read_table(spark, source_dir, "promotions"), "discount_pct", 0, 100, inclusive=False)


def inverted_promotion_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions that end before or when they start."""
    return checks.expression_is_true(read_table(spark, source_dir, "promotions"), "ends_at IS NULL OR ends_at > starts_at")


def overlapping_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions of one product that are inverted, empty or run into the next one."""
    promos = read_table(spark, source_dir, "promotions").select(
        "promo_id",
        "product_id",
        F.col("starts_at").alias("lower_bound"),
        F.coalesce("ends_at", F.lit(checks.OPEN_END_TEXT).cast("timestamp_ntz")).alias("upper_bound"),
    )
    return checks.mutually_exclusive_ranges(
        promos, "lower_bound", "upper_bound", ["product_id"], gaps="allowed", tiebreak=["promo_id"]
    ).select("promo_id", "product_id", "lower_bound", "upper_bound", "next_lower_bound")


def key_cardinality_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids whose row counts differ between shelf observations and promotions."""
    return checks.cardinality_equality(
        read_table(spark, source_dir, "store_stock"), "product_id", read_table(spark, source_dir, "promotions"), "product_id"
    )


# ---------------------------------------------------------------- history and dimensions


def duplicate_key_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """History (key, start) pairs held by more than one row."""
    return checks.unique_combination(read_table(spark, source_dir, "product_history"), ["product_nk", "valid_from"])


def history_time_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows whose change time differs from their version start (NULLs pass)."""
    history = read_table(spark, source_dir, "product_history")
    return checks.assert_equal(history, "updated_at", "valid_from").select("product_nk", "updated_at", "valid_from", "scd_id")


def keys_without_single_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot-dimension products with no current version or with several."""
    return checks.single_current_per_key(snapshot_dimension(spark, source_dir), "product_nk")


def duplicate_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys of the snapshot dimension occurring more than once."""
    return checks.unique(snapshot_dimension(spark, source_dir), "dim_product_sk")


def overlapping_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intersecting version pairs of one product in the lagged window dimension."""
    return checks.no_overlaps(window_dimension(spark, source_dir, bounds="lagged"), "product_nk")


def dimension_rowcount_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, row counts of the kept history and its snapshot dimension."""
    history = read_table(spark, source_dir, "product_history")
    return checks.equal_rowcount(history, snapshot_dimension(spark, source_dir), ["product_nk"])


def dimension_fewer_rows_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, whether the window dimension has fewer rows than the staged feed."""
    return checks.fewer_rows_than(window_dimension(spark, source_dir), staged_feed(spark, source_dir), ["product_nk"])


def dimension_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version sets (key, bounds, price) differing between the window dimension and the
    history rebuilt by daily replay."""
    cols = ["product_nk", "valid_from", "valid_to", "price"]
    return checks.equality(window_dimension(spark, source_dir), replayed_history(spark, source_dir), compare_columns=cols)


# ---------------------------------------------------------------- reports


def staging_checks(staged: DataFrame) -> DataFrame:
    """The project's three staging checks as a report: check_name, failures, should_warn, should_error."""
    return run_checks({"staged_feed": staged}, STAGING_CHECKS)


def dimension_checks(window_dim: DataFrame, snapshot_dim: DataFrame) -> DataFrame:
    """The project's eight dimension checks as a report: check_name, failures, should_warn, should_error."""
    declared = run_checks({"window_dimension": window_dim, "snapshot_dimension": snapshot_dim}, DIMENSION_CHECKS)
    counted = [
        checks.count_rows("w_unique_dim_product_sk", checks.unique(window_dim, "dim_product_sk")),
        checks.count_rows("s_unique_product_nk_valid_from", checks.unique_combination(snapshot_dim, ["product_nk", "valid_from"])),
        checks.count_rows("s_single_current_per_key", checks.single_current_per_key(snapshot_dim, "product_nk")),
        checks.overlap_failures("s_no_overlaps", snapshot_dim, "product_nk"),
    ]
    return declared.unionByName(checks.check_report(counted))


def failure_run_folder(base: str) -> str:
    """A new folder under ``base`` for one run's violating rows (earlier runs are kept)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def staging_check_report(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, store_failures_to: str | None = None
) -> DataFrame:
    """The three staging checks with failure counts and verdicts (fail on any failure).

    With ``store_failures_to`` the violating rows are also written there, in a folder for each check.
    """
    staged = staged_feed(spark, source_dir, run_ts)
    if store_failures_to:
        run = failure_run_folder(store_failures_to)
        for check in STAGING_CHECKS:
            staged.where(check.selects()).write.parquet(f"{run}/{check.name}")
    return staging_checks(staged)


def dimension_check_report(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The eight dimension checks over both product dimensions, with verdicts."""
    work_root(spark)
    window_dim = window_dimension(spark, source_dir, run_ts).select("product_nk", "dim_product_sk").checkpoint()
    snapshot_dim = snapshot_dimension(spark, source_dir, run_ts).select("product_nk", "valid_from", "valid_to", "is_current").checkpoint()
    return dimension_checks(window_dim, snapshot_dim)


def scd2_method_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the dimension rebuilt from the whole feed and the one kept by daily merges differ: in number
    of rows, in rows per product and in versions."""
    work_root(spark)
    kept = scd2_from_snapshot(replayed_history(spark, source_dir), ATTRIBUTES, DEFAULT_RUN_TS)
    a, b = (d.select("product_nk", "valid_from", "valid_to").checkpoint() for d in (window_dimension(spark, source_dir), kept))
    return checks.check_report([
        checks.sum_column("equal_rowcount", checks.equal_rowcount(a, b, strict=True), "diff_count"),
        checks.count_rows("cardinality_equality", checks.cardinality_equality(a, "product_nk", b, "product_nk")),
        checks.equality_failures("equality", checks.equality(a, b)),
    ])


# The catalog's declared checks; tables are those of ``declared_tables``.
CATALOG_CHECKS = (
    Check("usd_price", "staged_feed", where="currency = 'USD'", violates="price IS NULL", error_if=">1000"),
    Check("shelf_count", "store_stock", where="stock_status = 'in_stock'", violates="on_hand IS NULL OR on_hand < 0", distinct="store_id", error_if=">100"),
    Check("open_promotion", "promotions", where="ends_at IS NULL", violates="discount_pct IS NULL OR discount_pct <= 0 OR discount_pct >= 100", error_if=">50"),
    Check("open_version", "product_history", where="valid_to IS NULL", repeats_of="product_nk", error_if=">500"),
    Check("open_store", "stores", where="closed_on IS NULL", violates="latitude IS NULL OR longitude IS NULL"),
    Check("listed_files", "feed_files", where="compression = 'gzip'", warn_if="<100", error_if="<1"),
)


def declared_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The tables that declared checks can name."""
    names = ["product_feed", "product_history", "store_stock", "promotions", "stores", "brands", "feed_files"]
    return {"staged_feed": staged_feed(spark, source_dir)} | {name: read_table(spark, source_dir, name) for name in names}


def declared_check_run(spark: SparkSession, source_dir: str, declared: Sequence[Check] = CATALOG_CHECKS) -> DataFrame:
    """Run declared checks over the catalog's tables, keep their violating rows in the work folder and report the failures."""
    tables = declared_tables(spark, source_dir)
    store_violations(tables, declared, new_run_dir(spark, "check-violations"))
    return run_checks(tables, declared)


# Checks of the quality report that group or compare rows; the others are declared.
GROUPED_CHECKS = {
    "duplicate_key_versions": duplicate_key_versions,
    "orphan_stock_products": orphan_stock_products,
    "overlapping_promotions": overlapping_promotions,
    "keys_without_single_current": keys_without_single_current,
}


def quality_report(spark: SparkSession, source_dir: str, store_failures_to: str | None = None) -> DataFrame:
    """One report over the catalog's checks: warn above 0 failures, error above 100.

    Declared checks take one scan of each table. With ``store_failures_to`` all violating rows are written there.
    """
    tables = declared_tables(spark, source_dir)
    grouped = {name: check(spark, source_dir) for name, check in GROUPED_CHECKS.items()}
    if store_failures_to:
        run = failure_run_folder(store_failures_to)
        store_violations(tables, QUALITY_CHECKS, run)
        for name, rows in grouped.items():
            rows.write.mode("errorifexists").parquet(f"{run}/{name}")
            grouped[name] = spark.read.parquet(f"{run}/{name}")
    counts = [checks.count_rows(name, rows) for name, rows in grouped.items()]
    return run_checks(tables, QUALITY_CHECKS).unionByName(checks.check_report(counts, warn_if=">0", error_if=">100"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STAGED = f"WITH staged AS ({STAGED_PRODUCTS_SQL})"

# Staged rows with no natural key.
MISSING_KEY_ROWS_SQL = f"{_STAGED} SELECT * FROM staged WHERE product_nk IS NULL"

# Availability values outside the allowed list.
UNEXPECTED_AVAILABILITY_VALUES_SQL = f"""{_STAGED}
SELECT availability AS value_field, count(*) AS n_records FROM staged
WHERE availability IS NOT NULL AND availability NOT IN ({", ".join(repr(v) for v in ALLOWED_AVAILABILITY)})
GROUP BY 1"""

# Denied currencies present.
DENIED_CURRENCY_VALUES_SQL = f"""{_STAGED}
SELECT DISTINCT currency AS value_field FROM staged WHERE currency IN ('EUR', 'XXX', '')"""

# Blank titles.
BLANK_TITLE_ROWS_SQL = "SELECT feed_file, \"index\", title FROM product_feed WHERE trim(title, ' ') = ''"

# Groups with a single distinct price.
CONSTANT_PRICE_PRODUCTS_SQL = f"""{_STAGED}
SELECT product_nk, min(price) AS price FROM staged GROUP BY product_nk HAVING count(DISTINCT price) = 1"""

# Brands with under 90% GTIN coverage.
SPARSE_GTIN_BRANDS_SQL = f"""{_STAGED}
SELECT brand, count(gtin13) / count(*) AS non_null_proportion FROM staged GROUP BY brand
HAVING count(gtin13) / count(*) < 0.9 OR count(gtin13) / count(*) > 1"""

# Brands without any readable price.
BRANDS_WITHOUT_PRICE_SQL = f"""{_STAGED}
SELECT brand, count(*) AS row_count FROM staged GROUP BY brand HAVING count(price) = 0"""

# Recent shelf observations naming unknown products.
ORPHAN_STOCK_PRODUCTS_SQL = f"""{_STAGED}
SELECT s.product_id FROM store_stock s
WHERE s.product_id IS NOT NULL AND s.observed_at >= TIMESTAMP '2024-06-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM staged p WHERE p.product_nk = s.product_id)"""

# Stores without a recent observation.
STALE_STORE_STOCK_SQL = """
SELECT store_id, max(observed_at) AS most_recent, TIMESTAMP '2025-01-31 00:00:00' AS threshold
FROM store_stock GROUP BY store_id HAVING max(observed_at) < TIMESTAMP '2025-01-31 00:00:00'"""

# Discounts outside (0, 100).
PROMOTION_DISCOUNT_OUT_OF_RANGE_SQL = "SELECT * FROM promotions WHERE NOT (discount_pct > 0) OR NOT (discount_pct < 100)"

# Promotions ending at or before their start.
INVERTED_PROMOTION_DATES_SQL = "SELECT * FROM promotions WHERE NOT (ends_at IS NULL OR ends_at > starts_at)"

# Inverted, empty or overlapping promotion ranges.
OVERLAPPING_PROMOTIONS_SQL = """
WITH r AS (
  SELECT promo_id, product_id, starts_at AS lower_bound,
         coalesce(ends_at, TIMESTAMP '9999-12-31 00:00:00') AS upper_bound FROM promotions
), n AS (
  SELECT *, lead(lower_bound) OVER (PARTITION BY product_id ORDER BY lower_bound, upper_bound, promo_id) AS next_lower_bound
  FROM r
)
SELECT * FROM n WHERE lower_bound >= upper_bound OR (next_lower_bound IS NOT NULL AND upper_bound > next_lower_bound)"""

# Product ids whose row counts differ between stock and promotions.
KEY_CARDINALITY_EQUALITY_SQL = """
WITH a AS (SELECT product_id, count(*) AS num_rows FROM store_stock GROUP BY 1),
     b AS (SELECT product_id, count(*) AS num_rows FROM promotions GROUP BY 1)
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)"""

# Repeated (key, start) pairs in the history.
DUPLICATE_KEY_VERSIONS_SQL = "SELECT product_nk, valid_from FROM product_history GROUP BY 1, 2 HAVING count(*) > 1"

# History rows whose change time differs from their start.
HISTORY_TIME_MISMATCH_SQL = "SELECT product_nk, updated_at, valid_from, scd_id FROM product_history WHERE updated_at <> valid_from"

_SNAPSHOT_DIM = """WITH d AS (SELECT DISTINCT product_nk, url, title, images, description, product_id, sku, gtin13,
  brand, price, currency, availability, uniq_id, valid_from, valid_to FROM product_history),
sdim AS (SELECT md5(coalesce(product_nk, '') || coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '')) AS dim_product_sk,
  *, valid_to IS NULL AS is_current FROM d)"""

# Snapshot-dimension keys without exactly one current row.
KEYS_WITHOUT_SINGLE_CURRENT_SQL = f"""{_SNAPSHOT_DIM}
SELECT product_nk AS k, sum(CASE WHEN is_current THEN 1 ELSE 0 END) AS cnt FROM sdim GROUP BY 1 HAVING cnt <> 1"""

# Repeated surrogate keys of the snapshot dimension.
DUPLICATE_SURROGATE_KEYS_SQL = f"""{_SNAPSHOT_DIM}
SELECT dim_product_sk AS unique_field, count(*) AS n_records FROM sdim WHERE dim_product_sk IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

# Per-product row counts of history and snapshot dimension.
DIMENSION_ROWCOUNT_COMPARE_SQL = f"""{_SNAPSHOT_DIM},
a AS (SELECT product_nk, count(*) AS count_a FROM product_history GROUP BY 1),
b AS (SELECT product_nk, count(*) AS count_b FROM sdim GROUP BY 1)
SELECT coalesce(a.product_nk, b.product_nk) AS product_nk, count_a, count_b, abs(count_a - count_b) AS diff_count
FROM a FULL JOIN b ON a.product_nk = b.product_nk"""

# The eight dimension checks need both dimensions; the staging report needs only staging.
STAGING_CHECK_REPORT_SQL = f"""{_STAGED},
c AS (SELECT coalesce(count_if(product_nk IS NULL), 0) AS a, coalesce(count_if(updated_at IS NULL), 0) AS b,
             coalesce(count_if(price < 0), 0) AS p FROM staged)
SELECT 'not_null_product_nk' AS check_name, a AS failures, a <> 0 AS should_warn, a <> 0 AS should_error FROM c
UNION ALL SELECT 'not_null_updated_at', b, b <> 0, b <> 0 FROM c
UNION ALL SELECT 'accepted_range_price', p, p <> 0, p <> 0 FROM c"""


# Window dimension rows against staged rows per product.
DIMENSION_FEWER_ROWS_CHECK_SQL = f"""
WITH w AS ({PRODUCT_SCD2_WINDOW_SQL}),
staged AS ({STAGED_PRODUCTS_SQL}),
a AS (SELECT product_nk, count(*) AS count_a FROM w GROUP BY 1),
b AS (SELECT product_nk, count(*) AS count_b FROM staged GROUP BY 1)
SELECT coalesce(a.product_nk, b.product_nk) AS product_nk, count_a, count_b,
       CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END AS row_count_delta
FROM a FULL JOIN b ON a.product_nk = b.product_nk"""


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql}) q) AS failures"


# The ten catalog checks with warn above 0 and error above 100 failures.
QUALITY_REPORT_SQL = "SELECT check_name, failures, failures > 0 AS should_warn, failures > 100 AS should_error FROM (" + " UNION ALL ".join(
    _count(n, s)
    for n, s in [
        ("missing_key_rows", MISSING_KEY_ROWS_SQL),
        ("unexpected_availability_values", UNEXPECTED_AVAILABILITY_VALUES_SQL),
        ("denied_currency_values", DENIED_CURRENCY_VALUES_SQL),
        ("blank_title_rows", BLANK_TITLE_ROWS_SQL),
        ("promotion_discount_out_of_range", PROMOTION_DISCOUNT_OUT_OF_RANGE_SQL),
        ("inverted_promotion_dates", INVERTED_PROMOTION_DATES_SQL),
        ("duplicate_key_versions", DUPLICATE_KEY_VERSIONS_SQL),
        ("orphan_stock_products", ORPHAN_STOCK_PRODUCTS_SQL),
        ("overlapping_promotions", OVERLAPPING_PROMOTIONS_SQL),
        ("keys_without_single_current", KEYS_WITHOUT_SINGLE_CURRENT_SQL),
    ]
) + ")"

_S_DIM = """(SELECT DISTINCT product_nk, url, title, images, description, product_id, sku, gtin13, brand, price,
  currency, availability, uniq_id, valid_from, valid_to, valid_to IS NULL AS is_current FROM product_history)"""

# The eight dimension checks over both dimensions.
DIMENSION_CHECK_REPORT_SQL = f"""
WITH w AS ({PRODUCT_SCD2_WINDOW_SQL}), s AS {_S_DIM},
o AS (SELECT product_nk AS k, valid_from AS vf, coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS ve FROM s WHERE product_nk IS NOT NULL),
-- per key: its rows, and the pairs in which the first row starts before the second ends
starts AS (SELECT k, any_value(n) AS n, sum((SELECT count(*) FROM o b WHERE b.k = a.k AND b.vf < a.ve)) AS p
           FROM (SELECT *, count(*) OVER (PARTITION BY k) AS n FROM o) a GROUP BY k),
bounds AS (SELECT count(*) AS m FROM o GROUP BY k, vf, ve),
c AS (
  SELECT 'w_not_null_product_nk' AS check_name, (SELECT count(*) FROM w WHERE product_nk IS NULL) AS failures
  UNION ALL SELECT 'w_not_null_dim_product_sk', (SELECT count(*) FROM w WHERE dim_product_sk IS NULL)
  UNION ALL SELECT 'w_unique_dim_product_sk', (SELECT count(*) FROM (SELECT dim_product_sk FROM w WHERE dim_product_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 's_not_null_product_nk', (SELECT count(*) FROM s WHERE product_nk IS NULL)
  UNION ALL SELECT 's_not_null_is_current', (SELECT count(*) FROM s WHERE is_current IS NULL)
  UNION ALL SELECT 's_unique_product_nk_valid_from', (SELECT count(*) FROM (SELECT product_nk, valid_from FROM s GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 's_single_current_per_key', (SELECT count(*) FROM (SELECT product_nk FROM s GROUP BY 1 HAVING sum(CASE WHEN is_current THEN 1 ELSE 0 END) <> 1))
  UNION ALL SELECT 's_no_overlaps', (SELECT coalesce(sum(2 * p - n * n), 0) FROM starts) - (SELECT coalesce(sum(m * m), 0) FROM bounds)
)
SELECT check_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM c"""


def _dimension_equality_sql() -> str:
    return f"""
WITH a AS (SELECT DISTINCT product_nk, valid_from, valid_to, price FROM ({PRODUCT_SCD2_WINDOW_SQL}) w),
b AS (SELECT DISTINCT product_nk, valid_from, valid_to, price FROM ({HISTORY_REPLAY_BY_DAY_SQL}) r)
(SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL
(SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a))"""


# Version sets differing between the window dimension and the daily-replayed history.
DIMENSION_EQUALITY_SQL = _dimension_equality_sql()

# Differences between the rebuilt and the kept dimension, as failure counts.
SCD2_METHOD_COMPARISON_SQL = f"""
WITH a AS (SELECT product_nk, valid_from, valid_to FROM ({PRODUCT_SCD2_WINDOW_SQL}) w),
b AS (SELECT product_nk, valid_from, valid_to FROM (
  SELECT DISTINCT product_nk, {", ".join(ATTRIBUTES)}, valid_from, valid_to FROM ({HISTORY_REPLAY_BY_DAY_SQL}) r) d),
na AS (SELECT product_nk, count(*) AS n FROM a GROUP BY 1), nb AS (SELECT product_nk, count(*) AS n FROM b GROUP BY 1),
only_a AS (SELECT count(*) AS n FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
only_b AS (SELECT count(*) AS n FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
c AS (
  SELECT 'equal_rowcount' AS check_name, abs((SELECT count(*) FROM a) - (SELECT count(*) FROM b)) AS failures
  UNION ALL SELECT 'cardinality_equality', (SELECT count(*) FROM (SELECT * FROM na EXCEPT SELECT * FROM nb))
    + (SELECT count(*) FROM (SELECT * FROM nb EXCEPT SELECT * FROM na))
  UNION ALL SELECT 'equality', 2 * greatest((SELECT n FROM only_a), (SELECT n FROM only_b)))
SELECT check_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM c"""

# Failures of the catalog's declared checks.
DECLARED_CHECK_RUN_SQL = f"""{_STAGED},
c(check_name, failures, warn, error) AS (
  SELECT 'usd_price', count(*), count(*) > 0, count(*) > 1000 FROM staged WHERE currency = 'USD' AND price IS NULL
  UNION ALL SELECT 'shelf_count', count(DISTINCT store_id), count(DISTINCT store_id) > 0, count(DISTINCT store_id) > 100
    FROM store_stock WHERE stock_status = 'in_stock' AND (on_hand IS NULL OR on_hand < 0)
  UNION ALL SELECT 'open_promotion', count(*), count(*) > 0, count(*) > 50
    FROM promotions WHERE ends_at IS NULL AND (discount_pct IS NULL OR discount_pct <= 0 OR discount_pct >= 100)
  UNION ALL SELECT 'open_version', coalesce(sum(n - 1), 0), coalesce(sum(n - 1), 0) > 0, coalesce(sum(n - 1), 0) > 500
    FROM (SELECT count(*) AS n FROM product_history WHERE valid_to IS NULL AND product_nk IS NOT NULL GROUP BY product_nk)
  UNION ALL SELECT 'open_store', count(*), count(*) > 0, count(*) > 0
    FROM stores WHERE closed_on IS NULL AND (latitude IS NULL OR longitude IS NULL)
  UNION ALL SELECT 'listed_files', count(*), count(*) < 100, count(*) < 1 FROM feed_files WHERE compression = 'gzip')
SELECT check_name, CAST(failures AS BIGINT) AS failures, warn AS should_warn, error AS should_error FROM c"""
