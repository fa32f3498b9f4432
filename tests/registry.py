"""Queries that have reference SQL, paired with it (name, function, SQL)."""

from __future__ import annotations

from skuline.jobs import audit, maintenance
from skuline.plans import analytics, dimensions, feed, links, quality, staging


def _pairs(module, names):
    return [(n, getattr(module, n), getattr(module, f"{n.upper()}_SQL")) for n in names]


CHECKED = [
    ("staged_products", staging.staged_products, staging.STAGED_PRODUCTS_SQL),
    *_pairs(dimensions, ["product_scd2_window", "product_scd2_window_lagged", "product_scd2_from_snapshot",
                         "snapshot_merge_batch", "product_as_of", "snapshot_change_rows", "late_change_backfill"]),
    *_pairs(audit, ["audited_daily_publish"]),
    *_pairs(links, ["product_source_coverage", "version_source_trace", "stock_fact_load", "year_over_year_prices"]),
    *_pairs(quality, ["missing_key_rows", "unexpected_availability_values", "denied_currency_values", "blank_title_rows",
                      "constant_price_products", "sparse_gtin_brands", "brands_without_price", "orphan_stock_products",
                      "stale_store_stock", "promotion_discount_out_of_range", "inverted_promotion_dates",
                      "overlapping_promotions", "key_cardinality_equality", "duplicate_key_versions",
                      "history_time_mismatch", "keys_without_single_current", "duplicate_surrogate_keys",
                      "dimension_rowcount_compare", "dimension_fewer_rows_check",
                      "staging_check_report", "quality_report", "dimension_check_report", "dimension_equality", "scd2_method_comparison", "declared_check_run"]),
    *_pairs(maintenance, ["dev_database_copy", "maintenance_copy_chain", "backup_restore", "daily_backup_rotation", "year_end_copy", "prototype_copy"]),
    *_pairs(feed, ["feed_reject_summary", "late_row_report", "duplicate_feed_rows", "missing_row_indexes",
                   "feed_index_sequence_breaks", "daily_feed_coverage", "product_url_parts", "tracking_source_counts",
                   "top_brand_values", "feed_counts_by_day_currency", "rows_newer_than_history",
                   "latest_row_per_product", "feed_columns_except", "blank_strings_to_null", "feed_history_union",
                   "brand_name_variants", "file_arrival_delay", "rolling_top_brands"]),
    *_pairs(analytics, ["price_change_events", "price_change_ratio", "product_change_log", "effective_price_now",
                        "daily_active_products", "brand_monthly_version_churn", "version_duration_periods",
                        "current_price_histogram", "product_attribute_unpivot", "latest_store_stock",
                        "promotion_day_counts", "availability_pivot_by_store", "nearest_other_store",
                        "product_version_counts", "feed_file_reconciliation", "product_cohort_retention", "store_inventory_value"]),
]
