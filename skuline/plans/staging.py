"""Staging: raw feed lines to typed product rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuline.functions import (
    blank_to_null,
    natural_key,
    normalize_availability,
    normalize_currency,
    ntz_literal,
    parse_feed_time,
    parse_price,
    whole_number,
)
from skuline.session import read_table

# The run time used by the catalog's reports unless a job passes its own.
DEFAULT_RUN_TS = dt.datetime(2025, 3, 2, 0, 0, 0)

# Raw feed columns in file order, and the attribute columns a product version carries.
RAW_COLUMNS = [
    "index", "url", "title", "images", "description", "product_id", "sku", "gtin13",
    "brand", "price", "currency", "availability", "uniq_id", "scraped_at",
]
ATTRIBUTES = [
    "url", "title", "images", "description", "product_id", "sku", "gtin13", "brand",
    "price", "currency", "availability", "uniq_id",
]
STAGED_COLUMNS = [
    "row_idx", "url", "title", "images", "description", "product_nk", "product_id", "sku",
    "gtin13", "brand", "price", "currency", "availability", "uniq_id", "updated_at", "loaded_at",
]

STAGED_VIEW = "stg_products"


def stage_products(raw: DataFrame, run_ts: dt.datetime | Column = DEFAULT_RUN_TS, keep: tuple = ()) -> DataFrame:
    """Typed product rows from raw feed text; one output row per input row.

    ``row_idx`` is the index when it is a whole number; identifiers lose exact-empty values;
    ``product_nk`` is the first identifier left; the price keeps only digits and dots;
    currency is upper-cased and defaults to USD; availability is lower-cased; ``updated_at``
    is the scrape time or ``run_ts`` when unreadable; ``loaded_at`` is ``run_ts``.
    ``keep`` names extra raw columns (such as ``feed_file``) carried after the staged ones.
    ``run_ts`` may also be a TIMESTAMP_NTZ column, when each row has its own load time.
    """
    now = run_ts if isinstance(run_ts, Column) else ntz_literal(run_ts)
    return raw.select(
        whole_number("index").alias("row_idx"),
        "url",
        "title",
        "images",
        "description",
        natural_key("product_id", "sku", "uniq_id").alias("product_nk"),
        blank_to_null("product_id").alias("product_id"),
        blank_to_null("sku").alias("sku"),
        blank_to_null("gtin13").alias("gtin13"),
        blank_to_null("brand").alias("brand"),
        parse_price("price").alias("price"),
        normalize_currency("currency").alias("currency"),
        normalize_availability("availability").alias("availability"),
        blank_to_null("uniq_id").alias("uniq_id"),
        F.coalesce(parse_feed_time("scraped_at"), now).alias("updated_at"),
        now.alias("loaded_at"),
        *keep,
    )


def staged_feed(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The staged product feed read from ``source_dir`` (not published)."""
    return stage_products(read_table(spark, source_dir, "product_feed"), run_ts)


def staged_products(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Stage the feed and publish it as the view ``stg_products``, re-evaluated on every read."""
    staged_feed(spark, source_dir, run_ts).createOrReplaceTempView(STAGED_VIEW)
    return spark.table(STAGED_VIEW)


# Staged products (run time 2025-03-02 00:00:00), as DuckDB SQL over the raw feed table.
STAGED_PRODUCTS_SQL = r"""
SELECT
  CASE WHEN regexp_full_match("index", '[+-]?[0-9]+') THEN TRY_CAST("index" AS BIGINT) END AS row_idx,
  url, title, images, description,
  COALESCE(NULLIF(product_id, ''), NULLIF(sku, ''), NULLIF(uniq_id, '')) AS product_nk,
  NULLIF(product_id, '') AS product_id,
  NULLIF(sku, '') AS sku,
  NULLIF(gtin13, '') AS gtin13,
  NULLIF(brand, '') AS brand,
  TRY_CAST(NULLIF(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,2)) AS price,
  COALESCE(UPPER(NULLIF(currency, '')), 'USD') AS currency,
  LOWER(NULLIF(availability, '')) AS availability,
  NULLIF(uniq_id, '') AS uniq_id,
  COALESCE(
    CASE WHEN regexp_full_match(trim(scraped_at, ' '),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?Z?')
         THEN TRY_CAST(replace(regexp_replace(trim(scraped_at, ' '), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END,
    TIMESTAMP '2025-03-02 00:00:00') AS updated_at,
  TIMESTAMP '2025-03-02 00:00:00' AS loaded_at
FROM product_feed"""
