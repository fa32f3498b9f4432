"""Reports over the raw and staged product feed."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuline.functions import parse_feed_time, parse_price, url_host, url_parameter, url_path
from skuline.functions.cleaning import ISO_TIME_PATTERN, WHOLE_NUMBER_PATTERN, ntz_literal, nullcheck_table
from skuline.operators import checks, reshape
from skuline.operators.history import latest_per_key
from skuline.operators.sequence import with_neighbors
from skuline.plans.staging import STAGED_COLUMNS, STAGED_PRODUCTS_SQL, stage_products, staged_feed
from skuline.session import new_run_dir, read_table

# The feed's period: first day included, last day excluded.
FEED_PERIOD_START = dt.date(2024, 3, 1)
FEED_PERIOD_END = dt.date(2025, 3, 1)
# Delivery folders carry their day as ``dt=yyyy-MM-dd``.
DELIVERY_DAY_PATTERN = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"
# Exclusion list and prefix of the raw-column selection report.
RAW_EXCEPT = ["DESCRIPTION", "Images", "feed_file"]
RAW_PREFIX = "raw_"
TOP_BRANDS = 20
BRAND_WINDOW_DAYS = 30
# Brand spellings that a day's summary tracks.
BRANDS_TRACKED = 2000
# Missing row numbers are listed in blocks of so many.
GAP_BLOCK = 10_000


def delivery_date(feed_file) -> F.Column:
    """The delivery day named in a feed file's path (NULL when absent or impossible)."""
    c = F.col(feed_file) if isinstance(feed_file, str) else feed_file
    return F.regexp_extract(c, DELIVERY_DAY_PATTERN, 1).try_cast("date")


def feed_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: lines, and lines with unreadable index, missing key, price or time."""
    feed = read_table(spark, source_dir, "product_feed")
    return file_quality_counts(feed)


def file_quality_counts(feed: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-file counts of unreadable index, missing key, unreadable price and scrape time.

    ``extra_keys`` are further grouping columns carried from ``feed`` (such as an event time).
    """
    staged = stage_products(feed, keep=("feed_file", *extra_keys, F.col("index").alias("__index"),
                                        F.col("price").alias("__price"), F.col("scraped_at").alias("__scraped")))
    bad_index = ~F.coalesce(F.col("__index").rlike(WHOLE_NUMBER_PATTERN), F.lit(False))
    bad_price = F.col("__price").isNotNull() & (F.col("__price") != "") & parse_price("__price").isNull()
    bad_time = (
        F.col("__scraped").isNotNull() & (F.trim("__scraped") != "") & parse_feed_time("__scraped").isNull()
    )
    return staged.groupBy("feed_file", *extra_keys).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(bad_index).alias("bad_index"),
        F.count_if(F.col("product_nk").isNull()).alias("null_key"),
        F.count_if(bad_price).alias("bad_price"),
        F.count_if(bad_time).alias("bad_time"),
    )


def late_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines delivered two or more days after their scrape day."""
    staged = stage_products(read_table(spark, source_dir, "product_feed"), keep=("feed_file",))
    late = F.datediff(delivery_date("feed_file"), F.to_date("updated_at"))
    return (
        staged.select("feed_file", "row_idx", "product_nk", "updated_at", late.alias("days_late"))
        .where(F.col("days_late") >= 2)
    )


def duplicate_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines identical in every column, with their number of copies."""
    feed = read_table(spark, source_dir, "product_feed")
    return feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def _row_indexes(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = read_table(spark, source_dir, "product_feed")
    return stage_products(feed, keep=("feed_file",)).select("feed_file", "row_idx").where(F.col("row_idx").isNotNull())


def missing_row_indexes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row numbers missing inside each file's [min, max] range of readable indexes.

    Only the gaps between consecutive distinct numbers are expanded, so the work follows the
    number of missing rows, not the width of the range.
    """
    idx = _row_indexes(spark, source_dir).distinct()
    nb = with_neighbors(idx, ["feed_file"], ["row_idx"], ["row_idx"], prev_prefix=None, next_prefix="next_")
    gaps = nb.where(F.col("next_row_idx") > F.col("row_idx") + 1)
    # a wide gap is first cut into blocks, so that no single row holds all its numbers
    first, last = F.col("row_idx") + 1, F.col("next_row_idx") - 1
    blocks = gaps.select("feed_file", last.alias("last"), F.explode(F.sequence(first, last, F.lit(GAP_BLOCK).cast("long"))).alias("first"))
    numbers = F.sequence("first", F.least(F.col("last"), F.col("first") + (GAP_BLOCK - 1)))
    return blocks.select("feed_file", F.explode(numbers).alias("missing_idx"))


def feed_index_sequence_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose row number is not the previous line's plus one, per file."""
    return checks.sequential_values(_row_indexes(spark, source_dir), "row_idx", group_by=["feed_file"]).select(
        "feed_file", "row_idx", "previous_row_idx"
    )


def daily_feed_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of the feed period with its delivered line and file counts (0 when none)."""
    feed = read_table(spark, source_dir, "product_feed")
    per_day = feed.groupBy(delivery_date("feed_file").alias("date_day")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("feed_file").alias("file_count")
    )
    spine = reshape.date_spine(spark, "day", FEED_PERIOD_START, FEED_PERIOD_END)
    return spine.join(per_day, "date_day", "left").select(
        "date_day",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("file_count", F.lit(0)).alias("file_count"),
    )


def product_url_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path and tracking parameters of every distinct product URL."""
    urls = read_table(spark, source_dir, "product_feed").select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select(
        "url",
        url_host("url").alias("url_host"),
        url_path("url").alias("url_path"),
        url_parameter("url", "utm_source").alias("utm_source"),
        url_parameter("url", "utm_medium").alias("utm_medium"),
        url_parameter("url", "store").alias("store_param"),
    )


def tracking_source_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct products per (utm_source, utm_medium) found in product URLs."""
    staged = staged_feed(spark, source_dir)
    return staged.groupBy(
        url_parameter("url", "utm_source").alias("utm_source"), url_parameter("url", "utm_medium").alias("utm_medium")
    ).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("product_nk").alias("product_count"))


def top_brand_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most frequent brand spellings among priced staged rows."""
    staged = staged_feed(spark, source_dir).where(F.col("price").isNotNull() & F.col("brand").isNotNull())
    top = reshape.column_values(staged, "brand", max_records=TOP_BRANDS)
    # the window ranks only the already limited top rows
    rank = Window.orderBy(F.col("row_count").desc(), F.col("brand").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("rank_no"), "brand", "row_count")


def store_brand_summaries(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """One summary of brand frequencies per delivery day under ``path``: (delivery_date, priced_rows, brands).

    ``brands`` is a frequent-items sketch over the priced rows of the day. Days that have a summary are not read again
    into a new one; the days' lines are filtered before they are staged."""
    try:
        known = spark.read.parquet(path).select("delivery_date").distinct()
    except AnalysisException:
        known = spark.createDataFrame([], "delivery_date date")
    dated = feed.withColumn("delivery_date", delivery_date("feed_file")).where(F.col("delivery_date").isNotNull())
    new = stage_products(dated.join(known, "delivery_date", "left_anti"), keep=("delivery_date",))
    priced = new.where(F.col("price").isNotNull() & F.col("brand").isNotNull())
    sketch = F.expr(f"approx_top_k_accumulate(brand, {BRANDS_TRACKED})")
    summaries = priced.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("priced_rows"), sketch.alias("brands"))
    summaries.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def rolling_top_brands(spark: SparkSession, source_dir: str, summaries_path: str | None = None) -> DataFrame:
    """For every delivery day the 20 most frequent brand spellings among priced rows of the 30 days up to it.

    Each day is summarised once and every window is merged from the stored summaries, so with a kept
    ``summaries_path`` a new day costs its own lines and 30 small summaries. Counts are exact while a window has no
    more spellings than a summary tracks; beyond that they are off by less than 0.5 percent of its rows."""
    feed = read_table(spark, source_dir, "product_feed")
    summaries = store_brand_summaries(spark, feed, summaries_path or new_run_dir(spark, "brand-summaries"))
    last_days = F.explode(F.sequence("delivery_date", F.date_add("delivery_date", BRAND_WINDOW_DAYS - 1))).alias("last_day")
    days = summaries.select(F.col("delivery_date").alias("last_day"))
    windows = summaries.select(last_days, "brands").join(days, "last_day", "left_semi").groupBy("last_day")
    merged = windows.agg(F.expr(f"approx_top_k_combine(brands, {BRANDS_TRACKED})").alias("brands"))
    counted = merged.select("last_day", F.expr(f"inline(approx_top_k_estimate(brands, {BRANDS_TRACKED}))").alias("brand", "row_count"))
    rank = F.row_number().over(Window.partitionBy("last_day").orderBy(F.desc("row_count"), "brand"))
    ranked = counted.withColumn("rank_no", rank).where(F.col("rank_no") <= TOP_BRANDS)
    return ranked.select(F.col("last_day").alias("delivery_date"), "rank_no", "brand", "row_count")


def feed_counts_by_day_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct products and price total per scrape day and staged currency."""
    staged = staged_feed(spark, source_dir)
    return staged.groupBy(F.to_date("updated_at").alias("scrape_day"), "currency").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("product_nk").alias("product_count"),
        F.sum("price").cast(T.DecimalType(28, 2)).alias("price_total"),
    )


def rows_newer_than_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows newer than the latest change time in the history (1970 if it is empty)."""
    history = read_table(spark, source_dir, "product_history")
    changes = history.where(F.col("updated_at").isNotNull()).select("updated_at").orderBy(F.desc("updated_at"))
    watermark = reshape.single_value(changes, default=ntz_literal(dt.datetime(1970, 1, 1)))
    return staged_feed(spark, source_dir).where(F.col("updated_at") > watermark)


def latest_row_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest staged row of every product (then lowest row number, NULL last)."""
    return latest_per_key(staged_feed(spark, source_dir)).select(*STAGED_COLUMNS)


def feed_columns_except(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed column except a case-insensitive exclusion list, renamed with a prefix."""
    return reshape.star(read_table(spark, source_dir, "product_feed"), RAW_EXCEPT, prefix=RAW_PREFIX)


def blank_strings_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shelf observations with every exactly-empty string turned into NULL."""
    return nullcheck_table(read_table(spark, source_dir, "store_stock"))


def feed_history_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feed and history stacked by column name over the union of their columns."""
    return reshape.union_relations(
        [
            ("product_feed", read_table(spark, source_dir, "product_feed")),
            ("product_history", read_table(spark, source_dir, "product_history")),
        ]
    )


def brand_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged brand spelling with its row count and the registered brand it maps to."""
    spellings = (
        staged_feed(spark, source_dir).where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("row_count"))
    )
    brands = read_table(spark, source_dir, "brands").select(
        "brand_id", "brand_name", F.lower(F.trim("brand_name")).alias("__norm")
    )
    joined = spellings.join(brands, F.lower(F.trim(spellings["brand"])) == brands["__norm"], "left")
    return joined.select("brand", "row_count", "brand_id", "brand_name")


def approx_distinct_profile(spark: SparkSession, source_dir: str, log_entries: int = 14) -> DataFrame:
    """Per raw column: rows, exact NULL count and an approximate distinct count.

    One aggregate without a key keeps a theta sketch for each column, so a row is read once and only one
    small row for each task is shuffled. A sketch keeps up to 2 ** ``log_entries`` hashes: smaller counts are
    exact, larger ones have a standard error below 1%.
    """
    feed = read_table(spark, source_dir, "product_feed")
    profiles = []
    for name in feed.columns:
        value = F.col(f"`{name}`")
        # hashed first, because sketches leave out empty text
        sketch = F.theta_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value.cast("string"))), log_entries)
        profiles.append(F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.theta_sketch_estimate(sketch).alias("approx_distinct"),
        ))
    return feed.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def approx_price_quantiles_by_brand(spark: SparkSession, source_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of staged price per brand spelling."""
    staged = staged_feed(spark, source_dir).where(F.col("brand").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return staged.groupBy("brand").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("__q")).select(
        "brand", "n_prices",
        F.col("__q")[0].cast(T.DecimalType(18, 2)).alias("p50"),
        F.col("__q")[1].cast(T.DecimalType(18, 2)).alias("p90"),
    )


def file_arrival_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: first arrival, upload count and hours after its day."""
    files = read_table(spark, source_dir, "feed_files").where(F.col("file_path").endswith(".csv.gz"))
    per_file = files.groupBy("file_path").agg(
        F.min("feed_date").alias("feed_date"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("upload_count"),
    )
    start = F.col("feed_date").cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", start, F.col("first_received_at")).cast("double") / F.lit(3.6e9)
    return per_file.select("file_path", "feed_date", "first_received_at", "upload_count", hours.alias("delay_hours"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STAGED = f"WITH staged AS ({STAGED_PRODUCTS_SQL.replace('FROM product_feed', ', feed_file, \"index\" AS raw_index, price AS raw_price, scraped_at AS raw_scraped FROM product_feed')})"
_DAY = r"TRY_CAST(regexp_extract(feed_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"

# Per-file reject counts.
FEED_REJECT_SUMMARY_SQL = f"""{_STAGED}
SELECT feed_file, count(*) AS line_count,
  count_if(NOT coalesce(regexp_full_match(raw_index, '[+-]?[0-9]+'), false)) AS bad_index,
  count_if(product_nk IS NULL) AS null_key,
  count_if(raw_price IS NOT NULL AND raw_price <> '' AND price IS NULL) AS bad_price,
  count_if(raw_scraped IS NOT NULL AND trim(raw_scraped, ' ') <> '' AND NOT coalesce(
      regexp_full_match(trim(raw_scraped, ' '),
                        '{ISO_TIME_PATTERN[1:-2]}')
      AND TRY_CAST(replace(regexp_replace(trim(raw_scraped, ' '), 'Z$', ''), 'T', ' ') AS TIMESTAMP) IS NOT NULL,
      false)) AS bad_time
FROM staged GROUP BY feed_file"""

# Lines delivered two or more days late.
LATE_ROW_REPORT_SQL = f"""{_STAGED}
SELECT feed_file, row_idx, product_nk, updated_at, days_late FROM (
  SELECT *, CAST(date_diff('day', CAST(updated_at AS DATE), {_DAY}) AS INTEGER) AS days_late FROM staged)
WHERE days_late >= 2"""

# Fully repeated lines.
DUPLICATE_FEED_ROWS_SQL = """
SELECT "index", url, title, images, description, product_id, sku, gtin13, brand, price, currency, availability,
       uniq_id, scraped_at, feed_file, count(*) AS copies
FROM product_feed GROUP BY ALL HAVING count(*) > 1"""

# Missing row numbers per file.
MISSING_ROW_INDEXES_SQL = f"""{_STAGED},
r AS (SELECT feed_file, min(row_idx) AS lo, max(row_idx) AS hi FROM staged WHERE row_idx IS NOT NULL GROUP BY 1),
n AS (SELECT feed_file, unnest(generate_series(lo, hi)) AS missing_idx FROM r)
SELECT feed_file, missing_idx FROM n
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.feed_file = n.feed_file AND s.row_idx = n.missing_idx)"""

# Row-number breaks per file.
FEED_INDEX_SEQUENCE_BREAKS_SQL = f"""{_STAGED},
o AS (SELECT feed_file, row_idx, lag(row_idx) OVER (PARTITION BY feed_file ORDER BY row_idx) AS previous_row_idx
      FROM staged WHERE row_idx IS NOT NULL)
SELECT * FROM o WHERE previous_row_idx IS NOT NULL AND row_idx <> previous_row_idx + 1"""

# Daily coverage over the feed period.
DAILY_FEED_COVERAGE_SQL = f"""
WITH spine AS (SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2024-03-01', DATE '2025-03-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT {_DAY} AS date_day, count(*) AS row_count, count(DISTINCT feed_file) AS file_count FROM product_feed GROUP BY 1)
SELECT s.date_day, coalesce(c.row_count, 0) AS row_count, coalesce(c.file_count, 0) AS file_count
FROM spine s LEFT JOIN c USING (date_day)"""

# URL parts by text rules.
PRODUCT_URL_PARTS_SQL = r"""
WITH u AS (SELECT DISTINCT url FROM product_feed WHERE url IS NOT NULL),
s AS (SELECT url, replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
             replace(replace(url, 'http://', ''), 'https://', '') AS p FROM u)
SELECT url,
  split_part(split_part(h, '/', 1), '?', 1) AS url_host,
  split_part(CASE WHEN strpos(p, '/') > 0 THEN substr(p, strpos(p, '/') + 1)
                  WHEN strpos(p, '?') > 0 THEN substr(p, strpos(p, '?')) ELSE p END, '?', 1) AS url_path,
  nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source,
  nullif(split_part(split_part(url, 'utm_medium=', 2), '&', 1), '') AS utm_medium,
  nullif(split_part(split_part(url, 'store=', 2), '&', 1), '') AS store_param
FROM s"""

# Rows and products per tracking source and medium.
TRACKING_SOURCE_COUNTS_SQL = f"""{_STAGED}
SELECT nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source,
       nullif(split_part(split_part(url, 'utm_medium=', 2), '&', 1), '') AS utm_medium,
       count(*) AS row_count, count(DISTINCT product_nk) AS product_count
FROM staged GROUP BY 1, 2"""

# Top 20 brand spellings among priced rows.
TOP_BRAND_VALUES_SQL = f"""{_STAGED}
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, brand) AS INTEGER) AS rank_no, brand, row_count FROM (
  SELECT brand, count(*) AS row_count FROM staged WHERE price IS NOT NULL AND brand IS NOT NULL GROUP BY 1
  ORDER BY row_count DESC, brand LIMIT 20)"""

# Daily profile per scrape day and currency.
FEED_COUNTS_BY_DAY_CURRENCY_SQL = f"""{_STAGED}
SELECT CAST(updated_at AS DATE) AS scrape_day, currency, count(*) AS row_count,
       count(DISTINCT product_nk) AS product_count, CAST(sum(price) AS DECIMAL(28,2)) AS price_total
FROM staged GROUP BY 1, 2"""

# Staged rows newer than the history's watermark.
ROWS_NEWER_THAN_HISTORY_SQL = f"""{_STAGED}
SELECT {", ".join(STAGED_COLUMNS)} FROM staged
WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM product_history)"""

# Latest staged row per product.
LATEST_ROW_PER_PRODUCT_SQL = f"""{_STAGED}
SELECT {", ".join(STAGED_COLUMNS)} FROM staged WHERE product_nk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_nk ORDER BY updated_at DESC, row_idx ASC NULLS LAST, url ASC NULLS LAST, title ASC NULLS LAST, images ASC NULLS LAST, description ASC NULLS LAST, product_id ASC NULLS LAST, sku ASC NULLS LAST, gtin13 ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, currency ASC NULLS LAST, availability ASC NULLS LAST, uniq_id ASC NULLS LAST, loaded_at ASC NULLS LAST) = 1"""

# Raw columns except an exclusion list, prefixed.
FEED_COLUMNS_EXCEPT_SQL = """
SELECT "index" AS raw_index, url AS raw_url, title AS raw_title, product_id AS raw_product_id, sku AS raw_sku,
       gtin13 AS raw_gtin13, brand AS raw_brand, price AS raw_price, currency AS raw_currency,
       availability AS raw_availability, uniq_id AS raw_uniq_id, scraped_at AS raw_scraped_at
FROM product_feed"""

# Empty strings to NULL in the stock table.
BLANK_STRINGS_TO_NULL_SQL = """
SELECT stock_obs_id, store_id, nullif(product_id, '') AS product_id, observed_at, on_hand,
       nullif(stock_status, '') AS stock_status, nullif(aisle, '') AS aisle
FROM store_stock"""

# Feed and history stacked by name.
FEED_HISTORY_UNION_SQL = """
SELECT 'product_feed' AS _dbt_source_relation, "index", url, title, images, description, product_id, sku, gtin13,
       brand, price, currency, availability, uniq_id, scraped_at, feed_file, CAST(NULL AS VARCHAR) AS product_nk,
       CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS TIMESTAMP) AS scd_updated_at,
       CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, CAST(NULL AS VARCHAR) AS scd_id
FROM product_feed
UNION ALL
SELECT 'product_history', NULL, url, title, images, description, product_id, sku, gtin13, brand,
       CAST(price AS VARCHAR), currency, availability, uniq_id, NULL, NULL, product_nk, updated_at,
       scd_updated_at, valid_from, valid_to, scd_id
FROM product_history"""

# Brand spellings mapped to the registry.
BRAND_NAME_VARIANTS_SQL = f"""{_STAGED},
s AS (SELECT brand, count(*) AS row_count FROM staged WHERE brand IS NOT NULL GROUP BY 1)
SELECT s.brand, s.row_count, b.brand_id, b.brand_name
FROM s LEFT JOIN brands b ON lower(trim(s.brand, ' ')) = lower(trim(b.brand_name, ' '))"""

# First arrival of each delivered file.
FILE_ARRIVAL_DELAY_SQL = """
SELECT file_path, min(feed_date) AS feed_date, min(received_at) AS first_received_at, count(*) AS upload_count,
       date_diff('microsecond', CAST(min(feed_date) AS TIMESTAMP), min(received_at)) / 3.6e9 AS delay_hours
FROM feed_files WHERE file_path LIKE '%.csv.gz' GROUP BY file_path"""

# Most frequent brands of the 30 days up to each delivery day, counted exactly.
ROLLING_TOP_BRANDS_SQL = f"""
WITH priced AS (
  SELECT TRY_CAST(regexp_extract(feed_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS d, s.brand, s.price
  FROM ({STAGED_PRODUCTS_SQL.replace("FROM product_feed", ", feed_file FROM product_feed")}) s),
daily AS (SELECT d, brand, count(*) AS n FROM priced WHERE d IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2),
windows AS (
  SELECT l.d AS delivery_date, e.brand, sum(e.n) AS row_count
  FROM (SELECT DISTINCT d FROM daily) l JOIN daily e ON e.d BETWEEN l.d - 29 AND l.d GROUP BY 1, 2)
SELECT delivery_date, row_number() OVER w AS rank_no, brand, row_count
FROM windows WINDOW w AS (PARTITION BY delivery_date ORDER BY row_count DESC, brand) QUALIFY rank_no <= 20"""
