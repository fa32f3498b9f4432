"""Analytics over the product dimensions, history, promotions, stock and stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuline.functions import safe_add, safe_divide, safe_subtract, width_bucket
from skuline.functions.cleaning import ntz_literal
from skuline.functions.math import KM_PER_MILE
from skuline.operators import reshape
from skuline.operators.dedup import first_per_key
from skuline.operators.geo import nearest_neighbors
from skuline.operators.sequence import with_neighbors
from skuline.plans.dimensions import HISTORY_COLUMNS, PRODUCT_SCD2_WINDOW_SQL, window_dimension
from skuline.plans.feed import FEED_PERIOD_END, FEED_PERIOD_START
from skuline.plans.staging import STAGED_PRODUCTS_SQL, staged_feed
from skuline.sources.csv_feed import FEED_FILE_SUFFIX
from skuline.session import read_table

# Instant at which promotions are applied to current prices.
PROMOTION_INSTANT = dt.datetime(2025, 2, 15)
# Price histogram range and bucket count.
HISTOGRAM_MIN, HISTOGRAM_MAX, HISTOGRAM_BUCKETS = 0.0, 500.0, 10
# Shelf statuses counted per store, exactly as spelt.
STOCK_STATUSES = ["in_stock", "low_stock", "out_of_stock", "discontinued"]
# Fields compared between consecutive versions in the change log.
CHANGE_LOG_FIELDS = ["url", "title", "images", "description", "gtin13", "brand", "price", "currency", "availability"]


def _previous_version(dim: DataFrame, carry: list[str]) -> DataFrame:
    return with_neighbors(dim, ["product_nk"], ["valid_from"], carry, prev_prefix="prev_", next_prefix=None)


def price_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price move between consecutive versions of a product, with direction."""
    dim = window_dimension(spark, source_dir).select("product_nk", "valid_from", "price")
    nb = _previous_version(dim, ["price"])
    moved = nb.where(F.col("prev_price").isNotNull() & F.col("price").isNotNull() & (F.col("price") != F.col("prev_price")))
    return moved.select(
        "product_nk", "valid_from", F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"),
        F.when(F.col("price") > F.col("prev_price"), "up").otherwise("down").alias("direction"),
    )


def price_change_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension version: previous price, NULL-safe difference and relative change."""
    dim = window_dimension(spark, source_dir).select("dim_product_sk", "product_nk", "valid_from", "price")
    nb = _previous_version(dim, ["price"])
    return nb.select(
        "dim_product_sk", "product_nk", "valid_from", "price", "prev_price",
        safe_subtract("price", "prev_price").cast(T.DecimalType(19, 2)).alias("price_delta"),
        safe_divide((F.col("price") - F.col("prev_price")).cast("double"), F.col("prev_price").cast("double")).alias("change_ratio"),
    )


def product_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which fields changed between consecutive versions of each product, old and new values."""
    dim = window_dimension(spark, source_dir).where(F.col("product_nk").isNotNull())
    dim = dim.select("product_nk", "valid_from", *[F.col(c).cast("string").alias(c) for c in CHANGE_LOG_FIELDS])
    nb = _previous_version(dim, ["valid_from", *CHANGE_LOG_FIELDS]).where(F.col("prev_valid_from").isNotNull())
    changes = F.array(*[
        F.struct(F.lit(c).alias("field_name"), F.col(f"prev_{c}").alias("old_value"), F.col(c).alias("new_value"))
        for c in CHANGE_LOG_FIELDS
    ])
    return nb.select("product_nk", "valid_from", F.inline(changes)).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )


def effective_price_now(spark: SparkSession, source_dir: str, t: dt.datetime = PROMOTION_INSTANT) -> DataFrame:
    """Current price of every product with the best promotion active at ``t`` applied."""
    current = window_dimension(spark, source_dir).where(
        F.col("is_current") & F.col("product_nk").isNotNull() & F.col("price").isNotNull()
    ).select("product_nk", "price")
    at = ntz_literal(t)
    promos = read_table(spark, source_dir, "promotions").where(
        (F.col("starts_at") <= at) & (F.col("ends_at").isNull() | (F.col("ends_at") > at))
        & (F.col("discount_pct") > 0) & (F.col("discount_pct") < 100)
    )
    # reduce promotions to one per product before the join
    best = first_per_key(promos, ["product_id"], [F.col("discount_pct").desc(), F.col("promo_id").asc()]).select(
        "product_id", "promo_id", "discount_pct"
    )
    joined = current.join(best, current["product_nk"] == best["product_id"], "left")
    eff = F.when(
        F.col("discount_pct").isNull(), F.col("price").cast("double")
    ).otherwise(F.col("price").cast("double") * (F.lit(1.0) - F.col("discount_pct") / F.lit(100.0)))
    return joined.select("product_nk", "price", "promo_id", "discount_pct", eff.alias("effective_price"))


def _day_span(start, end) -> tuple[F.Column, F.Column]:
    """First and last day D whose end-of-day instant D 23:59:59 lies in [start, end)."""
    eod = F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    s = F.col(start) - eod
    first = F.when(F.col(start) - eod == F.to_date(s).cast("timestamp_ntz"), F.to_date(s)).otherwise(F.date_add(F.to_date(s), 1))
    e = F.col(end) - eod
    last = F.when(e == F.to_date(e).cast("timestamp_ntz"), F.date_sub(F.to_date(e), 1)).otherwise(F.to_date(e))
    return first, last


def daily_active_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of the feed period: products with a valid version at day end, and new products.

    Versions of one product never overlap in the contiguous dimension, so the active count is
    a running sum of +1 at each version's first covered day and -1 after its last: the work
    is one row per version plus the 365-day spine, not one row per version and day.
    """
    dim = window_dimension(spark, source_dir).where(F.col("product_nk").isNotNull())
    first, last = _day_span("valid_from", "valid_to")
    spans = dim.select(first.alias("d1"), F.when(F.col("valid_to").isNotNull(), last).alias("d2"))
    spans = spans.where(F.col("d2").isNull() | (F.col("d2") >= F.col("d1")))
    deltas = spans.select(F.col("d1").alias("date_day"), F.lit(1).alias("delta")).unionByName(
        spans.where(F.col("d2").isNotNull()).select(F.date_add("d2", 1).alias("date_day"), F.lit(-1).alias("delta"))
    ).groupBy("date_day").agg(F.sum("delta").alias("delta"))
    firsts = dim.groupBy("product_nk").agg(F.to_date(F.min("valid_from")).alias("date_day"))
    new = firsts.groupBy("date_day").agg(F.count(F.lit(1)).alias("new_products"))
    # days before the spine carry their running total into its first day
    start = F.lit(FEED_PERIOD_START.isoformat()).cast("date")
    early = deltas.where(F.col("date_day") < start).agg(F.coalesce(F.sum("delta"), F.lit(0)).alias("d")).select(
        start.alias("date_day"), F.col("d").alias("carry")
    )
    spine = reshape.date_spine(spark, "day", FEED_PERIOD_START, FEED_PERIOD_END)
    days = (
        spine.join(deltas, "date_day", "left").join(early, "date_day", "left").join(new, "date_day", "left")
        .select("date_day", (F.coalesce("delta", F.lit(0)) + F.coalesce("carry", F.lit(0))).alias("delta"),
                F.coalesce("new_products", F.lit(0)).alias("new_products"))
    )
    # a window over the 365-row spine only
    running = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("date_day", F.sum("delta").over(running).cast("bigint").alias("active_products"),
                       F.col("new_products").cast("bigint").alias("new_products"))


def brand_monthly_version_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions and distinct products per brand and month of version start."""
    dim = window_dimension(spark, source_dir).select("brand", F.trunc(F.to_date("valid_from"), "month").alias("month"), "product_nk")
    return reshape.group_by_position(
        dim, 2, F.count(F.lit(1)).alias("version_count"), F.count_distinct("product_nk").alias("product_count")
    )


def version_duration_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day and month boundaries spanned by each closed history version."""
    history = read_table(spark, source_dir, "product_history").where(F.col("valid_to").isNotNull())
    spans = history.select("product_nk", "valid_from", "valid_to").distinct()
    return spans.select(
        "product_nk", "valid_from", "valid_to",
        reshape.intervals_between(F.col("valid_from"), F.col("valid_to"), "day").cast("int").alias("days_crossed"),
        reshape.intervals_between(F.col("valid_from"), F.col("valid_to"), "month").cast("int").alias("months_crossed"),
    )


def current_price_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal-width histogram of current prices over [0, 500) in 10 buckets, with overflow buckets."""
    current = window_dimension(spark, source_dir).where(F.col("is_current") & F.col("price").isNotNull())
    bucket = width_bucket(F.col("price").cast("double"), HISTOGRAM_MIN, HISTOGRAM_MAX, HISTOGRAM_BUCKETS).cast("int")
    return current.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("product_count"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def product_attribute_unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each history version's attribute columns as (field_name, value) rows; NULLs kept."""
    history = read_table(spark, source_dir, "product_history").select(*HISTORY_COLUMNS)
    return reshape.unpivot(
        history, exclude=["product_nk", "valid_from"], remove=["updated_at", "scd_updated_at", "valid_to", "scd_id"]
    )


def latest_store_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent shelf observation of every product in every store."""
    stock = read_table(spark, source_dir, "store_stock")
    latest = first_per_key(stock, ["store_id", "product_id"], [F.col("observed_at").desc(), F.col("stock_obs_id").desc()])
    return latest.select("store_id", "product_id", "stock_obs_id", "observed_at", "on_hand", "stock_status")


def promotion_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of the feed period: promotions active at some moment and distinct products on promotion.

    Each promotion is expanded only to the days of the fixed feed period it touches, and
    (product, day) pairs are made distinct map-side before counting.
    """
    start = F.lit(FEED_PERIOD_START.isoformat()).cast("date")
    last = F.date_sub(F.lit(FEED_PERIOD_END.isoformat()).cast("date"), 1)
    promos = read_table(spark, source_dir, "promotions").where(
        F.col("ends_at").isNull() | (F.col("ends_at") > F.col("starts_at"))
    )
    # active on D when starts_at < D + 1 day and (ends_at NULL or ends_at > D 00:00)
    d1 = F.greatest(F.to_date("starts_at"), start)
    d_end = F.when(
        F.col("ends_at") == F.to_date("ends_at").cast("timestamp_ntz"), F.date_sub(F.to_date("ends_at"), 1)
    ).otherwise(F.to_date("ends_at"))
    d2 = F.least(F.coalesce(d_end, last), last)
    days = promos.where(d2 >= d1).select("product_id", F.explode(F.sequence(d1, d2)).alias("date_day"))
    per_day = days.groupBy("date_day").agg(
        F.count(F.lit(1)).alias("active_promotions"), F.count_distinct("product_id").alias("products_on_promotion")
    )
    spine = reshape.date_spine(spark, "day", FEED_PERIOD_START, FEED_PERIOD_END)
    return spine.join(per_day, "date_day", "left").select(
        "date_day",
        F.coalesce("active_promotions", F.lit(0)).alias("active_promotions"),
        F.coalesce("products_on_promotion", F.lit(0)).alias("products_on_promotion"),
    )


def availability_pivot_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shelf observations per store and exact stock status, one column per listed status."""
    stock = read_table(spark, source_dir, "store_stock")
    return reshape.pivot(stock, ["store_id"], "stock_status", STOCK_STATUSES, agg="sum").select(
        "store_id", *[F.col(s).cast("bigint").alias(s) for s in STOCK_STATUSES]
    )


def nearest_other_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each located store, the closest other store by great-circle distance."""
    stores = read_table(spark, source_dir, "stores").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    near = nearest_neighbors(stores, "store_id", "latitude", "longitude")
    return near.select(
        "store_id", "nearest_store_id", F.col("distance_mi"),
        (F.col("distance_mi") * F.lit(KM_PER_MILE)).alias("distance_km"),
    )



def product_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the products first scraped in a month, how many are still scraped in each later month.

    Every cohort has a row for each month up to the end of the feed period, also where nothing was seen."""
    start, end = (F.lit(day.isoformat()).cast("timestamp_ntz") for day in (FEED_PERIOD_START, FEED_PERIOD_END))
    staged = staged_feed(spark, source_dir).where(F.col("product_nk").isNotNull() & (F.col("updated_at") >= start) & (F.col("updated_at") < end))
    months = staged.select("product_nk", F.trunc("updated_at", "month").alias("month")).distinct()
    firsts = months.groupBy("product_nk").agg(F.min("month").alias("cohort_month"))
    since = reshape.intervals_between(F.col("cohort_month"), F.col("month"), "month").cast("int")
    seen = months.join(firsts, "product_nk").groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active"))
    n_months = (FEED_PERIOD_END.year - FEED_PERIOD_START.year) * 12 + FEED_PERIOD_END.month - FEED_PERIOD_START.month
    number = F.col("generated_number").cast("int")
    grid = reshape.generate_series(spark, n_months).select(
        F.add_months(F.lit(FEED_PERIOD_START), number - 1).alias("cohort_month"),
        F.explode(F.sequence(F.lit(0), F.lit(n_months) - number)).alias("months_since"),
    )
    sizes = seen.where("months_since = 0").select("cohort_month", F.col("active").alias("size"))
    counted = grid.join(sizes, "cohort_month", "left").join(seen, ["cohort_month", "months_since"], "left")
    size, active = F.coalesce("size", F.lit(0)), F.coalesce("active", F.lit(0))
    return counted.select(
        "cohort_month", "months_since", size.alias("cohort_size"), active.alias("active_products"),
        safe_divide(active.cast("double"), size.cast("double")).alias("retention"),
    )


def store_inventory_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units on the shelves of every store and their value at the catalog's current prices.

    Units of products without a known price are counted apart. Stores with nothing on the shelf have zeros."""
    shelf = latest_store_stock(spark, source_dir).where("on_hand > 0").select("store_id", "product_id", "on_hand")
    staged = staged_feed(spark, source_dir).where(F.col("product_nk").isNotNull())
    latest = F.struct("updated_at", (-F.col("row_idx")).alias("first_row"), "price")
    prices = staged.groupBy(F.col("product_nk").alias("product_id")).agg(F.max(latest)["price"].alias("price"))
    priced = shelf.join(prices, "product_id", "left")
    known = F.col("price").isNotNull()
    value = F.col("on_hand") * F.col("price")
    sums = priced.groupBy("store_id").agg(
        F.sum(F.when(known, F.col("on_hand"))).alias("priced"), F.sum(F.when(~known, F.col("on_hand"))).alias("unpriced"), F.sum(value).alias("value")
    )
    stores = read_table(spark, source_dir, "stores").groupBy("store_id").agg(F.max("region").alias("region"))
    observed = read_table(spark, source_dir, "store_stock").select("store_id").union(stores.select("store_id")).where("store_id is not null").distinct()
    return observed.join(stores, "store_id", "left").join(sums, "store_id", "left").select(
        "store_id", "region", safe_add("priced", "unpriced").alias("units"), F.coalesce("unpriced", F.lit(0)).alias("unpriced_units"),
        F.coalesce("value", F.lit(0)).cast("decimal(38,2)").alias("stock_value"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_W = f"WITH w AS ({PRODUCT_SCD2_WINDOW_SQL})"

# Price moves between consecutive versions.
PRICE_CHANGE_EVENTS_SQL = f"""{_W},
p AS (SELECT product_nk, valid_from, price, lag(price) OVER (PARTITION BY product_nk ORDER BY valid_from) AS old_price FROM w)
SELECT product_nk, valid_from, old_price, price AS new_price, CASE WHEN price > old_price THEN 'up' ELSE 'down' END AS direction
FROM p WHERE old_price IS NOT NULL AND price IS NOT NULL AND price <> old_price"""

# Previous price, delta and ratio per version.
PRICE_CHANGE_RATIO_SQL = f"""{_W},
p AS (SELECT dim_product_sk, product_nk, valid_from, price,
             lag(price) OVER (PARTITION BY product_nk ORDER BY valid_from) AS prev_price FROM w)
SELECT dim_product_sk, product_nk, valid_from, price, prev_price,
       CAST(coalesce(price, 0) - coalesce(prev_price, 0) AS DECIMAL(19,2)) AS price_delta,
       CASE WHEN prev_price = 0 THEN NULL ELSE CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) END AS change_ratio
FROM p"""

# Field-level change log.
PRODUCT_CHANGE_LOG_SQL = f"""{_W},
v AS (SELECT product_nk, valid_from, url, title, images, description, gtin13, brand, CAST(price AS VARCHAR) AS price,
             currency, availability,
             lag(valid_from) OVER k AS pvf, lag(url) OVER k AS p_url, lag(title) OVER k AS p_title,
             lag(images) OVER k AS p_images, lag(description) OVER k AS p_description, lag(gtin13) OVER k AS p_gtin13,
             lag(brand) OVER k AS p_brand, lag(CAST(price AS VARCHAR)) OVER k AS p_price, lag(currency) OVER k AS p_currency,
             lag(availability) OVER k AS p_availability
      FROM w WHERE product_nk IS NOT NULL WINDOW k AS (PARTITION BY product_nk ORDER BY valid_from)),
u AS (
  {" UNION ALL ".join(f"SELECT product_nk, valid_from, '{c}' AS field_name, p_{c} AS old_value, {c} AS new_value, pvf FROM v" for c in CHANGE_LOG_FIELDS)}
)
SELECT product_nk, valid_from, field_name, old_value, new_value FROM u
WHERE pvf IS NOT NULL AND old_value IS DISTINCT FROM new_value"""

# Best promotion applied to current prices.
EFFECTIVE_PRICE_NOW_SQL = f"""{_W},
c AS (SELECT product_nk, price FROM w WHERE is_current AND product_nk IS NOT NULL AND price IS NOT NULL),
p AS (SELECT product_id, promo_id, discount_pct FROM promotions
      WHERE starts_at <= TIMESTAMP '2025-02-15 00:00:00' AND (ends_at IS NULL OR ends_at > TIMESTAMP '2025-02-15 00:00:00')
        AND discount_pct > 0 AND discount_pct < 100
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY discount_pct DESC, promo_id) = 1)
SELECT c.product_nk, c.price, p.promo_id, p.discount_pct,
       CASE WHEN p.discount_pct IS NULL THEN CAST(c.price AS DOUBLE) ELSE CAST(c.price AS DOUBLE) * (1 - p.discount_pct / 100) END AS effective_price
FROM c LEFT JOIN p ON c.product_nk = p.product_id"""

_SPINE = "SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2024-03-01', DATE '2025-03-01', INTERVAL 1 DAY) t(d)"

# Active and new products per day.
DAILY_ACTIVE_PRODUCTS_SQL = f"""{_W},
s AS ({_SPINE}),
v AS (SELECT * FROM w WHERE product_nk IS NOT NULL),
f AS (SELECT product_nk, CAST(min(valid_from) AS DATE) AS d FROM v GROUP BY 1)
SELECT s.date_day,
  (SELECT count(DISTINCT product_nk) FROM v WHERE valid_from <= s.date_day + INTERVAL '23:59:59'
     AND (valid_to IS NULL OR valid_to > s.date_day + INTERVAL '23:59:59')) AS active_products,
  (SELECT count(*) FROM f WHERE f.d = s.date_day) AS new_products
FROM s"""

# Versions and products per brand and month.
BRAND_MONTHLY_VERSION_CHURN_SQL = f"""{_W}
SELECT brand, CAST(date_trunc('month', valid_from) AS DATE) AS month, count(*) AS version_count,
       count(DISTINCT product_nk) AS product_count FROM w GROUP BY 1, 2"""

# Day and month boundaries of closed versions.
VERSION_DURATION_PERIODS_SQL = """
SELECT DISTINCT product_nk, valid_from, valid_to,
  CAST(date_diff('day', CAST(valid_from AS DATE), CAST(valid_to AS DATE)) AS INTEGER) AS days_crossed,
  CAST((year(valid_to) * 12 + month(valid_to)) - (year(valid_from) * 12 + month(valid_from)) AS INTEGER) AS months_crossed
FROM product_history WHERE valid_to IS NOT NULL"""

# Histogram of current prices.
CURRENT_PRICE_HISTOGRAM_SQL = f"""{_W},
b AS (SELECT price, CAST(CASE WHEN price < 0 THEN 0 WHEN price >= 500 THEN 11 ELSE floor(price / 50) + 1 END AS INTEGER) AS bucket
      FROM w WHERE is_current AND price IS NOT NULL)
SELECT bucket, count(*) AS product_count, min(price) AS min_price, max(price) AS max_price FROM b GROUP BY 1"""

# History attributes as name-value rows.
PRODUCT_ATTRIBUTE_UNPIVOT_SQL = """
SELECT product_nk, valid_from, field_name, value FROM (
  SELECT product_nk, valid_from, url, title, images, description, product_id, sku, gtin13, brand,
         CAST(price AS VARCHAR) AS price, currency, availability, uniq_id FROM product_history)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (url, title, images, description, product_id, sku, gtin13, brand,
                                               price, currency, availability, uniq_id))"""

# Latest observation per store and product.
LATEST_STORE_STOCK_SQL = """
SELECT store_id, product_id, stock_obs_id, observed_at, on_hand, stock_status FROM store_stock
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY observed_at DESC, stock_obs_id DESC) = 1"""

# Promotions and products on promotion per day.
PROMOTION_DAY_COUNTS_SQL = f"""
WITH s AS ({_SPINE}),
p AS (SELECT * FROM promotions WHERE ends_at IS NULL OR ends_at > starts_at)
SELECT s.date_day,
  (SELECT count(*) FROM p WHERE p.starts_at < s.date_day + INTERVAL 1 DAY AND (p.ends_at IS NULL OR p.ends_at > s.date_day)) AS active_promotions,
  (SELECT count(DISTINCT product_id) FROM p WHERE p.starts_at < s.date_day + INTERVAL 1 DAY AND (p.ends_at IS NULL OR p.ends_at > s.date_day)) AS products_on_promotion
FROM s"""

# Observations per store and exact status.
AVAILABILITY_PIVOT_BY_STORE_SQL = f"""
SELECT store_id, {", ".join(f"CAST(sum(CASE WHEN stock_status = '{v}' THEN 1 ELSE 0 END) AS BIGINT) AS {v}" for v in STOCK_STATUSES)}
FROM store_stock GROUP BY store_id"""

# Nearest other store (brute force, as a check on the grid search).
NEAREST_OTHER_STORE_SQL = """
WITH s AS (SELECT store_id, latitude, longitude FROM stores WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.store_id, b.store_id AS other,
        2 * 3961 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS dist
      FROM s a JOIN s b ON a.store_id <> b.store_id)
SELECT store_id, other AS nearest_store_id, dist AS distance_mi, dist * 1.60934 AS distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY dist, other) = 1"""


def product_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product of the window dimension: versions, first and last change and its share of
    all versions, to spot the hot products that dominate the feed."""
    dim = window_dimension(spark, source_dir)
    per_key = dim.groupBy("product_nk").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min("valid_from").alias("first_change"),
        F.max("valid_from").alias("last_change"),
    )
    total = dim.agg(F.count(F.lit(1))).scalar()
    return per_key.withColumn("version_share", F.col("version_count").cast("double") / total.cast("double"))


def feed_file_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed delivery files against the lines actually delivered: per path, how often it was listed,
    its delivered line count, whether it is a feed file, and on which side it is missing
    (``listing``, or ``delivery`` for a listed feed file without lines)."""
    listing = read_table(spark, source_dir, "feed_files").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("listed_count"), F.min("feed_date").alias("feed_date")
    )
    lines = read_table(spark, source_dir, "product_feed").groupBy(F.col("feed_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("line_count")
    )
    return listing.join(lines, "file_path", "full").select(
        "file_path", "feed_date", F.coalesce("listed_count", F.lit(0)).alias("listed_count"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.col("file_path").endswith(FEED_FILE_SUFFIX).alias("is_feed_file"),
        F.when(F.col("listed_count").isNull(), "listing")
        .when(F.col("line_count").isNull() & F.col("file_path").endswith(FEED_FILE_SUFFIX), "delivery").alias("missing_from"),
    )


# Versions per product with first and last change and share.
PRODUCT_VERSION_COUNTS_SQL = f"""{_W}
SELECT product_nk, count(*) AS version_count, min(valid_from) AS first_change, max(valid_from) AS last_change,
       count(*) / (SELECT count(*) FROM w) AS version_share
FROM w GROUP BY product_nk"""

# Listed files against delivered lines.
FEED_FILE_RECONCILIATION_SQL = """
WITH l AS (SELECT file_path, count(*) AS listed_count, min(feed_date) AS feed_date FROM feed_files GROUP BY 1),
d AS (SELECT feed_file AS file_path, count(*) AS line_count FROM product_feed GROUP BY 1)
SELECT file_path, feed_date, coalesce(listed_count, 0) AS listed_count, coalesce(line_count, 0) AS line_count,
       file_path LIKE '%.csv.gz' AS is_feed_file,
       CASE WHEN listed_count IS NULL THEN 'listing' WHEN line_count IS NULL AND file_path LIKE '%.csv.gz' THEN 'delivery' END AS missing_from
FROM l FULL JOIN d USING (file_path)"""

# Share of each month's new products that later months still hold.
PRODUCT_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT product_nk, date_trunc('month', updated_at)::DATE AS month FROM ({STAGED_PRODUCTS_SQL}) s
  WHERE product_nk IS NOT NULL AND updated_at >= TIMESTAMP '2024-03-01' AND updated_at < TIMESTAMP '2025-03-01'),
f AS (SELECT product_nk, min(month) AS cohort FROM m GROUP BY 1),
c AS (SELECT DISTINCT date_trunc('month', date_day)::DATE AS month FROM ({_SPINE}) d)
SELECT *, active_products / nullif(cohort_size, 0) AS retention FROM (
SELECT a.month AS cohort_month, date_diff('month', a.month, b.month)::INTEGER AS months_since,
  (SELECT count(*) FROM f WHERE cohort = a.month) AS cohort_size,
  (SELECT count(*) FROM f JOIN m USING (product_nk) WHERE cohort = a.month AND m.month = b.month) AS active_products
FROM c a JOIN c b ON b.month >= a.month) counts"""

# Shelf units and their value at current prices.
STORE_INVENTORY_VALUE_SQL = f"""
WITH shelf AS (SELECT * FROM ({LATEST_STORE_STOCK_SQL}) s WHERE on_hand > 0),
latest AS (SELECT product_nk, price, rank() OVER (PARTITION BY product_nk ORDER BY updated_at DESC, row_idx ASC NULLS LAST) AS place
  FROM ({STAGED_PRODUCTS_SQL}) p WHERE product_nk IS NOT NULL),
prices AS (SELECT product_nk, max(price) AS price FROM latest WHERE place = 1 GROUP BY 1),
sums AS (SELECT store_id, sum(on_hand) AS units, sum(on_hand) FILTER (price IS NULL) AS unpriced, sum(on_hand * price) AS total
  FROM shelf LEFT JOIN prices ON product_nk = product_id GROUP BY 1),
ids AS (SELECT store_id FROM stores UNION SELECT store_id FROM store_stock)
SELECT store_id, (SELECT max(region) FROM stores s WHERE s.store_id = ids.store_id) AS region, coalesce(units, 0)::BIGINT AS units,
  coalesce(unpriced, 0)::BIGINT AS unpriced_units, coalesce(total, 0)::DECIMAL(38, 2) AS stock_value
FROM ids LEFT JOIN sums USING (store_id) WHERE store_id IS NOT NULL"""
