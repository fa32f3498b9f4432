"""Tables that tie the catalog's sources together: which source knows a product, where a version
came from, which version an observation belongs to, and how two year ends compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuline.functions import safe_divide
from skuline.functions.cleaning import ntz_literal
from skuline.functions.keys import as_key_text, surrogate_key
from skuline.jobs.copies import year_end_copy, year_end_instant
from skuline.operators.dedup import first_per_key
from skuline.operators.linked_keys import linked_keys
from skuline.operators.sequence import with_latest
from skuline.plans.dimensions import LATE_CHANGE_BACKFILL_SQL, PRODUCT_SCD2_WINDOW_SQL, late_change_backfill
from skuline.plans.staging import STAGED_PRODUCTS_SQL, stage_products, staged_feed
from skuline.session import read_table
from skuline.sources.tables import publish_table

# The year ends that the price comparison copies.
FIRST_YEAR, SECOND_YEAR = 2023, 2024


def product_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every product id, the number of rows in feed, history, shelf observations and promotions (NULL where a source does not know it)."""
    sources = {
        "feed_rows": staged_feed(spark, source_dir).select("product_nk"),
        "history_rows": read_table(spark, source_dir, "product_history").select("product_nk"),
        "stock_rows": read_table(spark, source_dir, "store_stock").select(F.col("product_id").alias("product_nk")),
        "promotion_rows": read_table(spark, source_dir, "promotions").select(F.col("product_id").alias("product_nk")),
    }
    every = None
    for name, ids in sources.items():
        tagged = ids.where(F.col("product_nk").isNotNull()).withColumn("source", F.lit(name))
        every = tagged if every is None else every.unionByName(tagged)
    counts = [F.nullif(F.count_if(F.col("source") == name), F.lit(0)).alias(name) for name in sources]
    return every.groupBy("product_nk").agg(*counts, F.count(F.lit(1)).alias("total_rows"))


def version_source_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every version of the window dimension, the delivered line and file it came from and when that file arrived.

    A version stands for all lines with its product and change time; the line with the lowest row number counts,
    and of the files that hold this line the one that arrived first."""
    feed = stage_products(read_table(spark, source_dir, "product_feed"), keep=("feed_file",))
    listed = read_table(spark, source_dir, "feed_files").groupBy(F.col("file_path").alias("feed_file")).agg(F.min("received_at").alias("received_at"))
    lines = feed.select("product_nk", "updated_at", "row_idx", "feed_file").join(listed, "feed_file", "left")
    # a NULL would come first in a structure, so each value follows a flag that says whether it is missing
    ranked = [F.struct(F.col(c).isNull().alias(f"no_{c}"), F.col(c)).alias(f"{c}_rank") for c in ("row_idx", "received_at", "feed_file")]
    versions = lines.groupBy("product_nk", "updated_at").agg(F.min(F.struct(*ranked)).alias("first"), F.count(F.lit(1)).alias("line_count"))
    return versions.select(
        surrogate_key(F.col("product_nk"), as_key_text("updated_at", feed.schema["updated_at"].dataType)).alias("dim_product_sk"),
        "product_nk",
        F.col("updated_at").alias("valid_from"),
        F.col("first.row_idx_rank.row_idx").alias("row_idx"),
        F.col("first.feed_file_rank.feed_file").alias("source_file"),
        F.col("first.received_at_rank.received_at").alias("received_at"),
        "line_count",
    )


def stock_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every shelf observation with the product version valid when it was made; replaces ``core.fact_store_stock``.

    Observations delivered twice count once. Version and price are NULL for unknown products and before the first version."""
    stock = read_table(spark, source_dir, "store_stock").select("stock_obs_id", "store_id", "product_id", "observed_at", "on_hand")
    stock = first_per_key(stock, ["stock_obs_id"], [F.col(c).asc_nulls_last() for c in stock.columns[1:]])
    versions = late_change_backfill(spark, source_dir).select("product_nk", F.col("valid_from").alias("version_from"), "price")
    versions = versions.withColumnRenamed("product_nk", "product_id")
    return publish_table(with_latest(stock, versions, "product_id", "observed_at", "version_from", ["version_from", "price"]), "core", "fact_store_stock")


def year_over_year_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's price at two year ends, from copies stored as ``eoy_2023`` and ``eoy_2024``, and its changes in between."""
    versions = late_change_backfill(spark, source_dir)
    before, after = (year_end_copy(versions, year, "product_history").select("product_nk", "price") for year in (FIRST_YEAR, SECOND_YEAR))
    first, second = (ntz_literal(year_end_instant(year)) for year in (FIRST_YEAR, SECOND_YEAR))
    between = versions.where((F.col("valid_from") > first) & (F.col("valid_from") <= second)).select("product_nk")
    rows = (
        before.select("product_nk", F.col("price").alias("price_2023"), F.lit("before").alias("part"))
        .unionByName(after.select("product_nk", F.col("price").alias("price_2024"), F.lit("after").alias("part")), allowMissingColumns=True)
        .unionByName(between.withColumn("part", F.lit("between")), allowMissingColumns=True)
    )
    compared = rows.groupBy("product_nk").agg(
        F.max("price_2023").alias("price_2023"),
        F.max("price_2024").alias("price_2024"),
        (F.count_if(F.col("part") == "before") == 0).alias("is_new"),
        F.count_if(F.col("part") == "between").alias("versions_2024"),
    )
    ratio = safe_divide(F.col("price_2024").cast("double"), F.col("price_2023").cast("double"))
    return compared.select("product_nk", "price_2023", "price_2024", ratio.alias("price_ratio"), "is_new", "versions_2024")


def product_identity_groups(staged: DataFrame) -> DataFrame:
    """Natural keys that share a product id, SKU or unique id over any number of steps, grouped under the lowest of them."""
    counted = staged.where(F.col("product_nk").isNotNull()).groupBy("product_nk").agg(F.count(F.lit(1)).alias("row_count"))
    groups = linked_keys(staged, "product_nk", ["product_id", "sku", "uniq_id"]).withColumnRenamed("group_key", "group_nk")
    sizes = groups.groupBy("group_nk").agg(F.count(F.lit(1)).alias("key_count"))
    return groups.join(sizes, "group_nk").join(counted, "product_nk").select("product_nk", "group_nk", "key_count", "row_count")


PRODUCT_SOURCE_COVERAGE_SQL = f"""
WITH ids AS (
  SELECT product_nk, 1 AS f, 0 AS h, 0 AS s, 0 AS p FROM ({STAGED_PRODUCTS_SQL})
  UNION ALL SELECT product_nk, 0, 1, 0, 0 FROM product_history
  UNION ALL SELECT product_id, 0, 0, 1, 0 FROM store_stock
  UNION ALL SELECT product_id, 0, 0, 0, 1 FROM promotions)
SELECT product_nk, nullif(sum(f), 0) AS feed_rows, nullif(sum(h), 0) AS history_rows, nullif(sum(s), 0) AS stock_rows,
       nullif(sum(p), 0) AS promotion_rows, count(*) AS total_rows
FROM ids WHERE product_nk IS NOT NULL GROUP BY product_nk"""

VERSION_SOURCE_TRACE_SQL = f"""
WITH w AS ({PRODUCT_SCD2_WINDOW_SQL}),
lines AS (
  SELECT s.product_nk, s.updated_at, s.row_idx, s.feed_file, a.received_at
  FROM ({STAGED_PRODUCTS_SQL.replace("AS loaded_at", "AS loaded_at, feed_file")}) s
  LEFT JOIN (SELECT file_path, min(received_at) AS received_at FROM feed_files GROUP BY file_path) a ON a.file_path = s.feed_file),
firsts AS (
  SELECT *, count(*) OVER (PARTITION BY product_nk, updated_at) AS line_count FROM lines
  QUALIFY row_number() OVER (PARTITION BY product_nk, updated_at ORDER BY row_idx ASC NULLS LAST, received_at ASC NULLS LAST, feed_file ASC NULLS LAST) = 1)
SELECT w.dim_product_sk, w.product_nk, w.valid_from, f.row_idx, f.feed_file AS source_file, f.received_at, f.line_count
FROM w JOIN firsts f ON w.product_nk IS NOT DISTINCT FROM f.product_nk AND w.valid_from = f.updated_at"""

STOCK_FACT_LOAD_SQL = f"""
WITH v AS ({LATE_CHANGE_BACKFILL_SQL}),
stock AS (
  SELECT stock_obs_id, store_id, product_id, observed_at, on_hand FROM store_stock
  QUALIFY row_number() OVER (PARTITION BY stock_obs_id ORDER BY store_id ASC NULLS LAST, product_id ASC NULLS LAST, observed_at ASC NULLS LAST, on_hand ASC NULLS LAST) = 1)
SELECT stock.*, v.valid_from AS version_from, v.price
FROM stock LEFT JOIN v ON v.product_nk = stock.product_id AND v.valid_from <= stock.observed_at AND (v.valid_to IS NULL OR v.valid_to > stock.observed_at)"""

YEAR_OVER_YEAR_PRICES_SQL = f"""
WITH v AS ({LATE_CHANGE_BACKFILL_SQL}),
a AS (SELECT * FROM v WHERE valid_from <= TIMESTAMP '2023-12-31 23:59:59' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2023-12-31 23:59:59')),
b AS (SELECT * FROM v WHERE valid_from <= TIMESTAMP '2024-12-31 23:59:59' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-12-31 23:59:59')),
n AS (SELECT product_nk, count(*) AS n FROM v WHERE valid_from > TIMESTAMP '2023-12-31 23:59:59' AND valid_from <= TIMESTAMP '2024-12-31 23:59:59' GROUP BY product_nk)
SELECT b.product_nk, a.price AS price_2023, b.price AS price_2024, CAST(b.price AS DOUBLE) / nullif(CAST(a.price AS DOUBLE), 0) AS price_ratio,
       a.valid_from IS NULL AS is_new, coalesce(n.n, 0) AS versions_2024
FROM b LEFT JOIN a ON a.product_nk IS NOT DISTINCT FROM b.product_nk LEFT JOIN n ON n.product_nk IS NOT DISTINCT FROM b.product_nk"""
