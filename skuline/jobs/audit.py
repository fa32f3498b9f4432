"""Deliveries are checked before they reach the history: clean days are published, others held back, both are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuline.jobs.replay import accepted_sql
from skuline.operators.history import replay_with_batches
from skuline.plans.dimensions import HISTORY_COLUMNS
from skuline.plans.feed import delivery_date
from skuline.plans.quality import STAGING_CHECKS
from skuline.plans.staging import ATTRIBUTES, stage_products
from skuline.session import new_run_dir, read_table
from skuline.sources.tables import publish_table


def stage_by_day(feed: DataFrame) -> DataFrame:
    """Staged rows of all lines whose file names a delivery day, with ``delivery_date``; their run time is the next midnight."""
    dated = feed.withColumn("delivery_date", delivery_date("feed_file")).where(F.col("delivery_date").isNotNull())
    return stage_products(dated, F.date_add("delivery_date", 1).cast("timestamp_ntz"), keep=("delivery_date",))


def audit_days(staged: DataFrame) -> DataFrame:
    """One row per delivery day: ``line_count``, ``failures`` of the staging checks and ``is_published``."""
    failures = [check.counted() for check in STAGING_CHECKS]
    counted = staged.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("line_count"), sum(failures[1:], failures[0]).alias("failures"))
    return counted.withColumn("is_published", F.col("failures") == 0)


def publish_clean_days(spark: SparkSession, feed: DataFrame, history: DataFrame) -> DataFrame:
    """Merge the delivery days of ``feed`` that pass the staging checks into ``history``, in day order.

    The staged days are written aside first, and all later steps read them there. Published are

    * ``snapshots.product_history_audited``: the history after the clean days, each version with
      the days that opened and closed it (``opened_by``, ``closed_by``; NULL where ``history`` had it so);
    * ``staging.held_deliveries``: the raw lines of held days, partitioned by ``delivery_date``. They can be corrected
      and delivered again, as a merge takes days in any order;
    * ``core.delivery_log``, which is returned: one row per day with its failures and the number of
      versions closed and opened.

    A run over one new day and a run over a year take the same few jobs.
    """
    aside = new_run_dir(spark, "days-to-audit")
    stage_by_day(feed).write.parquet(aside)
    staged = spark.read.parquet(aside)
    verdicts = publish_table(audit_days(staged), "staging", "delivery_verdicts")

    held = feed.withColumn("delivery_date", delivery_date("feed_file")).join(verdicts.where("not is_published").select("delivery_date"), "delivery_date", "left_semi")
    publish_table(held, "staging", "held_deliveries", partition_by=("delivery_date",))

    clean = staged.join(verdicts.where("is_published").select("delivery_date"), "delivery_date", "left_semi")
    merged = publish_table(replay_with_batches(history, clean, ATTRIBUTES, "delivery_date"), "snapshots", "product_history_audited")

    changed = merged.select(F.explode(F.array(
        F.struct(F.col("closed_by").alias("delivery_date"), F.lit(1).alias("closed"), F.lit(0).alias("opened")),
        F.struct(F.col("opened_by").alias("delivery_date"), F.lit(0).alias("closed"), F.lit(1).alias("opened")),
    )).alias("c")).select("c.*").where(F.col("delivery_date").isNotNull())
    changes = changed.groupBy("delivery_date").agg(F.sum("closed").alias("closed"), F.sum("opened").alias("opened"))
    log = verdicts.join(changes, "delivery_date", "left").select(
        "delivery_date", "line_count", "failures", "is_published",
        F.coalesce("closed", F.lit(0)).alias("versions_closed"), F.coalesce("opened", F.lit(0)).alias("versions_opened"),
    )
    return publish_table(log, "core", "delivery_log")


def audited_daily_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every delivery day of the feed and merge the clean ones into the kept history; returns the log."""
    history = read_table(spark, source_dir, "product_history").select(*HISTORY_COLUMNS)
    return publish_clean_days(spark, read_table(spark, source_dir, "product_feed"), history)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PUBLISHED_SQL = """days AS (
  SELECT d, count(*) AS line_count,
         count(*) FILTER (WHERE product_nk IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) + count(*) FILTER (WHERE price < 0) AS failures
  FROM staged WHERE d IS NOT NULL GROUP BY d),
published AS (SELECT * FROM staged WHERE d IN (SELECT d FROM days WHERE failures = 0))"""

# What each delivery day did to the history, with days held back that fail a check.
AUDITED_DAILY_PUBLISH_SQL = f"""{accepted_sql(_PUBLISHED_SQL)},
next AS (SELECT product_nk, d, lead(d) OVER (PARTITION BY product_nk ORDER BY updated_at) AS closed_by FROM acc),
closing AS (
  SELECT (SELECT arg_min(a.d, a.updated_at) FROM acc a WHERE a.product_nk = h.product_nk AND a.updated_at > h.updated_at) AS closed_by
  FROM product_history h WHERE h.valid_to IS NULL),
closed AS (SELECT closed_by AS d, count(*) AS n FROM (SELECT closed_by FROM next UNION ALL SELECT closed_by FROM closing) GROUP BY 1),
opened AS (SELECT d, count(*) AS n FROM acc GROUP BY 1)
SELECT days.d AS delivery_date, line_count, failures, failures = 0 AS is_published,
       coalesce(closed.n, 0) AS versions_closed, coalesce(opened.n, 0) AS versions_opened
FROM days LEFT JOIN closed ON days.d = closed.d LEFT JOIN opened ON days.d = opened.d"""
