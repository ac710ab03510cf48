"""How many shoppers come, and come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstream.functions.columns import utc_date
from viewstream.plans.categories import CATALOG_CTE
from viewstream.plans.inputs import category_catalog, not_null
from viewstream.session import ensure_utc, scratch_folder
from viewstream.sources import tables

REACH_DAYS = 7
# A sketch has 2^14 registers: a standard error under 1 %, in at most 16 KiB.
SKETCH_BITS = 14
DAILY_REACH = "day date, category string, shoppers binary"

SHOPPER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', viewed_at) AS DATE) AS week FROM product_views
                WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL),
cohorts AS (SELECT week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM active),
counts AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS shoppers
           FROM cohorts GROUP BY ALL)
SELECT cohort_week, weeks_later, shoppers,
       CAST(shoppers AS DOUBLE) / max(CASE WHEN weeks_later = 0 THEN shoppers END) OVER (PARTITION BY cohort_week) AS share
FROM counts
"""

# Exact numbers, which the sketches come close to.
CATEGORY_REACH_SQL = f"""
WITH {CATALOG_CTE},
seen AS (SELECT DISTINCT CAST(viewed_at AS DATE) AS seen_on, category, user_id
         FROM product_views JOIN catalog ON product = product_id
         WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL AND category IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY)) AS DATE) AS day FROM seen)
SELECT day, category, CAST(count(DISTINCT user_id) AS DOUBLE) AS shoppers
FROM days JOIN seen ON seen_on BETWEEN day - {REACH_DAYS - 1} AND day
GROUP BY day, category
"""


def shopper_retention(views: DataFrame) -> DataFrame:
    """Of the shoppers who first came in a week, how many were active in each later week.

    Weeks start on Monday, UTC. A shopper is reduced to the weeks with a view
    before anything is gathered, so a busy one costs a row per week and task.
    """
    active = (views.where(not_null("user_id", "viewed_at"))
              .select("user_id", F.trunc(utc_date("viewed_at"), "week").alias("week")).distinct())
    weeks = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("_weeks"))
    counts = (weeks.select("cohort_week", F.explode("_weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("shoppers")))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("shoppers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("shoppers") / size)


def daily_reach(views: DataFrame, changes: DataFrame) -> DataFrame:
    """A sketch of the different shoppers of each day and current category.

    Its size doesn't grow with the number of shoppers, and sketches of several
    days can be merged without counting anyone twice.
    """
    seen = views.where(not_null("product", "user_id", "viewed_at")).select("product", "user_id", utc_date("viewed_at").alias("day"))
    return (seen.join(category_catalog(changes), F.col("product") == F.col("product_id"))
            .groupBy("day", "category").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("shoppers")))


def reach(daily: DataFrame, days: int = REACH_DAYS) -> DataFrame:
    """Different shoppers of each category in the ``days`` days up to each day, from daily sketches."""
    last = daily.select(F.max("day")).scalar()
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), last))
    return (daily.select(F.explode(ends).alias("day"), "category", "shoppers")
            .groupBy("day", "category")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("shoppers")).cast("double").alias("shoppers")))


def shopper_retention_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return shopper_retention(tables.product_views(spark, folder))


def category_reach_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily sketches once and answer from them."""
    ensure_utc(spark)
    path = scratch_folder(spark, "daily-reach")
    daily_reach(tables.product_views(spark, folder), tables.product_changes(spark, folder)).write.parquet(path)
    return reach(spark.read.schema(DAILY_REACH).parquet(path))
