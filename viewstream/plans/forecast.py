"""Daily views of each category for the coming week, from the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstream.functions.columns import utc_date
from viewstream.operators.joins import lookup_join
from viewstream.plans.inputs import category_catalog, view_records
from viewstream.session import ensure_utc, scratch_folder
from viewstream.sources import tables

WEEK = 7
# Days that a forecast looks back: old habits and levels are left behind.
HISTORY = 3 * WEEK
# How far weekdays must differ, in units of their noise, to count as a pattern: the 95 % quantile of
# F with 6 and 14 degrees of freedom, so one category in 20 without a pattern passes.
EVIDENCE = 2.85
DAILY_VIEWS = "category string, day date, views long"


def daily_category_views(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Views of each current category on each UTC day with any. Counted per product and day before the catalog is joined."""
    daily = (view_records(views, ["product", "viewed_at"], ("product", "viewed_at"))
             .groupBy("product", utc_date("viewed_at").alias("day")).agg(F.count(F.lit(1)).alias("_views")))
    return (lookup_join(daily, category_catalog(changes), "product", "product_id")
            .groupBy("category", "day").agg(F.sum("_views").alias("views")))


def weekday_forecast(history: DataFrame) -> DataFrame:
    """Expected views per category, ``cut`` and weekday (0 to 6), from daily rows (category, cut, weekday, views).

    Where weekdays differ by more than chance, each is expected at its own mean, drawn towards the mean of all
    days: the share kept is 1 - noise / spread, where spread is the variance of the weekday means and noise the
    part of it that the variation within weekdays explains. Views that repeat exactly keep their pattern;
    without a weekly pattern, or in under two weeks, the plain mean remains.
    """
    group = Window.partitionBy("category", "cut")
    days, total = F.sum("_n").over(group), F.sum(F.col("_n") * F.col("_mean")).over(group)
    weekdays = (history.groupBy("category", "cut", "weekday")
                .agg(F.count(F.lit(1)).alias("_n"), F.avg("views").alias("_mean"), F.var_pop("views").alias("_var"))
                .withColumn("_days", days).withColumn("_level", total / days))
    spread = F.sum(F.pow(F.col("_mean") - F.col("_level"), 2)).over(group) / (WEEK - 1)
    within = F.sum(F.col("_n") * F.col("_var")).over(group) / (F.col("_days") - WEEK)
    noise = within * WEEK / F.col("_days")
    kept = F.when((F.col("_days") >= 2 * WEEK) & (spread > EVIDENCE * noise), 1 - noise / spread).otherwise(0.0)
    return (weekdays.withColumn("_kept", kept)
            .select("category", "cut", "weekday",
                    (F.col("_level") + F.col("_kept") * (F.col("_mean") - F.col("_level"))).alias("forecast")))


def category_view_forecast(daily: DataFrame) -> DataFrame:
    """Views of each category in the last week and the coming one, with the forecast made before each of the weeks.

    ``daily`` holds the rows of ``daily_category_views`` and is read several times, so give it as a stored table.
    ``actual`` is null for days to come. A category without views before the last week was forecast to have none.
    Forecasts look back ``HISTORY`` days, or to the first day of the data; days without views count as zero.
    """
    first, last = daily.select(F.min("day")).scalar(), daily.select(F.max("day")).scalar()
    # A row for each category and day that some forecast uses or that is shown.
    days = (daily.select("category").distinct()
            .withColumn("day", F.explode(F.sequence(F.date_sub(last, HISTORY + WEEK - 1), F.date_add(last, WEEK))))
            .join(daily, ["category", "day"], "left")
            .withColumn("views", F.when(F.col("day") <= last, F.coalesce("views", F.lit(0))))
            .withColumn("weekday", F.weekday("day")))
    cuts = F.explode(F.array(F.date_sub(last, WEEK), last))
    history = (days.where(F.col("day").between(first, last)).withColumn("cut", cuts)
               .where((F.col("day") <= F.col("cut")) & (F.col("day") > F.date_sub("cut", HISTORY))))
    shown = (days.where(F.col("day") > F.date_sub(last, WEEK))
             .withColumn("cut", F.when(F.col("day") <= last, F.date_sub(last, WEEK)).otherwise(last)))
    levels = history.groupBy("category", "cut").agg(F.avg("views").alias("_level"))
    # Under a week of history some weekdays are missing; the mean stands in for them.
    return (shown.join(weekday_forecast(history), ["category", "cut", "weekday"], "left")
            .join(levels, ["category", "cut"], "left")
            .select("category", "day", F.col("views").alias("actual"),
                    F.coalesce("forecast", "_level", F.lit(0.0)).alias("forecast")))


def category_view_forecast_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    path = scratch_folder(spark, "daily-category-views")
    daily_category_views(tables.product_views(spark, folder), tables.product_changes(spark, folder)).write.parquet(path)
    return category_view_forecast(spark.read.schema(DAILY_VIEWS).parquet(path))
