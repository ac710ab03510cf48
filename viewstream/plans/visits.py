"""Visits: what shoppers look at one after another.

A visit is a chain of one shopper's views, of whatever product, with gaps of
at most 15 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.columns import micros
from viewstream.operators.joins import lookup_join
from viewstream.operators.prefix import in_ranges, with_neighbours
from viewstream.plans.categories import CATALOG_CTE, VIEWS_CTE
from viewstream.plans.inputs import category_catalog, timed_views
from viewstream.plans.sessions import SESSION_GAP_US
from viewstream.session import ensure_utc
from viewstream.sources import tables

ARRIVAL = ["logged_at", "partition_no", "log_offset"]

CATEGORY_FLOW_SQL = f"""
WITH {VIEWS_CTE}, {CATALOG_CTE},
seen AS (SELECT user_id, category, epoch_us(date_trunc('millisecond', viewed_at)) AS t, logged_at, partition_no, log_offset
         FROM views JOIN catalog ON product = product_id
         WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL AND category IS NOT NULL),
beside AS (SELECT user_id, category,
                  coalesce(t - lag(t) OVER w <= {SESSION_GAP_US}, false) AS follows,
                  CASE WHEN lead(t) OVER w - t <= {SESSION_GAP_US} THEN lead(category) OVER w END AS next_category
           FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY t, logged_at, partition_no, log_offset)),
steps AS (SELECT user_id, category AS from_category, next_category AS to_category FROM beside
          UNION ALL SELECT user_id, NULL, category FROM beside WHERE NOT follows)
SELECT from_category, to_category, count(*) AS moves, count(DISTINCT user_id) AS shoppers
FROM steps GROUP BY ALL
"""


def category_flow(views: DataFrame, changes: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """How often shoppers move from one current category to another within a visit, and how many of them do.

    A visit starts with a move from null and ends with a move to null, so a category has as many moves in
    as out. Views without a shopper, a time or a listed category take no part. Views are laid out in balanced
    ranges of shopper and time, so a shopper with a large share of all views spreads over tasks.
    """
    timed = timed_views(views, ["logged_at", "product", "user_id", "viewed_at"], ("product", "user_id", "viewed_at"))
    seen = (lookup_join(timed, category_catalog(changes), "product", "product_id")
            .select("user_id", micros("event_time").alias("t"), *ARRIVAL, "category"))
    order = ["user_id", "t", *ARRIVAL]
    beside = with_neighbours(in_ranges(seen, order), order, ["user_id", "t", "category"])

    def same_visit(earlier, later):
        return F.coalesce((earlier["user_id"] == later["user_id"]) & (later["t"] - earlier["t"] <= gap_us), F.lit(False))

    here = F.struct("user_id", "t", "category")
    onward = F.struct(F.col("category").alias("from_category"),
                      F.when(same_visit(here, F.col("_next")), F.col("_next.category")).alias("to_category"))
    entry = F.struct(F.lit(None).cast("string").alias("from_category"), F.col("category").alias("to_category"))
    steps = F.when(same_visit(F.col("_previous"), here), F.array(onward)).otherwise(F.array(entry, onward))
    return (beside.select("user_id", F.explode(steps).alias("_step")).select("user_id", "_step.*")
            .groupBy("from_category", "to_category", "user_id").agg(F.count(F.lit(1)).alias("_moves"))
            .groupBy("from_category", "to_category")
            .agg(F.sum("_moves").alias("moves"), F.count(F.lit(1)).alias("shoppers")))


def category_flow_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return category_flow(tables.product_views(spark, folder), tables.product_changes(spark, folder))
