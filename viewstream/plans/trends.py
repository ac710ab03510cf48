"""Products whose views rise: each day against the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstream.functions.columns import utc_date
from viewstream.operators.catalog import current_catalog
from viewstream.operators.ranking import top_n_per_group
from viewstream.plans.categories import CATALOG_CTE
from viewstream.plans.inputs import view_records
from viewstream.session import ensure_utc
from viewstream.sources import tables

TRENDING = 20
WEEK = 7

TRENDING_PRODUCTS_SQL = f"""
WITH {CATALOG_CTE},
daily AS (SELECT product, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS views
          FROM (SELECT DISTINCT ON (partition_no, log_offset) * FROM product_views)
          WHERE viewed_at IS NOT NULL AND product IN (SELECT product_id FROM catalog) GROUP BY ALL),
risen AS (SELECT d.*, CAST(coalesce((SELECT sum(e.views) FROM daily e WHERE e.product = d.product
                                     AND e.day BETWEEN d.day - {WEEK} AND d.day - 1), 0) AS BIGINT) AS before
          FROM daily d WHERE d.day >= (SELECT min(day) FROM daily) + {WEEK})
SELECT day, product, name, category, views, before, {WEEK} * views - before AS rise,
       CAST(row_number() OVER (PARTITION BY day ORDER BY {WEEK} * views - before DESC, product) AS INTEGER) AS rank
FROM risen JOIN catalog ON product = product_id
WHERE {WEEK} * views > before
QUALIFY rank <= {TRENDING}
"""


def trending_products(views: DataFrame, changes: DataFrame, n: int = TRENDING) -> DataFrame:
    """For each UTC day, the ``n`` products whose views rose most above their daily average of the week before.

    ``rise`` is seven times the views of the day less those of the seven days before, which keeps it whole.
    Days without a full week before them are left out, as are products that the catalog no longer
    lists. Views are counted per product and day first, so later steps hold at most a row for each of these.
    """
    catalog = current_catalog(changes).select("product_id", "name", "category")
    daily = (view_records(views, ["product", "viewed_at"], ("product", "viewed_at"))
             .groupBy("product", utc_date("viewed_at").alias("day")).agg(F.count(F.lit(1)).alias("views"))
             .join(catalog, F.col("product") == F.col("product_id")).withColumn("_day", F.unix_date("day")))
    week = Window.partitionBy("product").orderBy("_day").rangeBetween(-WEEK, -1)
    risen = (daily.withColumn("before", F.coalesce(F.sum("views").over(week), F.lit(0)))
             .withColumn("rise", WEEK * F.col("views") - F.col("before"))
             .where((F.col("rise") > 0) & (F.col("_day") >= daily.select(F.min("_day")).scalar() + WEEK)))
    return (top_n_per_group(risen, ["day"], [F.desc("rise"), F.asc("product")], n)
            .select("day", "product", "name", "category", "views", "before", "rise", "rank"))


def trending_products_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return trending_products(tables.product_views(spark, folder), tables.product_changes(spark, folder))
