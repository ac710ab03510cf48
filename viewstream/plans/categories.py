"""Views per product and per category, with current or historical catalog.

Counting queries aggregate views per product before they meet the catalog:
each product has one current category, so the join sees one row per
product instead of one per view, and only the per-product counts shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.columns import micros
from viewstream.operators.catalog import current_catalog
from viewstream.operators.joins import asof_join, lookup_join, version_timeline
from viewstream.operators.prefix import in_ranges, running_count
from viewstream.plans.inputs import (category_catalog, product_view_counts, timed_views,
                                     view_records)
from viewstream.session import ensure_utc
from viewstream.sinks.encode import encode_json
from viewstream.sources import tables

# Reference SQL (DuckDB) over tables registered under their log names.
VIEWS_CTE = """views AS (SELECT DISTINCT ON (partition_no, log_offset) * FROM product_views)"""
CATALOG_CTE = """catalog AS (
  SELECT product_id, product.id AS id, product.name AS name, product.category AS category, changed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY log_offset DESC) AS rn
        FROM product_changes WHERE product_id IS NOT NULL)
  WHERE rn = 1 AND product IS NOT NULL)"""

PRODUCT_VIEW_COUNTS_SQL = f"""
WITH {VIEWS_CTE}
SELECT product, count(*) AS views FROM views WHERE product IS NOT NULL GROUP BY product
"""

CATEGORY_COUNT_SQL = f"""
WITH {VIEWS_CTE}, {CATALOG_CTE}
SELECT category, count(*) AS count
FROM views JOIN catalog ON product = product_id
WHERE category IS NOT NULL
GROUP BY category
"""

ENRICHED_PRODUCT_COUNTS_SQL = f"""
WITH {VIEWS_CTE}, {CATALOG_CTE}
SELECT product_id AS id, name, category, count(*) AS views
FROM views JOIN catalog ON product = product_id
GROUP BY product_id, name, category
"""

VIEWS_WITH_CATEGORY_SQL = f"""
WITH {VIEWS_CTE}, {CATALOG_CTE}
SELECT partition_no, log_offset, product, user_id, viewed_at, name, category
FROM views JOIN catalog ON product = product_id
"""

ORPHAN_VIEWS_SQL = f"""
WITH {VIEWS_CTE}, {CATALOG_CTE}
SELECT product, count(*) AS views, min(viewed_at) AS first_viewed, max(viewed_at) AS last_viewed,
       product IN (SELECT product_id FROM product_changes WHERE product_id IS NOT NULL) AS ever_listed
FROM views
WHERE product IS NOT NULL AND product NOT IN (SELECT product_id FROM catalog)
GROUP BY product
"""

AT_VERSION_CTE = """at_version AS (
  SELECT v.partition_no, v.log_offset, v.product, v.viewed_at,
         (SELECT c.product FROM product_changes c
          WHERE c.product_id = v.product AND c.changed_at <= date_trunc('millisecond', v.viewed_at)
          ORDER BY c.changed_at DESC, c.log_offset DESC LIMIT 1) AS version
  FROM views v WHERE v.product IS NOT NULL AND v.viewed_at IS NOT NULL)"""

VIEWS_WITH_CATEGORY_ASOF_SQL = f"""
WITH {VIEWS_CTE}, {AT_VERSION_CTE}
SELECT partition_no, log_offset, product, viewed_at, version.name AS name, version.category AS category
FROM at_version WHERE version IS NOT NULL
"""

CATEGORY_COUNT_ASOF_SQL = f"""
WITH {VIEWS_CTE}, {AT_VERSION_CTE}
SELECT version.category AS category, count(*) AS count
FROM at_version WHERE version IS NOT NULL AND version.category IS NOT NULL
GROUP BY 1
"""

CATEGORY_COUNT_HISTORY_SQL = f"""
WITH {VIEWS_CTE}, {CATALOG_CTE}
SELECT partition_no, log_offset, category,
       count(*) OVER (PARTITION BY category ORDER BY logged_at, partition_no, log_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM views JOIN catalog ON product = product_id
WHERE category IS NOT NULL
"""

PRODUCT_COUNT_HISTORY_SQL = f"""
WITH {VIEWS_CTE}
SELECT partition_no, log_offset, product,
       count(*) OVER (PARTITION BY product ORDER BY log_offset
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM views WHERE product IS NOT NULL
"""

CATEGORY_COUNT_DOCUMENTS_SQL = f"""
WITH {VIEWS_CTE}, {CATALOG_CTE}
SELECT category AS key, json_object('category', category, 'count', count(*))::VARCHAR AS value
FROM views JOIN catalog ON product = product_id
WHERE category IS NOT NULL
GROUP BY category
"""


def category_count(views: DataFrame, changes: DataFrame, lookup: str = "latest") -> DataFrame:
    """All-time views per current category (category, count).

    Views of products missing from the current catalog, or whose category is
    null, are dropped. The category is compared as stored. ``lookup="asof"``
    counts each view under the category its product had when viewed
    (``category_count_asof``).
    """
    if lookup == "asof":
        return category_count_asof(views, changes)
    if lookup != "latest":
        raise ValueError(f"lookup must be 'latest' or 'asof', not {lookup!r}")
    return category_totals(product_view_counts(views), changes)


def category_totals(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Sum views per product (product, views) over each current category."""
    return (lookup_join(counts, category_catalog(changes), "product", "product_id")
            .groupBy("category").agg(F.sum("views").cast("bigint").alias("count")))


def enriched_product_counts(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Per-product view counts with the product's current name and category."""
    catalog = current_catalog(changes).select("product_id", "name", "category")
    return (lookup_join(product_view_counts(views), catalog, "product", "product_id")
            .select(F.col("product_id").alias("id"), "name", "category", "views"))


def views_with_category(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Every view record of a listed product with its current name and category."""
    cols = ["partition_no", "log_offset", "product", "user_id", "viewed_at"]
    catalog = current_catalog(changes).select("product_id", "name", "category")
    return (lookup_join(view_records(views, cols), catalog, "product", "product_id")
            .select(*cols, "name", "category"))


def orphan_views(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Products that have views but are not in the current catalog.

    Columns: product, views, first_viewed, last_viewed, ever_listed (the
    changelog holds some record for the id, e.g. it was deleted).
    """
    per_product = (view_records(views, ["product", "viewed_at"])
                   .groupBy("product")
                   .agg(F.count(F.lit(1)).alias("views"),
                        F.min("viewed_at").alias("first_viewed"),
                        F.max("viewed_at").alias("last_viewed")))
    current = current_catalog(changes).select(F.col("product_id").alias("product"))
    ever = (changes.where(F.col("product_id").isNotNull())
            .select(F.col("product_id").alias("product")).distinct()
            .withColumn("ever_listed", F.lit(True)))
    return (per_product.join(current, "product", "left_anti")
            .join(ever, "product", "left")
            .select("product", "views", "first_viewed", "last_viewed",
                    F.coalesce(F.col("ever_listed"), F.lit(False)).alias("ever_listed")))


def views_at_version(raw_views: DataFrame, changes: DataFrame) -> DataFrame:
    """View records joined to the product version in force at their event time.

    Views whose product had no version yet, or was deleted at that time, drop
    out. Columns: partition_no, log_offset, product, viewed_at, name, category.
    """
    timed = timed_views(raw_views, ["partition_no", "log_offset", "product", "viewed_at"])
    # Time range of the views, from the plain scan: copies do not move a bound.
    in_range = raw_views.where(F.col("product").isNotNull() & F.col("viewed_at").isNotNull())
    first_us = in_range.select(F.min(micros(F.date_trunc("millisecond", "viewed_at")))).scalar()
    last_us = in_range.select(F.max(micros(F.date_trunc("millisecond", "viewed_at")))).scalar()
    joined = asof_join(timed, version_timeline(changes), "product", "event_time", first_us, last_us)
    return (joined.where(F.col("value").isNotNull())
            .select("partition_no", "log_offset", "product", "viewed_at",
                    F.col("value.name").alias("name"), F.col("value.category").alias("category")))


def category_count_asof(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Views per category, each view counted under the category its product had
    at the view's event time."""
    return (views_at_version(views, changes)
            .where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("count")))


def category_count_history(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Running count of each category after every matched view, in arrival order."""
    cols = ["partition_no", "log_offset", "logged_at", "product"]
    matched = (lookup_join(view_records(views, cols), category_catalog(changes), "product", "product_id")
               .select("partition_no", "log_offset", "logged_at", "category"))
    order = ["logged_at", "partition_no", "log_offset"]
    return (running_count(in_ranges(matched, order), ["category"], F.col("_range"), [F.col(c) for c in order])
            .select("partition_no", "log_offset", "category", "count"))


def product_count_history(views: DataFrame, block_offsets: int = 1 << 16) -> DataFrame:
    """Each product's running count after each of its records, by log offset."""
    records = view_records(views, ["partition_no", "log_offset", "product"])
    block = F.floor(F.col("log_offset") / F.lit(block_offsets))
    return (running_count(records, ["product"], block, [F.col("log_offset")], include_peers=True)
            .select("partition_no", "log_offset", "product", "count"))


def category_count_documents(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Category counts as keyed JSON documents: key = category,
    value = {"category": ..., "count": ...}."""
    return encode_json(category_count(views, changes), key="category", fields=["category", "count"])


def _logs(spark: SparkSession, folder: str):
    ensure_utc(spark)
    return tables.product_views(spark, folder), tables.product_changes(spark, folder)


def category_count_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return category_count(*_logs(spark, folder))


def product_view_counts_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return product_view_counts(tables.product_views(spark, folder))


def enriched_product_counts_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_product_counts(*_logs(spark, folder))


def views_with_category_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return views_with_category(*_logs(spark, folder))


def orphan_views_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_views(*_logs(spark, folder))


def views_with_category_asof_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return views_at_version(*_logs(spark, folder))


def category_count_asof_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return category_count_asof(*_logs(spark, folder))


def category_count_history_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return category_count_history(*_logs(spark, folder))


def product_count_history_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return product_count_history(tables.product_views(spark, folder))


def category_count_documents_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return category_count_documents(*_logs(spark, folder))
