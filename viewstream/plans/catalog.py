"""Current tables and version history from the product and shopper changelogs,
and the dense key index that the view generator draws products from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewstream.operators.catalog import current_catalog, product_versions
from viewstream.operators.prefix import dense_index
from viewstream.operators.records import latest_by_key
from viewstream.plans.categories import CATALOG_CTE
from viewstream.session import ensure_utc
from viewstream.sources import tables

SHOPPER_FIELDS = ["name", "country", "city", "age", "logged_at"]

CURRENT_PRODUCTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT product_id, name, category, changed_at FROM catalog
"""

CURRENT_SHOPPERS_SQL = """
SELECT user_id, name, country, city, age, logged_at
FROM shoppers WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY log_offset DESC) = 1
"""

PRODUCT_VERSIONS_SQL = """
WITH records AS (SELECT DISTINCT ON (partition_no, log_offset) * FROM product_changes
                 WHERE product_id IS NOT NULL)
SELECT product_id, log_offset, name, category, valid_from, valid_to FROM (
  SELECT product_id, log_offset, product.name AS name, product.category AS category, product,
         changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY product_id ORDER BY log_offset) AS valid_to
  FROM records)
WHERE product IS NOT NULL
"""


def current_products(changes: DataFrame) -> DataFrame:
    """Current value of every product, deletes applied:
    product_id, name, category, changed_at."""
    return current_catalog(changes)


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """Latest profile record of every shopper, values as stored."""
    return latest_by_key(shoppers, "user_id", "log_offset", SHOPPER_FIELDS) \
        .select("user_id", *SHOPPER_FIELDS)


def key_index(changes: DataFrame) -> DataFrame:
    """Dense index 0..n-1 over the current product ids: product_id, idx."""
    return dense_index(current_catalog(changes), "product_id")


def current_products_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return current_products(tables.product_changes(spark, folder))


def current_shoppers_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return current_shoppers(tables.shoppers(spark, folder))


def product_versions_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return product_versions(tables.product_changes(spark, folder))


def key_index_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return key_index(tables.product_changes(spark, folder))

