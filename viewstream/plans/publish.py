"""Keyed records for the logs and the append-only view archive.

Publishing turns tables back into the wire form of each topic: a record key
and a JSON (or, for books, raw text) value. Null fields are written as JSON
null. Times are ISO-8601 UTC text with millisecond precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.columns import doc_id, event_time, iso_millis
from viewstream.operators.records import distinct_records, distinct_wide_records, latest_by_key
from viewstream.plans.catalog import SHOPPER_FIELDS
from viewstream.session import ensure_utc
from viewstream.sinks.encode import json_value
from viewstream.sources import tables

VIEWS_TOPIC = "product-views"

PUBLISH_VIEWS_SQL = """
WITH views AS (SELECT DISTINCT ON (partition_no, log_offset) * FROM product_views)
SELECT product AS key,
       json_object('product', product, 'user', user_id,
                   'time', strftime(viewed_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z')::VARCHAR AS value,
       make_timestamp(epoch_us(viewed_at) // 1000 * 1000) AS record_time
FROM views
"""

PUBLISH_PRODUCTS_SQL = """
SELECT product_id AS key,
       json_object('id', product.id, 'name', product.name, 'category', product.category)::VARCHAR AS value
FROM product_changes WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY log_offset DESC) = 1
    AND product IS NOT NULL
"""

PUBLISH_SHOPPERS_SQL = """
SELECT user_id AS key,
       json_object('id', user_id, 'name', name, 'country', country, 'city', city, 'age', age)::VARCHAR AS value
FROM shoppers WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY log_offset DESC) = 1
"""

PUBLISH_BOOKS_SQL = """
SELECT title AS key, contents AS value
FROM (SELECT DISTINCT ON (partition_no, log_offset) * FROM book_texts)
"""

VIEW_ARCHIVE_SQL = """
SELECT 'product-views+' || partition_no || '+' || log_offset AS doc_id,
       partition_no, log_offset, product, user_id, viewed_at
FROM (SELECT DISTINCT ON (partition_no, log_offset) * FROM product_views)
"""


def publish_views(views: DataFrame) -> DataFrame:
    """View records as keyed JSON: key = product, value = {product, user, time},
    record_time = the view's event time (ms)."""
    records = distinct_records(views, columns=["product", "user_id", "viewed_at"])
    return records.select(
        F.col("product").alias("key"),
        json_value({"product": "product", "user": "user_id", "time": iso_millis("viewed_at")}).alias("value"),
        event_time("viewed_at").alias("record_time"))


def publish_products(changes: DataFrame) -> DataFrame:
    """Current catalog as keyed JSON product records {id, name, category}."""
    latest = latest_by_key(changes, "product_id", "log_offset", ["product"]) \
        .where(F.col("product").isNotNull())
    return latest.select(F.col("product_id").alias("key"),
                         json_value({"id": "product.id", "name": "product.name",
                                     "category": "product.category"}).alias("value"))


def publish_shoppers(shoppers: DataFrame) -> DataFrame:
    """Latest profile of every shopper as keyed JSON user records."""
    latest = latest_by_key(shoppers, "user_id", "log_offset", SHOPPER_FIELDS)
    return latest.select(F.col("user_id").alias("key"),
                         json_value({"id": "user_id", "name": "name", "country": "country",
                                     "city": "city", "age": "age"}).alias("value"))


def publish_books(books: DataFrame) -> DataFrame:
    """Book records as raw text keyed by title, one row per record."""
    return (distinct_wide_records(books, columns=["title", "contents"])
            .select(F.col("title").alias("key"), F.col("contents").alias("value")))


def view_archive(views: DataFrame) -> DataFrame:
    """One archive document per view record, keyed by topic+partition+offset;
    records with nulls are kept."""
    cols = ["partition_no", "log_offset", "product", "user_id", "viewed_at"]
    return (distinct_records(views, columns=cols)
            .select(doc_id(VIEWS_TOPIC).alias("doc_id"), *cols))


def publish_views_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return publish_views(tables.product_views(spark, folder))


def publish_products_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return publish_products(tables.product_changes(spark, folder))


def publish_shoppers_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return publish_shoppers(tables.shoppers(spark, folder))


def publish_books_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return publish_books(tables.book_texts(spark, folder))


def view_archive_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return view_archive(tables.product_views(spark, folder))

