"""Typed inputs shared by the view, book and catalog jobs.

Row filters run before the record de-duplication: copies of a record are
identical rows, so filtering first gives the same records while shuffling
fewer rows, and the filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstream.functions.columns import event_time
from viewstream.operators.catalog import current_catalog, listed_products
from viewstream.operators.records import distinct_records, distinct_wide_records
from viewstream.session import ensure_utc
from viewstream.sources import tables

CLEAN_VIEWS_SQL = """
SELECT partition_no, log_offset, logged_at, product, user_id, viewed_at,
       date_trunc('millisecond', viewed_at) AS event_time
FROM (SELECT DISTINCT ON (partition_no, log_offset) * FROM product_views)
WHERE product IS NOT NULL AND viewed_at IS NOT NULL
"""


def not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def view_records(views: DataFrame, columns: list[str], required: tuple[str, ...] = ("product",)) -> DataFrame:
    """Distinct view records whose ``required`` columns are set, narrowed to ``columns``."""
    return distinct_records(views.where(not_null(*required)), columns=columns)


def timed_views(views: DataFrame, columns: list[str],
                required: tuple[str, ...] = ("product", "viewed_at")) -> DataFrame:
    """Distinct view records with ``event_time`` = viewed_at truncated to the ms."""
    return view_records(views, columns, required).withColumn("event_time", event_time("viewed_at"))


def clean_views(views: DataFrame) -> DataFrame:
    """The common input of the view jobs: one row per record with a product and
    an event time, the stored time kept and the millisecond event time added."""
    cols = ["partition_no", "log_offset", "logged_at", "product", "user_id", "viewed_at"]
    # Only record keys are held and shuffled to find copies, not whole rows.
    return (distinct_wide_records(views.where(not_null("product", "viewed_at")), columns=cols)
            .select(*cols, event_time("viewed_at").alias("event_time")))


def product_view_counts(views: DataFrame) -> DataFrame:
    """All-time view records per product id (product, views).

    The count runs as a partial aggregate before its shuffle, so a product
    that holds a large share of the views costs one row per task.
    """
    return (view_records(views, ["product"])
            .groupBy("product").agg(F.count(F.lit(1)).alias("views")))


def category_catalog(changes: DataFrame) -> DataFrame:
    """Current products that have a category: product_id, name, category."""
    return listed_products(current_catalog(changes)).select("product_id", "name", "category")


def book_records(books: DataFrame, columns: tuple[str, ...] = ("title", "contents")) -> DataFrame:
    """Distinct book records with a title and contents, carrying only ``columns``."""
    return distinct_wide_records(books.where(not_null("title", "contents")), columns=list(columns))


def clean_views_from_logs(spark, folder: str) -> DataFrame:
    ensure_utc(spark)
    return clean_views(tables.product_views(spark, folder))
