"""Results of the continuous queries as keyed JSON records on result topics.

Each query keeps an index of its results, and every batch of it leaves a new version.
What differs between two versions is published: a record for each new or changed
result, and a record without value for each key whose result is gone, so that a
consumer which keeps the last value of each key holds the result as it stands.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstream.functions.columns import iso_millis
from viewstream.operators.ranking import nest_top_products
from viewstream.plans.categories import CATEGORY_COUNT_SQL
from viewstream.plans.leaderboards import BOARD_SIZE, CATEGORY_TOP_PRODUCTS_NESTED_SQL, rank_products
from viewstream.plans.sessions import UNIQUE_PRODUCT_VIEWS_ONTIME_SQL
from viewstream.plans.windows import PRODUCT_BEST_WINDOW_ONTIME_SQL
from viewstream.plans.words import WORD_COUNT_SQL
from viewstream.sinks.encode import encode_json, json_value
from viewstream.sinks.versioned import BatchFolders, UpsertIndex
from viewstream.streaming import jobs

RESULT_TOPICS_SQL = f"""
SELECT 'word-count' AS topic, word AS key, json_object('word', word, 'count', count)::VARCHAR AS value
FROM ({WORD_COUNT_SQL})
UNION ALL
SELECT 'category-count', category, json_object('category', category, 'count', count)::VARCHAR
FROM ({CATEGORY_COUNT_SQL})
UNION ALL
SELECT 'category-top-products', category, json_object('category', category, 'topProducts', top_products)::VARCHAR
FROM ({CATEGORY_TOP_PRODUCTS_NESTED_SQL})
UNION ALL
SELECT 'product-view-best-window', product,
       json_object('product', product, 'from', strftime(window_start::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'),
                   'to', strftime(window_end::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), 'count', count)::VARCHAR
FROM ({PRODUCT_BEST_WINDOW_ONTIME_SQL})
UNION ALL
SELECT 'unique-product-views', product,
       json_object('product', product, 'user', user_id,
                   'time', strftime(viewed_at::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'))::VARCHAR
FROM ({UNIQUE_PRODUCT_VIEWS_ONTIME_SQL})
"""

RECORD = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
                       T.StructField("batch_id", T.LongType())])


def changed_records(index: UpsertIndex, batch: int, key: str, fields: Mapping[str, str | Column] | Sequence[str]) -> DataFrame:
    """Records of what ``batch`` changed in ``index``; the value of a key that is gone is null."""
    return index.changes(batch).select(F.col(key).alias("key"), F.when(~F.col("deleted"), json_value(fields)).alias("value"))


def view_records(views: DataFrame) -> DataFrame:
    """Records of the views that stand for a session."""
    return encode_json(views, "product", {"product": "product", "user": "user_id", "time": iso_millis("viewed_at")})


class ResultTopics:
    """The result topics below ``<root>/topics``, one folder of records for each topic and batch.

    A batch that is repeated after a failure writes its own records anew, and earlier records stay.
    """

    NAMES = ("word-count", "category-count", "category-top-products", "product-view-best-window", "unique-product-views")

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.spark = spark
        self.topics = {name: BatchFolders(spark, f"{root}/topics/{name}", RECORD) for name in self.NAMES}

    def publish(self, topic: str, batch: int, records: DataFrame) -> None:
        self.topics[topic].write(batch, records.withColumn("batch_id", F.lit(batch).cast("long")))

    def latest(self) -> DataFrame:
        """What consumers hold: the last value of each key that has one, and one record for each session.

        Sessions that a later view can still extend are not on the topic yet; they are taken from the state of their query.
        """
        found = None
        for name in self.NAMES[:-1]:
            last = (self.topics[name].read().groupBy("key").agg(F.max_by(F.struct("value"), "batch_id").alias("_l"))
                    .select(F.lit(name).alias("topic"), "key", F.col("_l.value").alias("value")).where("value IS NOT NULL"))
            found = last if found is None else found.unionByName(last)
        open_sessions = jobs.VersionedTable(self.spark, f"{self.root}/sessions/open_sessions", jobs.SESSIONS).read()
        still_open = view_records(open_sessions.select("product", "user_id", F.col("_last_viewed_at").alias("viewed_at")))
        sessions = self.topics[self.NAMES[-1]].read().select("key", "value").unionByName(still_open)
        return found.unionByName(sessions.select(F.lit(self.NAMES[-1]).alias("topic"), "key", "value"))


def result_topics_stream(spark: SparkSession, books: str | DataFrame, views: str | DataFrame, changes: str | DataFrame,
                         root: str, trigger: str | None = None) -> ResultTopics:
    """Run the word, category, leaderboard, best-window and unique-view queries on the landed logs
    and publish their results to ``<root>/topics``. Products that appear, move or vanish change the
    results of earlier views too."""
    topics = ResultTopics(spark, root)
    words = UpsertIndex(spark, f"{root}/words/index", ["word"], jobs.WORD_COUNT)
    counted = UpsertIndex(spark, f"{root}/categories/index", ["category"], jobs.CATEGORY_COUNT)
    boards = UpsertIndex(spark, f"{root}/categories/boards", ["category"], jobs.BOARD)
    best = UpsertIndex(spark, f"{root}/windows/best", ["product"], jobs.BEST_WINDOW)
    unique = BatchFolders(spark, f"{root}/sessions/unique", jobs.UNIQUE_VIEW)
    window = {"product": "product", "from": iso_millis("window_start"), "to": iso_millis("window_end"), "count": "count"}

    def categories(batch: int, counts: DataFrame) -> None:
        counted.replace(batch, jobs.counted_categories(counts))
        boards.replace(batch, nest_top_products(rank_products(counts, BOARD_SIZE)))
        topics.publish("category-count", batch, changed_records(counted, batch, "category", ("category", "count")))
        topics.publish("category-top-products", batch, changed_records(
            boards, batch, "category", {"category": "category", "topProducts": "top_products"}))

    jobs.word_count_stream(spark, books, f"{root}/words", trigger, lambda batch: topics.publish(
        "word-count", batch, changed_records(words, batch, "word", ("word", "count"))))
    jobs.count_products(spark, views, changes, f"{root}/categories", trigger, categories)
    jobs.product_best_window_stream(spark, views, f"{root}/windows", trigger=trigger, publish=lambda batch: topics.publish(
        "product-view-best-window", batch, changed_records(best, batch, "product", window)))
    jobs.unique_product_views_stream(spark, views, f"{root}/sessions", trigger=trigger, publish=lambda batch: topics.publish(
        "unique-product-views", batch, view_records(unique.read(batch))))
    return topics
