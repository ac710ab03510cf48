"""Erase what shoppers viewed before they deleted their profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstream import schemas
from viewstream.operators.records import distinct_records
from viewstream.plans import raw
from viewstream.session import ensure_utc, scratch_folder
from viewstream.sinks.erasable import ErasableLog
from viewstream.sources import tables

ERASE_DELETED_SHOPPERS_SQL = f"""
WITH decoded AS ({raw.DECODE_VIEW_RECORDS_SQL}),
accepted AS (SELECT DISTINCT partition_no, log_offset, logged_at FROM raw_records WHERE topic = 'product-views'),
deleted AS (SELECT record_key AS user_id, max(logged_at) AS deleted_at FROM raw_records
            WHERE topic = 'users' AND record_key IS NOT NULL AND record_value IS NULL GROUP BY ALL)
SELECT partition_no, log_offset, logged_at, product, user_id, viewed_at
FROM decoded JOIN accepted USING (partition_no, log_offset) LEFT JOIN deleted USING (user_id)
WHERE deleted_at IS NULL OR logged_at > deleted_at
"""


def deleted_shoppers(records: DataFrame) -> DataFrame:
    """Shoppers with a null record on the ``users`` topic, and when they last had one: user_id, deleted_at."""
    return (records.where((F.col("topic") == "users") & F.col("record_key").isNotNull() & F.col("record_value").isNull())
            .groupBy(F.col("record_key").alias("user_id")).agg(F.max("logged_at").alias("deleted_at")))


def views_of(deleted: DataFrame, views: DataFrame) -> DataFrame:
    """The ``views`` that a deleted shopper made until the last deletion. Views after a return stay."""
    gone = deleted.withColumnRenamed("user_id", "_user")
    return views.join(gone, (F.col("user_id") == F.col("_user")) & (F.col("logged_at") <= F.col("deleted_at")), "left_semi")


def mentions_of(deleted: DataFrame, records: DataFrame) -> DataFrame:
    """The undecodable ``records`` whose text contains the id of a shopper deleted then or later.

    Such texts have no fields to compare, so every stretch of a text that is as long as some deleted id is
    looked up among the ids. Ids are of few lengths; one length gives about one stretch for each character.
    """
    text = F.col("record_value")
    lengths = deleted.select(F.collect_set(F.length("user_id"))).scalar()
    stretches = (records.withColumn("_n", F.explode(lengths)).where(F.col("_n") <= F.length(text))
                 .withColumn("_from", F.explode(F.sequence(F.lit(1), F.length(text) - F.col("_n") + 1)))
                 .withColumn("_stretch", F.substring(text, F.col("_from"), F.col("_n"))))
    gone = deleted.withColumnRenamed("user_id", "_user")
    return stretches.join(gone, (F.col("_stretch") == F.col("_user")) & (F.col("logged_at") <= F.col("deleted_at")),
                          "left_semi").select(*records.columns).distinct()


class StoredViews:
    """The decoded view log and its quarantine, kept so that shoppers can be erased from both."""

    def __init__(self, spark: SparkSession, root: str):
        quarantined = T.StructType([*schemas.RAW_RECORDS, T.StructField("reason", T.StringType())])
        # Views of one shopper share a bucket, so that a deletion rewrites few folders.
        self.views = ErasableLog(spark, f"{root}/views", schemas.PRODUCT_VIEWS, "user_id")
        self.quarantine = ErasableLog(spark, f"{root}/quarantine", quarantined, "log_offset", buckets=8)

    def add(self, records: DataFrame) -> None:
        """Store new raw view records, decoded where they can be."""
        self.views.append(distinct_records(raw.views_from_records(records)))
        self.quarantine.append(raw.quarantine(raw.checked_records(records, "product-views")))

    def erase(self, deleted: DataFrame) -> list[str]:
        """Erase the shoppers of ``deleted`` (user_id, deleted_at) from views of all earlier runs and the quarantine.

        Returns the folders that are no longer in use and can be removed. Erasing again changes nothing.
        """
        return (self.views.erase(lambda rows: views_of(deleted, rows))
                + self.quarantine.erase(lambda rows: mentions_of(deleted, rows)))


def erase_deleted_shoppers_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the view log, apply all deletions of the ``users`` topic, and return the views that are left."""
    ensure_utc(spark)
    records = tables.raw_records(spark, folder)
    stored = StoredViews(spark, scratch_folder(spark, "stored-views"))
    stored.add(records)
    stored.erase(deleted_shoppers(records))
    return stored.views.read()
