"""Declared schemas of the landed logs and of the wire records.

Every read uses one of these, so a job never infers types from data.
"""

from pyspark.sql import types as T

PRODUCT_VIEWS = T.StructType([
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("product", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("viewed_at", T.TimestampType()),
])

PRODUCT_VALUE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
])

PRODUCT_CHANGES = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("product", PRODUCT_VALUE),
])

SHOPPERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

BOOK_TEXTS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("contents", T.StringType()),
])

RAW_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("record_value", T.StringType()),
])

TABLES = {
    "product_views": PRODUCT_VIEWS,
    "product_changes": PRODUCT_CHANGES,
    "shoppers": SHOPPERS,
    "book_texts": BOOK_TEXTS,
    "raw_records": RAW_RECORDS,
}

# Record identity: rows equal in these columns are deliveries of one record.
RECORD_KEY = ["partition_no", "log_offset"]
RAW_RECORD_KEY = ["topic", "partition_no", "log_offset"]

TOP_PRODUCT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("views", T.LongType()),
])
