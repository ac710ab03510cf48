"""Scans of the landed logs, batch or streaming, always with declared schemas.

A landed log is a folder or file of Parquet rows that keep the log envelope
(partition, offset, record time). Column pruning and filter pushdown reach
the Parquet scan because every read names its schema and later steps select
only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewstream import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one landed log (``<folder>/<name>.parquet``)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def product_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_views")


def product_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_changes")


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shoppers")


def book_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_texts")


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_records")


def read_log_stream(spark: SparkSession, landing: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a landing folder that receives files of one log.

    New files are taken oldest first (``max_files_per_trigger`` per
    micro-batch when set), also from sub-folders, so a log landed as
    time-ordered files is consumed in arrival order.
    """
    reader = (spark.readStream.schema(schemas.TABLES[name]).option("latestFirst", "false")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def read_kafka_records(spark: SparkSession, servers: str, topics: str, streaming: bool = True,
                       options: dict | None = None) -> DataFrame:
    """Records of Kafka topics in the landed-log envelope of ``raw_records``:
    topic, partition_no, log_offset, logged_at, record_key, record_value.

    Needs the Kafka connector on the classpath. Values stay undecoded text, so
    the decoding jobs (``viewstream.plans.raw``) apply unchanged.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().selectExpr(
        "topic", "CAST(partition AS INT) AS partition_no", "offset AS log_offset",
        "timestamp AS logged_at", "CAST(key AS STRING) AS record_key", "CAST(value AS STRING) AS record_value")
