"""Decoding of raw landed records into typed tables, with a quarantine.

Each topic's JSON values are checked strictly (see
``viewstream.functions.json_checks``). Valid records become typed rows,
undecodable ones go unchanged, with a reason, to a quarantine table, and in
strict mode the first undecodable record fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions import json_checks as J
from viewstream.operators.records import distinct_records, latest_by_key
from viewstream.schemas import RAW_RECORD_KEY
from viewstream.session import ensure_utc
from viewstream.sources import tables

RAW_COLUMNS = ["topic", "partition_no", "log_offset", "logged_at", "record_key", "record_value"]

# Reference SQL (DuckDB): the same checks with DuckDB's JSON functions.
RAW_CTE = """raw AS (SELECT DISTINCT ON (topic, partition_no, log_offset) *,
                     regexp_replace(record_value, '^\\s+|\\s+$', '', 'g') AS txt
              FROM raw_records)"""


def _reason_sql(schema: dict[str, str]) -> str:
    keys = ", ".join(f"'{k}'" for k in schema)
    bad = []
    for name, kind in schema.items():
        t = f"json_type(txt, '$.{name}')"
        if kind == J.STRING:
            bad.append(f"coalesce({t} NOT IN ('VARCHAR', 'NULL'), false)")
        elif kind == J.INTEGER:
            bad.append(f"coalesce({t} NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)"
                       f" OR coalesce(TRY_CAST(json_extract(txt, '$.{name}') AS INTEGER) IS NULL"
                       f" AND {t} IN ('BIGINT', 'UBIGINT'), false)")
        else:
            s = f"json_extract_string(txt, '$.{name}')"
            bad.append(f"coalesce({t} NOT IN ('VARCHAR', 'NULL'), false)"
                       f" OR coalesce({t} = 'VARCHAR' AND (NOT regexp_matches({s}, "
                       f"'{J.ISO_DATE_TIME}') OR TRY_CAST({s} AS TIMESTAMPTZ) IS NULL), false)")
    return f"""CASE WHEN record_value IS NULL THEN NULL
       WHEN NOT coalesce(json_valid(txt), false) OR NOT starts_with(txt, '{{') OR NOT ends_with(txt, '}}')
            OR json_type(txt) <> 'OBJECT' THEN 'malformed'
       WHEN len(list_filter(json_keys(txt), lambda k: k NOT IN ({keys}))) > 0 THEN 'unknown_field'
       WHEN {' OR '.join(bad)} THEN 'bad_type' END"""


QUARANTINE_REPORT_SQL = f"""
WITH {RAW_CTE},
checked AS (SELECT topic, CASE
  WHEN topic = 'product-views' THEN {_reason_sql(J.TOPIC_SCHEMAS['product-views'])}
  WHEN topic = 'products' THEN {_reason_sql(J.TOPIC_SCHEMAS['products'])}
  WHEN topic = 'users' THEN {_reason_sql(J.TOPIC_SCHEMAS['users'])} END AS reason FROM raw)
SELECT topic, reason, count(*) AS records FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

DECODE_VIEW_RECORDS_SQL = f"""
WITH {RAW_CTE},
checked AS (SELECT *, {_reason_sql(J.TOPIC_SCHEMAS['product-views'])} AS reason
            FROM raw WHERE topic = 'product-views' AND record_value IS NOT NULL)
SELECT partition_no, log_offset, record_key,
       json_extract_string(txt, '$.product') AS product, json_extract_string(txt, '$.user') AS user_id,
       CAST(json_extract_string(txt, '$.time') AS TIMESTAMPTZ) AS viewed_at
FROM checked WHERE reason IS NULL
"""

DECODE_PRODUCT_RECORDS_SQL = f"""
WITH {RAW_CTE},
checked AS (SELECT *, {_reason_sql(J.TOPIC_SCHEMAS['products'])} AS reason
            FROM raw WHERE topic = 'products')
SELECT partition_no, log_offset, record_key, logged_at, record_value IS NULL AS deleted,
       json_extract_string(txt, '$.id') AS id, json_extract_string(txt, '$.name') AS name,
       json_extract_string(txt, '$.category') AS category
FROM checked WHERE reason IS NULL
"""

DECODE_USER_RECORDS_SQL = f"""
WITH {RAW_CTE},
checked AS (SELECT *, {_reason_sql(J.TOPIC_SCHEMAS['users'])} AS reason
            FROM raw WHERE topic = 'users')
SELECT partition_no, log_offset, record_key, logged_at, record_value IS NULL AS deleted,
       json_extract_string(txt, '$.id') AS id, json_extract_string(txt, '$.name') AS name,
       json_extract_string(txt, '$.country') AS country, json_extract_string(txt, '$.city') AS city,
       CAST(json_extract(txt, '$.age') AS INTEGER) AS age
FROM checked WHERE reason IS NULL
"""

PRODUCT_INDEX_FROM_RAW_SQL = f"""
WITH {RAW_CTE},
checked AS (SELECT *, {_reason_sql(J.TOPIC_SCHEMAS['products'])} AS reason
            FROM raw WHERE topic = 'products' AND record_key IS NOT NULL),
latest AS (SELECT * FROM checked WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1)
SELECT record_key, json_extract_string(txt, '$.id') AS id, json_extract_string(txt, '$.name') AS name,
       json_extract_string(txt, '$.category') AS category
FROM latest WHERE record_value IS NOT NULL
"""

CATEGORY_COUNT_FROM_RAW_SQL = f"""
WITH {RAW_CTE},
products AS (SELECT *, {_reason_sql(J.TOPIC_SCHEMAS['products'])} AS reason
             FROM raw WHERE topic = 'products' AND record_key IS NOT NULL),
catalog AS (SELECT record_key, json_extract_string(txt, '$.category') AS category
            FROM (SELECT * FROM products WHERE reason IS NULL
                  QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1)
            WHERE record_value IS NOT NULL),
views AS (SELECT json_extract_string(txt, '$.product') AS product
          FROM (SELECT *, {_reason_sql(J.TOPIC_SCHEMAS['product-views'])} AS reason
                FROM raw WHERE topic = 'product-views' AND record_value IS NOT NULL)
          WHERE reason IS NULL)
SELECT category, count(*) AS count
FROM views JOIN catalog ON product = record_key
WHERE category IS NOT NULL
GROUP BY category
"""

TOPIC_OFFSET_SUMMARY_SQL = """
WITH per_record AS (
  SELECT topic, partition_no, log_offset, count(*) AS copies, min(logged_at) AS logged_at,
         bool_or(record_value IS NULL) AS null_value, bool_or(record_key IS NULL) AS null_key
  FROM raw_records GROUP BY ALL)
SELECT topic, partition_no, count(*) AS records, sum(copies) AS rows,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       count(*) FILTER (WHERE null_value) AS null_values, count(*) FILTER (WHERE null_key) AS null_keys
FROM per_record GROUP BY ALL
"""


def checked_records(raw: DataFrame, topic: str) -> DataFrame:
    """Distinct records of one topic with their parsed value (``_v``) and
    ``reason`` (null when the value is valid or null)."""
    schema = J.TOPIC_SCHEMAS[topic]
    records = distinct_records(raw.where(F.col("topic") == F.lit(topic)), RAW_RECORD_KEY,
                               columns=RAW_COLUMNS)
    return (J.with_parsed(records)
            .withColumn("reason", J.failure_reason(F.col("record_value"), schema, F.col("_txt"), F.col("_v"))))


def _valid(checked: DataFrame, strict: bool) -> DataFrame:
    if strict:
        ok = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("undecodable record "), F.col("topic"), F.lit("+"), F.col("partition_no").cast("string"),
            F.lit("+"), F.col("log_offset").cast("string"), F.lit(": "), F.col("reason"))))
        return checked.where(ok)
    return checked.where(F.col("reason").isNull())


def quarantine(checked: DataFrame) -> DataFrame:
    """Undecodable records, unchanged, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def decode_view_records(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed views from valid ``product-views`` records; null values are skipped.
    Columns: partition_no, log_offset, record_key, product, user_id, viewed_at."""
    checked = checked_records(raw, "product-views").where(F.col("record_value").isNotNull())
    v = F.col("_v")
    return (_valid(checked, strict)
            .select("partition_no", "log_offset", "record_key",
                    J.string_field(v, "product").alias("product"),
                    J.string_field(v, "user").alias("user_id"),
                    J.parse_time(J.time_text(v, "time")).alias("viewed_at")))


def decode_product_records(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed product changes from valid or null ``products`` records."""
    v = F.col("_v")
    return (_valid(checked_records(raw, "products"), strict)
            .select("partition_no", "log_offset", "record_key", "logged_at",
                    F.col("record_value").isNull().alias("deleted"),
                    *[J.string_field(v, f).alias(f) for f in ("id", "name", "category")]))


def decode_user_records(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed shopper changes from valid or null ``users`` records."""
    v = F.col("_v")
    return (_valid(checked_records(raw, "users"), strict)
            .select("partition_no", "log_offset", "record_key", "logged_at",
                    F.col("record_value").isNull().alias("deleted"),
                    *[J.string_field(v, f).alias(f) for f in ("id", "name", "country", "city")],
                    J.int_field(v, "age").alias("age")))


def views_from_records(raw: DataFrame) -> DataFrame:
    """Typed view rows (the ``product_views`` layout) from raw view records,
    row by row: valid ``product-views`` values become product, user_id and
    viewed_at, the record time becomes ``logged_at``; null and undecodable
    values are left out. No de-duplication, so it also runs on a stream; the
    view jobs remove repeated deliveries themselves."""
    parsed = J.with_parsed(raw.where((F.col("topic") == F.lit("product-views"))
                                     & F.col("record_value").isNotNull()))
    schema = J.TOPIC_SCHEMAS["product-views"]
    v = F.col("_v")
    return (parsed.where(J.failure_reason(F.col("record_value"), schema, F.col("_txt"), v).isNull())
            .select("partition_no", "log_offset", "logged_at",
                    J.string_field(v, "product").alias("product"),
                    J.string_field(v, "user").alias("user_id"),
                    J.parse_time(J.time_text(v, "time")).alias("viewed_at")))


def quarantined_records(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Undecodable records of all three topics, unchanged (``columns``), with the reason."""
    records = distinct_records(raw.where(F.col("topic").isin(*J.TOPIC_SCHEMAS)), RAW_RECORD_KEY,
                               columns=columns)
    checked = J.with_parsed(records).withColumn(
        "reason", J.topic_failure_reason(F.col("topic"), F.col("record_value"), F.col("_txt"), F.col("_v")))
    return checked.where(F.col("reason").isNotNull()).select(*columns, "reason")


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Undecodable records per topic and reason: topic, reason, records."""
    narrow = quarantined_records(raw, ["topic", "partition_no", "log_offset", "record_value"])
    return narrow.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def topic_offset_summary(raw: DataFrame) -> DataFrame:
    """What the landed log holds per topic and partition: distinct records,
    delivered rows, offset and time ranges, deletes and null keys."""
    per_record = (raw.groupBy("topic", "partition_no", "log_offset")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.min("logged_at").alias("logged_at"),
                       F.max(F.col("record_value").isNull().cast("int")).alias("null_value"),
                       F.max(F.col("record_key").isNull().cast("int")).alias("null_key")))
    return (per_record.groupBy("topic", "partition_no")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("copies").cast("bigint").alias("rows"),
                 F.min("log_offset").alias("min_offset"),
                 F.max("log_offset").alias("max_offset"),
                 F.min("logged_at").alias("first_logged_at"),
                 F.max("logged_at").alias("last_logged_at"),
                 F.sum("null_value").cast("bigint").alias("null_values"),
                 F.sum("null_key").cast("bigint").alias("null_keys")))


def product_index_from_raw(raw: DataFrame) -> DataFrame:
    """Keyed product index: per record key the greatest-offset decodable record
    decides; a null value deletes the key. Columns: record_key, id, name, category."""
    decoded = decode_product_records(raw).where(F.col("record_key").isNotNull())
    latest = latest_by_key(decoded, "record_key", "log_offset", ["deleted", "id", "name", "category"])
    return latest.where(~F.col("deleted")).select("record_key", "id", "name", "category")


def category_count_from_raw(raw: DataFrame) -> DataFrame:
    """Views per category computed end to end from the raw landed log."""
    catalog = product_index_from_raw(raw).where(F.col("category").isNotNull())
    counts = (decode_view_records(raw).where(F.col("product").isNotNull())
              .groupBy("product").agg(F.count(F.lit(1)).alias("views")))
    return (counts.join(catalog, counts["product"] == catalog["record_key"])
            .groupBy("category").agg(F.sum("views").cast("bigint").alias("count")))


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.raw_records(spark, folder)


def decode_view_records_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return decode_view_records(_raw(spark, folder))


def decode_product_records_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return decode_product_records(_raw(spark, folder))


def decode_user_records_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return decode_user_records(_raw(spark, folder))


def quarantine_report_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_report(_raw(spark, folder))


def topic_offset_summary_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return topic_offset_summary(_raw(spark, folder))


def product_index_from_raw_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return product_index_from_raw(_raw(spark, folder))


def category_count_from_raw_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return category_count_from_raw(_raw(spark, folder))
