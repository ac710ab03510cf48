"""Laws that tie the encoders to the decoders and the documents to the reports."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from viewstream import schemas
from viewstream.plans import categories, publish, raw
from viewstream.sources import tables


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture()
def logs(folders):
    if "odd" not in folders:
        pytest.skip("no odd tables")
    return folders["odd"]


def test_published_views_decode_back(spark, logs):
    views = tables.product_views(spark, logs)
    published = publish.publish_views(views).withColumn("_id", F.monotonically_increasing_id())
    as_raw = published.select(F.lit("product-views").alias("topic"), F.lit(0).alias("partition_no"),
                              F.col("_id").alias("log_offset"), F.col("record_time").alias("logged_at"),
                              F.col("key").alias("record_key"), F.col("value").alias("record_value"))
    decoded = raw.decode_view_records(as_raw.select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.RAW_RECORDS.fields]))
    got = ordered(tuple(r) for r in decoded.select("product", "user_id", "viewed_at").collect())
    expected = (views.select("partition_no", "log_offset", "product", "user_id",
                             F.date_trunc("millisecond", "viewed_at").alias("viewed_at")).distinct()
                .select("product", "user_id", "viewed_at"))
    assert got == ordered(tuple(r) for r in expected.collect())


def test_category_documents_decode_to_counts(spark, logs):
    views, changes = tables.product_views(spark, logs), tables.product_changes(spark, logs)
    docs = categories.category_count_documents(views, changes).collect()
    decoded = {json.loads(r["value"])["category"]: json.loads(r["value"])["count"] for r in docs}
    assert all(json.loads(r["value"])["category"] == r["key"] for r in docs)
    assert decoded == {r["category"]: r["count"] for r in categories.category_count(views, changes).collect()}


def test_published_products_keep_text_byte_for_byte(spark, logs):
    changes = tables.product_changes(spark, logs)
    values = {r["key"]: json.loads(r["value"]) for r in publish.publish_products(changes).collect()}
    current = {r["product_id"]: r for r in categories.current_catalog(changes).collect()}
    assert set(values) == set(current)
    assert all(values[k]["category"] == current[k]["category"] and values[k]["name"] == current[k]["name"]
               for k in values)


def test_row_level_view_decoding_matches_record_decoding(spark, logs):
    records = tables.raw_records(spark, logs)
    cols = ["partition_no", "log_offset", "product", "user_id", "viewed_at"]
    rows = raw.views_from_records(records).select(*cols).distinct()
    assert ordered(tuple(r) for r in rows.collect()) == \
        ordered(tuple(r) for r in raw.decode_view_records(records).select(*cols).collect())
