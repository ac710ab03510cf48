"""Batch jobs write to their sinks and can be rerun without changing them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewstream import jobs, schemas
from viewstream.plans import categories, publish, raw, words
from viewstream.session import scratch_folder
from viewstream.sinks.versioned import BatchFolders, UpsertIndex
from viewstream.sources import tables


@pytest.fixture()
def logs(folders):
    if "sf0.001" not in folders:
        pytest.skip("no sf0.001 tables")
    return folders["sf0.001"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_job_stages_and_upserts(spark, logs):
    target = scratch_folder(spark, "word-count-job")
    jobs.run_word_count(spark, logs, target)
    jobs.run_word_count(spark, logs, target)
    index = UpsertIndex(spark, f"{target}/index", ["word"])
    assert index.latest() == 1
    assert rows(index.read()) == rows(words.word_count(tables.book_texts(spark, logs)))


def test_view_archive_job_appends_once(spark, logs):
    target = scratch_folder(spark, "archive-job")
    jobs.run_view_archive(spark, logs, target)
    jobs.run_view_archive(spark, logs, target)
    archive = BatchFolders(spark, target).read()
    assert archive.count() == archive.select("doc_id").distinct().count()
    assert rows(archive) == rows(publish.view_archive(tables.product_views(spark, logs)))


def test_product_index_job_deletes(spark, logs):
    target = scratch_folder(spark, "product-index-job")
    jobs.run_product_index_from_raw(spark, logs, target)
    index = UpsertIndex(spark, target, ["record_key"]).read()
    assert rows(index) == rows(raw.product_index_from_raw(tables.raw_records(spark, logs)))


def test_category_count_job_and_decode_quarantine(spark, logs):
    target = scratch_folder(spark, "category-job")
    jobs.run_category_count(spark, logs, target)
    expected = categories.category_count(tables.product_views(spark, logs), tables.product_changes(spark, logs))
    assert rows(UpsertIndex(spark, target, ["category"]).read()) == rows(expected)
    decoded = scratch_folder(spark, "decode-job")
    jobs.run_decode_view_records(spark, logs, decoded)
    valid = spark.read.parquet(f"{decoded}/valid").count()
    bad = spark.read.parquet(f"{decoded}/quarantine").where(F.col("reason").isNotNull()).count()
    total = (tables.raw_records(spark, logs).where((F.col("topic") == "product-views")
                                                   & F.col("record_value").isNotNull())
             .select("partition_no", "log_offset").distinct().count())
    assert valid + bad == total


def test_publish_jobs_write_keyed_records(spark, logs):
    import json
    target = scratch_folder(spark, "publish-job")
    jobs.run_publish_products(spark, logs, target)
    written = spark.read.parquet(target)
    assert written.columns == ["key", "value"]
    rows = written.collect()
    assert all(set(json.loads(r["value"])) == {"id", "name", "category"} for r in rows)
    from viewstream.sinks.records import write_records
    as_json = scratch_folder(spark, "publish-json")
    write_records(written, as_json, fmt="json")
    assert sorted(tuple(r) for r in spark.read.schema("key string, value string").json(as_json).collect()) == \
        sorted(tuple(r) for r in rows)


def test_rerun_on_changed_logs_replaces_the_reports(spark):
    """Times and ids are made up: a product moves to another category and a session grows."""
    at = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    views = [(0, k, at + dt.timedelta(minutes=10 * k), "p", "u", at + dt.timedelta(minutes=10 * k)) for k in range(2)]
    changes = [("p", 0, k, at, ("p", "P", c)) for k, c in enumerate("XZ")]
    counted, unique, published = (scratch_folder(spark, f"rerun-{k}") for k in range(3))
    for n in (1, 2):
        logs = scratch_folder(spark, "rerun-logs")
        spark.createDataFrame(views[:n], schemas.PRODUCT_VIEWS).write.parquet(f"{logs}/product_views.parquet")
        spark.createDataFrame(changes[:n], schemas.PRODUCT_CHANGES).write.parquet(f"{logs}/product_changes.parquet")
        jobs.run_category_count(spark, logs, counted)
        jobs.run_category_top_products(spark, logs, f"{counted}-boards")
        jobs.run_unique_product_views(spark, logs, unique)
        jobs.run_publish_views(spark, logs, published)
        assert rows(UpsertIndex(spark, counted, ["category"]).read()) == [("XZ"[n - 1], n)]
        assert [r["category"] for r in UpsertIndex(spark, f"{counted}-boards", ["category"]).read().collect()] == ["XZ"[n - 1]]
        assert UpsertIndex(spark, unique, ["product", "user_id", "viewed_at"]).read().count() == 1
    assert spark.read.parquet(published).count() == 3
