"""What the jobs leave where it is, and what they write."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from viewstream.functions.columns import SECOND
from viewstream.operators.sessions import bucket_summaries
from viewstream.operators.windows import tumbling_counts
from viewstream.plans.inputs import clean_views
from viewstream.sinks.versioned import BatchFolders, UpsertIndex, VersionedTable
from viewstream.streaming.seen import SeenRecords


@pytest.fixture
def unmeasured(spark):
    """No side of a join is taken as small because its test data are."""
    was = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", was)


def views_in_four_tasks(spark):
    """Views whose product names the task that reads them; offset 5 was delivered twice."""
    return spark.range(0, 40, 1, 4).unionByName(spark.range(5, 6, 1, 1)).select(
        F.timestamp_seconds("id").alias("logged_at"), F.lit(0).alias("partition_no"), F.col("id").alias("log_offset"),
        F.floor(F.col("id") / 10).cast("string").alias("product"), F.lit("u").alias("user_id"), F.timestamp_seconds("id").alias("viewed_at"))


def stay_in_their_task(rows) -> bool:
    """Whether no task holds views of two others, as it would after a shuffle. The copies may move."""
    found = rows.where("log_offset <> 5").groupBy(F.spark_partition_id()).agg(F.count_distinct("product").alias("n")).collect()
    return len(found) == 4 and all(r["n"] == 1 for r in found)


def test_clean_views_moves_only_copies(spark, unmeasured):
    cleaned = clean_views(views_in_four_tasks(spark))
    assert sorted(r["log_offset"] for r in cleaned.collect()) == list(range(40))
    assert stay_in_their_task(cleaned)


def test_new_records_of_a_batch_stay_where_they_are(spark, tmp_path, unmeasured):
    views = views_in_four_tasks(spark)
    seen = SeenRecords(spark, str(tmp_path / "seen"))
    seen.commit(0, views.where("log_offset BETWEEN 12 AND 17"))
    fresh = seen.fresh(views, 1)
    assert sorted(r["log_offset"] for r in fresh.collect()) == [k for k in range(40) if not 12 <= k <= 17]
    assert stay_in_their_task(fresh)


def test_windows_go_on_with_the_counts_they_have(spark):
    rows = spark.createDataFrame([("a", 0, 5), ("a", 60, 1), ("a", 300, 1), ("b", 299, 2)], "product string, t long, n long")
    got = tumbling_counts(rows.withColumn("event_time", F.timestamp_seconds("t")), ["product"], weight="n")
    assert {(r["product"], r["s"], r["count"]) for r in got.withColumn("s", F.unix_seconds("window_start")).collect()} == {
        ("a", 0, 6), ("a", 300, 1), ("b", 0, 2)}


def test_stored_results_are_packed_tightly(spark, tmp_path):
    rows = spark.range(3)
    BatchFolders(spark, f"{tmp_path}/a").write(0, rows)
    VersionedTable(spark, f"{tmp_path}/b", rows.schema).commit(0, rows)
    UpsertIndex(spark, f"{tmp_path}/c", ["id"], rows.schema).upsert(0, rows)
    files = [f for part in ("a/batch=0", "b/v=0", "c/v=0/*") for f in glob.glob(f"{tmp_path}/{part}/*.parquet")]
    assert len(files) >= 3 and all(".zstd." in f for f in files)


def test_only_views_of_frequent_keys_move_before_they_are_chained(spark, unmeasured):
    # Every product has one view, except for one with 400 of them within a minute. Few others are taken as frequent.
    views = spark.range(0, 8000, 1, 4).select(
        F.when(F.col("id") % 20 == 0, "often").otherwise(F.col("id").cast("string")).alias("product"), F.col("id").alias("log_offset"),
        F.timestamp_millis(F.col("id") * 5).alias("viewed_at"))
    summaries = bucket_summaries(views, ["product"], 60 * SECOND, "viewed_at")
    often = summaries.where("product = 'often'").collect()
    assert [(r["_start"], r["_end"], r["_last_offset"], r["_views"]) for r in often] == [(0, 7980 * 5000, 7980, 400)]
    parts = (summaries.where("product <> 'often'").groupBy(F.spark_partition_id().alias("part"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.floor(F.col("_last_offset") / 2000)).alias("tasks")).collect())
    assert sum(r["n"] for r in parts) == 7600
    assert sum(r["n"] for r in parts if r["tasks"] == 1) > 6000
