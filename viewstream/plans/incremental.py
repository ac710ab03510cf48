"""Scheduled batch runs that fold one day of a log at a time into a stored table.

Each run takes the records whose ``logged_at`` falls on one UTC date (a
time-range filter that reaches the Parquet scan), merges its result into the
stored table, and writes the merged table as a new version next to the old
one, never over the version it read. A marker then records the run with the
greatest offset seen per log partition. A date can be run again at any time:
only records above their partition's recorded maximum are taken, so a rerun
adds what was logged since and a repeated delivery adds nothing. Each
partition's files must land in offset order; partitions may lag behind others.

All state lives under one folder, written and read with Spark, so it can sit
on any shared file system.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstream.functions.columns import micros, utc_date
from viewstream.operators.records import after_offsets
from viewstream.operators.sessions import SUMMARY, bucket_summaries, chain
from viewstream.plans.categories import category_totals
from viewstream.plans.inputs import product_view_counts
from viewstream.plans.sessions import PAIR, SESSION_GAP_US
from viewstream.plans.words import word_count
from viewstream.session import ensure_utc, scratch_folder
from viewstream.sources import tables

MARKER_SCHEMA = T.StructType([
    T.StructField("slice", T.DateType()),
    T.StructField("run", T.IntegerType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("max_offset", T.LongType()),
])


STORED_SESSION = ("user_id string, product string, _start long, _end long, _last_offset long, _last_viewed_at timestamp, "
                  "_views long")
# Files that the sessions of one date are spread over, at most.
FILES = 32


class SliceStore:
    """Versioned stored table plus the markers of the slices folded into it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MARKER_SCHEMA).parquet(f"{self.root}/markers")
        except AnalysisException:
            return None

    def done(self) -> tuple[set[dt.date], int, dict[int, int]]:
        """Done slices, the last run number and the greatest offset per partition.
        The markers hold one row per slice and partition, so this is small."""
        markers = self._markers()
        if markers is None:
            return set(), -1, {}
        rows = markers.groupBy("slice").agg(F.max("run").alias("run")).collect()
        offsets = markers.groupBy("partition_no").agg(F.max("max_offset").alias("m")).collect()
        return ({r["slice"] for r in rows}, max((r["run"] for r in rows), default=-1),
                {r["partition_no"]: r["m"] for r in offsets if r["partition_no"] is not None})

    def current(self) -> DataFrame | None:
        _, run, _ = self.done()
        if run < 0:
            return None
        return self.spark.read.parquet(f"{self.root}/table/run={run}")

    def merge(self, run: int, part: DataFrame, fold: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Write the table of ``run``: the current one with ``part`` folded in."""
        fold(self.current(), part).write.mode("overwrite").parquet(f"{self.root}/table/run={run}")

    def commit(self, slice_date: dt.date, run: int, offsets: DataFrame) -> None:
        (offsets.select(F.lit(slice_date).alias("slice"), F.lit(run).alias("run"),
                        "partition_no", "max_offset")
         .write.mode("append").parquet(f"{self.root}/markers"))


class SessionStore(SliceStore):
    """Sessions in one folder for each UTC date on which they end.

    A run reads and rewrites only the dates that its views can reach: those whose sessions begin before the
    views end and end after the views begin, give or take the session gap. A small table for each run says
    which run holds each date, and when the first session there begins.
    """

    def __init__(self, spark: SparkSession, root: str, gap_us: int = SESSION_GAP_US):
        super().__init__(spark, root)
        self.gap_us = gap_us

    def _dates(self) -> dict[dt.date, tuple[int, dt.date]]:
        """For each date, the run that holds it and the date on which its first session begins."""
        _, run, _ = self.done()
        if run < 0:
            return {}
        rows = self.spark.read.schema("day date, run int, first date").parquet(f"{self.root}/dates/run={run}").collect()
        return {r["day"]: (r["run"], r["first"]) for r in rows}

    def _read(self, dates: dict[dt.date, tuple[int, dt.date]]) -> DataFrame | None:
        paths = [f"{self.root}/table/run={run}/day={day}" for day, (run, _) in sorted(dates.items())]
        return self.spark.read.schema(STORED_SESSION).parquet(*paths) if paths else None

    def current(self) -> DataFrame | None:
        return self._read(self._dates())

    def merge(self, run: int, part: DataFrame, fold: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        dates, at = self._dates(), micros("viewed_at")
        reach = (part.where("product IS NOT NULL AND user_id IS NOT NULL AND viewed_at IS NOT NULL")
                 .select(utc_date(F.timestamp_micros(at - self.gap_us)).alias("low"),
                         utc_date(F.timestamp_micros(at + self.gap_us)).alias("high")).distinct().collect())  # a few for each date
        touched = {day: held for day, held in dates.items() if any(r["low"] <= day and held[1] <= r["high"] for r in reach)}
        path = f"{self.root}/table/run={run}"
        (fold(self._read(touched), part).withColumn("day", utc_date(F.timestamp_micros("_end"))).repartition("day", F.pmod(
            F.xxhash64(*PAIR), F.lit(FILES))).write.mode("overwrite").partitionBy("day").parquet(path))
        written = [(day, held[0], held[1]) for day, held in dates.items() if day not in touched]
        if reach:
            new = (self.spark.read.schema("_start long, day date").parquet(path).groupBy("day")
                   .agg(utc_date(F.timestamp_micros(F.min("_start"))).alias("first")).collect())
            written += [(r["day"], run, r["first"]) for r in new]
        (self.spark.createDataFrame(written, "day date, run int, first date").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/dates/run={run}"))


def log_dates(log: DataFrame) -> list[dt.date]:
    """The UTC dates of ``logged_at`` in a log, oldest first (one row per day)."""
    days = log.select(utc_date("logged_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in days if r["d"] is not None]


def day_slice(log: DataFrame, day: dt.date) -> DataFrame:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return log.where((F.col("logged_at") >= F.lit(start)) & (F.col("logged_at") < F.lit(end)))


def run_slice(store: SliceStore, log: DataFrame, day: dt.date,
              fold: Callable[[DataFrame | None, DataFrame], DataFrame]) -> bool:
    """Fold the new records of one day of ``log`` into the store; False when there are none."""
    _, last_run, offsets = store.done()
    part = after_offsets(day_slice(log, day), offsets)
    reached = part.groupBy("partition_no").agg(F.max("log_offset").alias("max_offset")).collect()  # one row per partition
    if not reached:
        return False
    store.merge(last_run + 1, part, fold)
    store.commit(day, last_run + 1, store.spark.createDataFrame(reached, "partition_no int, max_offset long"))
    return True


def run_all_slices(store: SliceStore, log: DataFrame,
                   fold: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """One run per date that has new records, oldest first."""
    for day in log_dates(after_offsets(log, store.done()[2])):
        run_slice(store, log, day, fold)
    return store.current()


def _add_counts(key: str, value: str):
    def fold(stored: DataFrame | None, slice_counts: DataFrame) -> DataFrame:
        if stored is None:
            return slice_counts
        return (stored.unionByName(slice_counts).groupBy(key)
                .agg(F.sum(value).cast("bigint").alias(value)))
    return fold


def product_count_fold():
    """Fold of a view slice into all-time views per product."""
    add = _add_counts("product", "views")

    def fold(stored: DataFrame | None, views: DataFrame) -> DataFrame:
        return add(stored, product_view_counts(views))
    return fold


def word_count_fold():
    add = _add_counts("word", "count")

    def fold(stored: DataFrame | None, books: DataFrame) -> DataFrame:
        return add(stored, word_count(books))
    return fold


def session_fold(gap_us: int = SESSION_GAP_US):
    """Fold of a view slice into stored session summaries.

    Only pairs that have views in the slice are re-chained: their stored
    sessions are merged with the slice's bucket summaries, so a late view
    that bridges two stored sessions merges them, and sessions of all other
    pairs are carried over unchanged.
    """
    def fold(stored: DataFrame | None, views: DataFrame) -> DataFrame:
        pairs = (views.where(F.col("product").isNotNull() & F.col("user_id").isNotNull()
                             & F.col("viewed_at").isNotNull())
                 .withColumn("event_time", F.date_trunc("millisecond", "viewed_at")))
        fresh = bucket_summaries(pairs, PAIR, gap_us)
        if stored is None:
            return chain(fresh, PAIR, gap_us)
        touched = fresh.select(*PAIR).distinct()
        carried = stored.join(touched, PAIR, "left_anti")
        reopened = stored.join(touched, PAIR, "left_semi").select(*PAIR, *SUMMARY)
        return carried.unionByName(chain(reopened.unionByName(fresh.select(*PAIR, *SUMMARY)), PAIR, gap_us))
    return fold


def category_count_incremental(spark: SparkSession, views: DataFrame, changes: DataFrame,
                               root: str) -> DataFrame:
    """Views per category. The store keeps them per product, so that all views of a
    product follow it to a new category, whenever they were counted."""
    counts = run_all_slices(SliceStore(spark, root), views, product_count_fold())
    return category_totals(counts, changes)


def word_count_incremental(spark: SparkSession, books: DataFrame, root: str) -> DataFrame:
    return run_all_slices(SliceStore(spark, root), books, word_count_fold())


def unique_product_views_incremental(spark: SparkSession, views: DataFrame, root: str,
                                     gap_us: int = SESSION_GAP_US) -> DataFrame:
    sessions = run_all_slices(SessionStore(spark, root, gap_us), views, session_fold(gap_us))
    return sessions.select("product", "user_id", F.col("_last_viewed_at").alias("viewed_at"))


def _rerun_last(store: SliceStore, log: DataFrame, fold) -> None:
    """Run the newest slice again, as a retried schedule would; it adds nothing."""
    dates = log_dates(log)
    if dates:
        run_slice(store, log, dates[-1], fold)


def category_count_incremental_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    views, changes = tables.product_views(spark, folder), tables.product_changes(spark, folder)
    root = scratch_folder(spark, "category_count_incremental")
    category_count_incremental(spark, views, changes, root)
    _rerun_last(SliceStore(spark, root), views, product_count_fold())
    return category_totals(SliceStore(spark, root).current(), changes)


def word_count_incremental_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    books = tables.book_texts(spark, folder)
    root = scratch_folder(spark, "word_count_incremental")
    word_count_incremental(spark, books, root)
    _rerun_last(SliceStore(spark, root), books, word_count_fold())
    return SliceStore(spark, root).current()


def unique_product_views_incremental_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    views = tables.product_views(spark, folder)
    root = scratch_folder(spark, "unique_product_views_incremental")
    unique_product_views_incremental(spark, views, root)
    _rerun_last(SessionStore(spark, root), views, session_fold())
    return (SessionStore(spark, root).current()
            .select("product", "user_id", F.col("_last_viewed_at").alias("viewed_at")))

