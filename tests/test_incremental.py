"""Daily runs fold each day of a log into a stored table; reruns add nothing.

Ids, texts and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import oracle
from viewstream import schemas
from viewstream.plans import categories, incremental, sessions, words
from viewstream.session import scratch_folder

UTC = dt.timezone.utc


def day(d: int, hh: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, d, hh, tzinfo=UTC)


def test_copy_in_a_later_slice_counts_once(spark):
    # Record (0, 1) is delivered again on the next day with a later record time.
    rows = [("t1", 0, 1, day(1), "a b"), ("t2", 0, 2, day(1, 13), "b"), ("t1", 0, 1, day(2), "a b"),
            ("t3", 0, 3, day(2, 14), "c")]
    books = spark.createDataFrame(rows, schemas.BOOK_TEXTS)
    root = scratch_folder(spark, "word-slices-test")
    result = incremental.word_count_incremental(spark, books, root)
    assert sorted(tuple(r) for r in result.collect()) == [("a", 1), ("b", 2), ("c", 1)]
    store = incremental.SliceStore(spark, root)
    assert not incremental.run_slice(store, books, dt.date(2024, 1, 2), incremental.word_count_fold())
    assert store.done()[1] == 1


def test_late_view_merges_sessions_across_slices(spark):
    rows = [(0, 0, day(1, 0), "p", "u", day(1, 0)),
            (0, 1, day(1, 0).replace(minute=30), "p", "u", day(1, 0).replace(minute=30)),
            # Arrives the next day and bridges the two sessions of day one.
            (0, 2, day(2, 1), "p", "u", day(1, 0).replace(minute=15))]
    views = spark.createDataFrame(rows, schemas.PRODUCT_VIEWS)
    root = scratch_folder(spark, "session-slices-test")
    got = incremental.unique_product_views_incremental(spark, views, root).collect()
    assert [(r["product"], r["viewed_at"].replace(tzinfo=UTC)) for r in got] == [("p", day(1, 0).replace(minute=15))]


def test_a_growing_day_and_a_moved_product_equal_the_batch_result(spark):
    def product(offset, category):
        return ("p", 0, offset, day(1), ("p", "P", category))

    rows = [(0, 0, day(1, 9), "p", "u", day(1, 9)), (0, 1, day(2, 9), "p", "u", day(2, 9))]
    # Logged later on a date that was already run, once in a partition that lags behind.
    later = [(0, 2, day(2, 20), "p", "u", day(2, 20)), (1, 0, day(1, 8), "q", "u", day(1, 8))]
    root = scratch_folder(spark, "growing-day-test")
    first = spark.createDataFrame([product(0, "X")], schemas.PRODUCT_CHANGES)
    moved = spark.createDataFrame([product(0, "X"), product(1, "Z"), ("q", 1, 0, day(1), ("q", "Q", "X"))],
                                  schemas.PRODUCT_CHANGES)
    runs = [(rows, first, [("X", 2)]), (rows + later, moved, [("X", 1), ("Z", 3)]), (rows + later, moved, [("X", 1), ("Z", 3)])]
    for views, changes, expected in runs:
        got = incremental.category_count_incremental(spark, spark.createDataFrame(views, schemas.PRODUCT_VIEWS), changes, root)
        assert sorted(tuple(r) for r in got.collect()) == expected
    assert incremental.SliceStore(spark, root).done()[1] == 3


@pytest.mark.parametrize("name", ["word_count_incremental", "category_count_incremental",
                                  "unique_product_views_incremental"])
def test_incremental_equals_batch(spark, folders, name):
    folder = folders.get("sf0.001")
    if folder is None:
        pytest.skip("no sf0.001 tables")
    sql = {"word_count_incremental": words.WORD_COUNT_SQL,
           "category_count_incremental": categories.CATEGORY_COUNT_SQL,
           "unique_product_views_incremental": sessions.UNIQUE_PRODUCT_VIEWS_SQL}[name]
    df = getattr(incremental, f"{name}_from_logs")(spark, folder)
    problem = oracle.diff(df, folder, sql)
    assert problem is None, problem


def test_daily_runs_rewrite_only_the_dates_they_reach(spark):
    """Made-up views: one a day, then a late one that joins two sessions around a midnight."""
    root = scratch_folder(spark, "dated-sessions")
    store = incremental.SessionStore(spark, root)
    start = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)

    def at(day: int, minutes: int = 0) -> dt.datetime:
        return start + dt.timedelta(days=day, minutes=minutes)

    midnight = 12 * 60
    views = [(at(day), at(day)) for day in range(5)] + [(at(1, midnight - 9), at(1, midnight - 9)), (at(2), at(1, midnight + 9))]
    late = [(at(5), at(5)), (at(5, 1), at(1, midnight))]
    log = spark.createDataFrame([(0, k, logged, "p", "u", viewed) for k, (logged, viewed) in enumerate(sorted(views) + late)],
                                schemas.PRODUCT_VIEWS)
    before = incremental.unique_product_views_incremental(spark, log.where(F.col("log_offset") < len(views)), root)
    assert before.count() == 7
    got = incremental.unique_product_views_incremental(spark, log, root)
    assert sorted(got.collect(), key=str) == sorted(sessions.unique_product_views(log).select(got.columns).collect(), key=str)
    assert got.count() == 7
    held = store._dates()
    last = max(run for run, _ in held.values())
    days = {(day - start.date()).days for day, (run, _) in held.items() if run == last}
    assert days == {1, 2, 5}
