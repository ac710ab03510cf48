"""Hand-built rows for the corner cases of each job.

All ids, texts and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewstream import schemas
from viewstream.functions.columns import DAY
from viewstream.functions import json_checks
from viewstream.plans import categories, leaderboards, raw, sessions, windows, words
from viewstream.plans.leaderboards import update_board

UTC = dt.timezone.utc


def t(hh: int, mm: int = 0, ss: int = 0, us: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, hh, mm, ss, us, tzinfo=UTC)


def books(spark, texts):
    rows = [(f"b{i}", 0, i, t(0, 0, i), text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.BOOK_TEXTS)


def views_df(spark, rows):
    """rows: (partition_no, log_offset, product, user_id, viewed_at[, logged_at]);
    logged_at defaults to viewed_at."""
    full = []
    for row in rows:
        partition, offset, product, user, viewed = row[:5]
        logged = row[5] if len(row) > 5 else viewed
        full.append((partition, offset, logged, product, user, viewed))
    return spark.createDataFrame(full, schemas.PRODUCT_VIEWS)


def changes_df(spark, rows):
    """rows: (product_id, log_offset, changed_at, (id, name, category) or None)."""
    return spark.createDataFrame([(pid, 0, off, at, val) for pid, off, at, val in rows], schemas.PRODUCT_CHANGES)


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("text,expected,with_empty", [
    ("The cat, the cat.", ["The", "cat", "the", "cat"], ["The", "cat", "the", "cat"]),
    (" a b", ["a", "b"], ["", "a", "b"]),
    ("", [], [""]),
    ("...", [], []),
    ("\n", [], []),
    ("don't a_b 4x", ["don", "t", "a_b", "4x"], ["don", "t", "a_b", "4x"]),
    ("café über", ["caf", "ber"], ["caf", "ber"]),
])
def test_tokens(spark, text, expected, with_empty):
    got = {r["word"]: r["count"] for r in words.word_count(books(spark, [text])).collect()}
    assert got == {w: expected.count(w) for w in expected}
    got_empty = {r["word"]: r["count"] for r in words.word_count(books(spark, [text]), keep_empty=True).collect()}
    assert got_empty == {w: with_empty.count(w) for w in with_empty}


def test_books_copies_count_once_and_null_skipped(spark):
    rows = [("a", 0, 1, t(0), "x y"), ("a", 0, 1, t(0), "x y"), ("a", 0, 2, t(1), "x"),
            (None, 0, 3, t(2), "x"), ("c", 0, 4, t(3), None)]
    got = {r["word"]: r["count"] for r in words.word_count(spark.createDataFrame(rows, schemas.BOOK_TEXTS)).collect()}
    assert got == {"x": 2, "y": 1}


def test_latest_and_asof_category(spark):
    changes = changes_df(spark, [("p1", 0, t(0, 0), ("p1", "n1", "Books")),
                                 ("p1", 1, t(0, 10), ("p1", "n1", "Toys")),
                                 ("p2", 2, t(0, 20), ("p2", "n2", "Toys"))])
    views = views_df(spark, [(0, 0, "p1", "u", t(0, 5)), (0, 1, "p1", "u", t(0, 10)),
                             (0, 2, "p2", "u", t(0, 15)), (0, 3, "p2", "u", t(0, 25)),
                             (0, 4, "p9", "u", t(0, 30))])
    assert as_set(categories.category_count(views, changes), "category", "count") == {("Toys", 4)}
    assert as_set(categories.category_count_asof(views, changes), "category", "count") == {
        ("Books", 1), ("Toys", 2)}
    assert as_set(categories.category_count(views, changes, lookup="asof"), "category", "count") == {
        ("Books", 1), ("Toys", 2)}


def test_deleted_and_recreated_product(spark):
    changes = changes_df(spark, [("p1", 0, t(0), ("p1", "n1", "A")), ("p1", 1, t(1), None),
                                 ("p2", 2, t(0), ("p2", "n2", "B")), ("p2", 3, t(1), None),
                                 ("p2", 4, t(2), ("p2", "n2", "C "))])
    views = views_df(spark, [(0, 0, "p1", "u", t(3)), (0, 1, "p2", "u", t(3)), (0, 1, "p2", "u", t(3)),
                             (0, 2, "p2", "u", t(1, 30))])
    assert as_set(categories.category_count(views, changes), "category", "count") == {("C ", 2)}
    # p2 was deleted at 01:00 and created again at 02:00, so the 01:30 view finds nothing.
    assert as_set(categories.category_count_asof(views, changes), "category", "count") == {("C ", 1)}
    orphans = categories.orphan_views(views, changes).collect()
    assert [(r["product"], r["views"], r["ever_listed"]) for r in orphans] == [("p1", 1, True)]


def test_leaderboard_ties_and_collapse(spark):
    changes = changes_df(spark, [(p, i, t(0), (p, p.upper(), "C")) for i, p in enumerate("abcd")])
    counts = {"a": 5, "b": 5, "c": 3, "d": 1}
    rows, off = [], 0
    for p, n in counts.items():
        for _ in range(n):
            rows.append((0, off, p, "u", t(1)))
            off += 1
    views = views_df(spark, rows)
    top3 = leaderboards.category_top_products(views, changes, n=3)
    assert sorted((r["id"], r["rank"]) for r in top3.collect()) == [("a", 1), ("b", 2), ("c", 3)]
    nested = leaderboards.category_top_products_nested(views, changes, n=3).collect()[0]
    assert [x["id"] for x in nested["top_products"]] == ["c", "a", "b"]
    collapsed = leaderboards.category_top_products_collapsed(views, changes, n=3)
    assert sorted((r["id"], r["rank"]) for r in collapsed.collect()) == [("a", 1), ("c", 2), ("d", 3)]
    board = top3.select("category", "id", "name", "views")
    updated = update_board(board, spark.createDataFrame([("C", "d", "D", 6)], "category string, id string, "
                                                        "name string, views long"), n=3)
    assert sorted((r["id"], r["rank"]) for r in updated.collect()) == [("a", 2), ("b", 3), ("d", 1)]


@pytest.mark.parametrize("clock,expected", [
    (t(0, day=2) - dt.timedelta(milliseconds=1), None),
    (t(0, day=2), (t(0, 0), 2)),
    (t(0, 5, day=2), (t(0, 0), 2)),
    (t(0, 10, day=2), (t(0, 10), 3)),
])
def test_best_window_closure(spark, clock, expected):
    times = [t(0, 0), t(0, 4, 59, 999000), t(0, 5), t(0, 6), t(0, 10), t(0, 11), t(0, 12)]
    rows = [(0, i, "p1", "u", x) for i, x in enumerate(times)] + [(1, 0, "p2", "u", clock)]
    best = {r["product"]: (r["window_start"].replace(tzinfo=UTC), r["count"])
            for r in windows.product_best_window(views_df(spark, rows)).collect()}
    assert best.get("p1") == expected


def test_late_view_is_dropped_by_stream_clock(spark):
    rows = [(0, 0, "p1", "u", t(0, 0), t(0, 0)), (1, 0, "p2", "u", t(0, day=2), t(0, day=2)),
            (0, 1, "p1", "u", t(0, 2), t(0, 1, day=2)), (0, 2, "p1", "u", t(0, 7), t(0, 2, day=2))]
    late = windows.late_views(views_df(spark, rows)).collect()
    assert [(r["log_offset"], r["lateness_ms"]) for r in late] == [(1, (DAY - 2 * 60 * 1_000_000) // 1000)]


@pytest.mark.parametrize("times,expected", [
    ([t(0, 0), t(0, 15)], [t(0, 15)]),
    ([t(0, 0), t(0, 15, 0, 1000)], [t(0, 0), t(0, 15, 0, 1000)]),
    ([t(0, 0), t(0, 10), t(0, 20), t(0, 30)], [t(0, 30)]),
    ([t(0, 0), t(0, 30), t(0, 15)], [t(0, 15)]),
])
def test_sessions(spark, times, expected):
    rows = [(0, i, "p", "u", x) for i, x in enumerate(times)]
    got = sorted(r["viewed_at"].replace(tzinfo=UTC) for r in sessions.unique_product_views(views_df(spark, rows)).collect())
    assert got == expected


def test_session_keys_are_compared_exactly(spark):
    rows = [(0, 0, "c", "a-b", t(0)), (0, 1, "b-c", "a", t(0))]
    assert sessions.unique_product_views(views_df(spark, rows)).count() == 2


def test_hot_pair_sessions_stay_exact(spark):
    """One (user, product) pair with many views: one view a minute for a day
    chains into one session; a two-hour hole splits it."""
    base = t(0)
    rows = [(0, i, "hot", "bot", base + dt.timedelta(minutes=i)) for i in range(1440) if not 600 <= i < 720]
    got = sessions.view_sessions(views_df(spark, rows)).orderBy("session_start").collect()
    assert [r["views"] for r in got] == [600, 720]


def raw_df(spark, values, topic="product-views"):
    rows = [(topic, 0, i, t(0, 0, i), "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.RAW_RECORDS)


def test_view_decoding_and_reasons(spark):
    # Made-up record values, some deliberately broken.
    values = ['{"product":"p","user":"u","time":"2024-01-01T02:00:00.123456+02:00"}',
              '{"product":"p"}', '{"product":"p","x":1}', '{"product":', '{"product":"p","time":"soon"}',
              '  {"time":"2024-01-01T00:00:00Z","product":"q","user":null}\n', '{"product":5}',
              '{"product":"p"} tail', '[1]', '{"product":"p","time":"2024-01-01T00:00:00"}', None]
    df = raw_df(spark, values)
    decoded = {r["log_offset"]: r for r in raw.decode_view_records(df).collect()}
    assert sorted(decoded) == [0, 1, 5]
    assert decoded[0]["viewed_at"].replace(tzinfo=UTC) == dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=UTC)
    assert decoded[1]["user_id"] is None and decoded[1]["viewed_at"] is None
    reasons = {r["log_offset"]: r["reason"] for r in raw.quarantined_records(df).collect()}
    assert reasons == {2: "unknown_field", 3: "malformed", 4: "bad_type", 6: "bad_type", 7: "malformed",
                       8: "malformed", 9: "bad_type"}
    with pytest.raises(Exception):
        raw.decode_view_records(df, strict=True).collect()


def test_user_age_must_be_an_integer(spark):
    # Made-up profiles.
    values = ['{"id":"u","age":38}', '{"id":"u","age":"forty"}', '{"id":"u","age":38.5}', None]
    df = raw_df(spark, values, topic="users")
    decoded = {r["log_offset"]: (r["deleted"], r["age"]) for r in raw.decode_user_records(df).collect()}
    assert decoded == {0: (False, 38), 3: (True, None)}


def test_product_index_ignores_invalid_latest(spark):
    # Made-up product records: the newest value is broken, so the older one stays.
    values = ['{"id":"p","name":"n","category":"A"}', '{"id":"p","name":"n","category":"B"',
              None, '{"id":"q","name":"m","category":"C"}']
    rows = [("products", 0, i, t(0, 0, i), "p" if i < 3 else "q", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.RAW_RECORDS)
    index = as_set(raw.product_index_from_raw(df), "record_key", "category")
    assert index == {("q", "C")}
    without_delete = spark.createDataFrame(rows[:2] + rows[3:], schemas.RAW_RECORDS)
    assert as_set(raw.product_index_from_raw(without_delete), "record_key", "category") == {("p", "A"), ("q", "C")}


def test_results_do_not_depend_on_partitioning(spark, folders):
    folder = folders.get("sf0.001")
    if folder is None:
        pytest.skip("no sf0.001 tables")
    first = sorted(windows.product_best_window_from_logs(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        second = sorted(windows.product_best_window_from_logs(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert first == second


def test_category_counts_sum_to_matched_views(spark, folders):
    folder = folders.get("sf0.001")
    if folder is None:
        pytest.skip("no sf0.001 tables")
    total = categories.category_count_from_logs(spark, folder).agg(F.sum("count")).collect()[0][0]
    matched = categories.views_with_category_from_logs(spark, folder).where(F.col("category").isNotNull()).count()
    assert total == matched


def test_daily_boards_maintained_day_by_day_equal_batch(spark, folders):
    folder = folders.get("sf0.001")
    if folder is None:
        pytest.skip("no sf0.001 tables")
    from viewstream.session import scratch_folder
    from viewstream.sources import tables
    views, changes = tables.product_views(spark, folder), tables.product_changes(spark, folder)
    root = scratch_folder(spark, "daily-boards-test")
    kept = leaderboards.maintain_daily_boards(spark, views, changes, root)
    expected = leaderboards.daily_category_leaderboards(views, changes)
    key = ["day", "category", "id", "name", "views", "rank"]
    assert sorted(tuple(r) for r in kept.select(*key).collect()) == sorted(tuple(r) for r in expected.collect())
    again = leaderboards.maintain_daily_boards(spark, views, changes, root)
    assert again.count() == kept.count()


def test_daily_boards_follow_late_views_gaps_and_moved_products(spark):
    from viewstream.session import scratch_folder

    def view(offset, day, product="p"):
        at = dt.datetime(2024, 1, day, 12, tzinfo=UTC)
        return (0, offset, at, product, "u", at)

    def changes(*categories):
        at = dt.datetime(2024, 1, 1, tzinfo=UTC)
        return spark.createDataFrame([("p", 0, k, at, ("p", "P", c)) for k, c in enumerate(categories)], schemas.PRODUCT_CHANGES)

    def board(*rows):
        return [(dt.date(2024, 1, day), category, "p", "P", n, 1) for day, category, n in rows]

    root = scratch_folder(spark, "changing-boards-test")
    views = [view(0, 2), view(1, 4)]
    late = [*views, view(2, 1)]
    # A view of an unlisted product still adds a day.
    longer = [*late, view(3, 5, "unlisted")]
    for own, catalog, expected in [
            (views, changes("X"), board((2, "X", 1), (3, "X", 1), (4, "X", 2))),
            (late, changes("X"), board((1, "X", 1), (2, "X", 2), (3, "X", 2), (4, "X", 3))),
            (longer, changes("X"), board((1, "X", 1), (2, "X", 2), (3, "X", 2), (4, "X", 3), (5, "X", 3))),
            (longer, changes("X", "Z"), board((1, "Z", 1), (2, "Z", 2), (3, "Z", 2), (4, "Z", 3), (5, "Z", 3)))]:
        log = spark.createDataFrame(own, schemas.PRODUCT_VIEWS)
        kept = leaderboards.maintain_daily_boards(spark, log, catalog, root)
        assert sorted(tuple(r) for r in kept.collect()) == expected
        assert sorted(tuple(r) for r in leaderboards.daily_category_leaderboards(log, catalog).collect()) == expected


def test_iso_text_is_utc_in_any_session_zone(spark):
    from viewstream.functions.columns import iso_millis
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 59, 58, 123456, tzinfo=UTC),), (None,)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(iso_millis("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026-03-02T23:59:58.123Z", None]


def test_json_values_are_exactly_one_object(spark):
    values = [('{"product":"a"}', None), ('{"product":"a"}{"product":"b"}', "malformed"), ('{"product":"a"},{"product":"b"}', "malformed"),
              ('{"product":"a"} x}', "malformed"), ('{"time":"2026-03-02T10:00Z"}', None), ('{"time":"2026-03-02T10:00+02:00"}', None),
              ('{"time":"soon"}', "bad_type")]
    df = spark.createDataFrame([(k, v) for k, (v, _) in enumerate(values)], "k int, record_value string")
    reason = json_checks.failure_reason(F.col("record_value"), json_checks.TOPIC_SCHEMAS["product-views"])
    assert [r["reason"] for r in df.withColumn("reason", reason).orderBy("k").collect()] == [r for _, r in values]


def test_texts_delivered_once_are_not_shuffled(spark):
    """The rows are made up; the second record is delivered three times."""
    from viewstream.operators.records import distinct_wide_records
    rows = [(0, 0, "a"), (0, 1, "b"), (0, 1, "b"), (0, 1, "b"), (1, 1, None), (1, 2, "a")]
    books = spark.createDataFrame(rows, "partition_no int, log_offset long, contents string")
    found = distinct_wide_records(books)
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(set(rows), key=str)
    assert distinct_wide_records(books.limit(0)).count() == 0
