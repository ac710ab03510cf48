"""Streaming jobs on small landed files: restarts, repeated deliveries, replays.

All ids, texts and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from viewstream import schemas
from viewstream.plans import sessions, windows
from viewstream.session import scratch_folder
from viewstream.sinks.versioned import UpsertIndex
from viewstream.streaming import jobs

UTC = dt.timezone.utc


def t(hh: int, mm: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, hh, mm, tzinfo=UTC)


def land(spark, rows, schema, landing: str, chunk: int) -> None:
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(landing, f"chunk={chunk}"))


def test_upsert_index_replaces_deletes_and_ignores_replays(spark):
    root = scratch_folder(spark, "upsert-test")
    index = UpsertIndex(spark, root, ["key"], schema=None)
    schema = "key string, value long, deleted boolean"
    assert index.upsert(0, spark.createDataFrame([("a", 1, False), ("b", 1, False)], schema), "deleted")
    assert index.upsert(1, spark.createDataFrame([("a", 2, False), ("b", None, True)], schema), "deleted")
    assert not index.upsert(1, spark.createDataFrame([("a", 5, False)], schema), "deleted")
    assert index.upsert(2, spark.createDataFrame([("b", 7, False), ("a", 9, False)], schema), "deleted")
    assert sorted(tuple(r) for r in index.read().collect()) == [("a", 9), ("b", 7)]


def test_word_count_stream_survives_restarts_and_redelivery(spark):
    root = scratch_folder(spark, "word-stream-test")
    landing = f"{root}/landing"
    first = [("t1", 0, 0, t(0), "a b a"), ("t2", 1, 0, t(1), "b c")]
    # The second chunk repeats record (0, 0), as a retried delivery would.
    second = [("t1", 0, 0, t(0), "a b a"), ("t3", 0, 1, t(2), "c c"), (None, 0, 2, t(3), "z")]
    land(spark, first, schemas.BOOK_TEXTS, landing, 0)
    jobs.word_count_stream(spark, landing, root)
    land(spark, second, schemas.BOOK_TEXTS, landing, 1)
    index = jobs.word_count_stream(spark, landing, root)
    jobs.word_count_stream(spark, landing, root)
    assert sorted(tuple(r) for r in index.read().collect()) == [("a", 2), ("b", 2), ("c", 3)]


def test_catalog_stream_applies_deletes(spark):
    root = scratch_folder(spark, "catalog-stream-test")
    landing = f"{root}/landing"
    land(spark, [("p1", 0, 0, t(0), ("p1", "n", "A")), ("p2", 0, 1, t(0), ("p2", "m", "B"))],
         schemas.PRODUCT_CHANGES, landing, 0)
    jobs.product_catalog_stream(spark, landing, root)
    land(spark, [("p1", 0, 2, t(1), None), ("p2", 0, 3, t(1), ("p2", "m", "C"))],
         schemas.PRODUCT_CHANGES, landing, 1)
    index = jobs.product_catalog_stream(spark, landing, root)
    assert [(r["product_id"], r["category"]) for r in index.read().collect()] == [("p2", "C")]


def _views(rows):
    return [(p, o, logged, prod, user, viewed) for p, o, prod, user, viewed, logged in rows]


def test_session_streams_equal_batch_replay(spark):
    root = scratch_folder(spark, "session-stream-test")
    landing = f"{root}/landing"
    chunks = [
        [(0, 0, "p", "u", t(0, 0), t(0, 0)), (0, 1, "p", "u", t(0, 10), t(0, 10)),
         (1, 0, "q", "u", t(0, 5), t(0, 11))],
        [(0, 2, "p", "u", t(0, 40), t(0, 40))],
        # A view that bridges the two sessions of (u, p), then one more than a day late.
        [(0, 3, "p", "u", t(0, 25), t(0, 41)), (1, 1, "q", "v", t(3, 0, day=2), t(3, 0, day=2)),
         (0, 4, "p", "w", t(1, 0), t(3, 2, day=2))],
    ]
    for k, rows in enumerate(chunks):
        land(spark, _views(rows), schemas.PRODUCT_VIEWS, landing, k)
        unique, open_sessions = jobs.unique_product_views_stream(spark, landing, f"{root}/unique")
        changes = jobs.session_updates_stream(spark, landing, f"{root}/updates")
    every = spark.createDataFrame(_views([r for rows in chunks for r in rows]), schemas.PRODUCT_VIEWS)
    expected = sorted(tuple(r) for r in sessions.unique_product_views_ontime(every).collect())
    streamed = sorted(tuple(r) for r in jobs.unique_views_so_far(unique, open_sessions).collect())
    assert streamed == expected
    applied = jobs.apply_session_changes(changes.read()).select("product", "user_id", "viewed_at")
    assert sorted(tuple(r) for r in applied.collect()) == expected
    assert changes.read().where(F.col("op") == "delete").count() >= 1


def test_best_window_stream_drops_late_views(spark):
    root = scratch_folder(spark, "window-stream-test")
    landing = f"{root}/landing"
    chunks = [
        [(0, 0, "p", "u", t(0, 1), t(0, 1)), (0, 1, "p", "u", t(0, 2), t(0, 2)), (0, 2, "p", "u", t(0, 7), t(0, 7))],
        [(1, 0, "q", "u", t(0, 10, day=2), t(0, 10, day=2)),
         # Arrives after its window closed on the stream clock: dropped.
         (0, 3, "p", "u", t(0, 3), t(0, 11, day=2)), (0, 4, "p", "u", t(0, 8), t(0, 12, day=2))],
    ]
    for k, rows in enumerate(chunks):
        land(spark, _views(rows), schemas.PRODUCT_VIEWS, landing, k)
        best = jobs.product_best_window_stream(spark, landing, root)
    every = spark.createDataFrame(_views([r for rows in chunks for r in rows]), schemas.PRODUCT_VIEWS)
    expected = sorted(tuple(r) for r in windows.product_best_window_ontime(every).collect())
    assert sorted(tuple(r) for r in best.read().collect()) == expected
    # Counting the late 00:03 view would have made the best window hold 3 views.
    assert [r["count"] for r in best.read().collect()] == [2]


def _forget_last_commit(checkpoint: str) -> int:
    """Remove the newest batch from a checkpoint this test created, so that a
    restart runs that batch id again (as after a crash before the commit)."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)
    return last


def test_replayed_batches_change_nothing(spark):
    root = scratch_folder(spark, "replay-test")
    landing = f"{root}/landing"
    rows = [(0, 0, "p", "u", t(0, 1), t(0, 1)), (0, 1, "p", "v", t(0, 2), t(0, 2)),
            (1, 0, "q", "u", t(0, 10, day=2), t(0, 10, day=2))]
    land(spark, _views(rows), schemas.PRODUCT_VIEWS, landing, 0)
    changes = spark.createDataFrame([("p", 0, 0, t(0), ("p", "P", "A")), ("q", 0, 1, t(0), ("q", "Q", "B"))],
                                    schemas.PRODUCT_CHANGES)
    counts = jobs.category_count_stream(spark, landing, changes, f"{root}/counts")
    best = jobs.product_best_window_stream(spark, landing, f"{root}/best")
    before = (sorted(tuple(r) for r in counts.read().collect()), sorted(tuple(r) for r in best.read().collect()))
    if root.startswith("file:"):
        root = root[len("file:"):]
    assert os.path.isdir(root)
    _forget_last_commit(f"{root}/counts/checkpoints/counts")
    _forget_last_commit(f"{root}/best/checkpoints/views")
    counts = jobs.category_count_stream(spark, landing, changes, f"{root}/counts")
    best = jobs.product_best_window_stream(spark, landing, f"{root}/best")
    after = (sorted(tuple(r) for r in counts.read().collect()), sorted(tuple(r) for r in best.read().collect()))
    assert after == before
    assert before[0] == [("A", 2), ("B", 1)]


def test_small_upsert_rewrites_one_bucket(spark):
    root = scratch_folder(spark, "bucket-test")
    index = UpsertIndex(spark, root, ["key"], buckets=16)
    schema = "key string, value long"
    index.upsert(0, spark.createDataFrame([(f"k{i}", i) for i in range(200)], schema))
    index.upsert(1, spark.createDataFrame([("k7", 700)], schema))
    local = root[len("file:"):] if root.startswith("file:") else root
    assert [d for d in os.listdir(f"{local}/v=1") if d.startswith("_b=")] != []
    assert len([d for d in os.listdir(f"{local}/v=1") if d.startswith("_b=")]) == 1
    got = dict(tuple(r) for r in index.read().collect())
    assert len(got) == 200 and got["k7"] == 700 and got["k8"] == 8


def test_view_stream_fed_by_raw_json_records(spark):
    """Raw JSON view records (made up for the test, one of them broken) feed a
    streaming job through the row-level decoder."""
    from viewstream.plans import raw
    root = scratch_folder(spark, "raw-feed-test")
    landing = f"{root}/landing"
    values = ['{"product":"p","user":"u","time":"2024-01-01T00:00:00Z"}',
              '{"product":"p","user":"u","time":"2024-01-01T00:10:00.000Z"}',
              '{"product":"p","user":"u","time":"2024-01-01T00:40:00Z"',
              '{"product":"p","user":"u","time":"2024-01-01T00:40:00Z"}']
    rows = [("product-views", 0, i, t(0, i), "p", v) for i, v in enumerate(values)]
    land(spark, rows, schemas.RAW_RECORDS, landing, 0)
    from viewstream.sources.tables import read_log_stream
    source = raw.views_from_records(read_log_stream(spark, landing, "raw_records"))
    unique, open_sessions = jobs.unique_product_views_stream(spark, source, f"{root}/unique")
    got = sorted(r["viewed_at"].replace(tzinfo=UTC) for r in jobs.unique_views_so_far(unique, open_sessions).collect())
    assert got == [t(0, 10), t(0, 40)]


def test_asof_category_stream_equals_batch(spark):
    from viewstream.plans import categories
    root = scratch_folder(spark, "asof-stream-test")
    landing = f"{root}/landing"
    changes = spark.createDataFrame([("p1", 0, 0, t(0, 0), ("p1", "n1", "Books")),
                                     ("p1", 0, 1, t(0, 10), ("p1", "n1", "Toys")),
                                     ("p2", 1, 0, t(0, 20), ("p2", "n2", "Toys")),
                                     ("p2", 1, 1, t(1, 0), None)], schemas.PRODUCT_CHANGES)
    chunks = [[(0, 0, "p1", "u", t(0, 5), t(0, 5)), (0, 1, "p1", "u", t(0, 10), t(0, 10))],
              [(0, 1, "p1", "u", t(0, 10), t(0, 10)), (1, 0, "p2", "u", t(0, 15), t(0, 16)),
               (1, 1, "p2", "u", t(0, 25), t(0, 26)), (1, 2, "p2", "u", t(1, 30), t(1, 31)),
               (2, 0, "p9", "u", t(0, 30), t(0, 31))]]
    for k, rows in enumerate(chunks):
        land(spark, _views(rows), schemas.PRODUCT_VIEWS, landing, k)
        index = jobs.category_count_asof_stream(spark, landing, changes, root)
    every = spark.createDataFrame(_views([r for rows in chunks for r in rows]), schemas.PRODUCT_VIEWS)
    expected = sorted(tuple(r) for r in categories.category_count_asof(every, changes).collect())
    assert sorted(tuple(r) for r in index.read().collect()) == expected == [("Books", 1), ("Toys", 2)]


def test_records_of_a_lagging_partition_count(spark):
    root = scratch_folder(spark, "lagging-test")
    changes = spark.createDataFrame([("p", 0, 0, t(0), ("p", "n", "X")), ("q", 1, 0, t(0), ("q", "m", "Y"))], schemas.PRODUCT_CHANGES)
    for chunk, (partition, product, hour) in enumerate([(0, "p", 12), (1, "q", 9), (1, "q", 9)]):
        views = [(partition, o, product, "u", t(hour, o), t(hour, o)) for o in range(5)]
        land(spark, _views(views), schemas.PRODUCT_VIEWS, f"{root}/landing", chunk)
        index = jobs.category_count_stream(spark, f"{root}/landing", changes, root)
    assert sorted(tuple(r) for r in index.read().collect()) == [("X", 5), ("Y", 5)]


def test_counts_follow_the_catalog_stream(spark):
    """A product that moves, one that is deleted and a new one take effect while the count goes on."""
    root = scratch_folder(spark, "live-catalog-test")
    products, views = f"{root}/products", f"{root}/views"
    land(spark, [("p1", 0, 0, t(0), ("p1", "n", "A")), ("p2", 0, 1, t(0), ("p2", "m", "B"))],
         schemas.PRODUCT_CHANGES, products, 0)
    catalog = jobs.product_catalog_stream(spark, products, f"{root}/catalog")
    rows = _views([(0, 0, "p1", "u1", t(1), t(1)), (0, 1, "p2", "u1", t(1), t(1)), (0, 2, "p3", "u1", t(1), t(1))])
    land(spark, rows, schemas.PRODUCT_VIEWS, views, 0)
    counts = jobs.category_count_stream(spark, views, catalog, f"{root}/counts")
    boards = jobs.category_top_products_stream(spark, views, catalog, f"{root}/boards")
    assert sorted(tuple(r) for r in counts.read().collect()) == [("A", 1), ("B", 1)]
    land(spark, [("p1", 0, 2, t(2), ("p1", "n", "C")), ("p2", 0, 3, t(2), None), ("p3", 0, 4, t(2), ("p3", "k", "C"))],
         schemas.PRODUCT_CHANGES, products, 1)
    jobs.product_catalog_stream(spark, products, f"{root}/catalog")
    land(spark, _views([(0, 3, "p3", "u2", t(3), t(3))]), schemas.PRODUCT_VIEWS, views, 1)
    jobs.category_count_stream(spark, views, catalog, f"{root}/counts")
    jobs.category_top_products_stream(spark, views, catalog, f"{root}/boards")
    assert [tuple(r) for r in counts.read().collect()] == [("C", 3)]
    assert [(r["category"], [tuple(p) for p in r["top_products"]]) for r in boards.read().collect()] == [
        ("C", [("p1", "n", 1), ("p3", "k", 2)])]


def test_session_updates_forget_closed_sessions(spark):
    root = scratch_folder(spark, "closed-sessions-test")
    for day in range(1, 7):
        at = t(10, day=day)
        land(spark, _views([(0, day, "p1", "u1", at, at)]), schemas.PRODUCT_VIEWS, f"{root}/landing", day)
        changes = jobs.session_updates_stream(spark, f"{root}/landing", root)
    assert jobs.apply_session_changes(changes.read()).count() == 6
    assert jobs.VersionedTable(spark, f"{root}/sessions", jobs.SESSIONS).read().count() <= 2
