"""Streams that follow several changing logs. All ids, names and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from viewstream import schemas
from viewstream.plans import categories
from viewstream.session import scratch_folder
from viewstream.streaming import audience, jobs, results
from viewstream.streaming.seen import SeenRecords

UTC = dt.timezone.utc


def t(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def land(spark, rows: list[tuple], table: str, landing: str, chunk: int) -> None:
    spark.createDataFrame(rows, schemas.TABLES[table]).write.parquet(f"{landing}/chunk={chunk}")


def view(offset: int, product: str | None, user: str | None, at: dt.datetime, partition: int = 0) -> tuple:
    return partition, offset, at, product, user, at


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ranges_of_handled_records(spark):
    seen = SeenRecords(spark, scratch_folder(spark, "seen-test"))
    batches = [[(0, o) for o in range(5)], [(0, 3), (0, 8), (0, 9), (1, 70000), (0, 9)], [(0, o) for o in range(4, 9)], [(1, 65000), (0, 9)]]
    handled: set[tuple[int, int]] = set()
    for batch, keys in enumerate(batches):
        records = spark.createDataFrame(keys, "partition_no int, log_offset long")
        assert {tuple(r) for r in seen.fresh(records, batch).collect()} == set(keys) - handled
        assert len(seen.fresh(records, batch).collect()) == len(set(keys) - handled)
        seen.commit(batch, records)
        handled |= set(keys)
    assert rows(seen.ranges.read()) == [(0, 0, 9), (1, 65000, 65000), (1, 70000, 70000)]


def raw_record(topic: str, offset: int, key: str | None, value: dict | str | None) -> tuple:
    return topic, 0, offset, t(0, offset), key, json.dumps(value) if isinstance(value, dict) else value


def seen_by(offset: int, product: str | None, user: str | None) -> tuple:
    return raw_record("product-views", offset, product, {"product": product, "user": user, "time": "2024-01-01T00:00:00Z"})


def listed(offset: int, product: str, category: str | None) -> tuple:
    return raw_record("products", offset, product, {"id": product, "name": "n", "category": category})


def living_in(offset: int, user: str, country: str | None) -> tuple:
    return raw_record("users", offset, user, {"id": user, "name": "n", "country": country, "city": None, "age": 30})


def test_audience_follows_products_and_shoppers(spark):
    root = scratch_folder(spark, "audience-test")
    steps = [
        # Views come before the profile of u2 and before the product p2.
        ([listed(0, "p1", "Books"), living_in(0, "u1", "DE"), seen_by(0, "p1", "u1"), seen_by(1, "p1", "u2"), seen_by(2, "p1", "u2"),
          seen_by(3, "p2", "u1"), seen_by(4, None, "u1"), seen_by(5, "p1", None), raw_record("products", 1, "p2", "{broken")],
         [("Books", "DE", 1, 1), ("Books", None, 2, 1)]),
        # A profile, a product and a repeated delivery arrive; p1 moves.
        ([living_in(1, "u2", "FR"), listed(2, "p2", "Toys"), listed(3, "p1", "Toys"), seen_by(1, "p1", "u2")],
         [("Toys", "DE", 2, 1), ("Toys", "FR", 2, 1)]),
        # u1 moves to France, u2 deletes the profile, p2 is deleted.
        ([living_in(2, "u1", "FR"), raw_record("users", 3, "u2", None), raw_record("products", 4, "p2", None), seen_by(6, "p1", "u1")],
         [("Toys", "FR", 2, 1), ("Toys", None, 2, 1)]),
        ([raw_record("products", 5, "p1", None)], []),
    ]
    for chunk, (records, expected) in enumerate(steps):
        land(spark, records, "raw_records", f"{root}/landing", chunk)
        state = audience.category_audience_stream(spark, f"{root}/landing", root)
        assert rows(state.read()) == sorted(expected, key=str)
    assert [r["record_value"] for r in state.quarantine.read().collect()] == ["{broken"]


def test_versions_that_arrive_late_move_earlier_views(spark):
    root = scratch_folder(spark, "late-version-test")
    views = [[view(0, "p", "u", t(1)), view(1, "p", "u", t(5)), view(0, "q", "u", t(5), 1)], [view(2, "p", "u", t(9))], []]
    changes = [[("p", 0, 0, t(0), ("p", "n", "Books")), ("q", 1, 0, t(6), ("q", "n", "Toys"))],
               # In force from 4:00 on, though it arrives after the view at 5:00; and q is listed from the start.
               [("p", 0, 1, t(4), ("p", "n", "Toys")), ("q", 1, 1, t(0), ("q", "n", "Games"))],
               [("p", 0, 2, t(0), None), ("p", 0, 1, t(4), ("p", "n", "Toys"))]]
    for chunk, (some, versions) in enumerate(zip(views, changes)):
        land(spark, some, "product_views", f"{root}/views", chunk)
        land(spark, versions, "product_changes", f"{root}/changes", chunk)
        index = jobs.category_count_asof_stream(spark, f"{root}/views", f"{root}/changes", root)
        every = spark.createDataFrame([r for part in views[:chunk + 1] for r in part], schemas.PRODUCT_VIEWS)
        known = spark.createDataFrame([r for part in changes[:chunk + 1] for r in part], schemas.PRODUCT_CHANGES)
        assert rows(index.read()) == rows(categories.category_count_asof(every, known))
    assert rows(index.read()) == [("Games", 1), ("Toys", 2)]


def _forget_last_commit(checkpoint: str) -> None:
    """Make a restart run the newest batch again, as after a crash before its commit."""
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_results_are_published_as_they_change(spark):
    root = scratch_folder(spark, "topics-test")
    logs = [f"{root}/landing/{name}" for name in ("book_texts", "product_views", "product_changes")]
    steps = [([("t1", 0, 0, t(0), "a b a")],
              [view(0, "p1", "ü", t(0, 1)), view(1, "p1", "v", t(0, 2)), view(2, "p2", "v", t(0, 3))],
              [("p1", 0, 0, t(0), ("p1", "Ä", "Books")), ("p2", 0, 1, t(0), ("p2", None, "Toys"))]),
             # p1 moves without a new view of it, so Books has no result any more; a view two days later closes the windows.
             ([("t2", 0, 1, t(1), "b")], [view(3, "p2", "v", t(0, 3, day=3))], [("p1", 0, 2, t(1), ("p1", "Ä", "Toys"))])]
    for chunk, step in enumerate(steps):
        for landing, records in zip(logs, step):
            land(spark, records, os.path.basename(landing), landing, chunk)
        topics = results.result_topics_stream(spark, *logs, root)

    def records(name: str) -> list[tuple]:
        return rows(topics.topics[name].read().select("batch_id", "key", "value"))

    assert records("word-count") == [(0, "a", '{"word":"a","count":2}'), (0, "b", '{"word":"b","count":1}'),
                                     (1, "b", '{"word":"b","count":2}')]
    assert records("category-count") == [(0, "Books", '{"category":"Books","count":2}'), (0, "Toys", '{"category":"Toys","count":1}'),
                                         (1, "Books", None), (1, "Toys", '{"category":"Toys","count":4}')]
    held = {(r["topic"], r["key"], r["value"]) for r in topics.latest().collect()}
    assert {key for topic, key, _ in held if topic == "category-top-products"} == {"Toys"}
    assert ("category-top-products", "Toys", '{"category":"Toys","topProducts":['
            '{"id":"p1","name":"Ä","views":2},{"id":"p2","name":null,"views":2}]}') in held
    assert ("product-view-best-window", "p1", '{"product":"p1","from":"2024-01-01T00:00:00.000Z","to":"2024-01-01T00:05:00.000Z","count":2}') in held
    assert ("unique-product-views", "p1", '{"product":"p1","user":"ü","time":"2024-01-01T00:01:00.000Z"}') in held
    before = {name: records(name) for name in topics.NAMES}
    for checkpoint in ("words/checkpoints/counts", "categories/checkpoints/counts", "sessions/checkpoints/views"):
        _forget_last_commit(f"{root}/{checkpoint}")
    topics = results.result_topics_stream(spark, *logs, root)
    assert {name: records(name) for name in topics.NAMES} == before
    assert {(r["topic"], r["key"], r["value"]) for r in topics.latest().collect()} == held
