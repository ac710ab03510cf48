"""Erasing deleted shoppers from stored views. All ids and records are made up for the tests."""

from __future__ import annotations

import json

from tests.test_edge_cases import t
from viewstream import schemas
from viewstream.plans import erasure


def raw_rows(spark, rows):
    """rows: (topic, log_offset, logged_at, key, value)."""
    return spark.createDataFrame([(topic, 0, off, at, key, value) for topic, off, at, key, value in rows], schemas.RAW_RECORDS)


def view(offset, at, user, product="p1"):
    return "product-views", offset, at, product, json.dumps({"product": product, "user": user, "time": "2024-01-01T08:00:00Z"})


def offsets(table):
    return sorted(r["log_offset"] for r in table.read().collect())


def files(table):
    return set(table.read().inputFiles())


def test_deletions_reach_views_of_earlier_runs(spark, tmp_path):
    stored = erasure.StoredViews(spark, str(tmp_path))
    stored.add(raw_rows(spark, [
        view(0, t(8), "ann"), view(0, t(8), "ann"), view(1, t(9), "ann"), view(2, t(11), "ann"), view(3, t(8), "bob"),
        ("product-views", 4, t(8), "p1", '{"product":"p1","user":"ann'),      # cut short
        ("product-views", 5, t(12), "p1", '{"product":"p1","user":"ann'),     # after the deletion
        ("product-views", 6, t(8), "p1", '{"product":"p1","user":"bo'),
        ("product-views", 7, t(8), "p1", None)]))
    stored.add(raw_rows(spark, [view(8, t(12), "bob"), view(9, t(7), "ann"), view(10, t(7), "anna")]))
    assert offsets(stored.views) == [0, 1, 2, 3, 8, 9, 10] and offsets(stored.quarantine) == [4, 5, 6]

    before = files(stored.views) | files(stored.quarantine)
    users = [("users", 0, t(9), "ann", None), ("users", 1, t(6), "ann", None), ("users", 2, t(9), "nobody", None),
             ("users", 3, t(9), None, None), ("users", 4, t(20), "bob", "{}"), ("products", 0, t(20), "bob", None)]
    deleted = erasure.deleted_shoppers(raw_rows(spark, users))
    unused = stored.erase(deleted)
    assert offsets(stored.views) == [2, 3, 8, 10] and offsets(stored.quarantine) == [5, 6]

    # No file that held an erased row is in use; the others were left alone.
    after = files(stored.views) | files(stored.quarantine)
    gone = {f for f in before if any(folder + "/" in f for folder in unused)}
    assert gone and not gone & after and before - gone <= after
    assert stored.erase(deleted) == [] and files(stored.views) | files(stored.quarantine) == after

    # A later deletion erases what was kept; a bucket can become empty.
    stored.erase(erasure.deleted_shoppers(raw_rows(spark, [("users", 9, t(23), u, None) for u in ("ann", "bob", "anna")])))
    assert offsets(stored.views) == [] and offsets(stored.quarantine) == [6]


def test_no_records_and_no_deletions(spark, tmp_path):
    stored = erasure.StoredViews(spark, str(tmp_path))
    nothing = raw_rows(spark, [])
    assert stored.erase(erasure.deleted_shoppers(nothing)) == []
    stored.add(nothing)
    assert stored.erase(erasure.deleted_shoppers(nothing)) == []
    assert offsets(stored.views) == []
