"""Hand-written rows for moves between categories and for phrases.

All ids, texts and times are made up for the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.test_edge_cases import as_set, books, changes_df, t, views_df
from viewstream.operators.prefix import in_ranges, with_neighbours
from viewstream.plans import phrases, visits


def test_neighbours_across_ranges(spark):
    rows = in_ranges(spark.range(1000).select(F.col("id").alias("n")), ["n"], 7)
    assert rows.select("_range").distinct().count() > 1
    found = {r["n"]: (r["_previous"], r["_next"]) for r in with_neighbours(rows, ["n"], ["n"]).collect()}
    assert found == {n: ((n - 1,) if n else None, (n + 1,) if n < 999 else None) for n in range(1000)}


def flow(spark, rows):
    changes = changes_df(spark, [("a", 0, t(0), ("a", "A", "Toys")), ("b", 1, t(0), ("b", "B", "Food")),
                                 ("x", 2, t(0), ("x", "X", "Home")), ("x", 3, t(1), None)])
    return as_set(visits.category_flow(views_df(spark, rows), changes), "from_category", "to_category", "moves", "shoppers")


def test_category_flow(spark):
    found = flow(spark, [
        (0, 0, "a", "u", t(9)), (0, 0, "a", "u", t(9)),  # delivered twice
        (1, 0, "b", "u", t(9, 15)),                      # exactly 15 minutes later: the same visit
        (0, 1, "a", "u", t(9, 30, 0, 1000)),             # a millisecond more: a new visit
        (2, 0, "x", "u", t(9, 20)),                      # not in the catalog any more, so it bridges nothing
        (1, 1, "b", "v", t(9, 31)),                      # another shopper
        (0, 2, "a", None, t(9)), (0, 3, "a", "v", None), (0, 4, None, "v", t(9)),
    ])
    assert found == {(None, "Toys", 2, 1), ("Toys", "Food", 1, 1), ("Food", None, 2, 2), ("Toys", None, 1, 1),
                     (None, "Food", 1, 1)}


def test_category_flow_without_views(spark):
    assert flow(spark, []) == set()


def test_one_shopper_with_all_views_keeps_moves_balanced(spark):
    found = flow(spark, [(0, i, "ab"[i % 2], "robot", t(i // 60, i % 60)) for i in range(600)])
    assert found == {(None, "Toys", 1, 1), ("Toys", "Food", 300, 1), ("Food", "Toys", 299, 1), ("Food", None, 1, 1)}


def test_pairs_are_parted_by_white_space_only(spark):
    counts = phrases.pair_counts(books(spark, ["red \t\r\nfox, red fox. Red fox", "red-fox red\u00a0fox é red", "", "fox"]))
    assert as_set(counts, "first_word", "second_word", "occurrences") == {
        ("red", "fox", 2), ("Red", "fox", 1), ("fox", "red", 1)}


def test_phrase_weights(spark):
    counts = spark.createDataFrame([("a", "b", 8), ("a", "c", 1), ("d", "b", 1), ("d", "c", 10)], phrases.PAIR_COUNTS)
    found = [tuple(r) for r in phrases.book_phrases(counts).orderBy("rank").collect()]
    weight = round(2 * sum(c * math.log(c * 20 / (row * column))
                           for c, row, column in ((8, 9, 9), (1, 9, 11), (1, 11, 9), (10, 11, 11))), 3)
    # Both phrases have the same four cells, so their words decide.
    assert found == [("a", "b", 8, weight, 1), ("d", "c", 10, weight, 2)]


def test_phrases_of_empty_tables_and_of_a_single_pair(spark):
    assert phrases.book_phrases(spark.createDataFrame([], phrases.PAIR_COUNTS)).count() == 0
    assert phrases.book_phrases(spark.createDataFrame([("a", "b", 5)], phrases.PAIR_COUNTS)).count() == 0
