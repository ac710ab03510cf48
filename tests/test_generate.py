"""The seeded view generator and the dense key index, checked by their properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewstream.operators.catalog import current_catalog
from viewstream.plans.catalog import key_index
from viewstream.plans.generate import DEFAULT_START, generate_views
from viewstream.sources import tables


@pytest.fixture()
def logs(spark, folders):
    folder = folders.get("sf0.001")
    if folder is None:
        pytest.skip("no sf0.001 tables")
    return tables.product_changes(spark, folder), tables.shoppers(spark, folder)


def test_key_index_is_dense_and_stable(spark, logs):
    changes, _ = logs
    index = key_index(changes)
    rows = index.collect()
    ids = {r["product_id"] for r in current_catalog(changes).collect()}
    assert {r["product_id"] for r in rows} == ids
    assert sorted(r["idx"] for r in rows) == list(range(len(ids)))
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        again = {r["product_id"]: r["idx"] for r in key_index(changes.repartition(5)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert again == {r["product_id"]: r["idx"] for r in rows}


def test_generated_views(spark, logs):
    changes, shoppers = logs
    n = 5000
    views = generate_views(spark, changes, shoppers, n, seed=7)
    rows = sorted(views.collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == list(range(n))
    products = {r["product_id"] for r in current_catalog(changes).collect()}
    users = {r["user_id"] for r in shoppers.where(F.col("user_id").isNotNull()).collect()}
    assert {r["product"] for r in rows} <= products
    assert {r["user_id"] for r in rows} <= users
    times = [DEFAULT_START] + [r["viewed_at"].replace(tzinfo=DEFAULT_START.tzinfo) for r in rows]
    steps = [b - a for a, b in zip(times, times[1:])]
    ms = dt.timedelta(milliseconds=1)
    assert all(s % ms == dt.timedelta(0) and 1 <= s // ms <= 4999 for s in steps)
    # Roughly uniform over products: every product is drawn at least once.
    assert len({r["product"] for r in rows}) == len(products)
    again = sorted(generate_views(spark, changes.repartition(3), shoppers.repartition(2), n, seed=7).collect(),
                   key=lambda r: r["seq"])
    assert again == rows


def test_generated_books_products_users(spark, folders):
    folder = folders.get("sf0.001")
    if folder is None:
        pytest.skip("no sf0.001 tables")
    from viewstream.functions.columns import words
    from viewstream.plans.generate import generate_books, generate_products, generate_users
    books = tables.book_texts(spark, folder)
    vocabulary = {r["w"] for r in books.select(F.explode(words("contents")).alias("w")).distinct().collect()}
    titles = {r["title"] for r in books.collect()}
    made = generate_books(spark, books, 3, seed=5).collect()
    assert sorted(r["book"] for r in made) == [0, 1, 2]
    for row in made:
        assert row["title"] in titles and row["contents"].endswith(".")
        tokens = row["contents"][:-1].split(" ")
        assert 1000 <= len(tokens) <= 9999 and set(tokens) <= vocabulary
    changes, shoppers = tables.product_changes(spark, folder), tables.shoppers(spark, folder)
    products = generate_products(spark, changes, 50, seed=5)
    categories = {r["category"] for r in current_catalog(changes).collect()}
    rows = products.collect()
    assert len(rows) == 50 and len({r["id"] for r in rows}) == 50
    assert {r["category"] for r in rows} <= categories
    users = generate_users(spark, shoppers, 80, seed=5).collect()
    assert len(users) == 80 and all(14 <= r["age"] <= 59 for r in users)
    countries = {r["country"] for r in shoppers.collect()}
    assert {r["country"] for r in users} <= countries
    again = generate_users(spark, shoppers.repartition(3), 80, seed=5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, users))


def test_drawing_words_never_sends_the_rows_to_every_task(spark):
    from viewstream import schemas
    from viewstream.plans import generate
    text = " ".join(f"w{k}" for k in range(500))
    books = spark.createDataFrame([(f"title {k}", 0, k, None, text) for k in range(3)], schemas.BOOK_TEXTS)
    made = generate.generate_books(spark, books, 2, seed=5)
    # Only the values to draw are broadcast, which stand on the right.
    assert "BuildLeft" not in made._jdf.queryExecution().toString()
    assert made.count() == 2
