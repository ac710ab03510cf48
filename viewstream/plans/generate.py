"""Seeded stand-in data for load tests: views, books, products and shoppers.

Every random value is a hash of (seed, field, row number), so the output does
not depend on how Spark partitions the work. Values are drawn by position
from dense indexes over what the landed logs hold (product ids, shopper ids,
words of the books, words of product names, countries, cities), so the
stand-in data has the vocabulary of the real data. View times are a running
sum of 1-4,999 ms steps computed block by block (no task holds all rows).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.columns import MS, words
from viewstream.operators.catalog import current_catalog
from viewstream.operators.prefix import dense_index, running_sum
from viewstream.session import ensure_utc
from viewstream.sources import tables

# Values to draw from that every task may hold at once.
HELD_VALUES = 1 << 18
# Each view comes 1 to 4,999 ms after the previous one.
MIN_STEP_MS = 1
MAX_STEP_MS = 4_999
DEFAULT_SEED = 42
DEFAULT_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def draw(seed: int, name: str, row: Column, n: Column | int) -> Column:
    """A uniform-looking integer in ``[0, n)`` for one row and field."""
    h = F.xxhash64(F.lit(seed), F.lit(name), row)
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def generate_views(spark: SparkSession, changes: DataFrame, shoppers: DataFrame, n: int,
                   seed: int = DEFAULT_SEED, start: dt.datetime = DEFAULT_START,
                   block_rows: int | None = None) -> DataFrame:
    """Exactly ``n`` views: seq, product, user_id, viewed_at.

    The running time is summed in blocks of about sqrt(n) rows, so both the
    rows of one block and the per-block sums stay near sqrt(n).
    """
    block_rows = block_rows or max(1 << 16, math.isqrt(max(n, 1)))
    products = dense_index(current_catalog(changes), "product_id", out="p_idx")
    users = dense_index(shoppers, "user_id", out="u_idx")
    n_products = products.select(F.count(F.lit(1))).scalar()
    n_users = users.select(F.count(F.lit(1))).scalar()
    step_ms = F.lit(MIN_STEP_MS) + draw(seed, "step", F.col("seq"), MAX_STEP_MS - MIN_STEP_MS + 1)
    base = (spark.range(n).withColumnRenamed("id", "seq")
            .withColumn("p_idx", draw(seed, "product", F.col("seq"), n_products))
            .withColumn("u_idx", draw(seed, "user", F.col("seq"), n_users))
            .withColumn("step_ms", step_ms))
    timed = running_sum(base, "step_ms", F.floor(F.col("seq") / F.lit(block_rows)),
                        [F.col("seq")], out="offset_ms")
    start_us = int(start.timestamp() * 1_000_000)
    return (timed.join(products, "p_idx").join(users, "u_idx")
            .select("seq", F.col("product_id").alias("product"), "user_id",
                    F.timestamp_micros(F.lit(start_us) + F.col("offset_ms") * F.lit(MS)).alias("viewed_at")))


# Books hold 1,000 to 9,999 words; shoppers are 14 to 59 years old.
MIN_BOOK_WORDS = 1_000
MAX_BOOK_WORDS = 9_999
MIN_AGE = 14
MAX_AGE = 59


def stand_in_uuid(seed: int, name: str, row: Column) -> Column:
    """UUID-shaped text from a hash of (seed, field, row)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), row.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)), F.substring(h, 17, 4), F.substring(h, 21, 12))


def _pick(rows: DataFrame, values: DataFrame, column: str, seed: int, name: str, row: Column,
          out: str) -> DataFrame:
    """Add ``out``: a value of ``column`` drawn uniformly from ``values``.

    The values go to the rows if they are few, and otherwise both are shuffled. Without saying so,
    Spark could send the rows to every task, whose number it can't tell after an ``explode``.
    """
    index = dense_index(values, column, out=f"_{name}_idx")
    size = index.count()
    index = index.hint("broadcast" if size <= HELD_VALUES else "merge")
    drawn = rows.withColumn(f"_{name}_idx", draw(seed, name, row, size))
    return drawn.join(index, f"_{name}_idx").drop(f"_{name}_idx").withColumnRenamed(column, out)


def generate_books(spark: SparkSession, books: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` books (title, contents): a title drawn from the existing titles and
    1,000-9,999 words drawn from the words of the existing books, joined by
    spaces and ended with a full stop. One book's words are gathered in one
    task, which the book length bounds."""
    vocabulary = books.where(F.col("contents").isNotNull()).select(F.explode(words("contents")).alias("word"))
    titles = books.select("title")
    span = MAX_BOOK_WORDS - MIN_BOOK_WORDS + 1
    base = (spark.range(n).withColumnRenamed("id", "book")
            .withColumn("length", F.lit(MIN_BOOK_WORDS) + draw(seed, "length", F.col("book"), span)))
    positions = base.select("book", F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("pos"))
    slot = F.col("book") * F.lit(MAX_BOOK_WORDS + 1) + F.col("pos")
    placed = _pick(positions, vocabulary, "word", seed, "word", slot, "word")
    texts = (placed.groupBy("book")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("_w"))
             .select("book", F.concat(F.array_join(F.transform("_w", lambda x: x["word"]), " "),
                                      F.lit(".")).alias("contents")))
    titled = _pick(texts, titles, "title", seed, "title", F.col("book"), "title")
    return titled.select("book", "title", "contents")


def generate_products(spark: SparkSession, changes: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` products (id, name, category): a fresh UUID-shaped id, a name made
    of the first, middle and last words of existing names drawn independently,
    and a category drawn from the existing categories."""
    catalog = current_catalog(changes).where(F.col("name").isNotNull())
    parts = catalog.select(F.split(F.trim("name"), " ").alias("p"))
    first = parts.select(F.element_at("p", 1).alias("w"))
    middle = parts.where(F.size("p") > 2).select(F.element_at("p", 2).alias("w"))
    last = parts.where(F.size("p") > 1).select(F.element_at("p", -1).alias("w"))
    rows = spark.range(n).withColumnRenamed("id", "row")
    for name, words_df in (("first", first), ("middle", middle), ("last", last)):
        rows = _pick(rows, words_df, "w", seed, name, F.col("row"), name)
    rows = _pick(rows, catalog.where(F.col("category").isNotNull()), "category", seed, "category",
                 F.col("row"), "category")
    return rows.select(stand_in_uuid(seed, "product", F.col("row")).alias("id"),
                       F.concat_ws(" ", "first", "middle", "last").alias("name"), "category")


def generate_users(spark: SparkSession, shoppers: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` shoppers (id, name, country, city, age): names, countries and cities
    drawn from the existing profiles, ages 14-59."""
    rows = spark.range(n).withColumnRenamed("id", "row")
    for column in ("name", "country", "city"):
        rows = _pick(rows, shoppers, column, seed, column, F.col("row"), column)
    age = F.lit(MIN_AGE) + draw(seed, "age", F.col("row"), MAX_AGE - MIN_AGE + 1)
    return rows.select(stand_in_uuid(seed, "user", F.col("row")).alias("id"), "name", "country", "city",
                       age.cast("int").alias("age"))


def _records(df: DataFrame) -> int:
    return df.select("partition_no", "log_offset").distinct().count()


def generate_books_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """As many stand-in books as the book log holds records."""
    ensure_utc(spark)
    books = tables.book_texts(spark, folder)
    return generate_books(spark, books, _records(books))


def generate_products_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """As many stand-in products as the product changelog holds records."""
    ensure_utc(spark)
    changes = tables.product_changes(spark, folder)
    return generate_products(spark, changes, _records(changes))


def generate_users_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """As many stand-in shoppers as the shopper log holds records."""
    ensure_utc(spark)
    shoppers = tables.shoppers(spark, folder)
    return generate_users(spark, shoppers, _records(shoppers))


def generate_views_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """As many stand-in views as the view log holds records, drawn over the
    folder's catalog and shoppers."""
    ensure_utc(spark)
    views = tables.product_views(spark, folder)
    n = views.select("partition_no", "log_offset").distinct().count()
    return generate_views(spark, tables.product_changes(spark, folder), tables.shoppers(spark, folder), n)
