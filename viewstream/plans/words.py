"""Word counts over the book log.

A book record's words are the maximal runs of ASCII letters, digits and
underscore in its contents; case is kept. A title published again at
another offset counts again; repeated deliveries of one record count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.columns import LEADING_EMPTY_WORD_PATTERN, words
from viewstream.operators.prefix import in_ranges, running_count
from viewstream.operators.ranking import top_n_per_group
from viewstream.plans.inputs import book_records
from viewstream.session import ensure_utc, scratch_folder
from viewstream.sources import tables

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(contents, '[A-Za-z0-9_]+')) AS word
      FROM (SELECT DISTINCT ON (partition_no, log_offset) contents FROM book_texts
            WHERE title IS NOT NULL AND contents IS NOT NULL))
GROUP BY word
"""

BOOKS_CTE = """books AS (SELECT DISTINCT ON (partition_no, log_offset) * FROM book_texts
               WHERE title IS NOT NULL AND contents IS NOT NULL)"""

BOOK_WORDS_SQL = f"""
WITH {BOOKS_CTE}
SELECT unnest(regexp_extract_all(contents, '[A-Za-z0-9_]+')) AS word, title FROM books
"""

WORD_COUNT_WITH_EMPTY_WORD_SQL = f"""
WITH {BOOKS_CTE},
tokens AS (SELECT unnest(regexp_extract_all(contents, '[A-Za-z0-9_]+')) AS word FROM books
           UNION ALL
           SELECT '' AS word FROM books WHERE regexp_matches(contents, '^([^A-Za-z0-9_]+[A-Za-z0-9_]|\\z)'))
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

WORD_COUNT_HISTORY_SQL = f"""
WITH {BOOKS_CTE},
listed AS (SELECT partition_no, log_offset, logged_at,
                  regexp_extract_all(contents, '[A-Za-z0-9_]+') AS ws FROM books),
occurrences AS (SELECT partition_no, log_offset, logged_at, unnest(ws) AS word,
                       CAST(unnest(range(1, len(ws) + 1)) AS INTEGER) AS position FROM listed)
SELECT partition_no, log_offset, position, word,
       count(*) OVER (PARTITION BY word ORDER BY logged_at, partition_no, log_offset, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM occurrences
"""

KEYWORDS = 20

BOOK_KEYWORDS_SQL = f"""
WITH {BOOKS_CTE},
tokens AS (SELECT title, unnest(regexp_extract_all(contents, '[A-Za-z0-9_]+')) AS word FROM books),
uses AS (SELECT title, word, count(*) AS occurrences FROM tokens GROUP BY title, word),
spread AS (SELECT word, count(*) AS users FROM uses GROUP BY word),
total AS (SELECT count(DISTINCT title) AS n FROM uses),
weighted AS (SELECT title, word, occurrences, round(occurrences * ln(CAST(n AS DOUBLE) / users), 6) AS weight
             FROM uses JOIN spread USING (word), total WHERE users < n)
SELECT title, word, occurrences, weight,
       CAST(row_number() OVER (PARTITION BY title ORDER BY weight DESC, word) AS INTEGER) AS rank
FROM weighted QUALIFY rank <= {KEYWORDS}
"""


def book_words(books: DataFrame) -> DataFrame:
    """One row per word occurrence with the title it came from (a multiset)."""
    return book_records(books).select(F.explode(words("contents")).alias("word"), "title")


def word_count(books: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Occurrences of each word over all book records: word, count.
    ``keep_empty`` adds the empty word a regex splitter yields (see
    ``word_count_with_empty_word``)."""
    if keep_empty:
        return word_count_with_empty_word(books)
    return (book_records(books, ("contents",)).select(F.explode(words("contents")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def count_words(word_rows: DataFrame) -> DataFrame:
    """Count staged word rows (word, title) per word."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_with_empty_word(books: DataFrame) -> DataFrame:
    """Word count as a regex splitter yields it: text that is empty, or starts
    with separators followed by a word character, adds one empty word."""
    records = book_records(books, ("contents",))
    empty = F.when(F.col("contents").rlike(LEADING_EMPTY_WORD_PATTERN), F.array(F.lit(""))) \
        .otherwise(F.array().cast("array<string>"))
    return (records.select(F.explode(F.concat(empty, words("contents"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count_history(books: DataFrame) -> DataFrame:
    """Each word's running count after every occurrence, in record arrival
    order (logged_at, partition_no, log_offset) and then text order."""
    records = book_records(books, ("logged_at", "contents"))
    occurrences = (records
                   .select("partition_no", "log_offset", "logged_at",
                           F.posexplode(words("contents")).alias("pos", "word"))
                   .withColumn("position", (F.col("pos") + 1).cast("int")))
    order = ["logged_at", "partition_no", "log_offset", "position"]
    return (running_count(in_ranges(occurrences.drop("pos"), order), ["word"], F.col("_range"), [F.col(c) for c in order])
            .select("partition_no", "log_offset", "position", "word", "count"))


def word_uses(books: DataFrame) -> DataFrame:
    """How often each book (title) uses each of its words: title, word, occurrences."""
    return book_words(books).groupBy("title", "word").agg(F.count(F.lit(1)).alias("occurrences"))


def book_keywords(uses: DataFrame, n: int = KEYWORDS) -> DataFrame:
    """The words that best set each book apart, from the rows of ``word_uses``.

    A word weighs more the more often the book uses it and the fewer other books
    do. Words that all books use are left out. ``uses`` is read three times, so
    give it as a stored table.
    """
    books = uses.select(F.count_distinct("title")).scalar()
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("_books")).where(F.col("_books") < books)
    weight = F.round(F.col("occurrences") * F.log(books / F.col("_books")), 6)
    weighted = uses.join(spread, "word").select("title", "word", "occurrences", weight.alias("weight"))
    return top_n_per_group(weighted, ["title"], [F.desc("weight"), F.asc("word")], n)


def book_keywords_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    path = scratch_folder(spark, "word-uses")
    word_uses(tables.book_texts(spark, folder)).write.parquet(path)
    return book_keywords(spark.read.schema("title string, word string, occurrences long").parquet(path))


def word_count_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return word_count(tables.book_texts(spark, folder))


def book_words_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return book_words(tables.book_texts(spark, folder))


def word_count_with_empty_word_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return word_count_with_empty_word(tables.book_texts(spark, folder))


def word_count_history_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return word_count_history(tables.book_texts(spark, folder))
