"""Two-word phrases that the books use far more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstream.functions.columns import words
from viewstream.plans.inputs import book_records
from viewstream.plans.words import BOOKS_CTE
from viewstream.session import ensure_utc, scratch_folder
from viewstream.sources import tables

PHRASES = 1000
# Anything but words and white space ends a phrase.
BREAK_PATTERN = r"[^A-Za-z0-9_ \t\n\r]+"
PAIR_COUNTS = "first_word string, second_word string, occurrences long"
# Holds counts up to 10^18, and products of two of them, exactly.
COUNT = "decimal(18,0)"

BOOK_PHRASES_SQL = rf"""
WITH {BOOKS_CTE},
pieces AS (SELECT regexp_extract_all(unnest(regexp_split_to_array(contents, '[^A-Za-z0-9_ \t\n\r]+')), '[A-Za-z0-9_]+') AS ws
           FROM books),
pairs AS (SELECT unnest(ws[:-2]) AS first_word, unnest(ws[2:]) AS second_word FROM pieces WHERE len(ws) > 1),
phrases AS (SELECT first_word, second_word, count(*) AS o FROM pairs GROUP BY ALL),
cells AS (SELECT *, sum(o) OVER (PARTITION BY first_word) AS r, sum(o) OVER (PARTITION BY second_word) AS s,
                 sum(o) OVER () AS n FROM phrases),
weighed AS (SELECT first_word, second_word, o AS occurrences,
                   round(2 * (o * ln(o::DOUBLE * n / (r::DOUBLE * s))
                     + CASE WHEN r > o THEN (r - o) * ln((r - o)::DOUBLE * n / (r::DOUBLE * (n - s))) ELSE 0 END
                     + CASE WHEN s > o THEN (s - o) * ln((s - o)::DOUBLE * n / ((n - r)::DOUBLE * s)) ELSE 0 END
                     + CASE WHEN n - r - s + o > 0
                            THEN (n - r - s + o) * ln((n - r - s + o)::DOUBLE * n / ((n - r)::DOUBLE * (n - s))) ELSE 0 END),
                     3) AS weight
            FROM cells WHERE o * n > r * s)
SELECT *, CAST(row_number() OVER (ORDER BY weight DESC, first_word, second_word) AS INTEGER) AS rank
FROM weighed QUALIFY rank <= {PHRASES}
"""


def pair_counts(books: DataFrame) -> DataFrame:
    """How often each word directly follows another, with only white space between them."""
    pieces = book_records(books, ("contents",)).select(F.explode(F.split("contents", BREAK_PATTERN)).alias("piece"))
    runs = pieces.select(words("piece").alias("ws")).where(F.size("ws") > 1)
    pairs = F.arrays_zip(F.slice("ws", 1, F.size("ws") - 1).alias("first_word"),
                         F.slice("ws", 2, F.size("ws") - 1).alias("second_word"))
    return (runs.select(F.inline(pairs).alias("first_word", "second_word"))
            .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences")))


def book_phrases(counts: DataFrame, n: int = PHRASES) -> DataFrame:
    """The ``n`` phrases with the greatest log-likelihood ratio, from the rows of ``pair_counts``.

    The ratio compares the four counts of pairs with and without the first and the second word against
    those of independent words; phrases rarer than chance are left out. Each count differs from
    its expected value by the same surplus, which is computed exactly, so the weight stays precise
    in very large corpora. ``counts`` is read several times, so give it as a stored table.
    """
    total = counts.select(F.coalesce(F.sum("occurrences"), F.lit(0)).cast(COUNT)).scalar()
    firsts = counts.groupBy("first_word").agg(F.sum("occurrences").cast(COUNT).alias("_r"))
    seconds = counts.groupBy("second_word").agg(F.sum("occurrences").cast(COUNT).alias("_s"))
    o, r, s, all_pairs = (F.col(c) for c in ("_o", "_r", "_s", "_n"))
    cells = (counts.join(firsts, "first_word").join(seconds, "second_word")
             .withColumn("_o", F.col("occurrences").cast(COUNT)).withColumn("_n", total)
             .withColumn("_surplus", (o * all_pairs - r * s).cast("double")).where("_surplus > 0"))

    def part(count, row, column, sign):
        expected = row.cast("double") * column.cast("double")
        return F.when(count > 0, count.cast("double") * F.log1p(sign * F.col("_surplus") / expected)).otherwise(0.0)

    weight = F.round(2 * (part(o, r, s, 1) + part(r - o, r, all_pairs - s, -1) + part(s - o, all_pairs - r, s, -1)
                          + part(all_pairs - r - s + o, all_pairs - r, all_pairs - s, 1)), 3)
    order = [F.desc("weight"), F.asc("first_word"), F.asc("second_word")]
    best = cells.select("first_word", "second_word", "occurrences", weight.alias("weight")).orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy().orderBy(*order)))


def book_phrases_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs once, store them, and weigh them from there."""
    ensure_utc(spark)
    path = scratch_folder(spark, "word-pairs")
    pair_counts(tables.book_texts(spark, folder)).write.parquet(path)
    return book_phrases(spark.read.schema(PAIR_COUNTS).parquet(path))
