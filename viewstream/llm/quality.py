"""Quality rules: fixed limits on repetition, then robust multivariate outliers.

Each text becomes a short vector of transformed statistics. For every language
and source a minimum-covariance-determinant estimate gives the centre and the
covariance of the most regular three quarters of the texts, and a text whose
Mahalanobis distance from them is too large is rejected. Everything is built
from Spark expressions and aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.corpus import read_documents, saved, without_rows

WHITE_SPACE = r"[ \t-\r]+"
WORD_CHARACTER = r"[^ \t-\r]"
WINDOW = 5
FEATURES = ["word_length", "marks", "capitals", "symbols", "doubled"]
GROUP = ["lang", "source"]
# Parts that the rows of a group are dealt into where its estimates are joined to them.
SALTS = 32
# Share of the most regular texts that the estimates rest on.
CORE = 0.75
# Concentration steps; the estimates hardly move after the second.
STEPS = 3
# Smallest standard deviation of each feature, so that a feature which is the
# same in nearly all texts of a group doesn't reject the others.
FLOOR = {"word_length": 0.08, "marks": 0.08, "capitals": 0.04, "symbols": 0.08, "doubled": 0.06}
# A group's estimates count as its own rows plus this many rows of the whole table.
POOLED_ROWS = 50
# Ratios count as if each text had this many more words of its group's median kind.
# Symbols and doubled words are rare in any regular text, so a few of them tell enough in a short one.
SMOOTHING_WORDS = {"word_length": 30, "marks": 30, "capitals": 30, "symbols": 5, "doubled": 10}
# Share of normal texts that the outlier rule keeps; the cut is this quantile of their squared distances.
NORMAL_KEPT = 0.9999


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur more than once in the text."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(s, lambda x, i: same(i, i - 1) | same(i, i + 1)), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        return F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b)

    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
            .otherwise(let(let(placed, repeated), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the statistics of each whole text; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in GROUP), text.alias("text"),
                        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"))
    n = F.size("words")

    def window(i: Column) -> Column:
        return F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER))
    counted = words.select(
        "doc_id", "text_hash", "lang", "source", "words", n.alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\p{N}\s]")).alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.size(F.filter("words", lambda word, i: word == F.get("words", i - 1))).alias("n_doubled"),
        F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), window))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    return counted.withColumn("n_repeat_words", repeated_words(F.col("windows"))).drop("words", "windows")


def chi_square_share(x: float, degrees: int) -> float:
    """Share of a chi-square distribution with this many degrees of freedom below ``x``."""
    odd = degrees % 2 / 2
    above = math.exp(-x / 2) * sum((x / 2) ** (k + odd) / math.gamma(k + odd + 1) for k in range(degrees // 2))
    return 1 - above - (math.erfc(math.sqrt(x / 2)) if odd else 0.0)


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that this share of a chi-square distribution lies below."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return low


def core_scale(core: float, features: int) -> float:
    """What the covariance of the ``core`` share nearest the centre is multiplied by to hold for all normal rows."""
    return core / chi_square_share(chi_square_quantile(core, features), features + 2)


def with_group(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``table``, one row for each group, to the ``rows`` of the group; a large group is dealt over ``SALTS`` tasks."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SALTS)).cast("int"))
    copies = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*GROUP, "salt"], how).drop("salt")


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the transformed ratios, each drawn towards the group's median by a few words' worth."""
    ratios = {"word_length": ("word_chars", "n_words"), "marks": ("n_marks", "n_words"),
              "capitals": ("n_capitals", "word_chars"), "symbols": ("n_symbols", "n_words"),
              "doubled": ("n_doubled", "n_words")}
    medians = statistics.where("NOT base_failed").groupBy(*GROUP).agg(
        *(F.percentile_approx(F.col(a) / F.col(b), 0.5).alias(f"{f}_median") for f, (a, b) in ratios.items()))
    smooth = {f: (F.col(a) + F.col(f"{f}_median") * extra) / (F.col(b) + extra)
              for f, (a, b) in ratios.items()
              for extra in [SMOOTHING_WORDS[f] * (5 if b == "word_chars" else 1)]}
    return with_group(statistics, medians, "left").select(
        *statistics.columns, F.log(smooth.pop("word_length")).alias("word_length"),
        *(F.sqrt(x).alias(f) for f, x in smooth.items()))


def distance(features: list[str] = FEATURES) -> Column:
    """Squared Mahalanobis distance, from the centre ``m_*`` and the Cholesky factor ``l_*_*`` of a row's group."""
    solved: list[Column] = []
    for i, f in enumerate(features):
        rest = F.col(f) - F.col(f"m_{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * y
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def first_estimates(rows: DataFrame) -> DataFrame:
    """Medians and interquartile ranges, with no covariance between features."""
    quarters = rows.groupBy(*GROUP).agg(
        *(F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in FEATURES))
    return quarters.select(
        *GROUP, *(F.col(f)[1].alias(f"m_{i}") for i, f in enumerate(FEATURES)),
        *((F.greatest((F.col(f)[2] - F.col(f)[0]) / 1.349, F.lit(FLOOR[f])) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}")
          for i, f in enumerate(FEATURES) for j in range(i + 1)))


def estimates(rows: DataFrame, scale: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, small groups drawn towards the whole table."""
    size = range(len(FEATURES))
    x = [F.col(f) for f in FEATURES]
    sums = saved(rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(x[i]).alias(f"s_{i}") for i in size),
        *(F.sum(x[i] * x[j]).alias(f"s_{i}_{j}") for i in size for j in range(i + 1))), "quality-sums")
    within = {(i, j): F.col(f"s_{i}_{j}") - F.col(f"s_{i}") * F.col(f"s_{j}") / F.col("n") for i in size for j in range(i + 1)}
    whole = sums.agg(F.sum("n").alias("n"), *(F.sum(f"s_{i}").alias(f"s_{i}") for i in size),
                     *(F.sum(w).alias(f"w_{i}_{j}") for (i, j), w in within.items())).first()
    n = whole["n"] or 1
    weight = F.col("n") + POOLED_ROWS
    out = sums.select(
        *GROUP, *((F.col(f"s_{i}") + POOLED_ROWS * (whole[f"s_{i}"] or 0.0) / n).alias(f"s_{i}") for i in size),
        weight.alias("n"),
        *((scale * (w + POOLED_ROWS * (whole[f"w_{i}_{j}"] or 0.0) / n) / weight
           + (FLOOR[FEATURES[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for (i, j), w in within.items()))
    out = out.withColumns({f"m_{i}": F.col(f"s_{i}") / F.col("n") for i in size})
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return out.select(*GROUP, *(c for c in out.columns if c[:2] in ("m_", "l_")))


def covariance_estimates(features: DataFrame, core: float = CORE, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimates of each group.

    Every step keeps the ``core`` share of a group's rows that lie nearest the
    last centre and estimates anew from them, which never raises the determinant.
    """
    rows = features.where("NOT base_failed")
    now = saved(first_estimates(rows), "quality-estimates")
    for _ in range(steps):
        limits = (with_group(rows, now).groupBy(*GROUP)
                  .agg(F.percentile_approx(distance(), core).alias("limit")))
        nearest = with_group(rows, now.join(limits, GROUP)).where(distance() <= F.col("limit"))
        now = saved(estimates(nearest, core_scale(core, len(FEATURES))), "quality-estimates")
    return now


def quality_verdicts(docs: DataFrame, normal_kept: float = NORMAL_KEPT) -> DataFrame:
    """Statistics and verdict of every row of ``docs``.

    ``base_failed`` marks texts of under 10 words, and those with over a fifth
    of their words in repeated five-word windows. ``kept`` is false for them
    and for texts whose squared distance from their group's centre is over the
    ``normal_kept`` quantile of normal texts. Null and empty texts have no words and fail. Null languages and
    sources count as empty ones. Rows that are repeated are judged alike, and
    other columns of ``docs`` are not read.
    """
    counted = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    features = saved(with_features(saved(counted, "text-statistics")), "quality-features")
    known = covariance_estimates(features)
    cut = chi_square_quantile(normal_kept, len(FEATURES))
    judged = with_group(features, known, "left").withColumn("distance", distance())
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *(F.col(c).cast("long").alias(c) for c in counts), "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cut)).alias("kept"), "distance", "text_hash")


def without_outliers(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, all columns as they were."""
    rejected = quality_verdicts(docs).where("NOT kept").select("doc_id", F.col("text_hash").alias("key")).distinct()
    return without_rows(docs, saved(rejected, "rejected"), F.xxhash64(F.coalesce("text", F.lit(""))))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_verdicts(read_documents(spark, folder, "doc_id", "text", "lang", "source"))
