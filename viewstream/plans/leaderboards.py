"""Most viewed products per category.

Views are counted per product first; the top-n filter then runs per
category with a partial per-category limit before the shuffle, so even a
category holding most products sends at most n rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstream.functions.columns import utc_date
from viewstream.operators.joins import lookup_join
from viewstream.operators.ranking import collapse_ties, nest_top_products, top_n_per_group
from viewstream.plans.categories import CATALOG_CTE, VIEWS_CTE
from viewstream.plans.inputs import category_catalog, product_view_counts, view_records
from viewstream.session import ensure_utc, scratch_folder
from viewstream.sinks.versioned import BatchFolders, VersionedTable
from viewstream.sources import tables

BOARD_SIZE = 20
# The original per-category board keeps up to 21 entries, one per view count.
COLLAPSED_BOARD_SIZE = 21

TOTALS = (T.StructType().add("day", T.DateType()).add("category", T.StringType()).add("id", T.StringType())
          .add("name", T.StringType()).add("views", T.LongType()))
BOARDS = T.StructType(TOTALS.fields + [T.StructField("rank", T.IntegerType())])

COUNTS_CTE = f"""{VIEWS_CTE}, {CATALOG_CTE},
counts AS (SELECT product, count(*) AS views FROM views WHERE product IS NOT NULL GROUP BY product),
enriched AS (SELECT category, product_id AS id, name, views
             FROM counts JOIN catalog ON product = product_id WHERE category IS NOT NULL)"""

CATEGORY_TOP_PRODUCTS_SQL = f"""
WITH {COUNTS_CTE}
SELECT category, id, name, views,
       CAST(row_number() OVER (PARTITION BY category ORDER BY views DESC, id) AS INTEGER) AS rank
FROM enriched
QUALIFY rank <= 20
"""

CATEGORY_TOP_PRODUCTS_COLLAPSED_SQL = f"""
WITH {COUNTS_CTE},
collapsed AS (SELECT category, views, min(id) AS id FROM enriched GROUP BY category, views)
SELECT c.category, c.id, e.name, c.views,
       CAST(row_number() OVER (PARTITION BY c.category ORDER BY c.views DESC) AS INTEGER) AS rank
FROM collapsed c JOIN enriched e ON c.id = e.id AND c.category = e.category
QUALIFY rank <= 21
"""

CATEGORY_TOP_PRODUCTS_NESTED_SQL = f"""
WITH {COUNTS_CTE},
top AS (SELECT * FROM enriched
        QUALIFY row_number() OVER (PARTITION BY category ORDER BY views DESC, id) <= 20)
SELECT category, list({{'id': id, 'name': name, 'views': views}} ORDER BY views, id) AS top_products
FROM top GROUP BY category
"""

DAILY_CATEGORY_LEADERBOARDS_SQL = f"""
WITH {VIEWS_CTE}, {CATALOG_CTE},
daily AS (SELECT product, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
          FROM views WHERE product IS NOT NULL AND viewed_at IS NOT NULL GROUP BY ALL),
days AS (SELECT unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM daily),
cum AS (SELECT d.day, c.category, c.product_id AS id, c.name,
               (SELECT sum(n) FROM daily x WHERE x.product = c.product_id AND x.day <= d.day) AS views
        FROM days d, catalog c WHERE c.category IS NOT NULL)
SELECT day, category, id, name, CAST(views AS BIGINT) AS views,
       CAST(row_number() OVER (PARTITION BY day, category ORDER BY views DESC, id) AS INTEGER) AS rank
FROM cum WHERE views > 0
QUALIFY rank <= 20
"""


def enriched_counts(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Per-product views with current name and category (listed products only)."""
    return (lookup_join(product_view_counts(views), category_catalog(changes), "product", "product_id")
            .select("category", F.col("product_id").alias("id"), "name", "views"))


def rank_products(enriched: DataFrame, n: int = BOARD_SIZE, group: tuple[str, ...] = ("category",)) -> DataFrame:
    """Top ``n`` per group by views descending, then id ascending."""
    return top_n_per_group(enriched, list(group), [F.desc("views"), F.asc("id")], n)


def category_top_products(views: DataFrame, changes: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """Leaderboard rows: category, id, name, views, rank (1 = most viewed)."""
    return rank_products(enriched_counts(views, changes), n).select(
        "category", "id", "name", "views", "rank")


def category_top_products_collapsed(views: DataFrame, changes: DataFrame,
                                    n: int = COLLAPSED_BOARD_SIZE) -> DataFrame:
    """Leaderboard with one product per distinct view count (the smallest id),
    up to ``n`` entries per category."""
    collapsed = collapse_ties(enriched_counts(views, changes), ["category"], "views", "id")
    return rank_products(collapsed, n).select("category", "id", "name", "views", "rank")


def category_top_products_nested(views: DataFrame, changes: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """One document per category: its top ``n`` as an array ordered by views
    ascending, then id ascending."""
    return nest_top_products(category_top_products(views, changes, n))


def daily_category_leaderboards(views: DataFrame, changes: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """The top-``n`` board of each category at the end of every UTC day.

    Counts are kept per (product, day) and carried forward: each listed
    product gets one row per day from its first view to the last day of the
    data, so the work grows with catalog size times days, not with views.
    """
    daily = (view_records(views, ["product", "viewed_at"], ("product", "viewed_at"))
             .groupBy("product", utc_date("viewed_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    listed = lookup_join(daily, category_catalog(changes), "product", "product_id")
    last_day = views.where(F.col("product").isNotNull()).select(
        F.max(utc_date("viewed_at"))).scalar()
    first = listed.groupBy("product_id", "name", "category").agg(F.min("day").alias("first_day"))
    grid = first.select("product_id", "name", "category",
                        F.explode(F.sequence("first_day", last_day)).alias("day"))
    filled = grid.join(listed.select("product_id", "day", "n"), ["product_id", "day"], "left")
    w = (Window.partitionBy("product_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = filled.withColumn("views", F.sum(F.coalesce("n", F.lit(0))).over(w).cast("bigint"))
    ranked = top_n_per_group(cumulative.withColumnRenamed("product_id", "id"),
                             ["day", "category"], [F.desc("views"), F.asc("id")], n)
    return ranked.select("day", "category", "id", "name", "views", "rank")


def update_board(board: DataFrame, day_counts: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """Fold one day's new per-product totals into stored boards.

    ``board`` rows: category, id, name, views. ``day_counts`` rows: the same
    columns with each changed product's new all-time total. While counts only
    grow and categories stay fixed, a product off the board that did not
    change cannot overtake the board, so the new board is the top ``n`` of
    the old board and the changed products.
    """
    cols = ["category", "id", "name", "views"]
    merged = (board.select(*cols).unionByName(day_counts.select(*cols))
              .groupBy("category", "id").agg(F.max_by("name", "views").alias("name"),
                                             F.max("views").alias("views")))
    return rank_products(merged, n).select(*cols, "rank")


def maintain_daily_boards(spark: SparkSession, views: DataFrame, changes: DataFrame, root: str,
                          n: int = BOARD_SIZE) -> DataFrame | None:
    """Bring the stored daily boards up to date with the view log and the catalog.

    All-time views per product and day of views are compared with those of the
    last run (``<root>/totals``). From the first day that differs, be it by new
    or late views or by a changed catalog entry, each day's boards are made from
    the boards of the day before and that day's viewed products (``update_board``)
    and stored under ``<root>/boards``; earlier days stay as they are. The
    totals are stored last, so a run that broke off is made up for by the next.
    Returns all days' boards, or None when there are no views.
    """
    last_day = views.where(F.col("product").isNotNull()).agg(F.max(utc_date("viewed_at"))).first()[0]
    if last_day is None:
        return None
    until = (Window.partitionBy("product").orderBy("day")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (view_records(views, ["product", "viewed_at"], ("product", "viewed_at"))
               .groupBy("product", utc_date("viewed_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("views", F.sum("n").over(until)))
    staged = scratch_folder(spark, "daily-totals")
    (lookup_join(counted, category_catalog(changes), "product", "product_id")
     .select("day", "category", F.col("product_id").alias("id"), "name", "views").write.parquet(staged))
    totals = spark.read.schema(TOTALS).parquet(staged)
    stored = VersionedTable(spark, f"{root}/totals", TOTALS)
    before = stored.read()
    changed = totals.subtract(before).union(before.subtract(totals)).agg(F.min("day")).first()[0]
    boards = BatchFolders(spark, f"{root}/boards", BOARDS)
    last_board = boards.read().agg(F.max("day")).first()[0]
    starts = [d for d in (changed, last_board and last_board + dt.timedelta(days=1)) if d]
    day = min(starts, default=last_day)
    while day <= last_day:
        today = totals.where(F.col("day") == F.lit(day)).drop("day")
        board = update_board(boards.read(day.toordinal() - 1), today, n).withColumn("day", F.lit(day))
        boards.write(day.toordinal(), board.select(*BOARDS.names))
        day += dt.timedelta(days=1)
    if changed is not None:
        last_run = stored.latest()
        stored.commit(0 if last_run is None else last_run + 1, totals)
    return boards.read()


def _logs(spark: SparkSession, folder: str):
    ensure_utc(spark)
    return tables.product_views(spark, folder), tables.product_changes(spark, folder)


def category_top_products_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return category_top_products(*_logs(spark, folder))


def category_top_products_collapsed_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return category_top_products_collapsed(*_logs(spark, folder))


def category_top_products_nested_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return category_top_products_nested(*_logs(spark, folder))


def daily_category_leaderboards_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return daily_category_leaderboards(*_logs(spark, folder))

