"""Session-deduplicated views per shopper and product.

Repeat views of one product by one shopper at most ``gap`` apart chain into
a session; each session keeps the view that arrived last (greatest offset).
The session summaries only use minimum, maximum and arg-max, which copies of
a record do not change, so the unique-view jobs need no de-duplication
shuffle; only jobs that count views per session de-duplicate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.columns import DAY, MINUTE, event_time, micros
from viewstream.operators.joins import lookup_join
from viewstream.operators.sessions import session_bounds, sessionize
from viewstream.operators.windows import arrived_before
from viewstream.plans.categories import CATALOG_CTE, VIEWS_CTE
from viewstream.plans.inputs import category_catalog, not_null, timed_views
from viewstream.session import ensure_utc
from viewstream.sources import tables

SESSION_GAP_US = 15 * MINUTE
PAIR = ["user_id", "product"]
# A stream drops views a day older than its clock.
SESSION_LATENESS_US = 1440 * MINUTE


def _sessions_sql(gap_us: int, source: str = "timed") -> str:
    return f"""numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id, product ORDER BY t, log_offset
                              ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id, product ORDER BY t, log_offset)
                            <= {gap_us} THEN 0 ELSE 1 END AS is_new
        FROM {source}))"""


TIMED_PAIRS_CTE = f"""{VIEWS_CTE},
timed AS (SELECT *, epoch_us(date_trunc('millisecond', viewed_at)) AS t FROM views
          WHERE product IS NOT NULL AND user_id IS NOT NULL AND viewed_at IS NOT NULL)"""

UNIQUE_PRODUCT_VIEWS_SQL = f"""
WITH {TIMED_PAIRS_CTE}, {_sessions_sql(SESSION_GAP_US)}
SELECT product, user_id, arg_max(viewed_at, log_offset) AS viewed_at
FROM numbered GROUP BY product, user_id, session_no
"""

UNIQUE_PRODUCT_VIEWS_DAY_GAP_SQL = f"""
WITH {TIMED_PAIRS_CTE}, {_sessions_sql(DAY)}
SELECT product, user_id, arg_max(viewed_at, log_offset) AS viewed_at
FROM numbered GROUP BY product, user_id, session_no
"""

VIEW_SESSIONS_SQL = f"""
WITH {TIMED_PAIRS_CTE}, {_sessions_sql(SESSION_GAP_US)}
SELECT user_id, product, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end,
       count(*) AS views
FROM numbered GROUP BY product, user_id, session_no
"""

UNIQUE_VIEW_COUNTS_SQL = f"""
WITH {TIMED_PAIRS_CTE}, {_sessions_sql(SESSION_GAP_US)},
sessions AS (SELECT DISTINCT product, user_id, session_no FROM numbered)
SELECT product, count(*) AS unique_views, count(DISTINCT user_id) AS viewers
FROM sessions GROUP BY product
"""

UNIQUE_VIEWS_PER_CATEGORY_SQL = f"""
WITH {TIMED_PAIRS_CTE}, {CATALOG_CTE}, {_sessions_sql(SESSION_GAP_US)},
sessions AS (SELECT DISTINCT product, user_id, session_no FROM numbered)
SELECT category, count(*) AS unique_views
FROM sessions JOIN catalog ON product = product_id
WHERE category IS NOT NULL
GROUP BY category
"""

UNIQUE_PRODUCT_VIEWS_ONTIME_SQL = f"""
WITH {TIMED_PAIRS_CTE},
clocked AS (SELECT *, max(t) OVER (ORDER BY logged_at, partition_no, log_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s
            FROM timed),
kept AS (SELECT * FROM clocked WHERE s IS NULL OR s - t < {SESSION_LATENESS_US}),
{_sessions_sql(SESSION_GAP_US, "kept")}
SELECT product, user_id, arg_max(viewed_at, log_offset) AS viewed_at
FROM numbered GROUP BY product, user_id, session_no
"""


def _pair_views(views: DataFrame) -> DataFrame:
    """Views with a shopper, a product and a time, with their event time.
    Copies are left in: the session summaries ignore them."""
    return (views.where(not_null("product", "user_id", "viewed_at"))
            .select("user_id", "product", "log_offset", "viewed_at",
                    event_time("viewed_at").alias("event_time")))


def session_summaries(views: DataFrame, gap_us: int = SESSION_GAP_US, dedupe: bool = False) -> DataFrame:
    """One summary row per (user_id, product) session."""
    pairs = (timed_views(views, PAIR + ["viewed_at"], ("product", "user_id", "viewed_at"))
             if dedupe else _pair_views(views))
    return sessionize(pairs, PAIR, gap_us)


def unique_views(sessions: DataFrame) -> DataFrame:
    return sessions.select("product", "user_id", F.col("_last_viewed_at").alias("viewed_at"))


def unique_product_views(views: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """The last-arrived view of every (user_id, product) session."""
    return unique_views(session_summaries(views, gap_us))


def view_sessions(views: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions with first and last event time and their number of view records."""
    return session_bounds(session_summaries(views, gap_us, dedupe=True), PAIR)


def unique_view_counts(views: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions and distinct shoppers per product."""
    return (session_summaries(views, gap_us)
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("unique_views"),
                 F.count_distinct("user_id").alias("viewers")))


def unique_views_per_category(views: DataFrame, changes: DataFrame,
                              gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions per current product category; sessions are counted per
    product before the catalog join."""
    per_product = (session_summaries(views, gap_us)
                   .groupBy("product").agg(F.count(F.lit(1)).alias("sessions")))
    return (lookup_join(per_product, category_catalog(changes), "product", "product_id")
            .groupBy("category").agg(F.sum("sessions").cast("bigint").alias("unique_views")))


def unique_product_views_ontime(views: DataFrame, gap_us: int = SESSION_GAP_US,
                                lateness_us: int = SESSION_LATENESS_US) -> DataFrame:
    """Session-deduplicated views after dropping views that are ``lateness_us``
    or more behind the stream clock they arrived at."""
    timed = (views.where(not_null("product", "user_id", "viewed_at"))
             .select("partition_no", "log_offset", "logged_at", *PAIR, "viewed_at", event_time("viewed_at").alias("event_time")))
    ontime = arrived_before(timed, micros("event_time") + F.lit(lateness_us))
    return unique_views(sessionize(ontime, PAIR, gap_us))


def _views(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.product_views(spark, folder)


def unique_product_views_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return unique_product_views(_views(spark, folder))


def unique_product_views_day_gap_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return unique_product_views(_views(spark, folder), DAY)


def view_sessions_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return view_sessions(_views(spark, folder))


def unique_view_counts_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return unique_view_counts(_views(spark, folder))


def unique_views_per_category_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return unique_views_per_category(tables.product_views(spark, folder),
                                     tables.product_changes(spark, folder))


def unique_product_views_ontime_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return unique_product_views_ontime(_views(spark, folder))
