"""Per-product 5-minute event-time windows: counts, closure, lateness, best window.

Event time is viewed_at truncated to the millisecond. Windows are epoch
aligned; a window is final once the greatest event time of the data has
passed its end by the grace period (a day after the window starts). The
greatest event time is a scalar subquery over the plain scan, so it costs
one pass with a partial maximum and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.columns import event_time, iso_millis, micros
from viewstream.operators.ranking import top_n_per_group
from viewstream.operators.records import distinct_records
from viewstream.operators.windows import (GRACE_US, WINDOW_US, arrived_before, is_closed, max_event_micros,
                                          tumbling_counts, with_stream_clock)
from viewstream.plans.categories import VIEWS_CTE
from viewstream.plans.inputs import not_null, timed_views
from viewstream.session import ensure_utc
from viewstream.sinks.encode import encode_json
from viewstream.sources import tables

WINDOW_COUNTS_CTE = f"""{VIEWS_CTE},
timed AS (SELECT *, epoch_us(date_trunc('millisecond', viewed_at)) AS t
          FROM views WHERE product IS NOT NULL AND viewed_at IS NOT NULL),
counts AS (SELECT product, t - (t % 300000000) AS ws, count(*) AS count FROM timed GROUP BY ALL),
closed AS (SELECT * FROM counts WHERE ws + 300000000 + 86100000000 <= (SELECT max(t) FROM timed))"""

PRODUCT_WINDOW_COUNTS_SQL = f"""
WITH {WINDOW_COUNTS_CTE}
SELECT product, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, count
FROM counts
"""

CLOSED_PRODUCT_WINDOWS_SQL = f"""
WITH {WINDOW_COUNTS_CTE}
SELECT product, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, count
FROM closed
"""

PRODUCT_BEST_WINDOW_SQL = f"""
WITH {WINDOW_COUNTS_CTE}
SELECT product, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, count
FROM closed
QUALIFY row_number() OVER (PARTITION BY product ORDER BY count DESC, ws) = 1
"""

PRODUCT_BEST_WINDOW_ALL_SQL = f"""
WITH {WINDOW_COUNTS_CTE}
SELECT product, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, count
FROM counts
QUALIFY row_number() OVER (PARTITION BY product ORDER BY count DESC, ws) = 1
"""

CLOCK_CTE = f"""{VIEWS_CTE},
timed AS (SELECT *, epoch_us(date_trunc('millisecond', viewed_at)) AS t
          FROM views WHERE product IS NOT NULL AND viewed_at IS NOT NULL),
clocked AS (SELECT *, max(t) OVER (ORDER BY logged_at, partition_no, log_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s
            FROM timed)"""

LATE_VIEWS_SQL = f"""
WITH {CLOCK_CTE}
SELECT partition_no, log_offset, product, viewed_at, logged_at, (s - t) // 1000 AS lateness_ms
FROM clocked
WHERE t - (t % 300000000) + 300000000 + 86100000000 <= s
"""

PRODUCT_BEST_WINDOW_ONTIME_SQL = f"""
WITH {CLOCK_CTE},
ontime AS (SELECT * FROM clocked
           WHERE s IS NULL OR t - (t % 300000000) + 300000000 + 86100000000 > s),
counts AS (SELECT product, t - (t % 300000000) AS ws, count(*) AS count FROM ontime GROUP BY ALL)
SELECT product, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, count
FROM counts
WHERE ws + 300000000 + 86100000000 <= (SELECT max(t) FROM timed)
QUALIFY row_number() OVER (PARTITION BY product ORDER BY count DESC, ws) = 1
"""

BEST_WINDOW_DOCUMENTS_SQL = f"""
WITH {WINDOW_COUNTS_CTE}
SELECT product AS key,
       json_object('product', product,
                   'from', strftime(make_timestamp(ws), '%Y-%m-%dT%H:%M:%S.%g') || 'Z',
                   'to', strftime(make_timestamp(ws + 300000000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z',
                   'count', count)::VARCHAR AS value
FROM closed
QUALIFY row_number() OVER (PARTITION BY product ORDER BY count DESC, ws) = 1
"""

VIEW_COLUMNS = ["partition_no", "log_offset", "logged_at", "product", "viewed_at"]


def _timed(views: DataFrame) -> DataFrame:
    return timed_views(views, ["product", "viewed_at"])


def _clock_source(views: DataFrame) -> DataFrame:
    """Plain scan of the rows that carry an event time, for the data's clock."""
    return (views.where(not_null("product", "viewed_at"))
            .select(F.date_trunc("millisecond", "viewed_at").alias("event_time")))


def best_window(window_counts: DataFrame) -> DataFrame:
    """Each product's window with the highest count, the earliest on ties."""
    return (top_n_per_group(window_counts, ["product"], [F.desc("count"), F.asc("window_start")], 1)
            .select("product", "window_start", "window_end", "count"))


def product_window_counts(views: DataFrame, size_us: int = WINDOW_US) -> DataFrame:
    """Views per product in every non-empty window."""
    return tumbling_counts(_timed(views), ["product"], size_us)


def closed_product_windows(views: DataFrame, size_us: int = WINDOW_US,
                           grace_us: int = GRACE_US) -> DataFrame:
    """Window counts that are final by the end of the data."""
    clock = max_event_micros(_clock_source(views))
    return (product_window_counts(views, size_us)
            .where(is_closed("window_end", clock, grace_us)))


def product_best_window(views: DataFrame, size_us: int = WINDOW_US, grace_us: int = GRACE_US,
                        closed_only: bool = True) -> DataFrame:
    """Each product's closed window with most views, the earliest on ties.
    ``closed_only=False`` ranks all windows, the last day included."""
    counts = (closed_product_windows(views, size_us, grace_us) if closed_only
              else product_window_counts(views, size_us))
    return best_window(counts)


def late_views(views: DataFrame, size_us: int = WINDOW_US, grace_us: int = GRACE_US) -> DataFrame:
    """Records that arrive after their window closed on the stream clock.

    The clock a record sees is the greatest event time among records that
    arrived strictly before it. Columns: partition_no, log_offset, product,
    viewed_at, logged_at, lateness_ms.
    """
    timed = timed_views(views, VIEW_COLUMNS)
    clocked = with_stream_clock(timed)
    end_us = micros("event_time") - F.pmod(micros("event_time"), F.lit(size_us)) + F.lit(size_us)
    return (clocked.where(end_us + F.lit(grace_us) <= F.col("clock_us"))
            .select("partition_no", "log_offset", "product", "viewed_at", "logged_at",
                    ((F.col("clock_us") - micros("event_time")) / F.lit(1000)).cast("bigint")
                    .alias("lateness_ms")))


def ontime_views(views: DataFrame, size_us: int = WINDOW_US, grace_us: int = GRACE_US) -> DataFrame:
    """Timed view records whose window was still open when they arrived."""
    timed = (views.where(not_null("product", "viewed_at")).select(*VIEW_COLUMNS)
             .withColumn("event_time", event_time("viewed_at")))
    end_us = micros("event_time") - F.pmod(micros("event_time"), F.lit(size_us)) + F.lit(size_us)
    return distinct_records(arrived_before(timed, end_us + F.lit(grace_us)))


def product_best_window_ontime(views: DataFrame, size_us: int = WINDOW_US,
                               grace_us: int = GRACE_US) -> DataFrame:
    """Best closed window per product, counting only views that arrived before
    their window closed, as a streaming count keeps them."""
    clock = max_event_micros(_clock_source(views))
    counts = (tumbling_counts(ontime_views(views, size_us, grace_us), ["product"], size_us)
              .where(is_closed("window_end", clock, grace_us)))
    return best_window(counts)


def best_window_documents(views: DataFrame) -> DataFrame:
    """Best closed windows as keyed JSON documents with the wire field names
    product, from, to and count."""
    best = product_best_window(views)
    return encode_json(best, key="product",
                       fields={"product": "product", "from": iso_millis("window_start"),
                               "to": iso_millis("window_end"), "count": "count"})


def _views(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.product_views(spark, folder)


def product_window_counts_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return product_window_counts(_views(spark, folder))


def closed_product_windows_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return closed_product_windows(_views(spark, folder))


def product_best_window_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return product_best_window(_views(spark, folder))


def product_best_window_all_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return product_best_window(_views(spark, folder), closed_only=False)


def late_views_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return late_views(_views(spark, folder))


def product_best_window_ontime_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return product_best_window_ontime(_views(spark, folder))


def best_window_documents_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return best_window_documents(_views(spark, folder))

