"""Gap-based sessions that stay distributed when one key is huge.

Views of a key at most ``gap`` apart chain into one session. All views that
fall into one epoch-aligned bucket of width ``gap`` are less than ``gap``
apart, so they always share a session. The job therefore first reduces the
views of frequent keys to one summary per (key, bucket) with a partial aggregate,
which absorbs hot keys map-side, and then chains the summaries of each key
in time order. The chaining step sees at most one row per bucket of a frequent key,
which grows with the time span, not with the number of views. All other keys
have few views each, which are shuffled once, by the chaining step.

The same chaining merges stored sessions with new views, which is how the
incremental and streaming forms extend sessions across runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstream.functions.columns import micros

# Summary of a run of views: first and last event time (epoch us), the view
# that arrived last (greatest offset) and how many views it holds.
SUMMARY = ["_start", "_end", "_last_offset", "_last_viewed_at", "_views"]
# The share of all views from which on a key is sure to count as frequent.
FREQUENT = 0.001


def bucket_summaries(views: DataFrame, keys: Sequence[str], gap_us: int,
                     time_col: str = "event_time", offset_col: str = "log_offset",
                     value_col: str = "viewed_at") -> DataFrame:
    """Summaries that ``chain`` merges: one row per gap-wide time bucket of a frequent key, and one per view of any other key.

    Views of other keys are mostly alone in their bucket, so they stay where they are until they are chained.
    """
    timed = views.withColumn("_t", micros(time_col)).withColumn("_key", F.xxhash64(*keys))
    # At most 1 / FREQUENT hash values.
    frequent = F.broadcast(timed.stat.freqItems(["_key"], FREQUENT).select(F.explode("_key_freqItems").alias("_key")))
    single = timed.join(frequent, "_key", "left_anti").select(
        *keys, F.col("_t").alias("_start"), F.col("_t").alias("_end"), F.col(offset_col).alias("_last_offset"),
        F.col(value_col).alias("_last_viewed_at"), F.lit(1).cast("long").alias("_views"))
    combined = (timed.join(frequent, "_key", "left_semi")
                .groupBy(*keys, F.floor(F.col("_t") / F.lit(gap_us)).alias("_bucket"))
                .agg(F.min("_t").alias("_start"),
                     F.max("_t").alias("_end"),
                     F.max(offset_col).alias("_last_offset"),
                     F.max_by(value_col, offset_col).alias("_last_viewed_at"),
                     F.count(F.lit(1)).alias("_views"))
                .drop("_bucket"))
    return single.unionByName(combined)


def chain(summaries: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Merge summaries of a key whose time spans are at most ``gap_us`` apart.

    Summaries are taken in order of their first event; one starts a new
    session when its first event is more than ``gap_us`` after the latest
    event of everything before it.
    """
    order = Window.partitionBy(*keys).orderBy("_start", "_end", "_last_offset")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max("_end").over(before)
    is_new = (prev_end.isNull() | (F.col("_start") - prev_end > F.lit(gap_us))).cast("int")
    numbered = (summaries.withColumn("_new", is_new)
                .withColumn("_session", F.sum("_new").over(upto)))
    return (numbered.groupBy(*keys, "_session")
            .agg(F.min("_start").alias("_start"),
                 F.max("_end").alias("_end"),
                 F.max("_last_offset").alias("_last_offset"),
                 F.max_by("_last_viewed_at", "_last_offset").alias("_last_viewed_at"),
                 F.sum("_views").alias("_views"))
            .drop("_session"))


def sessionize(views: DataFrame, keys: Sequence[str], gap_us: int,
               time_col: str = "event_time", offset_col: str = "log_offset",
               value_col: str = "viewed_at") -> DataFrame:
    """Sessions of ``views`` per ``keys``: the summary columns of ``SUMMARY``."""
    return chain(bucket_summaries(views, keys, gap_us, time_col, offset_col, value_col),
                 keys, gap_us)


def session_bounds(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Readable session rows: first and last event time and the view count."""
    return sessions.select(*keys,
                           F.timestamp_micros("_start").alias("session_start"),
                           F.timestamp_micros("_end").alias("session_end"),
                           F.col("_views").alias("views"))
