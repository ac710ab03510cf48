"""Event-time windows: tumbling counts, closure and lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstream.functions.columns import MINUTE, floor_time, micros
from viewstream.operators.prefix import in_ranges, prior_max
from viewstream.session import kept

WINDOW_US = 5 * MINUTE
# A window stays open for a day after it starts: 24 hours minus its size.
GRACE_US = 1435 * MINUTE
# Spans of record time whose greatest event times every task holds.
CLOCK_SPANS = 1 << 14


def window_start(time_col: str | Column, size_us: int = WINDOW_US) -> Column:
    return floor_time(time_col, size_us)


def tumbling_counts(views: DataFrame, keys: Sequence[str], size_us: int = WINDOW_US,
                    time_col: str = "event_time", weight: str | None = None) -> DataFrame:
    """Rows per key in every epoch-aligned window ``[start, start + size)``
    that holds at least one row. Columns: keys, window_start, window_end, count.

    With ``weight`` a row counts as many times as that column says."""
    count = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("bigint")
    return (views.groupBy(*keys, window_start(time_col, size_us).alias("window_start"))
            .agg(count.alias("count"))
            .withColumn("window_end", F.timestamp_micros(micros("window_start") + F.lit(size_us)))
            .select(*keys, "window_start", "window_end", "count"))


def is_closed(window_end: str | Column, clock_us: Column, grace_us: int = GRACE_US) -> Column:
    """A window is final once the clock reaches its end plus the grace period."""
    return micros(window_end) + F.lit(grace_us) <= clock_us


def max_event_micros(views: DataFrame, time_col: str = "event_time") -> Column:
    """The greatest event time of ``views`` (epoch us), as a scalar subquery.

    Copies of a record do not change a maximum, so callers pass the plain
    scan here and the subquery needs no shuffle.
    """
    return views.select(F.max(micros(time_col))).scalar()


def with_stream_clock(views: DataFrame, time_col: str = "event_time", out: str = "clock_us") -> DataFrame:
    """Add the stream clock each record saw on arrival: the greatest event time
    (epoch us) among records that arrived strictly before it, in the order
    (logged_at, partition_no, log_offset); null for the first record.

    The views are dealt into balanced ranges of that order, which are written to the shared folder.
    """
    order = ["logged_at", "partition_no", "log_offset"]
    return prior_max(in_ranges(views, order), micros(time_col), F.col("_range"), [F.col(c) for c in order],
                     out=out).drop("_range")


def arrived_before(views: DataFrame, deadline_us: Column, clock_us: int | None = None) -> DataFrame:
    """The ``views`` that arrived before the stream clock (see ``with_stream_clock``) reached their ``deadline_us``.

    ``clock_us`` is where the clock stood before the first of them. Record time is cut into at most ``CLOCK_SPANS`` spans.
    The clock at both ends of a span decides for almost all of its views, which stay where they
    are. Only those whose deadline passes within their span are put in order, with the views that can
    have moved the clock that far. Copies of a record change nothing and stay in.
    """
    arrival, event = F.unix_micros("logged_at"), micros("event_time")
    first, last = views.agg(F.min(arrival), F.max(arrival)).collect()[0]
    if first is None:
        return views
    span = F.floor((arrival - F.lit(first)) / F.lit((last - first) // (CLOCK_SPANS - 1) + 1))
    timed = views.withColumn("_deadline", deadline_us).withColumn("_span", span)
    earlier = Window.partitionBy().orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each span.
    clock = kept(timed.groupBy("_span").agg(F.max(event).alias("_top"))
                 .withColumn("_from", F.greatest(F.max("_top").over(earlier), F.lit(clock_us).cast("long")))
                 .select("_span", "_from", F.greatest("_from", "_top").alias("_to")), "clock")
    placed = timed.join(F.broadcast(clock), "_span")
    sure = placed.where(F.col("_deadline") > F.col("_to")).select(*views.columns)
    unclear = (F.col("_deadline") <= F.col("_to")) & (F.col("_from").isNull() | (F.col("_deadline") > F.col("_from")))
    lowest = kept(placed.where(unclear).groupBy("_span").agg(F.min("_deadline").alias("_lowest")), "deadlines")
    if lowest.isEmpty():
        return sure
    close = (placed.join(F.broadcast(lowest), "_span").where(unclear | (event >= F.col("_lowest")))
             .withColumn("_unclear", unclear))
    seen = F.col("clock_us")
    return sure.unionByName(with_stream_clock(close).where(F.col("_unclear") & (seen.isNull() | (F.col("_deadline") > seen)))
                            .select(*views.columns))
