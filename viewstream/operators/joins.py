"""Lookup joins of an event stream to a table, current or historical."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstream.functions.columns import DAY, micros


def lookup_join(events: DataFrame, table: DataFrame, event_key: str, table_key: str) -> DataFrame:
    """Inner equi-join of events to the current table.

    No broadcast hint: adaptive execution measures the table side after its
    shuffle and switches to a broadcast join only when it is small, and it
    splits skewed partitions when one key (a hot product) dominates.
    """
    return events.join(table, F.col(event_key) == F.col(table_key), "inner")


def version_timeline(changes: DataFrame) -> DataFrame:
    """Per product, the value in force from each record time until the next.

    Records are ordered by (changed_at, log_offset); among records with the
    same time the greatest offset wins. Deletes are kept with a null value.
    Columns: product_id, valid_from, valid_to (null = open), value.
    """
    per_time = (changes.where(F.col("product_id").isNotNull())
                .groupBy("product_id", "changed_at")
                .agg(F.max_by("product", "log_offset").alias("value")))
    w = Window.partitionBy("product_id").orderBy("changed_at")
    return (per_time.withColumn("valid_to", F.lead("changed_at").over(w))
            .select("product_id", F.col("changed_at").alias("valid_from"), "valid_to", "value"))


def asof_join(events: DataFrame, timeline: DataFrame, event_key: str, time_col: str,
              first_us: Column, last_us: Column, bucket_us: int = DAY) -> DataFrame:
    """Join each event to the version of its key in force at its time.

    Versions are repeated over the day buckets their interval covers (clamped
    to the events' time range ``[first_us, last_us]``), and events join on
    (key, bucket) plus the interval test. An event therefore meets only the
    versions of its own day, however many versions a key has, and a hot key's
    events spread over one join key per day. Events that fall into a delete
    keep a null ``value``; events before a key's first version find nothing.
    """
    lo = F.floor(first_us / F.lit(bucket_us))
    hi = F.floor(last_us / F.lit(bucket_us))
    start = F.greatest(F.floor(micros("valid_from") / F.lit(bucket_us)), lo)
    stop = F.least(F.coalesce(F.floor((micros("valid_to") - F.lit(1)) / F.lit(bucket_us)), hi), hi)
    spread = (timeline
              .withColumn("_buckets", F.when(stop >= start, F.sequence(start, stop)).otherwise(F.array()))
              .select("*", F.explode("_buckets").alias("_bucket")).drop("_buckets"))
    keyed = events.withColumn("_bucket", F.floor(micros(time_col) / F.lit(bucket_us)))
    cond = ((F.col(event_key) == F.col("product_id")) & (keyed["_bucket"] == spread["_bucket"])
            & (F.col("valid_from") <= F.col(time_col))
            & (F.col("valid_to").isNull() | (F.col(time_col) < F.col("valid_to"))))
    return keyed.join(spread, cond, "inner").drop("_bucket")
