"""Running a stream batch by batch, and adding a batch to stored totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream import schemas
from viewstream.sinks.versioned import UpsertIndex
from viewstream.sources.tables import read_log_stream


def consume(stream: DataFrame, fold: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None,
            mode: str = "append") -> None:
    """Call ``fold`` for each micro-batch. Without a ``trigger`` all that has landed is processed before this returns."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(fold).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()
    if trigger is None:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def log_stream(spark: SparkSession, landing: str | DataFrame, table: str = "product_views") -> DataFrame:
    """The stream of a log: a landing folder of typed files, or any streaming
    DataFrame in the layout of ``table`` (for example
    ``plans.raw.views_from_records`` over a Kafka source)."""
    if isinstance(landing, DataFrame):
        return landing
    return read_log_stream(spark, landing, table)


def merged_logs(spark: SparkSession, landings: Mapping[str, str | DataFrame]) -> DataFrame:
    """Several logs as one stream, so that one job sees the changes of all; ``records_of`` takes them apart."""
    merged = None
    for name, landing in landings.items():
        log = log_stream(spark, landing, name)
        part = log.select(F.lit(name).alias("log"), F.struct(*log.columns).alias(name))
        merged = part if merged is None else merged.unionByName(part, allowMissingColumns=True)
    return merged


def records_of(batch: DataFrame, name: str) -> DataFrame:
    """The records of one log in a batch of ``merged_logs``."""
    return batch.where(F.col("log") == F.lit(name)).select(f"{name}.*")


def with_added(index: UpsertIndex, batch: int, counts: DataFrame, sums: Sequence[str]) -> DataFrame:
    """``counts`` plus what ``index`` held for the same keys before this batch."""
    stored = index.read(before=batch).select(*index.key, *[F.col(c).alias(f"_{c}") for c in sums])
    return counts.join(stored, index.key, "left").select(
        *index.key, *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast("bigint").alias(c) for c in sums])


def with_newest(index: UpsertIndex, batch: int, updates: DataFrame, order: str = "log_offset") -> DataFrame:
    """For each key in ``updates`` the row with the greatest ``order``, among them and what ``index`` held before this batch.

    A record that is delivered again or out of order changes nothing.
    """
    columns = [f.name for f in index.schema]
    stored = index.read(before=batch).join(updates.select(*index.key).distinct(), index.key, "left_semi")
    newest = F.max_by(F.struct(*columns), order).alias("_newest")
    return (stored.select(*columns).unionByName(updates.select(*columns))
            .groupBy(*[F.col(k).alias(f"_{k}") for k in index.key]).agg(newest).select("_newest.*"))
