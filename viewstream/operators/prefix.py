"""Running aggregates in a total order, computed block by block.

A running count or maximum over a whole log in arrival order would put the
whole log, or a whole hot key, into one task if written as one window.
Instead rows are cut into ordered blocks (``in_ranges`` makes balanced ones): each
block is summarised with a partial aggregate, the summaries are
accumulated across blocks (one small row per key and block), and the running
value inside a block is computed by a window over that block only. No task
ever holds more than one block of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstream.session import scratch_folder


def _spec(keys: Sequence[str], extra: Sequence[str] = ()) -> Window:
    cols = [*keys, *extra]
    return Window.partitionBy(*cols) if cols else Window.partitionBy()


def running_count(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column],
                  out: str = "count", include_peers: bool = False) -> DataFrame:
    """Add ``out``: rows of the same ``keys`` at or before this row in the order
    (block first, then ``order`` inside the block).

    ``include_peers`` counts rows that tie with this one in ``order`` as well,
    as a RANGE frame does.
    """
    blk = df.withColumn("_blk", block)
    totals = blk.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    across = _spec(keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_before", F.coalesce(F.sum("_n").over(across), F.lit(0)))
               .drop("_n"))
    inside = _spec(keys, ["_blk"]).orderBy(*order)
    inside = (inside.rangeBetween(Window.unboundedPreceding, Window.currentRow) if include_peers
              else inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = blk.withColumn("_in", F.count(F.lit(1)).over(inside))
    return (counted.join(offsets, [*keys, "_blk"])
            .withColumn(out, (F.col("_before") + F.col("_in")).cast("bigint"))
            .drop("_blk", "_before", "_in"))


def running_sum(df: DataFrame, value: str, block: Column, order: Sequence[Column],
                out: str = "running_sum", keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows at or before this one in the
    order (block first, then ``order`` inside the block)."""
    blk = df.withColumn("_blk", block)
    totals = blk.groupBy(*keys, "_blk").agg(F.sum(value).alias("_n"))
    across = _spec(keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_before", F.coalesce(F.sum("_n").over(across), F.lit(0)))
               .drop("_n"))
    inside = _spec(keys, ["_blk"]).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = blk.withColumn("_in", F.sum(value).over(inside))
    return (summed.join(offsets, [*keys, "_blk"])
            .withColumn(out, (F.col("_before") + F.col("_in")).cast("bigint"))
            .drop("_blk", "_before", "_in"))


def prior_max(df: DataFrame, value: Column, block: Column, order: Sequence[Column],
              out: str = "prior_max", keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows strictly before this one in
    the order (block, then ``order``), null for the first row.

    Rows whose value is null take part in the order but not in the maximum.
    """
    blk = df.withColumn("_blk", block).withColumn("_v", value)
    totals = blk.groupBy(*keys, "_blk").agg(F.max("_v").alias("_bmax"))
    across = _spec(keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.max("_bmax").over(across)).drop("_bmax")
    inside = _spec(keys, ["_blk"]).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = blk.withColumn("_in", F.max("_v").over(inside))
    return (within.join(offsets, [*keys, "_blk"])
            .withColumn(out, F.greatest(F.col("_before"), F.col("_in")))
            .drop("_blk", "_v", "_before", "_in"))


def in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None, out: str = "_range") -> DataFrame:
    """``df`` dealt into ranges of ``order`` of about equal numbers of rows; ``out`` numbers them in order.

    Used as blocks of the running aggregates, ranges stay balanced however the
    values of ``order`` are spread, as long as few rows are equal in all of them.
    The rows are written once to the shared folder: every later use reads the same
    ranges, also after a lost executor, and the input is not computed again.
    """
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *order).withColumn(out, F.spark_partition_id())
    path = scratch_folder(df.sparkSession, "ranges")
    dealt.write.parquet(path)
    return df.sparkSession.read.schema(dealt.schema).parquet(path)


def dense_index(df: DataFrame, key: str, buckets: int | None = None, out: str = "idx") -> DataFrame:
    """Number the distinct values of ``key`` 0..n-1 in their order, without a single-task sort.

    Values are dealt into ranges (``buckets`` of them, if given), numbered inside each
    range, and shifted by the sizes of the ranges before it. The result
    depends only on the values, not on how the input is partitioned.
    """
    keyed = in_ranges(df.select(key).where(F.col(key).isNotNull()).distinct(), [key], buckets)
    before = Window.partitionBy().orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    # One row for each range.
    return (keyed.withColumn("_rn", inside).join(F.broadcast(offsets), "_range")
            .select(key, (F.col("_off") + F.col("_rn") - 1).cast("bigint").alias(out)))


def with_neighbours(df: DataFrame, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``_previous`` and ``_next``: the ``cols`` of the rows before and after each row in the total ``order``.

    ``df`` comes from ``in_ranges`` over the same ``order``. Neighbours inside a range are found there; at
    its ends they come from the first and last rows of the other ranges, one small row for each range.
    """
    row = F.struct(*cols)
    position = F.struct(*order)
    across = Window.partitionBy().orderBy("_range")
    ends = (df.groupBy("_range").agg(F.min_by(row, position).alias("_first"), F.max_by(row, position).alias("_last"))
            .select("_range", F.lag("_last").over(across).alias("_before"), F.lead("_first").over(across).alias("_after")))
    inside = Window.partitionBy("_range").orderBy(*order)
    return (df.withColumn("_previous", F.lag(row).over(inside)).withColumn("_next", F.lead(row).over(inside))
            .join(F.broadcast(ends), "_range")
            .withColumn("_previous", F.coalesce("_previous", "_before")).withColumn("_next", F.coalesce("_next", "_after"))
            .drop("_before", "_after"))
