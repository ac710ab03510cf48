"""Which records of a log a stream has handled, as ranges of offsets.

Offsets of a log partition grow by one from record to record, so what has been handled
is one range for each partition, plus one for each hole that a lagging file
left. The state therefore stays small however many records pass, and a record counts
once even if it is delivered again, late or out of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstream import schemas
from viewstream.operators.records import distinct_wide_records
from viewstream.sinks.versioned import VersionedTable

# Offsets that are looked up or merged together: as many as one of Spark's bitmaps has bits.
BLOCK = 1 << 15


def _runs(first: Column, last: Column, bits: Column) -> Column:
    """The runs of offsets between ``first`` and ``last`` whose bit is set, as an array of structs."""
    def is_set(offset: Column) -> Column:
        position = F.pmod(offset, F.lit(BLOCK))
        byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")) == 1

    offsets = F.filter(F.sequence(first, last), is_set)
    starts = F.filter(offsets, lambda o: (o == first) | ~is_set(o - 1))
    ends = F.filter(offsets, lambda o: (o == last) | ~is_set(o + 1))
    runs = F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("first"), end.alias("last")))
    whole = F.bitmap_count(bits) == last - first + 1
    return F.when(whole, F.array(F.struct(first.alias("first"), last.alias("last")))).otherwise(runs)


class SeenRecords:
    """``key`` names the columns of the log partition, then the one of the offset."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str] = schemas.RECORD_KEY,
                 table: T.StructType = schemas.PRODUCT_VIEWS):
        *self.partition, self.offset = key
        self.key = list(key)
        ranges = [*(table[c] for c in self.partition), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]
        self.ranges = VersionedTable(spark, root, T.StructType(ranges))

    def is_committed(self, batch: int) -> bool:
        return self.ranges.is_committed(batch)

    def fresh(self, records: DataFrame, batch: int) -> DataFrame:
        """The distinct ``records`` that no batch before this one has handled. Those delivered once stay where they are."""
        return self.unseen(distinct_wide_records(records, self.key), records, batch)

    def unseen(self, rows: DataFrame, records: DataFrame, batch: int) -> DataFrame:
        """The ``rows``, some or all of ``records``, that no batch before this one has handled; copies within the batch stay."""
        spans = records.groupBy(*self.partition).agg(F.min(self.offset).alias("_low"), F.max(self.offset).alias("_high"))
        first, last = F.greatest("first", "_low"), F.least("last", "_high")
        handled = (self.ranges.read(before=batch).join(spans, self.partition).where(first <= last)
                   .select(*self.partition, "first", "last",
                           F.explode(F.sequence(F.floor(first / BLOCK), F.floor(last / BLOCK))).alias("_block")))
        handled = handled.withColumnsRenamed({c: f"_{c}" for c in self.partition})
        same = F.floor(F.col(self.offset) / BLOCK) == F.col("_block")
        for c in self.partition:
            same &= F.col(c) == F.col(f"_{c}")
        inside = F.col(self.offset).between(F.col("first"), F.col("last"))
        # One row for each range and block of offsets.
        return rows.join(F.broadcast(handled), same & inside, "left_anti")

    def commit(self, batch: int, records: DataFrame) -> None:
        """Count ``records`` as handled."""
        # Tasks send one bitmap for each block, not the offsets.
        blocks = records.groupBy(*self.partition, F.floor(F.col(self.offset) / BLOCK).alias("_block")).agg(
            F.min(self.offset).alias("_low"), F.max(self.offset).alias("_high"),
            F.bitmap_construct_agg(F.pmod(self.offset, F.lit(BLOCK))).alias("_bits"))
        pieces = blocks.select(*self.partition, F.inline(_runs(F.col("_low"), F.col("_high"), F.col("_bits"))))
        before = Window.partitionBy(*self.partition).orderBy("first", "last")
        reach = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
        merged = (self.ranges.read(before=batch).unionByName(pieces)
                  .withColumn("_new", F.when(F.col("first") <= reach + 1, F.lit(0)).otherwise(F.lit(1)))
                  .withColumn("_range", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy(*self.partition, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range"))
        self.ranges.commit(batch, merged.coalesce(1))
