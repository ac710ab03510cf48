"""Record identity and changelog reduction.

A log can deliver one record several times; the copies are equal in
``(partition_no, log_offset)``. Changelogs (products, shoppers) are reduced
to the value with the greatest offset per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstream.schemas import RECORD_KEY

# Hash values of record keys; this bounds what is broadcast.
MARKS = 1 << 20


def distinct_records(df: DataFrame, key: Sequence[str] = RECORD_KEY,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record: repeated deliveries of a key collapse to one.

    Deliveries of one record are identical rows, so a plain ``distinct`` over
    the key and the carried ``columns`` removes them; it runs as a hash
    aggregate with a partial step before the shuffle (no sort), and the
    shuffle moves only the carried columns. It is keyed on the record offset,
    not on a business key, so a hot product or shopper does not land in one
    task.
    """
    keep = list(dict.fromkeys([*key, *(columns if columns is not None else df.columns)]))
    return df.select(*keep).distinct()


def distinct_wide_records(df: DataFrame, key: Sequence[str] = RECORD_KEY,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """``distinct_records`` for wide rows, which hardly any leave their task.

    Repeated keys are found from the key columns alone. Their hash values, at
    most ``MARKS`` numbers, are broadcast; rows without such a value were
    delivered once and need no shuffle. The table is scanned once more for that.
    """
    keep = list(dict.fromkeys([*key, *(columns if columns is not None else df.columns)]))
    rows = df.select(*keep).withColumn("_mark", F.pmod(F.xxhash64(*key), F.lit(MARKS)))
    repeated = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(F.pmod(F.xxhash64(*key), F.lit(MARKS)).alias("_mark")).distinct())
    once = rows.join(F.broadcast(repeated), "_mark", "left_anti")
    several = rows.join(F.broadcast(repeated), "_mark", "left_semi").dropDuplicates(list(key))
    return once.unionByName(several).drop("_mark")


def latest_by_key(df: DataFrame, key: str, order: str, value_cols: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per non-null ``key``.

    Deletes (null values) are kept here, so that callers decide whether a
    null value removes the key.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order))
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(latest.alias("_latest"))
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols]))


def after_offsets(records: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Records above their partition's greatest offset already processed.

    Offsets grow with arrival within a log partition, so when a log is
    consumed in arrival order a record at or below that offset is a repeated
    delivery of a record handled before. ``offsets`` has one entry per log
    partition.
    """
    if not offsets:
        return records
    mapping = F.create_map(*[x for p, m in sorted(offsets.items()) for x in (F.lit(p), F.lit(m))])
    seen = F.element_at(mapping, F.col("partition_no"))
    return records.where(seen.isNull() | (F.col("log_offset") > seen))
