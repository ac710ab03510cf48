"""Keyed index and state tables on plain Parquet, safe to replay.

A ``VersionedTable`` keeps each committed snapshot in its own folder
(``v=<batch>``) and a commit marker per batch id. A micro-batch that is
replayed after a restart finds its marker and changes nothing; a snapshot is
never written over the folder it was read from. Where the target is a table
format with ``MERGE INTO``, the same merge can run there instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys are mostly random ids, which this codec packs into about two thirds of what the default one needs.
CODEC = "zstd"


def numbered_folders(spark: SparkSession, root: str, name: str) -> set[int]:
    """The numbers of the folders ``<name>=<number>`` in ``root`` that hold files. No file is opened."""
    try:
        files = spark.read.schema("_ long").option("recursiveFileLookup", "true").parquet(root).inputFiles()
    except AnalysisException:
        return set()
    return {int(number) for file in files for number in re.findall(f"/{name}=([0-9]+)/", file)[-1:]}


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def latest(self, before: int | None = None) -> int | None:
        """The greatest committed batch id (below ``before`` if given), from the names of the markers."""
        done = numbered_folders(self.spark, f"{self.root}/_commits", "b")
        return max((b for b in done if before is None or b < before), default=None)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest committed snapshot (older than batch ``before`` if given);
        an empty table of ``schema`` when there is none.

        Reading the version before the current batch makes a replayed batch
        start from the same state as its first attempt.
        """
        return self.read_version(self.latest(before))

    def read_version(self, batch: int | None) -> DataFrame | None:
        if batch is None:
            if self.schema is None:
                return None
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(f"{self.root}/v={batch}")

    def is_committed(self, batch_id: int) -> bool:
        """Batches commit in order, so a batch is done when the latest commit is not older."""
        last = self.latest()
        return last is not None and last >= batch_id

    def commit(self, batch_id: int, snapshot: DataFrame, check: bool = True) -> bool:
        """Write ``snapshot`` as the version of ``batch_id``; False if already done."""
        if check and self.is_committed(batch_id):
            return False
        snapshot.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}", compression=CODEC)
        (self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"))
         .write.mode("overwrite").parquet(f"{self.root}/_commits/b={batch_id}"))
        return True


def merge_upserts(current: DataFrame | None, updates: DataFrame, key: Sequence[str],
                  deleted: str | None = None) -> DataFrame:
    """Replace the rows of the updated keys; rows flagged ``deleted`` remove their key.

    ``updates`` holds at most one row per key.
    """
    keep = updates if deleted is None else updates.where(~F.col(deleted))
    if deleted is not None:
        keep = keep.drop(deleted)
    if current is None:
        return keep
    return (current.join(updates.select(*key), list(key), "left_anti")
            .unionByName(keep.select(*current.columns)))


class UpsertIndex(VersionedTable):
    """One document per key; each batch replaces or deletes the keys it names.

    Documents are spread over ``buckets`` hash buckets of the key. A batch
    rewrites only the buckets its keys fall in (``v=<batch>/_b=<bucket>``)
    and records, in a manifest of at most ``buckets`` rows, which version
    holds each bucket; untouched buckets stay where they are. A small batch
    therefore rewrites a small part of a large index.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str],
                 schema: T.StructType | None = None, buckets: int = 32):
        super().__init__(spark, root, schema)
        self.key = list(key)
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def manifest(self, batch: int | None) -> dict[int, int]:
        """Bucket -> version that holds it, as of ``batch`` (at most ``buckets`` rows)."""
        if batch is None:
            return {}
        rows = self.spark.read.schema("bucket int, version long").parquet(f"{self.root}/_manifest/b={batch}")
        return {r["bucket"]: r["version"] for r in rows.collect()}

    def _read_buckets(self, placement: dict[int, int]) -> DataFrame | None:
        if not placement:
            return self.read_version(None)
        paths = [f"{self.root}/v={version}/_b={bucket}" for bucket, version in sorted(placement.items())]
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame | None:
        return self._read_buckets(self.manifest(self.latest(before)))

    def upsert(self, batch_id: int, updates: DataFrame, deleted: str | None = None) -> bool:
        last = self.latest()
        if last is not None and last >= batch_id:
            return False
        placement = self.manifest(last)
        # The updates name the buckets first and are merged then; they are computed once for both.
        updates = updates.persist()
        touched = {r["_b"] for r in updates.select(self._bucket().alias("_b")).distinct().collect()}
        current = self._read_buckets({b: v for b, v in placement.items() if b in touched})
        merged = merge_upserts(current, updates, self.key, deleted)
        self._place(batch_id, merged, {b: v for b, v in placement.items() if b not in touched})
        updates.unpersist()
        return True

    def replace(self, batch_id: int, snapshot: DataFrame) -> bool:
        """Make ``snapshot`` the whole index: keys that it lacks are gone. False if already done."""
        if self.is_committed(batch_id):
            return False
        self._place(batch_id, snapshot, {})
        return True

    def changes(self, batch: int) -> DataFrame:
        """What batch ``batch`` changed: the documents that are new or different, with ``deleted`` false, and
        the keys that are gone, with ``deleted`` true. Only the buckets that the batch wrote are compared."""
        new, old = self.manifest(batch), self.manifest(self.latest(before=batch))
        now = self._read_buckets({b: v for b, v in new.items() if old.get(b) != v})
        was = self._read_buckets({b: v for b, v in old.items() if new.get(b) != v})
        # Equal documents meet in one group; a document on one side only has changed.
        sides = now.withColumn("_now", F.lit(1)).unionByName(was.withColumn("_now", F.lit(0)))
        changed = (sides.groupBy(*now.columns).agg(F.min("_now").alias("_low"), F.max("_now").alias("_now"))
                   .where("_low = _now"))
        latest = F.max_by(F.struct(*[F.col(c) for c in now.columns]), F.col("_now")).alias("_d")
        return (changed.groupBy(*[F.col(k).alias(f"_{k}") for k in self.key]).agg(latest, F.max("_now").alias("_now"))
                .select("_d.*", (F.col("_now") == 0).alias("deleted")))

    def _place(self, batch_id: int, rows: DataFrame, kept: dict[int, int]) -> None:
        """Write ``rows``, one file per bucket, next to the buckets that are ``kept``, and commit."""
        (rows.withColumn("_b", self._bucket()).repartition("_b")
         .write.mode("overwrite").partitionBy("_b").parquet(f"{self.root}/v={batch_id}", compression=CODEC))
        written = numbered_folders(self.spark, f"{self.root}/v={batch_id}", "_b")
        new_placement = kept | {b: batch_id for b in written}
        (self.spark.createDataFrame(sorted(new_placement.items()), "bucket int, version long")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_manifest/b={batch_id}"))
        (self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"))
         .write.mode("overwrite").parquet(f"{self.root}/_commits/b={batch_id}"))


class BatchFolders:
    """Append-only table with one folder per micro-batch.

    A replayed batch overwrites its own folder with the same rows, so the
    table holds every batch's rows exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}", compression=CODEC)

    def last_batch(self) -> int | None:
        """The greatest batch folder written so far (folder names only)."""
        return max(numbered_folders(self.spark, self.root, "batch"), default=None)

    def read(self, batch: int | None = None) -> DataFrame:
        """All batches, or only the given one."""
        try:
            reader = self.spark.read.option("recursiveFileLookup", "true")
            if self.schema is not None:
                reader = reader.schema(self.schema)
            return reader.parquet(self.root if batch is None else f"{self.root}/batch={batch}")
        except AnalysisException:
            if self.schema is None:
                raise
            return self.spark.createDataFrame([], self.schema)
