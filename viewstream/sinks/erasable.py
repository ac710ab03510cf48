"""A stored log from which single records can be erased for good.

Every batch of rows lies in its own folders, one for each hash bucket of a key.
Erasing rewrites only the folders that hold an affected row; a small table, one
row for each folder in use, then names the new folders instead of the old ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstream.schemas import RECORD_KEY
from viewstream.sinks.versioned import VersionedTable

PLACEMENT = "version long, batch long, bucket int"
# Files that a bucket of one batch is spread over, so that a busy key does not end in one task.
SPREAD = 8


class ErasableLog:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, bucket_by: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket_by = bucket_by
        self.buckets = buckets
        self.placement = VersionedTable(spark, f"{self.root}/_placement", PLACEMENT)

    def _in_use(self) -> set[tuple[int, int, int]]:
        """(version, batch, bucket) of each folder in use: at most ``buckets`` for each batch."""
        return {tuple(r) for r in self.placement.read().collect()}

    def _folder(self, version: int, batch: int, bucket: int) -> str:
        return f"{self.root}/_version={version}/_batch={batch}/_bucket={bucket}"

    def _read(self, folders: set[tuple[int, int, int]]) -> DataFrame:
        """Rows of the ``folders``, with the folder's numbers as columns."""
        placed = T.StructType([*self.schema, T.StructField("_version", T.LongType()),
                               T.StructField("_batch", T.LongType()), T.StructField("_bucket", T.IntegerType())])
        if not folders:
            return self.spark.createDataFrame([], placed)
        return (self.spark.read.schema(placed).option("basePath", self.root)
                .parquet(*[self._folder(*f) for f in sorted(folders)]))

    def _next(self) -> int:
        latest = self.placement.latest()
        return 0 if latest is None else latest + 1

    def _commit(self, version: int, rows: DataFrame, kept: set[tuple[int, int, int]]) -> None:
        """Write ``rows`` (with _batch and _bucket) as ``version`` and use them beside the folders that are ``kept``."""
        path = f"{self.root}/_version={version}"
        (rows.repartition("_batch", "_bucket", F.pmod("log_offset", F.lit(SPREAD)))
         .write.mode("overwrite").partitionBy("_batch", "_bucket").parquet(path))
        files = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(path).inputFiles()
        written = {(version, int(b), int(k)) for f in files for b, k in re.findall(r"/_batch=(\d+)/_bucket=(\d+)/", f)}
        self.placement.commit(version, self.spark.createDataFrame(sorted(kept | written), PLACEMENT).coalesce(1))

    def read(self) -> DataFrame:
        return self._read(self._in_use()).select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        version = self._next()
        bucket = F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")
        self._commit(version, rows.select(*self.schema.names, F.lit(version).alias("_batch"), bucket.alias("_bucket")),
                     self._in_use())

    def erase(self, find: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Erase the records that ``find`` returns, and name the folders that still hold them but are no longer in use.

        ``find`` takes the stored rows and returns some of them. Whoever runs the storage removes the
        folders named here once no reader is left on them; this library only removes files of its own run.
        """
        used = self._in_use()
        found = find(self._read(used)).select("_version", "_batch", "_bucket", *RECORD_KEY)
        touched = {tuple(r) for r in found.select("_version", "_batch", "_bucket").distinct().collect()}
        if not touched:
            return []
        left = self._read(touched).join(found.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        self._commit(self._next(), left.select(*self.schema.names, "_batch", "_bucket"), used - touched)
        return [self._folder(*f) for f in sorted(touched)]
