"""Reading the document table and keeping narrow intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.session import scratch_folder

# Hash values of doc_id that mark the listed rows; this bounds what is broadcast.
MARKS = 1 << 20


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The given columns of ``documents`` in ``folder``; all columns if none is named."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select(*columns) if columns else docs


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder of ``spark.checkpoint.dir`` and read it back.

    Later steps then start from the files: they repeat no work, and a lost
    executor costs no more than the tasks that it ran.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked(docs: DataFrame, listed: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose doc_id has the hash value of a listed one, or with ``left_anti`` all others.

    At most ``MARKS`` numbers are broadcast. It spares most texts a shuffle as
    long as few documents are listed, and changes no result of a join that follows.
    """
    def mark(ids: DataFrame) -> Column:
        return F.pmod(F.xxhash64(ids["doc_id"].cast("long")), F.lit(MARKS)).cast("int")

    marks = listed.select(mark(listed).alias("mark")).distinct()
    return docs.join(F.broadcast(marks), mark(docs) == marks["mark"], how)


def without_rows(docs: DataFrame, listed: DataFrame, key: Column | None = None) -> DataFrame:
    """``docs`` without the rows that ``listed`` names by doc_id and, if given, by the value ``key`` of the row."""
    near = marked(docs, listed)
    same = near["doc_id"].eqNullSafe(listed["doc_id"])
    if key is not None:
        same &= key == listed["key"]
    return marked(docs, listed, "left_anti").unionByName(near.join(listed, same, "left_anti"))
