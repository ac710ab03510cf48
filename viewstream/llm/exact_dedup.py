"""Exact de-duplication of texts that stays even under very large groups of copies.

Copies are combined in three steps, each of which has the whole text in its
grouping key, so a digest only places rows and never decides equality:

1. every task combines the copies among its own rows (partial aggregation);
2. the partial groups meet by (digest, salt, text), which spreads the copies
   of one text over many tasks;
3. the winners of the salts, a bounded number for each text, are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstream.llm.corpus import read_documents, saved, without_rows


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def text_groups(docs: DataFrame, digest=sha256, salts: int = 64) -> DataFrame:
    """One row per distinct text: digest, keep_id (the largest doc_id) and group_size.

    ``text`` is null unless texts of the same digest differ.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    salted = (docs.select(digest(text).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
                          text.alias("text"), "doc_id")
              .groupBy("digest", "salt", "text")
              .agg(F.max("doc_id").alias("salt_id"), F.count(F.lit(1)).alias("salt_size")))
    # Dealt by digest alone, so the check for differing texts needs no further shuffle.
    groups = (salted.repartition("digest").groupBy("digest", "text")
              .agg(F.max("salt_id").alias("keep_id"), F.sum("salt_size").alias("group_size")))
    texts = F.count(F.lit(1)).over(Window.partitionBy("digest"))
    return groups.withColumn("texts", texts).select(
        "digest", F.when(F.col("texts") > 1, F.col("text")).alias("text"), "keep_id", "group_size")


def exact_copies(docs: DataFrame, digest=sha256, salts: int = 64) -> DataFrame:
    """For every row of ``docs``, which row of equal text stays: the one with the largest doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256. A null text
    equals an empty one; a null doc_id is less than any other. Rows that repeat
    both doc_id and text are one document: each counts in group_size and all
    have the same verdict. Only the columns doc_id and text are read.
    """
    groups = saved(text_groups(docs, digest, salts), "text-groups")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), digest(text).alias("digest"), sha256(text).alias("text_sha256"))
    found = rows.drop("text").join(groups.where("text IS NULL").drop("text"), "digest")
    clashing = groups.where("text IS NOT NULL")
    if not clashing.isEmpty():
        found = found.unionByName(rows.join(clashing, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns as they were."""
    own = sha256(F.coalesce("text", F.lit("")))
    verdicts = saved(exact_copies(docs).groupBy("doc_id", F.col("text_sha256").alias("key"), "kept").count(), "verdicts")
    repeated = verdicts.where("kept AND count > 1").select("doc_id", "key")
    once = without_rows(docs, verdicts.where("NOT kept OR count > 1").select("doc_id", "key"), own)
    if repeated.isEmpty():
        return once
    rows = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["doc_id"]) & (own == repeated["key"]), "left_semi")
    return once.unionByName(rows.withColumn("text", F.coalesce("text", F.lit(""))).dropDuplicates(["doc_id", "text"]))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, for the whole document table."""
    return exact_copies(read_documents(spark, folder, "doc_id", "text"))
