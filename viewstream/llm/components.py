"""Connected components of large graphs, by joins and partial minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstream.llm.corpus import saved


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (a, b).

    In every round a node takes the smallest root among its neighbours, then
    the root of that root, so the rounds grow with the logarithm of the longest
    path. Rounds are written to the shared folder. Self-links make lone nodes
    appear; null nodes are left out.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).where("node IS NOT NULL AND other IS NOT NULL")
    both = saved(both.union(both.select("other", "node")).distinct(), "component-edges")
    roots = saved(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root")), "component-roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("was"))
        of_root = roots.select(F.col("node").alias("root"), F.col("root").alias("beyond"))
        following = saved(lower.join(of_root, "root").select("node", F.least("root", "beyond").alias("root"), "was"),
                          "component-roots")
        roots = following.drop("was")
        if following.where("root < was").isEmpty():
            return roots
