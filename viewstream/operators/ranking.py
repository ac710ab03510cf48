"""Per-group top-n, tie collapsing and nested leaderboard documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..n of each group by ``order`` (consecutive, no shared ranks).

    The filter on ``row_number`` lets Spark insert a partial per-group limit
    before the shuffle, so a large group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= F.lit(n)))


def collapse_ties(df: DataFrame, group: Sequence[str], score: str, key: str) -> DataFrame:
    """Within each group keep one row per distinct ``score``: the smallest ``key``."""
    best = F.min_by(F.struct(*[F.col(c) for c in df.columns]), F.col(key))
    return (df.groupBy(*group, score).agg(best.alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in df.columns]))


def nest_top_products(ranked: DataFrame, group: str = "category") -> DataFrame:
    """One document per group: an array of (id, name, views) ordered by views
    ascending, then id ascending. Input rows are already limited to the top n,
    so each array is bounded by n."""
    item = F.struct(F.col("views").alias("views"), F.col("id").alias("id"), F.col("name").alias("name"))
    ordered = F.sort_array(F.collect_list(item))
    return (ranked.groupBy(group)
            .agg(F.transform(ordered, lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name"),
                                                         x["views"].alias("views"))).alias("top_products")))
