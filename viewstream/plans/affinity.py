"""What shoppers view together: companions of a product and recommendations.

Two products are close when many of their viewers are the same. Only which
shopper viewed which product matters, so copies and repeat views change nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.operators.catalog import current_catalog
from viewstream.operators.prefix import dense_index
from viewstream.operators.ranking import top_n_per_group
from viewstream.plans.categories import CATALOG_CTE
from viewstream.plans.inputs import not_null
from viewstream.session import ensure_utc, kept
from viewstream.sources import tables

COMPANIONS = 20
RECOMMENDATIONS = 20
# Products and views of one block at most; two blocks are compared at a time. Every view travels once for each block on
# either side, so few large blocks keep that close to the size of the views.
BLOCK_PRODUCTS = 1 << 20
BLOCK_VIEWS = 16_000_000
# Views of the shoppers who get their recommendations in one task.
BLOCK_SHOPPER_VIEWS = 4_000_000
# Shoppers of a product that travel in one row.
SLICE = 1 << 16
# Products whose shared viewers are counted at a time, and shared views or candidates counted at a time.
STRIP = 4096
PIECE = 1 << 22

COMPANIONS_CTE = f"""{CATALOG_CTE},
viewed AS (SELECT DISTINCT user_id, product FROM product_views JOIN catalog ON product = product_id
           WHERE user_id IS NOT NULL),
sizes AS (SELECT product, count(*) AS viewers FROM viewed GROUP BY product),
pairs AS (SELECT a.product AS product, b.product AS companion, count(*) AS shared
          FROM viewed a JOIN viewed b ON a.user_id = b.user_id AND a.product <> b.product
          GROUP BY a.product, b.product),
scored AS (SELECT pairs.product, companion, shared, p.viewers + c.viewers - shared AS either
           FROM pairs JOIN sizes p ON p.product = pairs.product JOIN sizes c ON c.product = companion),
companions AS (SELECT *, CAST(shared AS DOUBLE) / either AS similarity,
                      CAST(row_number() OVER (PARTITION BY product ORDER BY CAST(shared AS DOUBLE) / either DESC, companion)
                           AS INTEGER) AS rank
               FROM scored QUALIFY rank <= {COMPANIONS})"""

ALSO_VIEWED_PRODUCTS_SQL = f"""
WITH {COMPANIONS_CTE}
SELECT product, companion, shared, similarity, rank FROM companions
"""

SHOPPER_RECOMMENDATIONS_SQL = f"""
WITH {COMPANIONS_CTE},
candidates AS (SELECT user_id, companion AS product, CAST(sum(shared * 1000000 // either) AS BIGINT) AS score
               FROM viewed JOIN companions USING (product) GROUP BY user_id, companion)
SELECT user_id, product, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product) AS INTEGER) AS rank
FROM candidates ANTI JOIN viewed USING (user_id, product)
QUALIFY rank <= {RECOMMENDATIONS}
"""


def viewed_products(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Each shopper with each product of the current catalog that they viewed: user_id, product."""
    pairs = views.where(not_null("product", "user_id")).select("user_id", "product").distinct()
    return pairs.join(current_catalog(changes), F.col("product") == F.col("product_id"), "left_semi")


def numbered(viewed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``viewed`` with numbers for its ids (p, s), the products (product, p) and the shoppers (user_id, s).

    Numbers follow the order of the ids.
    """
    viewed = kept(viewed, "viewed-products")
    products, shoppers = dense_index(viewed, "product", out="p"), dense_index(viewed, "user_id", out="s")
    products, shoppers = (kept(ids.withColumn(n, F.col(n).cast("int")), "numbers") for ids, n in ((products, "p"), (shoppers, "s")))
    return kept(viewed.join(products, "product").join(shoppers, "user_id").select("p", "s"), "numbered-views"), products, shoppers


def best_of_each(group: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``n`` greatest values of each group are, greatest first, and their ranks. Equal values keep their order."""
    order = np.lexsort((-value, group))
    ordered = group[order]
    rank = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    return order[rank < n], rank[rank < n] + 1


def pieces(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut a sequence into stretches whose ``sizes`` add up to ``PIECE`` at most, or that have one member; ``most`` limits the members."""
    ends = np.cumsum(sizes)
    found, low = [], 0
    while low < len(ends):
        done = ends[low - 1] if low else 0
        high = min(low + most, max(low + 1, int(np.searchsorted(ends, done + PIECE, "right"))))
        found.append((low, high))
        low = high
    return found


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1`` and so on, ``size`` of them, for each start."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def closest(table: pa.Table, n: int) -> pa.Table:
    """For each product of the rows marked ``own`` its ``n`` closest ones among the others: a, b, shared, either.

    A row has a product ``p`` and some of its ``shoppers``. Shared viewers are counted for a strip of products
    at a time: each of their viewers adds one to every other product that this shopper viewed. Only products that
    share a viewer are looked at.
    """
    sides = []
    for own in (True, False):
        rows = table.filter(pc.equal(table["own"], own))
        lists = rows["shoppers"].combine_chunks()
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        ids, place = np.unique(rows["p"].to_numpy(), return_inverse=True)
        place = np.repeat(place.astype(np.int32), np.diff(lists.offsets.to_numpy()))
        sides.append((ids, place, lists.flatten().to_numpy(), np.bincount(place, minlength=len(ids))))
    (a, row, viewer, of_a), (b, column, shopper, of_b) = sides
    found = []
    if len(a) and len(b):
        sizes = np.bincount(shopper, minlength=viewer.max() + 1)
        starts = np.cumsum(sizes) - sizes
        column = column[np.argsort(shopper, kind="stable")]
        viewer = viewer[np.argsort(row, kind="stable")]
        first = np.concatenate(([0], np.cumsum(of_a)))
        views = np.concatenate(([0], np.cumsum(sizes[viewer])))[first]
        for low, high in pieces(np.diff(views), STRIP):
            if high == low + 1:
                shared = np.zeros(len(b), np.int64)
                own = viewer[first[low]:first[high]]
                for start, end in pieces(sizes[own], len(own)):
                    shared += np.bincount(column[spread(starts[own[start:end]], sizes[own[start:end]])], minlength=len(b))
                j = np.flatnonzero(shared)
                i, shared = np.full(len(j), low), shared[j]
            else:
                own = viewer[first[low]:first[high]]
                other = column[spread(starts[own], sizes[own])]
                pairs = np.repeat(np.arange(low, high) * len(b), np.diff(views[low:high + 1])) + other
                pairs, shared = np.unique(pairs, return_counts=True)
                i, j = np.divmod(pairs, len(b))
            others = a[i] != b[j]
            i, j, shared = i[others], j[others], shared[others]
            either = of_a[i] + of_b[j] - shared
            best, _ = best_of_each(i, shared / either, n)
            found.append((a[i[best]], b[j[best]], shared[best], either[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 4
    return pa.table([pa.array(c.astype(kind)) for c, kind in zip(columns, ("i4", "i4", "i8", "i8"), strict=True)],
                    names=["a", "b", "shared", "either"])


def recommended(viewed: pa.Table, near: pa.Table, n: int) -> pa.Table:
    """The ``n`` best products for each shopper of ``viewed`` (p, s) that they haven't viewed: s, p, score, rank.

    ``near`` has the companions ``b`` of the viewed products ``p`` with their ``near``ness.
    """
    p, s = viewed["p"].to_numpy(), viewed["s"].to_numpy()
    order = np.lexsort((p, s))
    p, s = p[order].astype(np.int64), s[order]
    order = np.argsort(near["p"].to_numpy(), kind="stable")
    known, b, score = near["p"].to_numpy()[order], near["b"].to_numpy()[order].astype(np.int64), near["near"].to_numpy()[order]
    starts = np.searchsorted(known, p)
    sizes = np.searchsorted(known, p, "right") - starts
    shoppers, first = np.unique(s, return_index=True)
    first = np.append(first, len(s))
    width = max(p.max(initial=0), b.max(initial=0)) + 1
    found = []
    for low, high in pieces(np.add.reduceat(sizes, first[:-1]) if len(s) else sizes, len(shoppers)):
        views = slice(first[low], first[high])
        places = spread(starts[views], sizes[views])
        if not len(places):
            continue
        group = np.repeat(np.arange(low, high), np.diff(first[low:high + 1])) * width
        pairs = np.repeat(group, sizes[views]) + b[places]
        order = np.argsort(pairs, kind="stable")
        pairs, change = np.unique(pairs[order], return_index=True)
        total = np.add.reduceat(score[places][order].astype(np.int64), change)
        new = ~np.isin(pairs, group + p[views])
        (i, j), total = np.divmod(pairs[new], width), total[new]
        best, rank = best_of_each(i, total, n)
        found.append((shoppers[i[best]], j[best], total[best], rank))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 4
    return pa.table([pa.array(c.astype(kind)) for c, kind in zip(columns, ("i4", "i4", "i8", "i4"), strict=True)],
                    names=["s", "p", "score", "rank"])


def blocks_for(products: int, views: int) -> int:
    """Into how many blocks products are dealt. Each view is sent to as many tasks, on either side."""
    return max(4, math.ceil(products / BLOCK_PRODUCTS), math.ceil(views / BLOCK_VIEWS))


def companions(numbers: DataFrame, n: int = COMPANIONS) -> DataFrame:
    """The ``n`` closest products ``b`` of each product ``a``, with ``shared`` viewers and viewers of ``either``.

    ``numbers`` is (p, s), each product once for each of its viewers. Products are dealt into blocks and every two
    blocks are compared in one task, which only gives the closest products: pairs of
    products are counted in its memory and never become rows.
    """
    size = numbers.agg(F.count_distinct("p").alias("products"), F.count(F.lit(1)).alias("views")).collect()[0]
    blocks = blocks_for(size["products"], size["views"])
    viewers = kept(numbers.groupBy("p", F.floor(F.col("s") / SLICE).alias("_slice"))
                    .agg(F.sort_array(F.collect_list("s")).alias("shoppers")).drop("_slice"), "viewers")
    block, every = F.pmod("p", F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sides = (viewers.select(block.alias("left"), every.alias("right"), F.lit(True).alias("own"), "p", "shoppers")
             .unionByName(viewers.select(every.alias("left"), block.alias("right"), F.lit(False).alias("own"), "p", "shoppers")))
    near = (sides.groupBy("left", "right").applyInArrow(lambda table: closest(table, n), "a int, b int, shared long, either long")
            .withColumn("similarity", F.col("shared") / F.col("either")))
    return top_n_per_group(near, ["a"], [F.desc("similarity"), F.asc("b")], n)


def also_viewed_products(views: DataFrame, changes: DataFrame, n: int = COMPANIONS) -> DataFrame:
    """The products whose viewers overlap most with those of each product.

    ``similarity`` is the share of shoppers who viewed both among those who
    viewed at least one of the two. Ties go to the smaller companion id.
    """
    numbers, products, _ = numbered(viewed_products(views, changes))
    return (companions(numbers, n).join(products.toDF("product", "a"), "a").join(products.toDF("companion", "b"), "b")
            .select("product", "companion", "shared", "similarity", "rank"))


def shopper_recommendations(views: DataFrame, changes: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """Products that a shopper hasn't viewed and that are close to those they have.

    The score adds up the similarities to the viewed products, in whole
    millionths, so it doesn't depend on the order of addition.
    """
    numbers, products, shoppers = numbered(viewed_products(views, changes))
    near = kept(companions(numbers).select(F.col("a").alias("p"), "b", F.expr("CAST(shared * 1000000 div either AS int)").alias("near")),
                "companions")
    # Shoppers are dealt into blocks. A block gets the companions of its products once, however many of its shoppers viewed them.
    blocks = max(8, math.ceil(numbers.count() / BLOCK_SHOPPER_VIEWS))
    viewed = numbers.withColumn("block", F.pmod("s", F.lit(blocks)))
    close = viewed.select("block", "p").distinct().join(near, "p").select("block", "p", "b", "near").toDF("_block", "p", "b", "near")
    best = viewed.groupBy("block").cogroup(close.groupBy("_block")).applyInArrow(
        lambda own, others: recommended(own, others, n), "s int, p int, score long, rank int")
    return best.join(products, "p").join(shoppers, "s").select("user_id", "product", "score", "rank")


def also_viewed_products_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return also_viewed_products(tables.product_views(spark, folder), tables.product_changes(spark, folder))


def shopper_recommendations_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return shopper_recommendations(tables.product_views(spark, folder), tables.product_changes(spark, folder))
