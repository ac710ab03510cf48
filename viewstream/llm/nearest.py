"""Exact top-k search by inner product in an M-tree of whole-number vectors.

The tree has three levels. The vectors around each of a few routing vectors form
its nodes, of at most about ``NODE`` vectors; a node holds pages of about ``PAGE``
vectors around their own routing vector. Nodes and pages store their covering
radius, and pages the distance to their node's routing vector, so the triangle
inequality bounds the score of everything in them, often without a distance of
their own.

A query first searches its nearest node, which gives a score to beat, and then every
other node whose bound reaches that score. In a node it takes the pages best first
and stops at the first one that cannot improve its result. Queries are searched in
blocks, which share the products with a page. Nothing is approximate: the routing
vectors come from a sample, but they only decide how many pages a query can skip.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstream.llm.corpus import saved

SCALE = 256
# Vector components in a node and in a page, queries that are searched together, and the most routing vectors.
NODE = 1 << 20
PAGE = 1 << 14
QUERIES = 1024
ROUTING = 256
# Greater components are cut to this, so that all products fit into 64 bits.
LARGEST = 1 << 24
PAGES = pa.schema([("node", pa.string()), ("around", pa.int32()), ("size", pa.int32()), ("node_radius", pa.float64()),
                   ("centre", pa.binary()), ("routing", pa.binary()), ("to_centre", pa.float64()), ("radius", pa.float64()),
                   ("longest", pa.float64()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary())])
PAGE_COLUMNS = ("node string, around int, size int, node_radius double, centre binary, routing binary, to_centre double, "
                "radius double, longest double, ids array<long>, vectors binary")


def whole_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """vec_id, size and the packed whole-number vector; rows without a finite vector are left out."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values = lists.values.to_numpy(zero_copy_only=False)
            offsets = np.asarray(lists.offsets)
            with np.errstate(invalid="ignore", over="ignore"):
                whole = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST)
            wrong = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            valid = np.asarray(lists.is_valid()) & (wrong[offsets[1:]] == wrong[offsets[:-1]]) & np.asarray(batch.column("vec_id").is_valid())
            whole = np.nan_to_num(whole).astype(np.int32)
            rows = np.flatnonzero(valid)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(offsets[rows + 1] - offsets[rows], pa.int32()),
                 pa.array([whole[offsets[k]:offsets[k + 1]].tobytes() for k in rows], pa.binary())],
                ["vec_id", "size", "vector"])

    return (table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .mapInArrow(pack, "vec_id long, size int, vector binary"))


def unpacked(vectors: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int32).reshape(len(vectors), size).astype(np.float64)


def packed(vector: np.ndarray) -> bytes:
    return vector.astype(np.int32).tobytes()


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def routing_vectors(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Routing vectors by vector size: a sample of one for each node, at most ``ROUTING`` in all."""
    counts = vectors.groupBy("size").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").limit(ROUTING).collect()
    routing: dict[int, np.ndarray] = {}
    left = ROUTING
    for r in counts:
        number = min(left, -(-r["n"] * r["size"] // NODE))
        if number <= 1:
            break
        rows = vectors.where(F.col("size") == r["size"]).orderBy(F.xxhash64("vec_id"), "vector").limit(number).collect()
        routing[r["size"]] = unpacked([bytes(v["vector"]) for v in rows], r["size"])
        left -= number
    return routing


def with_routing(vectors: DataFrame, routing: dict[int, np.ndarray]) -> DataFrame:
    """Add the length, the distance to each routing vector of this size and the number of the nearest; 0 if it has none."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            around, to_routing, lengths = [0] * len(sizes), [[]] * len(sizes), np.zeros(len(sizes))
            for size in set(sizes.tolist()):
                rows = np.flatnonzero(sizes == size)
                own = unpacked(batch.column("vector").take(pa.array(rows)).to_pylist(), size)
                lengths[rows] = np.sqrt((own * own).sum(1))
                if size not in routing:
                    continue
                far = distances(own, routing[size])
                for k, nearest, own in zip(rows.tolist(), far.argmin(1).tolist(), far.tolist()):
                    around[k], to_routing[k] = nearest, own
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths), pa.array(around, pa.int32()), pa.array(to_routing, pa.list_(pa.float64()))],
                [*batch.schema.names, "length", "around", "to_routing"])

    return vectors.mapInArrow(measure, "vec_id long, size int, vector binary, length double, around int, to_routing array<double>")


def pages_of(table: pa.Table, components: int) -> pa.Table:
    """The pages of one node, of about so many ``components``; each next routing vector is the one farthest from those before it."""
    head = {name: table[name][0].as_py() for name in ("node", "around", "size")}
    size = head["size"]
    ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
    own = unpacked(table["vector"].combine_chunks().take(pa.array(first)).to_pylist(), size)
    centre = own.mean(0, keepdims=True).round()
    to_centre = distances(own, centre)[:, 0]
    chosen, page = int(to_centre.argmin()), np.zeros(len(own), np.int64)
    routing, near = [], np.full(len(own), np.inf)
    for k in range(-(-len(own) * size // components) or 1):
        routing.append(chosen)
        distance = distances(own, own[chosen:chosen + 1])[:, 0]
        page[distance < near] = k
        near = np.minimum(near, distance)
        chosen = int(near.argmax())
    lengths, rows = np.sqrt((own * own).sum(1)), []
    for k, place in enumerate(routing):
        members = np.flatnonzero(page == k)
        if len(members):
            rows.append({**head, "node_radius": max(table["from_routing"].to_pylist()), "centre": packed(centre[0]),
                         "routing": packed(own[place]), "to_centre": to_centre[place], "radius": near[members].max(),
                         "longest": lengths[members].max(), "ids": ids[members], "vectors": packed(own[members])})
    return pa.Table.from_pylist(rows, PAGES)


def tree_pages(vectors: DataFrame) -> DataFrame:
    """The M-tree over ``vectors``, a row for each page. The vectors around one routing vector fill as many nodes as they need."""
    groups = vectors.groupBy("size", "around").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) * F.col("size") / NODE), F.lit(1)).alias("nodes"))
    node = F.concat_ws("-", "size", "around", F.pmod(F.xxhash64("vec_id"), F.col("nodes")))
    from_routing = F.coalesce(F.get("to_routing", F.col("around")), F.lit(0.0))
    page = PAGE
    return (vectors.join(groups, ["size", "around"])
            .select(node.alias("node"), "around", "size", "vec_id", "vector", from_routing.alias("from_routing"))
            .groupBy("node").applyInArrow(lambda table: pages_of(table, page), PAGE_COLUMNS))


def most(lengths, longest, distance):
    """The greatest inner product with a vector of at most this length, at this distance or farther.

    A product is half of what the squared lengths exceed the squared distance by. One unit allows for rounding.
    """
    return (lengths * lengths + longest * longest - distance * distance) / 2 * (1 + 1e-9) + 1


def best_of_node(pages: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one node for each query, less those that cannot reach the score it has to beat."""
    size = queries["size"][0].as_py() if queries.num_rows else 0
    query_ids = queries["query_id"].to_numpy()
    empty = np.zeros(0, np.int64)
    row, score, ids = empty, empty, empty
    if pages.num_rows and queries.num_rows:
        own = unpacked(queries["vector"].to_pylist(), size)
        beat = np.array([np.iinfo(np.int64).min if b is None else b for b in queries["beat"].to_pylist()])
        lengths = np.sqrt((own * own).sum(1))[:, None]
        radius, longest = pages["radius"].to_numpy(), pages["longest"].to_numpy()
        # Stored distances bound a page without a distance of its own; the others are measured.
        to_centre = distances(own, unpacked([pages["centre"][0].as_py()], size))
        far = np.abs(to_centre - pages["to_centre"].to_numpy())
        bound = most(lengths, longest, np.maximum(far - radius, 0))
        open_pages = np.flatnonzero((bound >= beat[:, None]).any(0))
        if len(open_pages):
            routing = unpacked(pages["routing"].take(pa.array(open_pages)).to_pylist(), size)
            far = np.maximum(distances(own, routing) - radius[open_pages], 0)
            bound[:, open_pages] = np.minimum(bound[:, open_pages], most(lengths, longest[open_pages], far))
        order = np.argsort(-bound, axis=1, kind="stable")
        contents: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        active = np.arange(len(own))
        for step in range(pages.num_rows):
            page = order[active, step]
            reaches = bound[active, page] >= beat[active]
            active, page = active[reaches], page[reaches]
            if not len(active):
                break
            for p in np.unique(page).tolist():
                if p not in contents:
                    members = np.array(pages["ids"][p].as_py())
                    contents[p] = members, np.frombuffer(pages["vectors"][p].as_py(), np.int32).reshape(len(members), size).astype(float)
                members, vectors = contents[p]
                asking = active[page == p]
                scores = products(own[asking], vectors)
                q, v = np.nonzero((scores >= beat[asking][:, None]) & (members != query_ids[asking][:, None]))
                row, score, ids = np.append(row, asking[q]), np.append(score, scores[q, v]), np.append(ids, members[v])
            # Keep the best k of each query; the last of them is what further pages have to beat.
            best = np.lexsort((ids, -score, row))
            row, score, ids = row[best], score[best], ids[best]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            beat[row[rank == k - 1]] = score[rank == k - 1]
            row, score, ids = row[rank < k], score[rank < k], ids[rank < k]
    return pa.table({"query_id": query_ids[row], "vec_id": ids, "score": score})


def searched(pages: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Search the node that each row of ``asked`` (node, query_id, size, vector, beat) names, in blocks of queries."""
    blocks = asked.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("blocks"))
    queries = asked.join(blocks, "node").withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int")).drop("blocks")
    copies = pages.join(blocks, "node").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return (copies.groupBy("node", "block").cogroup(queries.groupBy("node", "block"))
            .applyInArrow(lambda left, right: best_of_node(left.combine_chunks(), right.combine_chunks(), k),
                          "query_id long, vec_id long, score long"))


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``table`` with the greatest inner product for each row of ``queries``.

    Components x count as floor(256 * x), cut to 2**24 in size, and products are exact. Returns query_id, rank (from 1),
    vec_id and score; the smaller vec_id ranks first among equals. A row is not compared with
    a query of its own key, nor with one of another number of components. Queries with fewer
    candidates have fewer rows. Rows without a key, and vectors that are null or hold
    a null, infinite or undefined component, take no part; rows that repeat count once. Other columns are not read.
    """
    vectors = saved(whole_vectors(table, key, vector), "vectors")
    routing = routing_vectors(vectors)
    pages = saved(tree_pages(with_routing(vectors, routing)), "pages")
    nodes = pages.groupBy("node", "size", "around").agg(F.max("node_radius").alias("node_radius"), F.max("longest").alias("node_longest"))
    asked = whole_vectors(queries, key, vector).groupBy("vec_id").agg(F.min(F.struct("size", "vector")).alias("v"))
    asked = saved(with_routing(asked.select("vec_id", "v.size", "v.vector"), routing)
                  .withColumnRenamed("vec_id", "query_id"), "queries")
    near = nodes.groupBy("size", "around").agg(F.min("node").alias("node"))
    start = asked.join(near, ["size", "around"]).withColumn("beat", F.lit(None).cast("long"))
    first = saved(searched(pages, start, k), "first-results")
    reached = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("beat"))
    seen = near.withColumnRenamed("node", "seen")
    distance = F.coalesce(F.get("to_routing", F.col("node_around")), F.lit(0.0)) - F.col("node_radius")
    others = (asked.join(seen, ["size", "around"], "left").join(reached, "query_id", "left")
              .join(nodes.withColumnRenamed("around", "node_around"), "size")
              .where(~F.col("node").eqNullSafe(F.col("seen")))
              .where(F.col("beat").isNull()
                     | (most(F.col("length"), F.col("node_longest"), F.greatest(distance, F.lit(0.0))) >= F.col("beat"))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (first.unionByName(searched(pages, others.select(start.columns), k)).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best other embeddings for every 50th embedding of the table in ``folder``."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(table, table.where("vec_id % 50 = 0"), 5)
