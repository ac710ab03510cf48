"""Merkle manifest of a document table: one root digest, and a proof for every document.

The tree is evaluated by time-forward processing. Nodes are labelled in the order
in which they can be computed, and every digest is a message to its parent, kept
in a priority queue by label. Spark's sorted shuffle is the external queue between
tasks: it delivers the nodes below one node, ``HEIGHT`` levels further down, in
order to one task, where a small queue in memory takes over. A reversed sweep then
delivers to every node the siblings on the way from its parent to the root, and so
to every document its proof.

Every task holds at most ``3 ** HEIGHT`` nodes, and the number of sweeps grows with
the logarithm of the largest source.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstream.llm.corpus import saved
from viewstream.operators.prefix import in_ranges, running_count

CHILDREN = 3
# Levels of the tree that one task evaluates at a time.
HEIGHT = 7
# Rows that are turned into Python values at a time.
ROWS = 2048
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# ``place`` counts the nodes of one level of a tree, ``size`` is their number. A proof holds, level by level, the digests
# to the left and to the right of the path.
NODE = "tree string, place long, size long, digest string"
PROOF = "lefts array<string>, rights array<string>, subroot string, root string"


def digest(data: str) -> str:
    return sha256(data.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, or ``-`` if null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(v) for v in values]).cast("binary"), 256)


class Subtree:
    """The nodes up to ``height`` levels above neighbours in a level of ``size`` nodes: ``top``, and the way up from each."""

    def __init__(self, digests: list[str], size: int, height: int):
        levels, left = 0, size
        while left > 1 and levels < height:
            levels, left = levels + 1, -(-left // CHILDREN)
        widths = [len(digests)]
        for _ in range(levels):
            widths.append(-(-widths[-1] // CHILDREN))
        # Labels grow from level to level, so children come before their parent.
        self.nodes, self.parent, self.place = len(digests), [], []
        for width in widths[:-1]:
            above = len(self.parent) + width
            self.parent += [above + i // CHILDREN for i in range(width)]
            self.place += [i % CHILDREN for i in range(width)]
        self.below: dict[int, list[str]] = {}
        queue: list[tuple[int, int, str]] = []
        for label, own in enumerate(digests if levels else []):
            heappush(queue, (self.parent[label], label, own))
        self.top = digests[0]
        while queue:
            label, children = queue[0][0], []
            while queue and queue[0][0] == label:
                children.append(heappop(queue)[2])
            self.below[label], self.top = children, digest("".join(children))
            if label < len(self.parent):
                heappush(queue, (self.parent[label], label, self.top))

    def ways_up(self, beyond: tuple | None) -> list[tuple | None]:
        """For each lowest node, its siblings as linked pairs (left, right) that end with the way ``beyond`` the top."""
        ways: dict[int, tuple | None] = {len(self.parent): beyond}
        for label in range(len(self.parent) - 1, -1, -1):
            siblings, place = self.below[self.parent[label]], self.place[label]
            ways[label] = ("".join(siblings[:place]), "".join(siblings[place + 1:])), ways[self.parent[label]]
        return [ways[k] for k in range(self.nodes)]


def steps(way: tuple | None) -> Iterator[tuple[str, str]]:
    while way is not None:
        yield way[0]
        way = way[1]


def in_order(nodes: DataFrame, height: int) -> DataFrame:
    """Deal the nodes below one node of ``height`` levels up to one task, in order."""
    block = F.expr(f"CASE WHEN place < 0 THEN -place - 1 ELSE place div {CHILDREN ** height} END")
    return nodes.withColumn("block", block).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, batch.num_rows, ROWS):
            yield from batch.slice(part, ROWS).to_pylist()


def batches_of(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    own: list[dict] = []
    for row in rows:
        own.append(row)
        if len(own) == ROWS:
            yield pa.RecordBatch.from_pylist(own, schema)
            own = []
    if own:
        yield pa.RecordBatch.from_pylist(own, schema)


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], list[dict]]]:
    for key, rows in groupby(rows_of(batches), key=lambda r: (r["tree"], r["block"])):
        yield key, list(rows)


def raised(nodes: DataFrame, height: int) -> DataFrame:
    """The nodes ``height`` levels above ``nodes``, or the top of trees that end below that."""
    span = CHILDREN ** height
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(({"tree": tree, "place": block, "size": -(-rows[0]["size"] // span),
                            "digest": Subtree([r["digest"] for r in rows], rows[0]["size"], height).top}
                           for (tree, block), rows in by_block(batches)), schema)

    return in_order(nodes.select("tree", "place", "size", "digest"), height).mapInArrow(climb, NODE)


def with_ways(nodes: DataFrame, proofs: DataFrame, finish, columns: str, schema: pa.Schema, height: int) -> DataFrame:
    """Deliver the proof of each node ``height`` levels up, in ``proofs``, to the ``nodes`` below it.

    ``finish(row, way, proof)`` makes the result row of a node from its way to the root.
    """
    # The proof of a block is sorted before its nodes.
    messages = proofs.withColumn("place", -F.col("place") - 1)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            for _, (proof, *rows) in by_block(batches):
                beyond = None
                for pair in zip(reversed(proof["lefts"]), reversed(proof["rights"])):
                    beyond = (pair, beyond)
                tree = Subtree([r["digest"] for r in rows], rows[0]["size"], height)
                for row, way in zip(rows, tree.ways_up(beyond)):
                    yield finish(row, way, proof)
        return batches_of(found(), schema)

    return in_order(messages.unionByName(nodes, allowMissingColumns=True), height).mapInArrow(descend, columns)


def raised_to_top(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the levels that ``raised`` gives, one at least, until each tree is one node."""
    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].where("size > 1").isEmpty():
        rounds.append(saved(raised(rounds[-1], height), "nodes"))
    return rounds


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place and number in each tree, in the order of tree and ``order``."""
    ranges = in_ranges(nodes, ["tree", *order])
    placed = running_count(ranges, ["tree"], F.col("_range"), [F.col(c) for c in order], out="place").drop("_range")
    sizes = ranges.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    return placed.withColumn("place", F.col("place") - 1).join(sizes, "tree")


def passed_down(rounds: list[DataFrame], proofs: DataFrame, height: int) -> DataFrame:
    """Proofs of the nodes of ``rounds[1]``, from those of the last round."""
    columns = f"tree string, place long, {PROOF}"
    texts = pa.list_(pa.string())
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("lefts", texts), ("rights", texts),
                        ("subroot", pa.string()), ("root", pa.string())])

    def finish(row: dict, way: tuple | None, proof: dict) -> dict:
        pairs = list(steps(way))
        return {"tree": row["tree"], "place": row["place"], "lefts": [a for a, _ in pairs], "rights": [b for _, b in pairs],
                "subroot": proof["subroot"], "root": proof["root"]}

    for nodes in rounds[-2:0:-1]:
        proofs = saved(with_ways(nodes, proofs, finish, columns, schema, height), "proofs")
    return proofs


def manifest(docs: DataFrame, received: str = "text", height: int = HEIGHT) -> DataFrame:
    """The Merkle manifest of ``docs``, checked against their texts in the column ``received``.

    Each row is a leaf, the digest of its doc_id, source, lang, n_chars and text. The
    leaves of a source, by doc_id, and then the sources, null first, are hashed in runs of
    ``CHILDREN`` until one digest remains. Returns doc_id, leaf, subroot (of the source), root, proof_sha256
    (the digest of all siblings from the leaf to the root), folded_root (the root that follows
    from the received text and these siblings) and verified (whether that is the root).

    Any of the fields may be null; rows of equal source and doc_id are ordered by their leaf, so that
    repeated rows do not depend on how the table is stored. Texts of any length are hashed whole. An
    empty table has an empty manifest. Other columns are not read. A task evaluates ``height`` levels at a time.
    """
    fields = [F.col(c) for c in LEAF_FIELDS[:-1]]
    own, other = leaf_digest(*fields, F.col("text")), leaf_digest(*fields, F.col(received))
    # A source begins with "=", which keeps the order of the names and tells a null from an empty name.
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                         F.col("doc_id").cast("long").alias("doc_id"), own.alias("digest"),
                         (own if received == "text" else other).alias("received"))
    sources = raised_to_top(saved(numbered(leaves, "doc_id", "digest"), "leaves"), height)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    subroots = saved(numbered(subroots, "source"), "subroots")
    whole = raised_to_top(subroots, height)
    nothing = F.array().cast("array<string>")
    top = whole[-1].select("tree", "place", nothing.alias("lefts"), nothing.alias("rights"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    texts = pa.list_(pa.string())

    def to_source(row: dict, way: tuple | None, proof: dict) -> dict:
        pairs = list(steps(way))
        return {"tree": row["source"], "place": 0, "lefts": [a for a, _ in pairs], "rights": [b for _, b in pairs],
                "subroot": row["digest"], "root": proof["root"]}

    def to_document(row: dict, way: tuple | None, proof: dict) -> dict:
        folded, siblings = row["received"], []
        for left, right in steps(way):
            siblings += [left, right]
            folded = digest(left + folded + right)
        return {"doc_id": row["doc_id"], "leaf": row["digest"], "subroot": proof["subroot"], "root": proof["root"],
                "proof_sha256": digest("".join(siblings)), "folded_root": folded}

    proofs = saved(with_ways(subroots, passed_down(whole, top, height), to_source, f"tree string, place long, {PROOF}", pa.schema(
        [("tree", pa.string()), ("place", pa.int64()), ("lefts", texts), ("rights", texts),
         ("subroot", pa.string()), ("root", pa.string())]), height), "proofs")
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return with_ways(sources[0], passed_down(sources, proofs, height), to_document,
                     "doc_id long, " + ", ".join(f"{n} string" for n in names),
                     pa.schema([("doc_id", pa.int64()), *((n, pa.string()) for n in names)]), height
                     ).withColumn("verified", F.col("folded_root") == F.col("root"))
