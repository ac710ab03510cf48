"""Packing of documents into training sequences: dominance reduction, then best fit.

Only lengths matter for packing, and there are at most as many lengths as a
sequence has tokens. So the plan is made on the histogram of lengths, however
many documents there are, as runs of equal placements. Sets of documents that
provably are in some best packing (Martello and Toth's dominance criterion)
are fixed first; the rest goes, longest first, where it leaves least room.
Documents then look up their places by their rank within their length.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewstream.llm.corpus import read_documents, saved

CAPACITY = 4096
END_ID = 1
# Words whose ids a Python worker remembers; the words met first include the frequent ones.
KNOWN_WORDS = 600_000
# Rows of one length that are ranked in one group.
RANKED_ROWS = 10_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer and the ids of the words met so far, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path), {}


def id_bytes(texts: list[str | None], path: str) -> list[bytes]:
    """Ids of each text as little-endian 32-bit integers.

    The tokenizer ignores case, splits at white space and drops it, so words
    are encoded one by one and remembered, those before a full stop or comma
    without it. Texts with special tokens, with a capital sigma, or with
    separators that only Python takes for white space, are encoded whole.
    """
    tokenizer, known = worker_tokenizer(path)

    def encode(parts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def whole(text: str) -> bool:
        return "<|" in text or any(c in text for c in "\x1c\x1d\x1e\x1f\u03a3")

    texts = [text or "" for text in texts]
    words = [[] if whole(text) else normalize("NFC", text).lower().split() for text in texts]
    new = set().union(*words).difference(known)
    ended = {w for w in new if w[-1] in ".," and w[:-1].isalpha()}
    plain = list((new - ended).union({w[:-1] for w in ended}.difference(known), ".,"))
    fresh = dict(zip(plain, encode(plain), strict=True))
    fresh |= {w: (fresh.get(w[:-1]) or known[w[:-1]]) + fresh[w[-1]] for w in ended}
    if len(known) < KNOWN_WORDS:
        known |= fresh
        fresh = {}
    return [encode([text])[0] if whole(text) else b"".join(map(known.__getitem__, own)) if not fresh
            else b"".join([known.get(w) or fresh[w] for w in own]) for text, own in zip(texts, words, strict=True)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``capacity`` ids; a null text has the end id alone."""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [(i, k, start // 4, min(4 * capacity, len(ids) - start) // 4, crc32(ids[start:start + 4 * capacity]))
                        for i, ids in zip(part.column("doc_id").to_pylist(),
                                          (x + end for x in id_bytes(part.column("text").to_pylist(), tokenizer)), strict=True)
                        for k, start in enumerate(range(0, len(ids), 4 * capacity))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.int32()] + [pa.int64()] * 3, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE)


class Plan:
    """Runs of equal placements: items of one length, so many to a sequence, in consecutive sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {w: n for w, n in counts.items() if n}
        self.capacity = capacity
        self.sequences = 0
        self.ranked: dict[int, int] = defaultdict(int)
        self.runs: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, items: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.ranked[length], each, sequence, offset))
        self.ranked[length] += items
        self.left[length] -= items
        if not self.left[length]:
            del self.left[length]

    def open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def partner(self, length: int, lengths: np.ndarray) -> int | None:
        """The length that dominates all other company for one of ``length``: 0 for none, None if there isn't one."""
        room = self.capacity - length
        others = lengths if self.left[length] > 1 else lengths[lengths != length]
        fitting = others[others <= room]
        if not len(fitting):
            return 0
        best = int(fitting[-1])
        if best == room:
            return best
        smallest = [w for w in fitting[:3].tolist() for _ in range(min(3, self.left[w] - (w == length)))][:3]
        if sum(smallest[:2]) > room or len(smallest) < 2:
            return best
        if len(smallest) > 2 and sum(smallest) <= room:
            return None
        second = fitting[np.searchsorted(fitting, room - fitting, "right") - 1]
        pairs = (fitting + second)[fitting + second <= room]
        return best if not len(pairs) or pairs.max() <= best else None

    def reduce(self) -> None:
        """Fix the sets that dominate every alternative, from the longest item down."""
        for length in sorted(self.left, reverse=True):
            while self.left.get(length):
                other = self.partner(length, np.array(sorted(self.left)))
                if other is None:
                    break
                if other == length:
                    self.put(length, self.left[length] // 2 * 2, 2, self.open(self.left[length] // 2), 0)
                    continue
                many = min(self.left[length], self.left[other]) if other else self.left[length]
                first = self.open(many)
                self.put(length, many, 1, first, 0)
                if other:
                    self.put(other, many, 1, first, length)

    def best_fit(self) -> None:
        """Longest first, each item where it leaves least room; sequences of equal room are one run."""
        rooms: list[int] = []
        by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)

        def add(room: int, first: int, many: int) -> None:
            if room and many:
                if not by_room[room]:
                    insort(rooms, room)
                by_room[room].append((first, many))

        for length in sorted(self.left, reverse=True):
            while items := self.left.get(length, 0):
                at = bisect_left(rooms, length)
                if at == len(rooms):
                    each = self.capacity // length
                    add(self.capacity, self.open(-(-items // each)), -(-items // each))
                    continue
                room = rooms[at]
                first, many = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
                each = min(room // length, items)
                full = min(many, items // each)
                self.put(length, full * each, each, first, self.capacity - room)
                add(room, first + full, many - full)
                add(room - each * length, first, full)

    def table(self) -> np.ndarray:
        """Runs by length and first rank: length, rank, items in a sequence, first sequence, offset."""
        return np.array(sorted(self.runs), np.int64).reshape(-1, 5)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Places for ``counts[length]`` items of each length in sequences of ``capacity``."""
    plan = Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan


def ranked_by_length(pieces: DataFrame, groups: int) -> DataFrame:
    """Add ``rank``, from 0 within each length; every length is ranked in ``groups`` groups."""
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32"))
    return (dealt.withColumn("inside", inside).join(sizes, ["length", "part"])
            .withColumn("rank", F.col("earlier") + F.col("inside") - 1).drop("part", "inside", "earlier"))


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all ``docs`` into few sequences of at most ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Only documents longer than a sequence are cut.
    Sequences have no gaps. Null and empty texts are packed as their end id.
    Repeated rows are packed as often as they occur, rows without doc_id too.
    Only doc_id and text are read.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    runs = plan_packing(counts, capacity).table()
    keys = (runs[:, 0] << 44) + runs[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            within = rank - runs[run, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(runs[run, 3] + within // runs[run, 2]), pa.array(runs[run, 4] + within % runs[run, 2] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    groups = 1 + max(counts.values(), default=0) // RANKED_ROWS
    return ranked_by_length(pieces, groups).mapInArrow(place, f"{PIECE}, sequence_id long, offset long")


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the lower-case word tokenizer in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_sequences(read_documents(spark, folder, "doc_id", "text"), word_tokenizer())
