"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer, which workers map into memory. It gives a word's
place in a table of token ids. All other words are merged exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.corpus import read_documents, saved
from viewstream.llm.transducer import SPLIT, WHITE, ByteMerger, compiled, mapped, numbers

# Most words in the lexicon; this bounds what is collected and sent to the workers.
LEXICON_WORDS = 200_000
# Words whose ids a Python worker remembers.
KNOWN_WORDS = 500_000
# A space before other white space, where words can't be told by single spaces.
DOUBLE = re.compile(rf" [{WHITE}]")
UNIT = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


def frequent_words(docs: DataFrame, size: int = LEXICON_WORDS) -> list[str]:
    """Words after a space, with that space, that make up more than one in ``size`` words of all texts.

    There can't be more than ``size`` of them, however large the corpus is.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").count()
    counts = saved(words, "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    plain = ~F.col("word").rlike(r"\s") & F.length("word").between(1, 64)
    return sorted(" " + r["word"] for r in counts.where(plain & (F.col("count") * size > total)).collect())


class Lexicon:
    """Token ids of the given words: a transducer to places in one table."""

    def __init__(self, words: list[str], merger: ByteMerger):
        coded = sorted({w.encode(): w for w in words}.items())
        ids = [merger.encode(w) for _, w in coded]
        self.arrays = compiled({b: k for k, (b, _) in enumerate(coded)})
        self.arrays |= {"begins": np.cumsum([0, *map(len, ids)]), "ids": np.array([i for own in ids for i in own], np.uint32)}

    def mapped(self) -> Lexicon:
        self.arrays = mapped(self.arrays)
        return self

    def find(self, words: list[str]) -> dict[str, bytes]:
        """Ids, as 32-bit integers, of those of ``words`` that the lexicon has."""
        place = numbers(self.arrays, [w.encode("utf-8", "replace") for w in words])
        begins, ids = self.arrays["begins"], self.arrays["ids"]
        return {words[k]: ids[begins[p]:begins[p + 1]].tobytes() for k, p in enumerate(place.tolist()) if p >= 0}


@lru_cache(maxsize=1)
def worker_merger(path: str) -> tuple[ByteMerger, dict[str, bytes]]:
    """The merger and the ids of words met so far, kept from task to task."""
    return ByteMerger(path), {}


def units(text: str) -> list[str]:
    """Parts of a text that are encoded independently of each other."""
    if DOUBLE.search(text):
        return UNIT.findall(text)
    first, *rest = text.split(" ")
    return [first, *(" " + w for w in rest)]


def spelled(words: list[str], known: dict[str, bytes], lexicon: Lexicon, merger: ByteMerger) -> dict[str, bytes]:
    """Ids of words that the lexicon lacks. Their parts, apart from punctuation, are often known; others are merged."""
    split = {w: SPLIT.findall(w) for w in words}
    new = list({p for own in split.values() for p in own}.difference(known))
    ids = lexicon.find(new)
    rare = [p for p in new if p not in ids]
    ids |= zip(rare, merger.merge_words([p.encode("utf-8", "replace") for p in rare]), strict=True)
    return {w: b"".join([ids[p] if p in ids else known[p] for p in own]) for w, own in split.items()}


def encoded(texts: list[str | None], lexicon: Lexicon, path: str) -> list[np.ndarray]:
    """Token ids of each text; the strings of special tokens become those tokens."""
    merger, known = worker_merger(path)
    special = re.compile("(" + "|".join(map(re.escape, merger.special)) + ")") if merger.special else None
    parts = [(special.split(text) if special and "<" in text else [text]) for text in (t or "" for t in texts)]
    split = [[[p] if k % 2 else units(p) for k, p in enumerate(own)] for own in parts]
    new = list({w for own in split for part in own[::2] for w in part}.difference(known))
    fresh = lexicon.find(new)
    fresh |= spelled([w for w in new if w not in fresh], known, lexicon, merger)
    if len(known) < KNOWN_WORDS:
        known |= fresh
        fresh = {}
    out = []
    for own in split:
        ids = b"".join(array("I", [merger.special[part[0]]]).tobytes() if k % 2
                       else b"".join(map(known.__getitem__, part)) if not fresh
                       else b"".join([known[w] if w in known else fresh[w] for w in part])
                       for k, part in enumerate(own))
        out.append(np.frombuffer(ids, np.uint32))
    return out


def decoded(ids: np.ndarray, merger: ByteMerger) -> str:
    """The text of token ids, special tokens included; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(merger.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def token_digests(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every text of ``docs`` and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas)
    and decoded_sha256 (of the decoded text). Null texts count as empty.
    Repeated rows are treated alike. Only doc_id and text are read.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(Lexicon(frequent_words(docs, lexicon_words), ByteMerger(tokenizer)))

    def digest(batches):
        own = lexicon.value.mapped()
        merger = worker_merger(tokenizer)[0]
        decimal = {i: str(i) for i in merger.tokens}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = encoded(part.column("text").to_pylist(), own, tokenizer)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                    pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, x.tolist())).encode()).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(decoded(x, merger).encode()).hexdigest() for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def byte_tokenizer(folder: str | None = None) -> str:
    """Path of the byte-level tokenizer in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the tokens, and of the text decoded from them, of every document."""
    return token_digests(read_documents(spark, folder, "doc_id", "text"), byte_tokenizer())
