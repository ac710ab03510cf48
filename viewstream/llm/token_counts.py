"""Token counts by finite-state transducers, without encoding the texts.

A small automaton finds where the tokenizer splits a text. Texts are cut into
chunks; each chunk gives a map from every state before it to the state after
it, the maps are composed by a parallel prefix scan, and all chunks then run at
once from their true states. A second transducer, whose transitions carry
numbers of tokens, counts the tokens of frequent words; others are merged exactly.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.byte_tokens import KNOWN_WORDS, LEXICON_WORDS, byte_tokenizer, frequent_words, worker_merger
from viewstream.llm.corpus import read_documents
from viewstream.llm.shingles import mixed, powers
from viewstream.llm.transducer import WHITE, ByteMerger, compiled, numbers

CHUNK = 256
# Code points that are handled at a time.
PIECE = 1 << 21
LIMIT = 512
LETTER, NUMBER, OTHER, RUN, LAST_SPACE, LAST_WHITE, SHORT, LONG, END = range(9)
# States: between words, in letters, in numbers, in other signs, in white space, after a joining space,
# and with one or two letters of a contraction to come.
NONE, LETTERS, NUMBERS, OTHERS, WHITES, SPACE, ONE, TWO = range(8)


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word begins, for each state and symbol."""
    follow, begins = np.zeros((8, 9), np.uint8), np.zeros((8, 9), bool)
    for state in range(8):
        for symbol in range(9):
            inside = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS, RUN: WHITES}.get(symbol, NONE)
            if symbol == END:
                continue
            if state in (ONE, TWO):
                follow[state, symbol] = NONE if state == ONE else ONE
                continue
            joined = state == inside != NONE or state == SPACE and symbol in (LETTER, NUMBER, OTHER, SHORT, LONG)
            begins[state, symbol] = not joined
            follow[state, symbol] = (SPACE if symbol == LAST_SPACE else
                                     {SHORT: ONE, LONG: TWO}.get(symbol, inside) if not joined else inside)
    return follow, begins


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """Letter, number, other sign or white space (as RUN) for each code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[[ord(c) for c in re.findall(f"[{WHITE}]", "".join(map(chr, range(0x3001))))]] = RUN
    return out


def symbols(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Input of the automaton: classes refined by the next characters; ``ends`` are separators between texts."""
    out = classes()[codes]
    out[ends] = END
    after = np.append(out[1:], END)
    last = (out == RUN) & (after != RUN) & (after != END)
    out[last] = np.where(codes[last] == 32, LAST_SPACE, LAST_WHITE)
    mark = np.flatnonzero((codes == 39) & (out == OTHER))
    if len(mark):
        padded = np.append(codes, [0, 0])
        one, two = padded[mark + 1], padded[mark + 2]
        out[mark[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        out[mark[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG
    return out


def word_begins(symbol: np.ndarray) -> np.ndarray:
    """Where words begin, from state maps of chunks that are composed by a prefix scan."""
    follow, begins = transitions()
    rows = -(-len(symbol) // CHUNK)
    grid = np.full(rows * CHUNK, END, np.uint8)
    grid[:len(symbol)] = symbol
    grid = np.ascontiguousarray(grid.reshape(rows, CHUNK).T)
    flat = follow.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in grid:
        maps = flat[maps * np.uint8(9) + column[:, None]]
    step = 1
    while step < rows:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), 1)
        step *= 2
    state = np.append(np.uint8(NONE), maps[:-1, NONE])
    out = np.empty(grid.shape, bool)
    for k, column in enumerate(grid):
        at = state * np.uint8(9) + column
        out[k] = begins.ravel()[at]
        state = flat[at]
    return out.T.ravel()[:len(symbol)]


def counted(texts: list[str], counts: dict[str, np.ndarray], known: dict[int, int], merger: ByteMerger) -> np.ndarray:
    """Number of tokens of each text without special tokens."""
    joined = "\0".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    begin = np.flatnonzero(word_begins(symbols(codes, ends)))
    if not len(begin):
        return np.zeros(len(texts), np.int64)
    text = np.searchsorted(ends, begin)
    end = np.minimum(np.append(begin[1:], len(codes)), ends[text])
    up, down = powers(1 << max(21, len(codes).bit_length()))
    total = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * up[:len(codes)], dtype=np.uint64))
    hashes, first, word = np.unique(mixed((total[end] - total[begin]) * down[begin]), return_index=True, return_inverse=True)
    n = np.fromiter((known.get(h, 0) for h in hashes.tolist()), np.int64, len(hashes))
    new = np.flatnonzero(n == 0)
    words = [joined[a:b].encode("utf-8", "replace") for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist(), strict=True)]
    found = numbers(counts, words)
    rare = np.flatnonzero(found <= 0)
    found[rare] = [len(ids) // 4 for ids in merger.merge_words([words[k] for k in rare.tolist()])]
    n[new] = found
    if len(known) < KNOWN_WORDS:
        known.update(zip(hashes[new].tolist(), n[new].tolist(), strict=True))
    return np.bincount(text, n[word], len(texts)).astype(np.int64)


REMEMBERED: dict[int, int] = {}


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Size of every text of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, and whether they are over ``limit``.

    Null texts count as empty. The string of a special token is one token.
    Repeated rows are treated alike. Only doc_id and text are read.
    """
    merger = ByteMerger(tokenizer)
    # Words of one piece only: words with punctuation are split by the automaton.
    words = {w.encode(): len(merger.merge(w.encode())) for w in frequent_words(docs, lexicon_words) if w[1:].isalpha()}
    counts = docs.sparkSession.sparkContext.broadcast(compiled(words))

    def count(batches):
        merger = worker_merger(tokenizer)[0]
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            n, first = np.zeros(len(texts), np.int64), 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and (last == first or size + len(texts[last]) <= PIECE):
                    size += len(texts[last])
                    last += 1
                parts, owner = [], []
                for k in range(first, last):
                    own = [texts[k]]
                    for special in merger.special:
                        own = [p for x in own for p in x.split(special)]
                    n[k] = len(own) - 1
                    parts += own
                    owner += [k] * len(own)
                np.add.at(n, owner, counted(parts, counts.value, REMEMBERED, merger))
                first = last
            size = pa.array([len(t.encode("utf-8", "replace")) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(n), pa.array(n > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(read_documents(spark, folder, "doc_id", "text"), byte_tokenizer())
