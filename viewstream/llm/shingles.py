"""Hashes of words and word shingles, and MinHash signatures, over whole Arrow batches.

Texts are handled as UTF-8 bytes in numpy arrays. A word is a run of bytes other
than ASCII white space, a shingle is ``SHINGLE_WORDS`` words in a row; a text of
fewer words has one shingle, all of them, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes of text hashed at a time, which bounds the memory of a task; a longer text is hashed whole.
CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text offsets of runs of texts of about ``CHUNK_BYTES``; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words before each text."""
    space = np.ones(len(data) + 1, bool)
    space[:-1] = SPACE[data]
    begins = ~space[:-1]
    begins[1:] &= space[:-2]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    begins[edge] = ~space[edge]
    ends = ~space[:-1] & space[1:]
    edge = offsets[1:][offsets[1:] > 0] - 1
    ends[edge] = ~space[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = powers(1 << max(21, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mixed((total[end + 1] - total[start]) * down[start]), np.searchsorted(start, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each shingle, and the number of shingles before each text."""
    words, before = word_hashes(data, offsets)
    count = np.diff(before)
    if not len(words):
        return words, np.zeros(len(offsets), np.int64)
    sums = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        sums[:len(words) - k] += words[k:] * np.uint64((BASE * (2 * k + 1)) & MASK)
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(words)) - before[:-1][text]
    whole = place + SHINGLE_WORDS <= count[text]
    for t in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
        own = words[before[t]:before[t + 1]]
        sums[before[t]] = sum(int(w) * BASE * (2 * k + 1) for k, w in enumerate(own)) & MASK
        whole[before[t]] = True
    return mixed(sums[whole]), np.concatenate([[0], np.cumsum(np.bincount(text[whole], minlength=len(count)))])


def signatures(hashes: np.ndarray, before: np.ndarray, size: int) -> np.ndarray:
    """MinHash signatures, a row of ``size`` values for each text; texts without shingles have ones in every bit."""
    out = np.full((len(before) - 1, size), MASK, np.uint64)
    some = np.flatnonzero(np.diff(before))
    if len(some):
        factors = mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
        for k, factor in enumerate(factors):
            out[some, k] = np.minimum.reduceat((hashes ^ (factor >> np.uint64(7))) * factor, before[:-1][some])
    return out
