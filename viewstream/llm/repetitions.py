"""Periodic runs of words: passages that repeat the same words three times or more in a row.

A suffix automaton holds all word sequences of a passage. Appending a word moves
the last occurrence of every suffix to the new end: an access along the suffix
links, from the newest state to the root, which recolours the path. The path
falls into segments of one former end each. If a segment holds sequences at least
as long as the distance between the former and the new end, they touch or overlap
their last occurrence, which is a square of that period; its extent to the left
follows from the longest of them, its extent to the right from later words.

Paths are kept as in a link-cut tree, as preferred paths with a stack of coloured
segments each, so a passage of n words takes about n log n steps.

Only passages in which ``WINDOW`` words recur close by get an automaton. Every run
as long as ``SHORTEST`` or more is covered by such windows, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstream.llm.shingles import BASE, chunks, mixed, powers, word_hashes

# A run has at least three periods and 24 words; each of its words is then in a window of 16 that recurs one period off.
PERIODS = 3
SHORTEST = 24
WINDOW = 16
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def suffix_links(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and greatest length of each state of the suffix automaton, and the state of each prefix."""
    link, length, following, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        following.append({})
        state = last
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            target = following[state][word]
            if length[state] + 1 < length[target]:
                split = len(link)
                link.append(link[target])
                length.append(length[state] + 1)
                following.append(following[target].copy())
                while state >= 0 and following[state].get(word) == target:
                    following[state][word] = split
                    state = link[state]
                link[target] = target = split
            link[new] = target
        last = new
        prefixes.append(new)
    return link, length, prefixes


def preferred_paths(link: list[int], length: list[int]) -> list[int]:
    """The topmost state of the path that each state is on; a path follows the children with most states below."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    below, heaviest = [1] * len(link), [(0, -1)] * len(link)
    for state in reversed(order[1:]):
        parent = link[state]
        below[parent] += below[state]
        heaviest[parent] = max(heaviest[parent], (below[state], state))
    top = list(range(len(link)))
    for state in order[1:]:
        # Paths begin below the root, which stands for the empty sequence.
        if link[state] and heaviest[link[state]][1] == state:
            top[state] = top[link[state]]
    return top


def runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run in ``words``, by start and period."""
    link, length, prefixes = suffix_links(words)
    top = preferred_paths(link, length)
    coloured: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        below = -1
        while state > 0:
            first = top[state]
            segments, reach = coloured.setdefault(first, []), length[state]
            nearest, covered = (segments[-1][1] if segments else -1), 0
            while segments and covered < reach:
                longest, former = segments[-1]
                if longest <= reach:
                    segments.pop()
                covered = min(longest, reach)
                period = end - former
                # A segment that goes on from the path below was seen there at its longest.
                if former != below and covered >= (PERIODS - 1) * period and covered + period >= SHORTEST:
                    found[end - covered - period + 1, period] = end
            segments.append((reach, end))
            below, state = nearest, link[first]
    return sorted((start, end - start + 1, period) for (start, period), end in found.items())


def passages(words: np.ndarray, before: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of the passages that may hold runs, for hashed ``words`` of texts that begin at ``before``."""
    if len(words) < SHORTEST:
        return []
    up, down = powers(1 << max(21, len(words).bit_length()))
    total = np.append(np.uint64(0), np.cumsum(words * up[:len(words)], dtype=np.uint64))
    windows = (total[WINDOW:] - total[:-WINDOW]) * down[:len(total) - WINDOW]
    part = np.repeat(np.arange(len(before) - 1), np.diff(before))
    starts = np.flatnonzero(part[WINDOW - 1:] == part[:len(windows)])
    while True:
        size = np.bincount(part)
        key = mixed(windows[starts] + part[starts].astype(np.uint64) * np.uint64(BASE))
        order = np.argsort(key, kind="stable")
        near = ((key[order[1:]] == key[order[:-1]])
                & (PERIODS * (starts[order[1:]] - starts[order[:-1]]) <= size[part[starts[order[1:]]]]))
        recurs = np.zeros(len(starts), bool)
        recurs[order[1:][near]] = recurs[order[:-1][near]] = True
        left = starts[recurs]
        depth = np.zeros(len(words) + 1, np.int64)
        depth[left] += 1
        depth[left + WINDOW] -= 1
        inside = np.cumsum(depth[:-1]) > 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (part[1:] != part[:-1])
        if len(left) == len(starts):
            begin = np.flatnonzero(begins)
            ends = inside.copy()
            ends[:-1] &= ~inside[1:] | begins[1:]
            return [(b, e) for b, e in zip(begin.tolist(), (np.flatnonzero(ends) + 1).tolist()) if e - b >= SHORTEST]
        # Windows must recur within their own passage, so passages are looked at again until none shrinks.
        starts, part = left, np.cumsum(begins)


def described(words: list[bytes], found: list[tuple[int, int, int]]) -> tuple[list[dict], dict | None, bytes]:
    """Runs as records, the one with most periods, and the words without all but the first period of each run."""
    records = [{"start": s, "length": n, "period": p} for s, n, p in found]
    best = None
    for r in records:
        if best is None or r["length"] * best["period"] > best["length"] * r["period"]:
            best = r
    kept, place = [], 0
    for start, stop in sorted((s + p, s + n) for s, n, p in found):
        kept += words[place:start]
        place = max(place, stop)
    return records, best, b" ".join(kept + words[place:])


def repetitions(docs: DataFrame) -> DataFrame:
    """The periodic runs of each row of ``docs``, and its text without the repetitions.

    Returns doc_id, runs (start, length and period in words, by start, then
    period), strongest (the run with the greatest length for its period, the first
    of equals; null without runs) and collapsed (the words without those that repeat
    an earlier period, joined by single spaces). A run has at least 24 words and three
    periods, and cannot be extended. Words are bytes between ASCII white space.
    A null or empty text has no words, texts of any length are read whole, rows that
    repeat give a result each, an empty table an empty one. Only doc_id and text are read.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for data, offsets in chunks(batch.column("text")):
                hashes, before = word_hashes(data, offsets)
                own: dict[int, list[tuple[int, int]]] = {}
                for begin, end in passages(hashes, before):
                    text = int(np.searchsorted(before, begin, "right")) - 1
                    own.setdefault(text, []).append((begin - int(before[text]), end - int(before[text])))
                whole, rows = data.tobytes(), []
                for k in range(len(offsets) - 1):
                    words = whole[offsets[k]:offsets[k + 1]].split()
                    rows.append(described(words, [(begin + start, length, period) for begin, end in own.get(k, [])
                                                  for start, length, period in runs(words[begin:end])]))
                found, best, collapsed = zip(*rows)
                part = batch.slice(first, len(rows))
                first += len(rows)
                run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.list_(run)), pa.array(best, run),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "strongest", "collapsed"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(search, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """``repetitions`` of ``docs`` as numbers and digests: how many runs, the strongest one, and
    the SHA-256 of the list of runs and of the collapsed text."""
    def line(run: Column) -> Column:
        return F.concat(run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","),
                        run["period"].cast("string"), F.lit("\n"))

    return repetitions(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
