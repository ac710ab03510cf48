"""Minimal acyclic transducers from words to numbers, and exact byte-pair merging.

Numbers lie on the transitions and are summed along a word's path. They are
moved as far to the front as possible, so words with equal endings share states.
"""

from __future__ import annotations

import json
import tempfile

import numpy as np
import regex

# Unicode white space, as the inside of a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How the byte-level tokenizer splits texts before it merges.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

# Bytes up to which a word's pairs are merged one by one; that is quick for short words only.
SHORT_WORD = 100
# Bytes up to which words are merged together, and words in one such block.
BLOCK_WIDTH, BLOCK_WORDS = 32, 20_000


def compiled(words: dict[bytes, int]) -> dict[str, np.ndarray]:
    """The transducer as sorted transitions (state and byte, next state, number) and each state's final number, or -1."""
    trie: dict = {}
    for word, number in words.items():
        node = trie
        for byte in word:
            node = node.setdefault(byte, {})
        node[-1] = number
    states: dict[tuple, int] = {}

    def fold(node: dict) -> tuple[int, int]:
        final = node.pop(-1, None)
        edges = [(byte, *fold(child)) for byte, child in sorted(node.items())]
        least = min([n for _, _, n in edges] + ([] if final is None else [final]), default=0)
        key = (tuple((b, s, n - least) for b, s, n in edges), -1 if final is None else final - least)
        return states.setdefault(key, len(states)), least

    start, least = fold(trie)
    edges = np.array([(s << 8 | b, t, n) for (own, _), s in states.items() for b, t, n in own], np.int64).reshape(-1, 3)
    edges = edges[np.argsort(edges[:, 0])]
    return {"edges": np.ascontiguousarray(edges.T), "finals": np.array([f for _, f in states], np.int64),
            "start": np.array([start, least], np.int64)}


def mapped(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The same arrays in a memory-mapped temporary file, which vanishes with them."""
    out = {}
    for name, a in arrays.items():
        with tempfile.TemporaryFile() as file:
            file.write(a.tobytes() or b"\0")
            file.flush()
            out[name] = np.memmap(file, a.dtype, "r", shape=a.shape) if a.size else a
    return out


def numbers(arrays: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """The number of each word, or -1 for words that the transducer lacks; all words advance together."""
    keys, target, number = arrays["edges"]
    size = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words) + b"\0", np.uint8)
    begin = np.cumsum(size) - size
    state = np.full(len(words), arrays["start"][0])
    total = np.full(len(words), arrays["start"][1])
    active, at = np.arange(len(words)), 0
    while len(active := active[size[active] > at]) and len(keys):
        key = state[active] << 8 | data[begin[active] + at]
        edge = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        known = keys[edge] == key
        state[active[~known]] = -1
        active, edge = active[known], edge[known]
        state[active] = target[edge]
        total[active] += number[edge]
        at += 1
    final = np.where(state >= 0, arrays["finals"][state], -1)
    return np.where((final >= 0) & ((size == 0) | (len(keys) > 0)), total + final, -1)


class ByteMerger:
    """Exact byte-pair merging with the vocabulary and merge ranks of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        model = settings["model"]
        self.vocabulary = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(bytes(byte_of[c] for c in part) for part in pair): k for k, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.vocabulary = {k: v for k, v in self.vocabulary.items() if v not in self.special.values()}
        self.tokens = {i: token for token, i in self.vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        ids = self.vocabulary
        self.single = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        # Pairs of ids as one sorted number each, with their ranks; and the id that the pair of each rank becomes.
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in self.ranks], np.int64)
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]
        self.merged = np.array([ids[a + b] for a, b in self.ranks], np.int64)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word of the split: time and again, the first pair of lowest rank merges."""
        if len(word) > SHORT_WORD:
            return self.merge_long(word)
        rank, none = self.ranks.get, len(self.ranks)
        parts = [word[i:i + 1] for i in range(len(word))]
        order = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while order and (best := min(order)) < none:
            i = order.index(best)
            parts[i] += parts.pop(i + 1)
            del order[i]
            if i:
                order[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(order):
                order[i] = rank((parts[i], parts[i + 1]), none)
        return [self.vocabulary[p] for p in parts]

    def merge_long(self, word: bytes) -> list[int]:
        """The same for a word of any length: all pairs of lowest rank merge in one pass."""
        parts = [word[i:i + 1] for i in range(len(word))]
        ranks, none = self.ranks, len(self.ranks)
        while len(parts) > 1:
            order = [ranks.get(pair, none) for pair in zip(parts, parts[1:])]
            best = min(order)
            if best == none:
                break
            merged, i = [], 0
            while i < len(parts):
                if i < len(order) and order[i] == best:
                    merged.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    merged.append(parts[i])
                    i += 1
            parts = merged
        return [self.vocabulary[p] for p in parts]

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """What ``merge`` gives for each word, as 32-bit integers; short words take each step together."""
        out = dict.fromkeys(words, b"")
        short = [w for w in out if 0 < len(w) <= BLOCK_WIDTH]
        for at in range(0, len(short), BLOCK_WORDS):
            block = short[at:at + BLOCK_WORDS]
            out.update(zip(block, self.merge_block(block), strict=True))
        out.update((w, np.array(self.merge(w), np.uint32).tobytes()) for w in out if len(w) > BLOCK_WIDTH)
        return [out[w] for w in words]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; pairs that never merge, or reach past a word's end (-1), come after all ranks."""
        key = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[place] == key, self.pair_ranks[place], len(self.pairs))

    def merge_block(self, words: list[bytes]) -> list[bytes]:
        """Merge one pair of every word at a time, in a table with a row for each word."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        column = np.arange(size.max() + 1)
        ids = np.full((len(words), len(column)), -1)
        ids[column < size[:, None]] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        done = ids.copy()
        order = np.full(ids.shape, len(self.pairs))
        order[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        word = np.arange(len(words))
        while len(word):
            at = order.argmin(1)
            best = order[np.arange(len(word)), at]
            more = best < len(self.pairs)
            done[word[~more]] = ids[~more]
            word, at, best = word[more], at[more], best[more]
            # The right half of the pair goes; what follows moves up.
            source = np.minimum(column + (column > at[:, None]), column[-1])
            ids, order = (np.take_along_axis(table[more], source, 1) for table in (ids, order))
            row, before = np.arange(len(word)), np.maximum(at - 1, 0)
            ids[row, at] = self.merged[best]
            order[row, at] = self.rank(ids[row, at], ids[row, at + 1])
            order[row, before] = self.rank(ids[row, before], ids[row, before + 1])
        ends = np.cumsum((done >= 0).sum(1)) * 4
        flat = done[done >= 0].astype(np.uint32).tobytes()
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text without special tokens."""
        return [i for word in SPLIT.findall(text) for i in self.merge(word.encode("utf-8", "replace"))]
