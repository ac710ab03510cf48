"""Secrets in texts, found through a trigram index.

Every pattern gives a Boolean query of the trigrams that a match must hold.
Each task indexes its own texts: for every wanted trigram, the texts that have
it. Queries intersect and unite these lists, and only the texts that remain are
searched with the pattern itself. Patterns without such trigrams search all texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.corpus import read_documents
from viewstream.llm.letters import pieces


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of a match or of one of its groups."""
    kind: str
    pattern: str
    shortest: int = 0
    group: int = 0


BASE_RULES = [
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
]
RULES = BASE_RULES + MORE_RULES
# Strings that a part of a pattern may stand for before they are cut into trigrams.
ALTERNATIVES = 64


def trigrams(text: str) -> frozenset[bytes]:
    data = text.encode().lower()
    return frozenset(data[i:i + 3] for i in range(len(data) - 2))


def required(pattern: str) -> list[list[frozenset[bytes]]]:
    """Trigrams that every match holds, in lower case: all of the outer list, where one set of each inner list suffices."""
    query: list[list[frozenset[bytes]]] = []

    def settle(strings: list[str]) -> list[str]:
        """End a run of known characters; strings under three characters demand nothing."""
        if all(len(s) > 2 for s in strings):
            query.append([trigrams(s) for s in strings])
        return [""]

    def walk(parts, strings: list[str]) -> list[str]:
        for kind, value in parts:
            if kind is op.LITERAL and value < 128:
                strings = [s + chr(value) for s in strings]
            elif kind is op.SUBPATTERN:
                strings = walk(value[3], strings)
            elif kind is op.AT or kind in (op.ASSERT, op.ASSERT_NOT):
                continue
            elif (own := finite([(kind, value)])) and len(own) * len(strings) <= ALTERNATIVES:
                strings = [a + b for a, b in product(strings, own)]
            else:
                strings = settle(strings)
        return strings

    def finite(parts) -> list[str] | None:
        """All strings that a part can match, if they are few."""
        out = [""]
        for kind, value in parts:
            if kind is op.LITERAL and value < 128:
                own = [chr(value)]
            elif kind is op.SUBPATTERN:
                own = finite(value[3])
            elif kind is op.BRANCH:
                each = [finite(b) for b in value[1]]
                own = None if None in each else [s for b in each for s in b]
            elif kind is op.IN and all(k is op.LITERAL and c < 128 for k, c in value) and len(value) < 8:
                own = [chr(c) for _, c in value]
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                own = finite(value[2])
                own = own and ["", *own]
            else:
                return None
            if own is None or len(own) * len(out) > ALTERNATIVES:
                return None
            out = [a + b for a, b in product(out, own)]
        return out

    settle(walk(_parser.parse(pattern), [""]))
    return query


class TrigramIndex:
    """For each wanted trigram, which of some texts have it, without regard to case."""

    def __init__(self, texts: list[str], wanted: set[bytes]):
        data = [t.encode("utf-8", "replace") for t in texts]
        joined = np.frombuffer(b"\0\0".join([*data, b""]).lower(), np.uint8).astype(np.uint32)
        ends = np.cumsum([len(d) + 2 for d in data])
        codes = joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:]
        numbers = {int.from_bytes(t, "big"): t for t in wanted}
        is_wanted = np.zeros(1 << 24, bool)
        is_wanted[list(numbers)] = True
        place = np.flatnonzero(is_wanted[codes])
        pairs = np.unique(codes[place].astype(np.int64) << 32 | np.searchsorted(ends, place, "right"))
        self.all = np.arange(len(texts))
        self.lists = {t: pairs[np.searchsorted(pairs, n << 32):np.searchsorted(pairs, (n + 1) << 32)] & 0xFFFFFFFF
                      for n, t in numbers.items()}

    def texts(self, query: list[list[frozenset[bytes]]]) -> np.ndarray:
        """Texts that fulfil a query; all if it demands nothing."""
        found = self.all
        for choices in query:
            some = [self.all[:0]]
            for grams in choices:
                own = self.all
                for gram in grams:
                    own = np.intersect1d(own, self.lists[gram], assume_unique=True)
                some.append(own)
            found = np.intersect1d(found, np.concatenate(some))
        return found


def matches(texts: list[str], rules: list[Rule], queries: list[list[list[frozenset[bytes]]]]) -> list[list[tuple[int, int, int]]]:
    """(start, rule, end) of all secrets in each text, in that order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    index = TrigramIndex(texts, {g for q in queries for choices in q for grams in choices for g in grams})
    for k, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        search = re.compile(rule.pattern).finditer
        for t in index.texts(query).tolist():
            found[t] += [(m.start(), k, m.end()) for m in search(texts[t]) if len(m[rule.group]) >= rule.shortest]
    return [sorted(f) for f in found]


def written(spans: list[tuple[int, int, int]], rules: list[Rule]) -> str:
    return ",".join(f"{rules[k].kind}:{a}:{b}" for a, k, b in spans)


def secrets(docs: DataFrame, more_rules: list[Rule] | None = None) -> DataFrame:
    """Secrets of every row of ``docs``.

    Returns doc_id, the number of assigned passwords, access keys and long hex
    strings, base_sha256 of the list of these, and ``spans`` with those of all
    rules as kind:start:end (code points, end exclusive, by start). Null and
    empty texts have none. Repeated rows are treated alike. Only doc_id and text
    are read.
    """
    rules = BASE_RULES + (MORE_RULES if more_rules is None else more_rules)
    base = len(BASE_RULES)
    queries = [required(r.pattern) for r in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in pieces(batch.column("text").to_pylist()):
                found = matches(part, rules, queries)
                lists = [written([s for s in own if s[1] < base], rules) for own in found]
                counts = [pa.array([sum(s[1] == k for s in own) for own in found], pa.int64()) for k in range(base)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), *counts,
                     pa.array([hashlib.sha256(x.encode()).hexdigest() for x in lists], pa.string()),
                     pa.array([written(own, rules) for own in found], pa.string())],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
                first += len(part)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"))


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole text of every document."""
    return secrets(read_documents(spark, folder, "doc_id", "text"))
