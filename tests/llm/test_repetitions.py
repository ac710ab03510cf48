"""Periodic runs against a search of every period at every word. All texts are made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from viewstream.llm.repetitions import repetitions, runs


def runs_by_trial(words: list) -> list[tuple[int, int, int]]:
    """All maximal runs of at least 24 words and three smallest periods."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            if end > begin and length >= max(24, 3 * period):
                found.setdefault((begin, length), period)
            begin = max(end, begin + 1)
    return sorted((begin, length, period) for (begin, length), period in found.items())


def repeated_words(rnd: random.Random) -> list[str]:
    letters, words = rnd.choice([1, 2, 3, 8]), []
    while len(words) < rnd.choice([30, 80, 200]):
        if rnd.random() < 0.5:
            words += [f"w{rnd.randrange(letters)}" for _ in range(rnd.randrange(30))]
        else:
            part = [f"w{rnd.randrange(3 * letters)}" for _ in range(rnd.randint(1, 20))]
            words += (part * 6)[:rnd.randint(1, 5 * len(part))]
    return words


def test_runs_equal_those_by_trial():
    rnd = random.Random(1)
    for _ in range(500):
        words = repeated_words(rnd)
        assert runs(words) == runs_by_trial(words)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    own = [" \t".join(repeated_words(rnd)) for _ in range(60)]
    line = " ".join(f"x{k}" for k in range(40))
    # A passage that recurs only far away, one word without end, odd spaces, and a long text of three periods.
    far = f"{line} {' '.join(f'y{k}' for k in range(200))} {line}"
    return [*own, None, "", " \n ", far, "a " * 5000, "é\x1c b\x0bc " * 30, " ".join(f"z{k}" for k in range(9000)) + " again" * 24,
            " ".join([line] * 3), own[0]]


def test_repetitions(spark, texts):
    rows = [(k, text, 7, "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string").repartition(3)
    got = {r["doc_id"]: r for r in repetitions(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = runs_by_trial(words) if len(words) < 8000 else [(9000, 24, 1)]
        assert [tuple(r) for r in got[k]["runs"]] == want
        best = min(want, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert got[k]["strongest"] == best
        repeated = {w for start, length, period in want for w in range(start + period, start + length)}
        assert got[k]["collapsed"] == " ".join(w for place, w in enumerate(words) if place not in repeated)
    assert repetitions(docs.limit(0)).count() == 0
