"""The Merkle manifest against a tree that is built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from viewstream.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, digest string, place int"


def hashed(data: str) -> str:
    return sha256(data.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars, *_ = row
    return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests left and right of its path, level by level."""
    ways: list[list[tuple[str, str]]] = [[] for _ in leaves]
    level = [([k], own) for k, own in enumerate(leaves)]
    while len(level) > 1:
        groups = [level[k:k + 3] for k in range(0, len(level), 3)]
        for group in groups:
            for place, (below, _) in enumerate(group):
                for k in below:
                    ways[k].append(("".join(x for _, x in group[:place]), "".join(x for _, x in group[place + 1:])))
        level = [([k for below, _ in group for k in below], hashed("".join(x for _, x in group))) for group in groups]
    return level[0][1], ways


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0], leaf(r, r[1]))) for s in sources]
    subtrees = [tree([leaf(r, r[1]) for r in part]) for part in own]
    root, tops = tree([top for top, _ in subtrees])
    out = []
    for part, (subroot, ways), above in zip(own, subtrees, tops):
        for row, way in zip(part, ways):
            folded = leaf(row, row[5])
            for left, right in way + above:
                folded = hashed(left + folded + right)
            siblings = hashed("".join(left + right for left, right in way + above))
            out.append((row[0], leaf(row, row[1]), subroot, root, siblings, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest(spark, height):
    rnd, rows = random.Random(3), []
    for source, size in [(None, 5), ("", 1), ("a", 40), ("Zß", 9), ("é", 3), ("b", 1), ("=", 4)]:
        for _ in range(size):
            text = rnd.choice([None, "", "long " * 20000, "a\nb", f"ünï {rnd.random()}"])
            changed = text.replace("\n", "") if text else text
            rows.append((len(rows), text, rnd.choice([None, "en"]), source, rnd.choice([None, -1, 7]), changed, "clash", 1))
    rows.append(rows[10])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in manifest.manifest(docs, "received", height).collect())
    assert got == expected(rows)
    assert any(not r[-1] for r in got)


def test_manifest_without_rows_and_of_one_row(spark):
    row = (5, "alone", None, None, None, "alone", None, None)
    docs = spark.createDataFrame([row], SCHEMA)
    only = manifest.manifest(docs).collect()[0]
    assert only["root"] == only["leaf"] == only["subroot"] and only["verified"] and only["proof_sha256"] == hashed("")
    assert manifest.manifest(docs.limit(0)).count() == 0
