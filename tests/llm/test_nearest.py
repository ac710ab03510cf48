"""Top-k search against all products. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from viewstream.llm import nearest

SCHEMA = "vec_id long, embedding array<double>, score int, node string"


def by_trial(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def whole(rows):
        return {r[0]: [math.floor(256 * x) for x in r[1]] for r in rows
                if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}

    table, out = whole(rows), []
    for query, own in whole(queries).items():
        scores = [(-sum(a * b for a, b in zip(own, v)), key) for key, v in table.items() if key != query and len(v) == len(own)]
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("node, page", [(1 << 20, 1 << 14), (256, 32)])
def test_nearest_vectors(spark, monkeypatch, node, page):
    monkeypatch.setattr(nearest, "NODE", node)
    monkeypatch.setattr(nearest, "PAGE", page)
    monkeypatch.setattr(nearest, "QUERIES", 16)
    rnd, rows = random.Random(4), []
    centres = [[rnd.gauss(0, 3) for _ in range(8)] for _ in range(6)]
    for _ in range(400):
        centre = rnd.choice(centres[:1] * 3 + centres)
        rows.append((len(rows), [x + rnd.gauss(0, 0.1) for x in centre], 1, "clash"))
    # Many equal vectors, for ties; other sizes; and vectors that take no part.
    rows += [(1000 + k, rows[0][1], 1, None) for k in range(50)]
    rows += [(2000 + k, [float(k), 1.0], 1, None) for k in range(4)] + [(2010, [], 1, None), (2020, [9.0], 1, None)]
    rows += [(3000, None, 1, None), (3010, [math.nan] * 8, 1, None), (3020, [math.inf] * 8, 1, None), (3030, [None] * 8, 1, None),
             (None, rows[0][1], 1, None), (3040, [60000.0] * 8, 1, None)]
    table = spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4)
    got = nearest.nearest_vectors(table, table.where("vec_id % 10 = 0"), 5)
    assert sorted(tuple(r) for r in got.collect()) == by_trial(rows, [r for r in rows if r[0] is not None and r[0] % 10 == 0], 5)
    assert nearest.nearest_vectors(table.limit(0), table, 5).count() == 0
