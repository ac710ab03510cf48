"""Companions of products and recommendations, against counts of all pairs."""

from __future__ import annotations

import random
from fractions import Fraction

import pyarrow as pa

from viewstream.plans import affinity


def views_of(shoppers: int, products: int) -> dict[int, set[int]]:
    """Products by shopper, and one shopper who viewed them all."""
    rnd = random.Random(3)
    return {s: set(range(products)) if s == 0 else set(rnd.sample(range(products), rnd.randint(1, 6))) for s in range(shoppers)}


def expected(viewed: dict[int, set[int]], n: int) -> dict[int, list[tuple[int, int, int]]]:
    viewers = {p: {s for s, own in viewed.items() if p in own} for p in set().union(*viewed.values())}
    found = {}
    for a, of_a in viewers.items():
        pairs = [(b, len(of_a & of_b), len(of_a | of_b)) for b, of_b in viewers.items() if a != b and of_a & of_b]
        found[a] = sorted(pairs, key=lambda x: (-Fraction(x[1], x[2]), x[0]))[:n]
    return found


def test_a_task_gives_the_closest_products_not_all_pairs(monkeypatch):
    monkeypatch.setattr(affinity, "STRIP", 7)
    monkeypatch.setattr(affinity, "PIECE", 50)
    viewed = views_of(60, 40)
    rows = [(own, p, sorted(s for s in viewed if p in viewed[s])) for own in (True, False) for p in range(40)]
    table = pa.table({"own": [r[0] for r in rows], "p": pa.array([r[1] for r in rows], pa.int32()),
                      "shoppers": pa.array([r[2] for r in rows], pa.list_(pa.int32()))})
    got = affinity.closest(table, 3).to_pylist()
    assert len(got) == 40 * 3
    want = expected(viewed, 3)
    assert {p: [(r["b"], r["shared"], r["either"]) for r in got if r["a"] == p] for p in range(40)} == want


def test_companions_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(affinity, "BLOCK_PRODUCTS", 6)
    monkeypatch.setattr(affinity, "SLICE", 16)
    viewed = views_of(50, 30)
    numbers = spark.createDataFrame([(p, s) for s, own in viewed.items() for p in own], "p int, s int")
    got = sorted(affinity.companions(numbers, 4).collect(), key=lambda r: (r["a"], r["rank"]))
    assert {p: [(r["b"], r["shared"], r["either"]) for r in got if r["a"] == p] for p in range(30)} == expected(viewed, 4)


def test_blocks_grow_with_the_views_not_with_the_products():
    """A table with ten times the products and views must not send each view to ten times the tasks."""
    assert affinity.blocks_for(20_000, 1_700_000) == affinity.blocks_for(200_000, 17_000_000) == 4


def test_recommendations_in_pieces_equal_sums_over_all_companions(monkeypatch):
    monkeypatch.setattr(affinity, "PIECE", 40)
    rnd = random.Random(5)
    viewed = {s: own - {39} for s, own in views_of(50, 40).items()}
    near = {p: {b: rnd.randint(0, 3) for b in rnd.sample([b for b in range(60) if b != p], 4)} for p in range(30)}
    own = [(p, s) for s, products in viewed.items() for p in products]
    rnd.shuffle(own)
    others = [(p, b, score) for p, found in near.items() for b, score in found.items()]
    got = affinity.recommended(
        pa.table([pa.array([r[k] for r in own], pa.int32()) for k in (0, 1)], names=["p", "s"]),
        pa.table([pa.array([r[k] for r in others], pa.int32()) for k in (0, 1, 2)], names=["p", "b", "near"]), 3).to_pylist()
    want = set()
    for s, products in viewed.items():
        scores = {}
        for p in products:
            for b, score in near.get(p, {}).items():
                if b not in products:
                    scores[b] = scores.get(b, 0) + score
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:3]
        want |= {(s, b, score, rank) for rank, (b, score) in enumerate(best, 1)}
    assert {(r["s"], r["p"], r["score"], r["rank"]) for r in got} == want and len(got) == len(want)
