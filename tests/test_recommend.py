"""Recommendations, held against plain sets of people."""

from __future__ import annotations

import random

import pytest

from assay.operators import recommend


def expected(chosen: set[tuple[str, int]], k: int) -> list[tuple]:
    people, items = {}, {}
    for person, item in chosen:
        people.setdefault(item, set()).add(person)
        items.setdefault(person, set()).add(item)
    out = []
    for person, own in items.items():
        best = {}
        for a in own:
            for b in people.keys() - own:
                if people[a] & people[b]:
                    score = len(people[a] & people[b]) / len(people[a] | people[b])
                    best[b] = min(best.get(b, (0, 0)), (-score, a))
        ranked = sorted((score, b, a) for b, (score, a) in best.items())[:k]
        out += [(person, i, b, -score, a) for i, (score, b, a) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("pairs", [60, 600, 1 << 22])
def test_recommendations_in_blocks_of_any_size(spark, monkeypatch, pairs):
    """Few pairs a block make many blocks, and items too frequent for any."""
    monkeypatch.setattr(recommend, "BLOCK_PAIRS", pairs)
    monkeypatch.setattr(recommend, "LOOKUPS", 50)
    draw = random.Random(5)
    chosen = {(f"p{draw.randrange(40)}", int(40 * draw.random() ** 2)) for _ in range(220)} | {("all", i) for i in range(30)} | {("alone", 99)}
    table = spark.createDataFrame(sorted(chosen), "person string, item long")
    assert sorted(map(tuple, recommend.recommend(table, 3).collect())) == expected(chosen, 3)


def test_recommendations_from_nothing(spark):
    assert recommend.recommend(spark.createDataFrame([], "person string, item long"), 3).collect() == []
