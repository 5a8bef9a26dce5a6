"""Selection by counting and exact quantiles of large groups, held against sorted lists."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest

from assay.operators import ranks, selection


def expected(rows: list[tuple], places: dict) -> dict:
    out = {}
    for group, place in places.items():
        mine = sorted((v, w) for g, v, w in rows if g == group and v is not None)
        for (value, _), until in zip(mine, accumulate(w for _, w in mine)):
            if until > place:
                same = [w for v, w in mine if v == value]
                out[group] = (value, sum(w for v, w in mine if v < value), sum(same), len(same))
                break
    return out


def test_places_equal_those_of_a_sorted_list(spark, monkeypatch):
    monkeypatch.setattr(selection, "PARTS", 7)
    rng = random.Random(1)
    rows = [(g, rng.choice([rng.expovariate(1) * 10 ** rng.randrange(-9, 9), 1.5, -2.0, 0.0]), rng.randrange(5)) for g in ["a", "b", None] for _ in range(500)]
    rows += [("a", None, 3), ("one", 4.0, 9), ("zero", 1.0, 0), ("far", -1.7e308, 1), ("far", 1.7e308, 1), ("far", 5e-324, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    for share in (0.0, 0.3, 0.99, 1.0):
        places = {g: share * sum(w for h, v, w in rows if h == g and v is not None) for g in ["a", "b", None, "one", "zero", "far", "absent"]}
        found = selection.select_places(df, "g", "v", "w", places)
        assert {g: tuple(p) for g, p in found.items()} == expected(rows, places)
    assert selection.select_places(df.where("false"), "g", "v", "w", {"a": 1}) == {}


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_quantiles_of_large_groups_equal_those_of_all_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(ranks, "SKETCH_ACCURACY", accuracy)
    rng = np.random.default_rng(4)
    groups = {"skewed": np.exp(rng.normal(0, 6, 6_000)), "few values": rng.integers(0, 4, 5_000) * 1.5,
              "one value": np.full(900, 7.0), None: rng.normal(size=3_000), "small": np.array([3.0, 1.0]),
              "endless": np.concatenate([rng.normal(size=1_000), np.full(600, np.inf)])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("small", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    qs = [0.0, 0.25, 0.5, 0.505, 0.99, 1.0]
    found = {r[0]: tuple(r[1:]) for r in ranks.exact_quantiles(df, "v", qs, ["g"], slice_rows=500).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        if g != "endless":
            assert found[g] == (len(values), *(pytest.approx(float(np.quantile(values, q)), rel=1e-12) for q in qs))
    assert found["endless"][:3] == (1_600, groups["endless"].min(), pytest.approx(np.sort(groups["endless"])[399:401] @ [0.25, 0.75]))
    whole = [v for _, v in rows if v is not None and np.isfinite(v)]
    row = ranks.exact_quantiles(df.where("v < double('infinity')"), "v", [0.1, 0.5], names=["low", "mid"], slice_rows=500).first()
    assert tuple(row) == (len(whole), *(pytest.approx(float(q), rel=1e-12) for q in np.quantile(whole, [0.1, 0.5])))


def test_quantiles_of_more_groups_than_are_held(spark, monkeypatch):
    monkeypatch.setattr(ranks, "BROADCAST_GROUPS", 3)
    df = spark.range(1_000).selectExpr("id % 10 AS g", "id AS v")
    found = {r.g: r.mid for r in ranks.exact_quantiles(df, "v", [0.5], ["g"], names=["mid"], slice_rows=100).collect()}
    assert found == {g: 495.0 + g for g in range(10)}


@pytest.mark.parametrize("slice_rows", [1, 1_000])
def test_quantiles_without_values_are_null(spark, slice_rows):
    for df in (spark.createDataFrame([(1, None)] * 3, "g int, v double"), spark.createDataFrame([], "g int, v double")):
        assert tuple(ranks.exact_quantiles(df, "v", [0.5], slice_rows=slice_rows).first()) == (None, None)
        assert ranks.exact_quantiles(df, "v", [0.5], ["g"], slice_rows=slice_rows).count() == 0
