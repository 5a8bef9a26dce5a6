"""Property tests: operators against brute-force Python on generated tables.

Each example runs small Spark jobs, so the example counts are kept low; the generated
tables include ties, one-value groups and a group holding most rows.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assay.operators import experiments as ex
from assay.operators import ranks
from assay.operators.shares import share_of_total
from assay.plans.experiment import daily_success_rate
from assay.sources import read_table
from tests.conftest import data_dir, rows_match

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
small_ints = st.lists(st.integers(min_value=0, max_value=8), min_size=1, max_size=25)


def brute_u(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)


def linear_quantile(vals, q):
    vals = sorted(vals)
    pos = (len(vals) - 1) * q
    lo = int(pos)
    hi = min(lo + 1, len(vals) - 1)
    return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)


@SETTINGS
@given(a=small_ints, b=small_ints, sliced=st.booleans())
def test_mann_whitney_u_counts_pairs(spark, a, b, sliced):
    rows = [("A", float(v)) for v in a] + [("B", float(v)) for v in b]
    df = spark.createDataFrame(rows, "g string, v double")
    extra = {"slice_rows": 3} if sliced else {}
    r = ex.mann_whitney_u(df, "v", "g", "A", "B", "two-sided", **extra).first()
    if len(set(a) | set(b)) == 1:
        # Every value tied: the normal approximation has no spread, so the test gives nulls.
        assert r.statistic is None and r.p_value is None
        return
    assert r.statistic == pytest.approx(brute_u(a, b))
    mirrored = ex.mann_whitney_u(df, "v", "g", "B", "A", "two-sided", **extra).first()
    assert r.statistic + mirrored.statistic == pytest.approx(len(a) * len(b))


@SETTINGS
@given(groups=st.dictionaries(st.sampled_from(["hot", "x", "y", "z"]), small_ints, min_size=1),
       q=st.floats(min_value=0.0, max_value=1.0), sliced=st.booleans())
def test_exact_quantiles_match_linear_interpolation(spark, groups, q, sliced):
    rows = [(g, v) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v int")
    extra = {"slice_rows": 3} if sliced else {}
    got = {r.g: (r.n, r.q) for r in ranks.exact_quantiles(df, "v", [q], ["g"], names=["q"], **extra).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(linear_quantile(vals, q))


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=1000), min_size=1, max_size=20))
def test_shares_sum_to_one(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v long")
    shares = [r.v_share for r in share_of_total(df, ["v"]).collect()]
    if sum(values) == 0:
        assert all(s is None for s in shares)
    else:
        assert sum(shares) == pytest.approx(1.0)


def test_reports_survive_repartition(spark):
    sessions = read_table(spark, data_dir("odd"), "app_sessions")
    plain = daily_success_rate(sessions)
    shuffled = daily_success_rate(sessions.repartition(7, F.col("user_id")))
    assert rows_match([tuple(r) for r in plain.collect()], [tuple(r) for r in shuffled.collect()]) is None


@SETTINGS
@given(values=st.dictionaries(st.text(alphabet="abcdef", min_size=1, max_size=3),
                              st.integers(min_value=0, max_value=9), min_size=1, max_size=12),
       k=st.integers(min_value=1, max_value=6))
def test_top_k_with_other_matches_sorting(spark, values, k):
    from assay.operators.ranking import top_k_with_other

    df = spark.createDataFrame([(label, float(v)) for label, v in values.items()], "label string, v double")
    got = [(r.position, r.label, r.v) for r in top_k_with_other(df, "label", "v", k).orderBy("position").collect()]
    ordered = sorted(values.items(), key=lambda kv: (-kv[1], kv[0]))
    expect = [(i + 1, label, float(v)) for i, (label, v) in enumerate(ordered[:k])]
    if len(ordered) > k:
        expect.append((k + 1, "other", float(sum(v for _, v in ordered[k:]))))
    assert got == expect


@SETTINGS
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=40),
       bins=st.integers(min_value=1, max_value=9))
def test_histogram_matches_numpy(spark, values, bins):
    import numpy as np

    from assay.operators.distributions import histogram

    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = [r["count"] for r in histogram(df, "v", bins).orderBy("bin").collect()]
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    expect, _ = np.histogram(values, bins=bins, range=(lo, hi))
    assert got == [int(c) for c in expect]


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "u1", "u2"]), st.integers(0, 30)),
                     min_size=1, max_size=40))
def test_sliced_positions_with_a_hot_key(spark, rows):
    # One key usually holds most rows; slices hold a few rows each.
    data = [(u, t, i) for i, (u, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "user string, t int, id int")
    got = {r.id: (r.position, r.prev_t) for r in ranks.positions(df, ["user"], ["t", "id"], carry=["t"], slice_rows=4).collect()}
    expect = {}
    for user in {u for u, _, _ in data}:
        prev = None
        for pos, (t, i) in enumerate(sorted((t, i) for u, t, i in data if u == user), start=1):
            expect[i] = (pos, prev)
            prev = t
    assert got == expect
