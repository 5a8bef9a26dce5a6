"""Hypothesis tests and planning on small samples with hand-worked answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from assay.operators import experiments as ex
from assay.operators.distributions import kde


def long_table(spark, a, b, name="v"):
    rows = [("A", float(x)) for x in a] + [("B", float(x)) for x in b]
    return spark.createDataFrame(rows, f"g string, {name} double")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_student_and_welch_equal_variances(spark):
    df = long_table(spark, [1, 2, 3, 4, 5], [3, 4, 5, 6, 7])
    s = one(ex.student_t_test(df, "v", "g", "A", "B", "two-sided", with_df=True))
    w = one(ex.welch_t_test(df, "v", "g", "A", "B", "two-sided", with_df=True))
    for r in (s, w):
        assert r.statistic == pytest.approx(-2.0)
        assert r.df == pytest.approx(8.0)
        assert r.p_value == pytest.approx(0.080516, abs=1e-6)
        assert r.reject is False


def test_one_sided_t_halves_the_two_sided_p(spark):
    df = long_table(spark, [1, 2, 3, 4, 5], [3, 4, 5, 6, 7])
    less = one(ex.student_t_test(df, "v", "g", "A", "B", "less"))
    greater = one(ex.student_t_test(df, "v", "g", "A", "B", "greater"))
    assert less.p_value == pytest.approx(0.080516 / 2, abs=1e-6)
    assert greater.p_value == pytest.approx(1 - 0.080516 / 2, abs=1e-6)


def test_mann_whitney_with_ties(spark):
    df = long_table(spark, [1, 2, 2, 3, 4], [2, 3, 5, 5, 6, 7])
    r = one(ex.mann_whitney_u(df, "v", "g", "A", "B", "less"))
    assert r.statistic == pytest.approx(4.5)
    assert r.p_value == pytest.approx(0.032073, abs=1e-6)
    # U_a + U_b = n_a * n_b: swapping the arms mirrors the statistic and the tail.
    swapped = one(ex.mann_whitney_u(df, "v", "g", "B", "A", "greater"))
    assert swapped.statistic == pytest.approx(5 * 6 - 4.5)
    assert swapped.p_value == pytest.approx(r.p_value)


def test_mann_whitney_sliced_ranks_match(spark):
    df = long_table(spark, [1, 2, 2, 3, 4, 9, 9], [2, 3, 5, 5, 6, 7, 9])
    plain = one(ex.mann_whitney_u(df, "v", "g", "A", "B", "two-sided"))
    sliced = one(ex.mann_whitney_u(df, "v", "g", "A", "B", "two-sided", slice_rows=4))
    assert sliced.statistic == pytest.approx(plain.statistic)
    assert sliced.p_value == pytest.approx(plain.p_value)


def test_proportions_z(spark):
    rows = [("A", 1)] * 30 + [("A", 0)] * 70 + [("B", 1)] * 45 + [("B", 0)] * 55
    df = spark.createDataFrame(rows, "g string, f int")
    r = one(ex.proportions_z_test(df, "f", "g", "A", "B", "less"))
    assert r.statistic == pytest.approx(-2.190890, abs=1e-6)
    assert r.p_value == pytest.approx(0.014230, abs=1e-6)
    assert r.reject is True


@pytest.mark.parametrize("test", ["student", "welch", "mw", "z"])
def test_degenerate_samples_give_null_not_errors(spark, test):
    equal = long_table(spark, [2, 2, 2], [2, 2, 2])
    empty_b = long_table(spark, [1, 2, 3], [])
    for df in (equal, empty_b):
        if test == "student":
            r = one(ex.student_t_test(df, "v", "g", "A", "B"))
        elif test == "welch":
            r = one(ex.welch_t_test(df, "v", "g", "A", "B"))
        elif test == "mw":
            rows = ex.mann_whitney_u(df, "v", "g", "A", "B").collect()
            r = rows[0]
        else:
            r = one(ex.proportions_z_test(df.withColumn("f", (df.v > 1).cast("int")), "f", "g", "A", "B"))
        assert r.statistic is None and r.p_value is None


@pytest.mark.parametrize("rows", [997, 899_937])
def test_constant_samples_over_partitions_give_no_verdict(spark, rows):
    """Partial variances of equal values merge to a tiny remainder, which must not count as spread."""
    df = spark.range(0, rows, 1, 7).select(F.when(F.col("id") % 3 == 0, "A").otherwise("B").alias("g"), F.lit(7.3).alias("v"))
    for test in (ex.student_t_test, ex.welch_t_test, ex.mann_whitney_u):
        r = one(test(df, "v", "g", "A", "B"))
        assert (r.statistic, r.p_value, r.reject) == (None, None, None), test
    r = one(ex.levene_test(df, "v", "g", "A", "B"))
    assert (r.statistic, r.p_value, r.reject) == (None, None, None)
    assert kde(df, "v", ["g"], 5).where("density IS NOT NULL").count() == 0


def test_levene_equals_squared_t_of_deviations(spark):
    a, b = [1.0, 2.0, 4.0, 8.0, 9.0], [3.0, 3.5, 4.0, 4.5, 10.0]
    df = long_table(spark, a, b)
    r = one(ex.levene_test(df, "v", "g", "A", "B"))
    med = lambda xs: sorted(xs)[len(xs) // 2]
    da = [abs(x - med(a)) for x in a]
    db = [abs(x - med(b)) for x in b]
    ma, mb = sum(da) / 5, sum(db) / 5
    va = sum((x - ma) ** 2 for x in da) / 4
    vb = sum((x - mb) ** 2 for x in db) / 4
    t = (ma - mb) / math.sqrt((4 * va + 4 * vb) / 8 * (2 / 5))
    assert r.statistic == pytest.approx(t * t)
    assert r.mean_a == pytest.approx(ma) and r.mean_b == pytest.approx(mb)


def test_sample_size_plan(spark):
    days = spark.createDataFrame([(d, 10000) for d in range(5)], "day int, users int")
    r = one(ex.experiment_plan(days, [(0.03, 0.05, 0.8)]))
    assert r.n_per_arm == pytest.approx(17441.95, abs=0.01)
    assert r.n_per_arm_ceil == 17442
    assert r.days == 4


def test_rate_difference_and_balance(spark):
    rows = [("A", 1)] * 30 + [("A", 0)] * 70 + [("B", 1)] * 45 + [("B", 0)] * 55
    df = spark.createDataFrame(rows, "g string, f int")
    r = one(ex.rate_difference(df, "f", "g", "A", "B"))
    assert r.diff == pytest.approx(0.15) and r.rel_diff == pytest.approx(0.5)
    users = spark.createDataFrame([("u1", "A"), ("u2", "A"), ("u2", "B"), ("u3", "B"), ("u4", "B")], "u string, g string")
    b = one(ex.group_balance(users, "u", "g", "A", "B"))
    assert (b.users_a, b.users_b) == (2, 3)
    assert b.gap_pct == pytest.approx(50.0)
    assert [tuple(x) for x in ex.group_overlap(users, "u", "g").collect()] == [("u2", 2)]
