"""Operators on small made-up tables with hand-worked answers, including odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from assay.functions.bins import cut_label
from assay.functions.text import range_midpoint, snake_case_names, try_number
from assay.operators import ranks
from assay.operators.clean import coerce_numeric, downcast_plan
from assay.operators.distributions import box_stats, histogram, kde
from assay.operators.filters import filter_period
from assay.operators.joins import convert_currency
from assay.operators.profile import duplicate_report
from assay.operators.ranking import top_k_with_other
from assay.operators.shares import period_change


def test_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = ranks.exact_quantiles(df, "x", [0.25, 0.5, 0.75], names=["p25", "p50", "p75"]).first()
    assert (r.n, r.p25, r.p50, r.p75) == (4, 1.75, 2.5, 4.75)


def test_box_stats_whiskers_are_observations(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = box_stats(df, "x").first()
    assert r.lower_fence == pytest.approx(-2.75) and r.upper_fence == pytest.approx(9.25)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 3.0, 1)


def test_histogram_last_bin_closed_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    assert [r["count"] for r in histogram(df, "x", 2).orderBy("bin").collect()] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(const, "x", 4).orderBy("bin").collect()
    assert sum(r["count"] for r in rows) == 2 and rows[0].lo == 2.5 and rows[-1].hi == 3.5


def test_mode_picks_smallest_on_tie(spark):
    df = spark.createDataFrame([(5,), (5,), (2,), (2,), (9,), (None,)], "x int")
    assert ranks.group_mode(df, "x").first()["mode"] == 2


def test_duplicate_report_counts_nulls_as_equal(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    r = duplicate_report(df, {"k": ["k"]}).first()
    assert (r.groups_repeated, r.surplus_rows, r.rows_in_repeats) == (2, 3, 5)


def test_coerce_numeric_tokens(spark):
    # Text numbers as they appear in raw exports, including placeholder tokens.
    df = spark.createDataFrame([("8.5",), ("tbd",), ("unknown",), (" .7",), (None,)], "s string")
    assert [r.s for r in coerce_numeric(df, ["s"]).collect()] == [8.5, None, None, 0.7, None]


def test_downcast_plan(spark):
    df = spark.createDataFrame([(127, 128, 5.7e9, 0.5)], "a bigint, b bigint, c double, d double")
    plan = {r.column_name: r.new_type for r in downcast_plan(df).collect()}
    assert plan == {"a": "tinyint", "b": "smallint", "c": "double", "d": "float"}


def test_null_keys_never_match_in_joins(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",)], "k string")
    assert df.join(df, "k").count() == 1


def test_convert_currency_exact_day(spark):
    from datetime import date
    orders = spark.createDataFrame(
        [(1, 100.0, "rub", date(2024, 8, 1)), (2, 1000.0, "kzt", date(2024, 8, 1)),
         (3, 1000.0, "kzt", date(2024, 8, 31)), (4, 10.0, "usd", date(2024, 8, 1))],
        "id int, revenue double, currency_code string, day date")
    rates = spark.createDataFrame([(date(2024, 8, 1), 100, 19.5, "kzt")], "data date, nominal int, curs double, cdx string")
    out = {r.id: (r.revenue_rub, r.found) for r in
           convert_currency(orders, rates, "revenue", "currency_code", "day", found="found").collect()}
    assert out == {1: (100.0, True), 2: (195.0, True), 3: (None, False), 4: (None, False)}


def test_price_midpoints(spark):
    # Made-up menu price texts in the export's format.
    df = spark.createDataFrame([("Средний счёт:1000–1500 ₽",), ("Средний счёт:около 300 ₽",),
                                ("Цена бокала пива:220–370 ₽",), (None,)], "t string")
    got = [r.m for r in df.select(range_midpoint(F.col("t"), "Средний счёт").alias("m")).collect()]
    assert got == [1250.0, 300.0, None, None]


def test_half_open_bins_and_period(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (3.0,), (8.0,), (10.0,), (11.0,)], "x double")
    got = [r.b for r in df.select(cut_label(F.col("x"), [0, 3, 8, 11], ["low", "mid", "high"]).alias("b")).collect()]
    assert got == [None, "low", "mid", "high", "high", None]
    years = spark.createDataFrame([(1999,), (2000,), (2013,), (2014,)], "y int")
    assert sorted(r.y for r in filter_period(years, "y", 2000, 2014).collect()) == [2000, 2013]


def test_top_k_with_other_and_change(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 2.0), ("d", 1.0)], "k string, v double")
    got = [(r.k, r.v) for r in top_k_with_other(df, "k", "v", 2).orderBy("position").collect()]
    assert got == [("a", 5.0), ("b", 3.0), ("other", 3.0)]
    p = spark.createDataFrame([("x", "s", 40.0), ("x", "t", 50.0), ("y", "s", 0.0), ("y", "t", 5.0)],
                              "key string, period string, v double")
    ch = {r.key: r.change_pct for r in period_change(p, ["key"], "period", "v", "s", "t").collect()}
    assert ch == {"x": pytest.approx(25.0), "y": None}


def test_snake_case_collisions():
    assert snake_case_names(["Name", "User  Score", "name", " NAME "]) == ["name", "user_score", "name_2", "name_3"]


def test_density_integrates_to_one(spark):
    rng = random.Random(7)
    df = spark.createDataFrame([("c", rng.gauss(0, 1)) for _ in range(400)], "g string, x double")
    rows = kde(df, "x", ["g"], points=200).orderBy("i").collect()
    step = rows[1].x - rows[0].x
    # The grid spans min to max only, so most but not all of the mass is inside it.
    assert 0.9 < sum(r.density for r in rows) * step < 1.01


@pytest.mark.parametrize("slice_rows", [3, 10 ** 9])
def test_positions_and_quantiles_agree_across_slices(spark, slice_rows):
    rng = random.Random(11)
    # One hot user holds a third of the rows.
    rows = [("hot" if i % 3 == 0 else f"u{rng.randint(0, 20)}", rng.randint(0, 50), i) for i in range(600)]
    df = spark.createDataFrame(rows, "user string, t int, id int")
    got = ranks.positions(df, ["user"], ["t", "id"], carry=["t"], slice_rows=slice_rows)
    expect = {}
    by_user = {}
    for u, t, i in rows:
        by_user.setdefault(u, []).append((t, i))
    for u, items in by_user.items():
        prev = None
        for pos, (t, i) in enumerate(sorted(items), start=1):
            expect[i] = (pos, prev)
            prev = t
    assert {r.id: (r.position, r.prev_t) for r in got.collect()} == expect
    q = ranks.exact_quantiles(df, "t", [0.0, 0.37, 1.0], ["user"], names=["a", "b", "c"], slice_rows=slice_rows)
    for r in q.collect():
        vals = sorted(t for t, _ in by_user[r.user])
        pos = (len(vals) - 1) * 0.37
        lo, hi = vals[int(pos)], vals[min(int(pos) + 1, len(vals) - 1)]
        assert r.b == pytest.approx(lo + (hi - lo) * (pos - int(pos)))
        assert (r.a, r.c) == (vals[0], vals[-1])


def test_attach_global_reads_one_row_and_plans_no_join(spark):
    from assay.operators.common import attach_global

    df = spark.createDataFrame([(1, 2.0), (2, 3.0), (3, None)], "id int, v double")
    out = attach_global(df, df.agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("n")))
    assert sorted((r.id, r.total, r.n) for r in out.collect()) == [(1, 5.0, 3), (2, 5.0, 3), (3, 5.0, 3)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Cartesian" not in plan
    # No row on the right gives nulls, not an empty result.
    none = attach_global(df, df.filter(F.lit(False)).select(F.col("v").alias("x")))
    assert [r.x for r in none.collect()] == [None, None, None]


def test_top_k_with_other_null_label_and_ties(spark):
    # A null label and tied values; ties go by label, the null label is kept as its own row.
    df = spark.createDataFrame([("b", 4.0), ("a", 4.0), (None, 9.0), ("c", 1.0), ("d", None)],
                               "k string, v double")
    got = [(r.position, r.k, r.v) for r in top_k_with_other(df, "k", "v", 2).orderBy("position").collect()]
    assert got == [(1, None, 9.0), (2, "a", 4.0), (3, "other", 5.0)]
    assert top_k_with_other(df, "k", "v", 5).filter(F.col("k") == "other").count() == 0


def test_box_stats_and_histogram_match_brute_force(spark):
    rng = random.Random(5)
    # Made-up values: one group holds most rows, one group a single value, some nulls.
    rows = [("hot", float(rng.randint(0, 200))) for _ in range(300)] + [("one", 7.0)] + \
           [("mid", rng.gauss(50, 10)) for _ in range(40)] + [("mid", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")

    def quantile(vals, q):
        pos = (len(vals) - 1) * q
        lo = int(pos)
        hi = min(lo + 1, len(vals) - 1)
        return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)

    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    got = {r.g: r for r in box_stats(df, "v", ["g"]).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals = sorted(vals)
        q1, q3 = quantile(vals, 0.25), quantile(vals, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert (r.n, r.q1, r.q3) == (len(vals), pytest.approx(q1), pytest.approx(q3))
        assert r.lower_whisker == min(v for v in vals if v >= lo)
        assert r.upper_whisker == max(v for v in vals if v <= hi)
        assert r.outliers == sum(1 for v in vals if v < lo or v > hi)
    hist = histogram(df, "v", 7, ["g"]).collect()
    for g, vals in groups.items():
        counts = [r["count"] for r in sorted((r for r in hist if r.g == g), key=lambda r: r.bin)]
        assert len(counts) == 7 and sum(counts) == len(vals)
    assert histogram(df.filter(F.lit(False)), "v", 7).count() == 0


def test_slice_count_follows_the_rows_and_is_bounded(spark):
    df = spark.range(5000)
    assert ranks._sliced(df, "id", 5000, 10 ** 6)[1] == 1
    for slice_rows, expected in ((1000, 5), (1, ranks.MAX_SLICES)):
        sliced, slices = ranks._sliced(df, "id", 5000, slice_rows)
        sizes = [r["count"] for r in sliced.groupBy("__slice").count().collect()]
        assert slices == len(sizes) == expected and max(sizes) < 2 * 5000 / expected


def test_only_plain_decimals_are_numbers(spark):
    forms = {" .7": 0.7, "12": 12.0, "-3.5": -3.5, "1e3": 1000.0, "5.": 5.0, "5d": None, "0x1p3": None, "nan": None, "Infinity": None, "tbd": None, "": None, None: None}
    got = spark.createDataFrame([(k,) for k in forms], "t string").select("t", try_number(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in got} == forms


def test_prices_are_one_number_or_one_range(spark):
    forms = {"p:1000–1500 ₽": 1250.0, "p:около 300 ₽": 300.0, "p:от 500 до 700": None, "p:1 500–2 000 ₽": 1750.0,
             "p:10 000": 10000.0, "p:100–200–300": None, "p:нет": None, "q:5": None}
    got = spark.createDataFrame([(k,) for k in forms], "t string").select("t", range_midpoint(F.col("t"), "p:").alias("n")).collect()
    assert {r.t: r.n for r in got} == forms
