"""The small table helpers on made-up rows, nulls and repeats included."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from assay.operators import aggregate as agg
from assay.operators import derive, joins, ranking, sets
from assay.operators.ranks import days_since_previous, sequence_number


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(
        [("a", "x", 1.0), ("a", "y", 3.0), ("a", "y", None), ("b", "x", 5.0), (None, "x", 7.0)],
        "k string, c string, v double")


def test_grouped_aggregates_drop_null_keys(sales):
    got = {r.k: (r.n, r.s, r.m, r.med) for r in agg.group_agg(
        sales, ["k"], {"n": ("v", "count"), "s": ("v", "sum"), "m": ("v", "mean"), "med": ("v", "median")}).collect()}
    assert got == {"a": (2, 4.0, 2.0, 2.0), "b": (1, 5.0, 5.0, 5.0)}
    assert {r.k for r in agg.group_count(sales, ["k"], "v", dropna=False).collect()} == {"a", "b", None}
    g = agg.global_agg(sales.filter("v is null"), {"s": ("v", "sum")}).first()
    assert g.s == 0


def test_pivot_crosstab_and_reaggregate(sales):
    p = {r.k: (r.x, r.y) for r in agg.pivot(sales, ["k"], "c", "v", ["x", "y"], "sum", fill=0).collect()}
    assert p["a"] == (1.0, 3.0) and p["b"] == (5.0, 0.0)
    ct = {r.k: (r.x, r.y) for r in agg.crosstab(sales, "k", "c", ["x", "y"], normalize=True).collect()}
    assert ct["a"] == pytest.approx((1 / 3, 2 / 3))
    r = agg.reaggregate(sales, ["k", "c"], F.count("*").alias("n"), [], [F.max("n").alias("most")]).first()
    assert r.most == 2


def test_derivations(spark):
    df = spark.createDataFrame([("p:12", "2005-03-01", 2006.0, "Пн", 5)], "key string, d string, y double, t string, pages int")
    r = derive.strip_literal(df, "key", "p:").first()
    assert r.key == "12"
    assert derive.year_from_text(df, {"d": "year"}).first().year == 2005
    assert derive.year_to_date(df, "y", "yd").first().yd == date(2006, 1, 1)
    assert derive.normalize_case(df, ["t"]).first().t == "пн"
    assert derive.threshold_flag(df, "pages", 4, "ok").first().ok == 1
    parts = derive.calendar_parts(derive.parse_timestamps(df, {"d": "date"}), "d").first()
    assert (parts.month, parts.weekday_no, parts.weekday, parts.is_weekend, parts.season) == (3, 2, "Tuesday", False, "spring")
    m = derive.map_values(df, "t", {"Пн": "Monday"}, "en").first()
    assert m.en == "Monday"
    rounded = derive.round_columns(spark.createDataFrame([(2.5, -1.55)], "a double, b double"), ["a", "b"], 0, "half_even").first()
    assert (rounded.a, rounded.b) == (2.0, -2.0)


def test_sets_and_joins(spark):
    a = spark.createDataFrame([("u1", "A"), ("u2", "A"), ("u2", "B"), ("u3", None)], "u string, g string")
    assert sorted(r.u for r in sets.exclude_overlap(a, "u", "g").collect()) == ["u1", "u3"]
    keys = sets.intersect_keys(a, spark.createDataFrame([("u2",), (None,)], "id string"), "u", "id")
    assert [r.key for r in keys.collect()] == ["u2"]
    num = spark.createDataFrame([("d1", 2), ("d2", 3)], "day string, n int")
    den = spark.createDataFrame([("d1", 4), ("d3", 5)], "day string, m int")
    got = {r.day: r.ratio for r in joins.aligned_ratio(num, den, ["day"], "n", "m").collect()}
    assert got == {"d1": 0.5, "d2": None, "d3": None}
    assert sets.union_all([num, num]).count() == 4


def test_ordering_helpers(spark):
    days = spark.createDataFrame([("Sunday",), ("Monday",), ("Wednesday",)], "d string")
    order = [r.d for r in ranking.sort_by_levels(days, "d", ["Monday", "Tuesday", "Wednesday", "Thursday",
                                                             "Friday", "Saturday", "Sunday"]).orderBy("position").collect()]
    assert order == ["Monday", "Wednesday", "Sunday"]
    ev = spark.createDataFrame([("u1", 1, date(2024, 1, 1), 1), ("u1", 2, date(2024, 1, 5), 2), ("u2", 1, date(2024, 1, 2), 3)],
                               "user string, ts int, day date, id int")
    got = {r.id: r.days_since_prev for r in days_since_previous(ev, "user", "ts", "day", "id").collect()}
    assert got == {1: None, 2: 4, 3: None}
    seq = {r.id: r.sequence_number for r in sequence_number(ev, "user", ["ts", "id"]).collect()}
    assert seq == {1: 1, 2: 2, 3: 1}
    top = ranking.top_entity_rows(ev, "user", "id")
    assert {r.user for r in top.collect()} == {"u1"}


def test_experiment_progress_counts_each_session_once(spark):
    import datetime as dt

    from assay.plans.experiment import experiment_progress
    from assay.sources.schemas import schema_of

    def row(sid, user, day, group):
        d = dt.date(2025, 10, day)
        return (sid, user, d, dt.datetime(2025, 10, day, 12), d, 0, 3, "r", "d", group)

    # Made-up sessions: pre-test history (no arm), a copied session row, two arms.
    rows = [row(f"h{i}", f"u{i % 4}", 1 + i % 2, None) for i in range(8)]
    rows += [row("a1", "x", 10, "A"), row("a1", "x", 10, "A"), row("a2", "y", 12, "A"), row("b1", "z", 11, "B")]
    df = spark.createDataFrame(rows, schema_of("app_sessions"))
    got = {r.test_group: r for r in experiment_progress(df).collect()}
    a, b = got["A"], got["B"]
    assert (a.users, a.sessions, a.days_elapsed, a.days_observed) == (2, 2, 3, 2)
    assert (b.users, b.sessions, b.days_elapsed, b.days_observed) == (1, 1, 1, 1)
    # 2 users a day in the history; the plan asks for 17,442 per arm, so ceil(2 n / 2) days.
    assert a.n_per_arm_ceil == 17442 and a.planned_days == 17442
    assert a.days_left == 17442 - 3 and a.sample_reached == 2 / 17442
