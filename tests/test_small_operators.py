"""Hand-worked cases of the small table operators that reports and notebooks are put together from."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from assay.functions.stats import f_sf
from assay.operators import aggregate, clean, filters, joins, profile, ranking


@pytest.fixture(scope="module")
def sales(spark):
    rows = [("a", 1, 10.0), ("a", 1, 20.0), ("a", 2, 60.0), ("b", 3, None), ("b", 3, 5.0), (None, 9, 1.0)]
    return spark.createDataFrame(rows, "shop string, user int, price double")


def by_key(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_group_aggregates_leave_out_null_keys_unless_asked(sales):
    assert by_key(aggregate.group_distinct_count(sales, ["shop"], "user")) == {"a": (2,), "b": (1,)}
    assert by_key(aggregate.group_mean(sales, ["shop"], "price")) == {"a": (30.0,), "b": (5.0,)}
    assert by_key(aggregate.group_median(sales, ["shop"], "price")) == {"a": (20.0,), "b": (5.0,)}
    assert by_key(aggregate.group_most_frequent(sales, ["shop"], "user", dropna=False)) == {"a": (1,), "b": (3,), None: (9,)}
    found = aggregate.agg_having(sales, ["shop"], [F.count("*").alias("n")], F.col("n") > 2)
    assert by_key(found) == {"a": (3,)}


def test_cleaning(spark, sales):
    raw = spark.createDataFrame([(1, 2, 3)], "` Shop Name` int, `shop name` int, Other int")
    assert clean.snake_case_columns(raw).columns == ["shop_name", "shop_name_2", "other"]
    assert clean.project(sales, keep=["user", "shop"], rename={"user": "buyer"}).columns == ["buyer", "shop"]
    assert clean.project(sales, drop=["price"]).columns == ["shop", "user"]
    assert clean.fill_missing(sales, {"shop": "none", "price": 0.0}).where("shop = 'none' OR price = 0").count() == 2
    assert clean.drop_missing(sales).count() == 4 and clean.drop_missing(sales, ["shop"]).count() == 5
    assert clean.drop_exact_duplicates(sales.unionAll(sales)).count() == 6
    kept = clean.dedup_keep_first(sales.where("price IS NOT NULL"), ["shop"], [-F.col("price")])
    assert {r.shop: r.price for r in kept.collect()} == {"a": 60.0, "b": 5.0, None: 1.0}


def test_filters(sales):
    assert filters.filter_segment(sales, "shop", ["b"]).count() == 2
    price = F.col("price")
    found = filters.filter_compound(sales, all_of=[F.col("shop") == "a"], any_of=[price < 15, price > 50])
    assert sorted(r.price for r in found.collect()) == [10.0, 60.0]


def test_joins_never_match_nulls(spark, sales):
    names = spark.createDataFrame([("a", "Ann"), (None, "Nobody")], "shop string, owner string")
    assert {r.shop: r.owner for r in joins.left_join(sales, names, "shop").collect()} == {"a": "Ann", "b": None, None: None}
    assert joins.semi_join(sales, names, "shop").count() == 3
    assert joins.join_back(sales, sales.groupBy("shop").count(), "shop").where("count = 3").count() == 3
    sides = joins.concat_columns([sales.where("shop = 'a'").groupBy("shop").count(), names.where("shop = 'a'")], ["shop"])
    assert [tuple(r) for r in sides.collect()] == [("a", 3, "Ann")]


def test_rates_are_those_of_the_same_day(spark):
    orders = spark.createDataFrame([(1, date(2024, 8, 1), "kzt"), (2, date(2024, 8, 2), "kzt"), (3, date(2024, 8, 1), "rub")], "id int, day date, currency string")
    rates = spark.createDataFrame([(date(2024, 8, 1), "kzt", 100, 18.5)], "data date, cdx string, nominal int, curs double")
    assert {r.id: r.curs for r in joins.join_daily_rates(orders, rates, "day", "currency").collect()} == {1: 18.5, 2: None, 3: None}


def test_order_and_types(spark, sales):
    ordered = ranking.sort_rows(sales, ["price"], ascending=False).orderBy("position").collect()
    assert [r.price for r in ordered] == [60.0, 20.0, 10.0, 5.0, 1.0, None]
    assert [r.price for r in ranking.preview(sales.where("price > 1"), ["price"], 2).collect()] == [5.0, 10.0]
    assert [t.simpleString() for t in profile.schema_types(sales).values()] == ["string", "int", "double"]


def test_f_tail(spark):
    # F(1, n) is the square of t(n): P(F > 12.706 ** 2) with one degree of freedom is 0.05.
    found = spark.range(1).select(f_sf(F.lit(12.706204736 ** 2), F.lit(1.0), F.lit(1.0))).first()[0]
    assert found == pytest.approx(0.05, abs=1e-8)
