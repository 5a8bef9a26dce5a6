"""Joins with aggregates when one key holds much of the table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assay.operators.joins import join_aggregated, lookup_first

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def large_joins(spark):
    """Settings under which small tables are joined as large ones are."""
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_frequent_key_is_split_over_tasks(spark, large_joins):
    visits = spark.range(200_000).selectExpr("IF(id % 2 = 0, 7, id) AS user", "sha2(string(id), 256) AS note")
    orders = spark.range(30_000).selectExpr("id % 10000 AS buyer", "id AS paid")
    named = spark.range(10_000).selectExpr("id AS user", "id AS place", "string(id) AS name")
    for joined, total in (
            (join_aggregated(visits, orders, "user", "buyer", [F.sum("paid").alias("paid")]), F.sum("paid")),
            (lookup_first(visits, named, F.col("user"), F.col("user"), "name", "place", "none", "name"), F.count_if(F.col("name") != "none"))):
        result = joined.agg(F.count("*"), total, F.max("note"))
        rows, found, _ = result.collect()[0]
        # Users 1, 3, 5 ... 9999 and, on every even row, user 7.
        users = [*range(1, 10_000, 2)] + [7] * 100_000
        assert (rows, found) == (200_000, sum(3 * u + 30_000 for u in users) if "paid" in joined.columns else len(users))
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_keys_of_different_types_and_null_keys(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1, 5), (1, 6), (None, 9)], "key long, v int")
    out = join_aggregated(left, right, "k", "key", [F.sum("v").alias("v")])
    assert {r.k: r.v for r in out.collect()} == {1: 11, 2: None, None: None}
    decimals = spark.createDataFrame([(0.0,), (float("nan"),)], "k double")
    out = join_aggregated(decimals, spark.createDataFrame([(-0.0, 1), (float("nan"), 2)], "key double, v int"), "k", "key", [F.sum("v").alias("v")])
    assert sorted(r.v for r in out.collect()) == [1, 2]
