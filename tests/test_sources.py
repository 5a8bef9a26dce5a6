"""CSV ingest with null tokens, and the remaining lookup and cleaning helpers."""

from __future__ import annotations

import tempfile

import pandas as pd

from pyspark.sql import functions as F

from assay.operators.clean import presence_flags, split_wide_table
from assay.operators.filters import trim_quantile
from assay.operators.joins import lookup_first
from assay.operators.profile import join_key_audit
from assay.sources import read_csv
from assay.sources.loading import load_export, load_report
from tests.conftest import data_dir


def test_read_csv_with_schema_and_null_tokens(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/games.csv"
    # A made-up export: quoted comma, NA token, empty field, placeholder score.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('name,genre,user_score\n"Quest, The",Action,8.5\nNA,Puzzle,tbd\nRacer,,7\n')
    df = read_csv(spark, path, "name string, genre string, user_score string")
    assert [tuple(r) for r in df.collect()] == [("Quest, The", "Action", "8.5"), (None, "Puzzle", "tbd"),
                                               ("Racer", None, "7")]


def test_lookup_first_is_case_insensitive_with_default(spark):
    venues = spark.createDataFrame([("Cafe One",), ("Nowhere",)], "name string")
    lookup = spark.createDataFrame([("cafe one", "bar", 2), ("CAFE ONE", "cafe", 1)], "name string, category string, id int")
    got = {r.name: r.category for r in lookup_first(venues, lookup, F.lower("name"), F.lower("name"),
                                                     "category", "id", "other", "category").collect()}
    assert got == {"Cafe One": "cafe", "Nowhere": "other"}


def test_presence_flags_and_split(spark):
    df = spark.createDataFrame([(1, None, "x", None), (None, None, None, None)], "a int, b string, c string, d int")
    flags = presence_flags(df, {"a": "has_a", "c": "has_c"}, total="flags").first()
    assert (flags.has_a, flags.has_c, flags.flags) == (1, 1, 2)
    assert split_wide_table(df, "b", "d").count() == 1


def test_trim_quantile_and_join_audit(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 101)], "x double")
    assert trim_quantile(df, "x", 0.9).count() == 90
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    r = join_key_audit(left, right, "k", "k").first()
    assert (r.left_rows, r.left_nulls, r.left_distinct, r.left_repeated_keys) == (4, 1, 2, 1)
    assert (r.right_rows, r.right_nulls, r.right_distinct, r.shared_keys, r.join_rows) == (3, 1, 2, 1, 2)


def test_tables_read_from_a_file_or_a_folder_with_or_without_suffix(spark):
    from assay.sources import read_table
    from tests.conftest import data_dir

    venues = read_table(spark, data_dir("odd"), "venues")
    prices = read_table(spark, data_dir("odd"), "venue_prices")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    venues.repartition(2).write.parquet(f"{root}/venues")
    prices.repartition(3).write.parquet(f"{root}/venue_prices.parquet")
    assert sorted(read_table(spark, root, "venues").collect()) == sorted(venues.collect())
    assert sorted(read_table(spark, root, "venue_prices").collect()) == sorted(prices.collect())


def test_number_columns_with_null_tokens_stay_numbers(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,x\nNA,y\n2.5,NA\n")
    df = read_csv(spark, path)
    assert df.dtypes == [("a", "double"), ("b", "string")]
    assert [tuple(r) for r in df.collect()] == [(1.0, "x"), (None, "y"), (2.5, None)]


def test_exports_load_with_misfits_set_aside(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t.csv"
    # Made-up records: outer spaces, a quoted line break and quote marks, null and empty text,
    # a count that is no number, and a record that is too short.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('id,note,amount\n1, café ,NaN\n2,"a ""b"",\nc",Infinity\n3,,\n3,"",1.5\nx,bad,1\n4\n')
    rows, rejected = load_export(spark, path, "id BIGINT, note STRING, amount DOUBLE", "notes")
    found = sorted(map(str, (tuple(r) for r in rows.collect())))
    assert found == sorted(map(str, [(1, " café ", float("nan")), (2, 'a "b",\nc', float("inf")), (3, None, None), (3, "", 1.5)]))
    assert sorted(r[0] for r in rejected.collect()) == ["4", "x,bad,1"]
    assert tuple(load_report(rows, rejected).first()) == (6, 4, 2, 2, 14)
