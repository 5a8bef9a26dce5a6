"""Snapshot sinks: a rerun publishes a new whole version and readers see the newest."""

from __future__ import annotations

import tempfile

from assay.sources import read_snapshot, write_snapshot


def test_rerun_replaces_output_for_readers(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    v1 = write_snapshot(spark.createDataFrame([(1,), (2,)], "x int"), root)
    assert sorted(r.x for r in read_snapshot(spark, root).collect()) == [1, 2]
    v2 = write_snapshot(spark.createDataFrame([(3,)], "x int"), root)
    assert v2 > v1
    assert [r.x for r in read_snapshot(spark, root).collect()] == [3]
    assert sorted(r.x for r in read_snapshot(spark, root, v1).collect()) == [1, 2]


def test_an_empty_rerun_replaces_the_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = spark.createDataFrame([(1, "a")], "x int, y string")
    for df, count in ((rows.where("false"), 0), (rows, 1), (rows.where("false"), 0)):
        write_snapshot(df, root)
        found = read_snapshot(spark, root)
        assert found.columns == ["x", "y"] and found.count() == count
