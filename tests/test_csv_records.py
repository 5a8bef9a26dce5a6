"""Quoted CSV split over tasks, held against Python's csv module."""

from __future__ import annotations

import csv
import random
import tempfile

import pytest

from assay.sources import read_csv
from assay.sources.csv_records import csv_records


def write_export(rows: list[list], ends: str = "\n") -> str:
    """An export with two part files, made up for the test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part, some in enumerate((rows[::2], rows[1::2])):
        with open(f"{folder}/part-{part}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=ends).writerows([["n", "text", "more"], *some])
    return folder


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
def test_records_with_line_breaks_are_split_over_tasks(spark, ends):
    rng = random.Random(1)
    rows = [[str(i), "".join(rng.choice(['a', '"', ',', '\n', '\r\n', 'ж', ' ']) for _ in range(rng.randrange(1, 60))) + "x", "end"] for i in range(3000)]
    rows[7][1] = "line\n" * 20_000 + "x"
    path = write_export(rows, ends)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        records = csv_records(spark, path)
        assert records.count() == len(rows) and records.rdd.getNumPartitions() > 10
        found = read_csv(spark, path, "more STRING, n BIGINT, text STRING, absent INT", null_tokens=()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in found) == sorted(("end", int(n), text, None) for n, text, _ in rows)


def test_blank_lines_and_headers_alone(spark):
    path = write_export([])
    assert read_csv(spark, path, "n BIGINT, text STRING").count() == 0
    with open(f"{path}/part-2.csv", "w", encoding="utf-8") as f:
        f.write('n,text,more\n\n1,"",\n\n2,b')
    assert sorted(tuple(r) for r in read_csv(spark, path, "n BIGINT, text STRING, more STRING").collect()) == [(1, None, None), (2, "b", None)]
