"""The command line lists every report and writes one out without touching existing folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from assay import cli
from tests.conftest import data_dir, rows_match


def test_lists_every_report(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "daily_kpis" in names and "live_arm_monitor" in names and len(names) == len(set(names))


def test_runs_a_report_into_a_new_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "group_balance")
    assert cli.main(["run", "group_balance", "--data", data_dir("odd"), "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = cli.reports()["group_balance"](spark, data_dir("odd"))
    assert rows_match([tuple(r) for r in written.collect()], [tuple(r) for r in expected.collect()]) is None
    # A second run into the same folder fails instead of replacing it.
    with pytest.raises(Exception):
        cli.main(["run", "group_balance", "--data", data_dir("odd"), "--out", out])
