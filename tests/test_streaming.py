"""The streaming arm monitor equals the batch answer, also after a restart on new files."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import date, timedelta

from pyspark.sql import functions as F

from assay.plans.experiment import daily_success_rate, distinct_sessions
from assay.sources import read_table
from assay.streaming.arm_monitor import arm_monitor_result, run_arm_monitor
from tests.conftest import data_dir, rows_match


def batch_answer(sessions):
    s = distinct_sessions(sessions).filter(F.col("test_group").isNotNull())
    users = s.groupBy("session_date", "test_group").agg(F.count_distinct("user_id").alias("users"))
    return daily_success_rate(s).join(users, ["session_date", "test_group"])


def arrive(df, source, name):
    """Drop ``df`` into the watched folder as one new Parquet file."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = glob.glob(staging + "/out/part-*.parquet")[0]
    shutil.copy(part, os.path.join(source, name))


def test_monitor_restarts_without_double_counting(spark):
    sessions = read_table(spark, data_dir("odd"), "app_sessions")
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Two arrival files; the second repeats some sessions of the first (late copies).
    first = sessions.filter(F.col("session_date") < "2025-10-30")
    second = sessions.filter(F.col("session_date") >= "2025-10-28")
    arrive(first, source, "a.parquet")
    result1 = run_arm_monitor(spark, source, root)
    expected1 = batch_answer(first).select(*result1.columns)
    assert rows_match([tuple(r) for r in result1.collect()], [tuple(r) for r in expected1.collect()]) is None
    # Restart the same monitor on the same source with a new file added.
    arrive(second, source, "b.parquet")
    run_arm_monitor(spark, source, root)
    run_arm_monitor(spark, source, root)
    result2 = arm_monitor_result(spark, root)
    expected2 = batch_answer(first.unionByName(second)).select(*result2.columns)
    assert rows_match([tuple(r) for r in result2.collect()], [tuple(r) for r in expected2.collect()]) is None


def test_replayed_batch_publishes_totals_recorded_before_a_stop(spark):
    from assay.streaming.arm_monitor import ArmMonitorSink

    sessions = distinct_sessions(read_table(spark, data_dir("odd"), "app_sessions")).filter(
        F.col("test_group").isNotNull())
    first = sessions.filter(F.col("session_date") < "2025-10-30")
    second = sessions.filter(F.col("session_date") >= "2025-10-30")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = ArmMonitorSink(root)
    sink(first, 0)
    # A stop between recording batch 1 and publishing it: the replay must publish, once.
    sink.record(second, 1)
    sink(second, 1)
    sink(second, 1)
    result = arm_monitor_result(spark, root)
    expected = batch_answer(sessions).select(*result.columns)
    assert rows_match([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()]) is None
    recomputed = sink.totals(spark).select(*result.columns)
    assert rows_match([tuple(r) for r in recomputed.collect()], [tuple(r) for r in expected.collect()]) is None


def test_monitor_reads_a_table_stored_as_a_folder(spark):
    from assay.plans.experiment import run_live_arm_monitor

    sessions = read_table(spark, data_dir("odd"), "app_sessions")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Three appends in date order, so the part files arrive in the order they were written.
    day = F.col("session_date")
    for part in (day < "2025-10-14", (day >= "2025-10-14") & (day < "2025-10-28"), day >= "2025-10-28"):
        sessions.filter(part).coalesce(1).write.mode("append").parquet(os.path.join(folder, "app_sessions.parquet"))
    result = run_live_arm_monitor(spark, folder)
    expected = batch_answer(sessions).select(*result.columns)
    assert rows_match([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()]) is None


def test_late_sessions_and_files_out_of_date_order_are_counted(spark):
    """Sessions 30 and 41 days older than the newest ones, and copies that come in later files."""
    source, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    day = date(2025, 11, 20)
    rows = [[("a", "u", 0), ("b", "v", 1)], [("c", "u", 30), ("a", "u", 0)], [("d", "w", 41), ("e", "v", 1), ("c", "u", 30)]]
    for part in rows:
        frame = spark.createDataFrame([(s, u, day - timedelta(days=n), 5, "A") for s, u, n in part],
                                      "session_id string, user_id string, session_date date, page_counter int, test_group string")
        frame.coalesce(1).write.mode("append").parquet(source)
    found = run_arm_monitor(spark, source, root)
    assert {(day - r.session_date).days: (r.sessions, r.users) for r in found.collect()} == {0: (1, 1), 1: (2, 1), 30: (1, 1), 41: (1, 1)}


def test_monitor_of_no_sessions_has_no_rows(spark):
    source, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    assert run_arm_monitor(spark, source, root).count() == 0
