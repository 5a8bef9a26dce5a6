"""Shared storage comes from the session's checkpoint setting; staged tables live under it."""

from __future__ import annotations

from pyspark.sql import functions as F

from assay.session import publish_table, published_root, shared_dir, stage_table


def test_shared_folder_is_the_checkpoint_setting(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_staged_and_published_tables_are_read_back_from_the_shared_folder(spark):
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    staged = stage_table(df, "squares")
    root = shared_dir(spark).rstrip("/")
    assert all(f.split(":", 1)[-1].lstrip("/").startswith(root.lstrip("/")) for f in staged.inputFiles())
    assert sorted(r.sq for r in staged.collect()) == [i * i for i in range(10)]
    first = publish_table(df, "squares_published", "/data/a")
    second = publish_table(df.filter(F.col("id") < 3), "squares_published", "/data/a/")
    assert first.count() == 10 and second.count() == 3
    assert published_root(spark, "t", "/data/a/") == published_root(spark, "t", "/data/a") != published_root(spark, "t", "/data/b")
