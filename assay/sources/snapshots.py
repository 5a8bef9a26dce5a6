"""Versioned table outputs: a rerun publishes a new whole version and readers see the newest.

Nothing is deleted. Each write makes one folder ``version=<id>`` under the root, with ids that
sort by write time; readers take the newest finished one, so a rerun replaces the previous
output for every reader, an empty result included, without removing files in use.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="


def new_version_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as a new version under ``root``; return the version id."""
    version = version or new_version_id()
    df.write.parquet(f"{root.rstrip('/')}/{PREFIX}{version}")
    return version


def latest_version(spark: SparkSession, root: str) -> str:
    """The newest version whose write finished, found by listing folder names only."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    for name in sorted((n for n in names if n.startswith(PREFIX)), reverse=True):
        if files.exists(hadoop.Path(path, f"{name}/_SUCCESS")):
            return name.removeprefix(PREFIX)
    raise FileNotFoundError(f"no snapshot under {root}")


def read_snapshot(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Read one version (the newest by default) of a snapshot table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{PREFIX}{version or latest_version(spark, root)}")
