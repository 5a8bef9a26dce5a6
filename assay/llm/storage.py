"""Tables and files kept in the folder that every machine of the cluster shares."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from assay.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of shared storage and read it back.

    Later steps then scan a small table instead of repeating costly work, and a lost executor
    costs a re-read of its files, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark reads it from, if it names none."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind ``uri`` and the path on it; mounted folders are memory-mapped.

    ``s3a`` and ``s3n``, Hadoop's names for S3, are understood.
    """
    uri = re.sub("^file:/+", "/", re.sub("^s3[an]://", "s3://", uri))
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(use_mmap=True), uri
