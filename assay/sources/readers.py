"""Readers for the raw tables: Parquet by default, and the CSV exports the raw data comes in."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.sources.csv_records import csv_header, csv_records, parse_records
from assay.sources.schemas import schema_of

# Text tokens a CSV export uses for a missing value (pandas' default NA spellings).
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A", "n/a")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _status(spark: SparkSession, path: str):
    """The file-system status of ``path`` (local, HDFS or an object store), or None if absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    status = _status(spark, path)
    return status is not None and bool(status.isDirectory())


def resolve_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where table ``name`` lives: ``<name>.parquet`` (one file or a folder of part files),
    else a folder ``<name>`` as a partitioned warehouse table is usually laid out."""
    path = table_path(data_dir, name)
    if _status(spark, path) is None:
        bare = f"{data_dir.rstrip('/')}/{name}"
        if is_directory(spark, bare):
            return bare
    return path


def table_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern for streaming table ``name``: a table stored as a folder of
    part files streams that folder; a single file streams its parent, filtered to the file."""
    path = resolve_table(spark, data_dir, name)
    if is_directory(spark, path):
        return path, "*.parquet"
    return data_dir, f"{name}.parquet"


def _csv_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Path of table ``name`` as a CSV export, if it is stored as one and not as Parquet."""
    path = f"{data_dir.rstrip('/')}/{name}.csv"
    if _status(spark, resolve_table(spark, data_dir, name)) is None and _status(spark, path) is not None:
        return path
    return None


def input_state(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """A digest of the files behind tables ``names``: their paths, sizes and times of change.

    Any added, removed or rewritten file changes it. Only the folders are listed.
    """
    found = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_csv_path(spark, data_dir, name) or resolve_table(spark, data_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    The table is stored as Parquet, or else as the CSV export ``<name>.csv``. Only ``columns``
    are selected when given, so the Parquet scan reads just those.
    """
    export = _csv_path(spark, data_dir, name)
    if export is not None:
        df = read_csv(spark, export, schema_of(name))
    else:
        df = spark.read.schema(schema_of(name)).parquet(resolve_table(spark, data_dir, name))
    return df.select(*columns) if columns else df


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table exactly as stored (inferred schema; declared for CSV exports), for profiling jobs."""
    if _csv_path(spark, data_dir, name) is not None:
        return read_table(spark, data_dir, name)
    return spark.read.parquet(resolve_table(spark, data_dir, name))


def _parsed(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of type ``kind``, or null if it is none. Whole numbers may end in ".0"."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegralType):
        number = F.trim(text).try_cast("decimal(38,6)")
        return F.when(number == F.floor(number), F.floor(number).try_cast(kind))
    return F.trim(text).try_cast(kind)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Read a header-row CSV export; tokens in ``null_tokens`` become nulls in every column.

    Large files are read by many tasks, also if quoted texts hold line breaks. Columns are found
    by name, in any order; one that the export lacks is null. Values that do
    not fit their type become null. With no schema, a column of numbers and null tokens is read
    as doubles and all others as text (an extra pass over the file); pass a schema in production.
    """
    names, returns = csv_header(spark, path)
    fields = T.StructType([T.StructField(n, T.StringType()) for n in names])
    text = parse_records(csv_records(spark, path), fields, returns)
    tokens = [t.lower() for t in null_tokens]
    value = {c: F.when(~F.lower(F.trim(F.col(f"`{c}`"))).isin(tokens), F.col(f"`{c}`")) for c in text.columns}
    if schema is None:
        misfits = text.agg(*[F.count_if(v.isNotNull() & F.trim(v).try_cast("double").isNull()).alias(c) for c, v in value.items()]).first()
        kinds = {c: T.StringType() if misfits[c] else T.DoubleType() for c in text.columns}
    else:
        parsed = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        kinds = {f.name: f.dataType for f in parsed.fields}
    return text.select(*[_parsed(value.get(c, F.lit(None).cast("string")), kind).alias(c) for c, kind in kinds.items()])


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating columns, the pandas meaning of a missing number."""
    cols = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)) and (cols is None or field.name in cols):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        out.append(c.alias(field.name))
    return df.select(*out)
