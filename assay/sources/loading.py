"""Loading CSV exports into typed tables, with records that do not fit set aside."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.session import scratch_path
from assay.sources.csv_records import csv_header, csv_records, parse_records
from assay.sources.schemas import schema_of

# The record as text where it does not fit, and whether it does.
RECORD, FITS = "rejected_record", "record_fits"
# Stands for an unquoted empty field, so that a quoted one stays an empty text.
NULL_FIELD = "\x00"


def load_export(spark: SparkSession, path: str, schema: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Store the CSV export at ``path`` as a typed table; return its rows and the rejected records.

    ``schema`` declares the columns in the export's order. A record with a field that does not fit
    its type, or with too many or too few fields, is rejected whole and kept as text in ``table``'s
    folder, apart from the rows. Unquoted empty fields are nulls, quoted ones empty texts. Large
    files are read by many tasks, also if quoted texts hold line breaks.
    """
    fields = T.StructType.fromDDL(schema)
    names, returns = csv_header(spark, path)
    if names != fields.names:
        raise ValueError(f"{path} has columns {names}, not {fields.names}")
    records = (parse_records(csv_records(spark, path), T.StructType([*fields, T.StructField(RECORD, T.StringType())]), returns,
                             nullValue=NULL_FIELD, mode="PERMISSIVE", columnNameOfCorruptRecord=RECORD)
               .withColumn(FITS, F.col(RECORD).isNull()))
    folder = scratch_path(spark, table)
    records.write.partitionBy(FITS).parquet(folder)
    stored = spark.read.schema(records.schema).parquet(folder)
    return stored.filter(FITS).drop(RECORD, FITS), stored.filter(~F.col(FITS)).select(RECORD)


def load_report(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: records of an export, those loaded and rejected, and nulls and characters loaded."""
    nulls, characters = F.lit(0), F.lit(0)
    for field in rows.schema.fields:
        column = F.col(f"`{field.name}`")
        nulls = nulls + column.isNull().cast("int")
        if isinstance(field.dataType, T.StringType):
            characters = characters + F.coalesce(F.char_length(column), F.lit(0))
    counts = rows.agg(F.count(F.lit(1)).alias("loaded"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_values"),
                      F.coalesce(F.sum(characters), F.lit(0)).alias("characters"))
    failed = rejected.agg(F.count(F.lit(1)).alias("rejected")).select("rejected").scalar()
    return counts.withColumn("rejected", failed).select(
        (F.col("loaded") + F.col("rejected")).alias("records"), "loaded", "rejected", "null_values", "characters")


def load_exports(spark: SparkSession, folder: str, tables: Iterable[str]) -> DataFrame:
    """Load the exports ``<folder>/<table>.csv`` with their declared types and report on each."""
    out = None
    for table in tables:
        report = load_report(*load_export(spark, f"{folder.rstrip('/')}/{table}.csv", schema_of(table), table))
        report = report.select(F.lit(table).alias("table_name"), "*")
        out = report if out is None else out.unionByName(report)
    return out
