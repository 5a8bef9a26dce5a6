"""Data-quality profiles of every raw table: shape and types, missing values, cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators.profile import cardinality_profile, missing_profile, relation_audit, table_info
from assay.sources import RAW_TABLES, read_raw


def raw_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Every raw table as stored, keyed by name."""
    return {name: read_raw(spark, data_dir, name) for name in names}


# Columns that refer to each other: child to parent.
RELATIONS = [
    ("ticket_orders.event_id", "ticket_events.event_id"),
    ("venue_prices.id", "venues.id"),
    ("education.person_id", "people.id"),
    ("people.company_id", "company_rounds.company_id"),
    ("acquisitions.acquired_company_id", "company_rounds.company_id"),
    ("acquisitions.acquiring_company_id", "company_rounds.company_id"),
    ("company_rounds.company_id_2", "company_rounds.company_id"),
    ("people.network_username", "company_rounds.network_username"),
]


def run_relation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns can join the raw tables, one row per relation."""
    out = None
    for child, parent in RELATIONS:
        (ct, cc), (pt, pc) = child.split("."), parent.split(".")
        row = relation_audit(read_raw(spark, data_dir, ct), read_raw(spark, data_dir, pt), cc, pc)
        row = row.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def run_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_info(raw_tables(spark, data_dir))


def run_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_profile(raw_tables(spark, data_dir))


def run_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality_profile(raw_tables(spark, data_dir))
