"""End-to-end analyses over the raw tables.

Each module holds DataFrame-level reports (composable, take and return DataFrames) and, at
the bottom, ``run_<report>(spark, data_dir)`` jobs that read the raw tables from a folder of
Parquet files and return the report.
"""
