"""Command line: list the reports, or run one over a folder of raw tables and write it out.

    python -m assay list
    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/assay --py-files assay.zip \\
        assay/cli.py run daily_kpis --data hdfs:///raw --out hdfs:///reports/daily_kpis

``run`` writes the report as Parquet (or CSV) to a new folder; an existing folder is an
error, never overwritten. The session is the one ``spark-submit`` configures, with the
package defaults filled in only where a setting is unset.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from assay.plans import buyers, exits, experiment, games, profiling, reading, startups, tickets, venues
from assay.session import DEFAULT_CONF

SUBJECTS = (experiment, tickets, buyers, reading, venues, games, startups, exits, profiling)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report job ``run_<name>(spark, data_dir)`` of the subject modules, by name."""
    found = {}
    for module in SUBJECTS:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("assay").getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="assay", description="Run assay reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report names")
    run = sub.add_parser("run", help="run one report and write its rows")
    run.add_argument("report")
    run.add_argument("--data", required=True, help="folder holding the raw tables")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    jobs = reports()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.report not in jobs:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    df = jobs[args.report](_session(), args.data)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
