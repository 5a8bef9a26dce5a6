"""Session construction and shared-storage helpers."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join splitting,
# broadcast decisions from measured sizes) and a zone-less session clock.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "assay",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder for staged tables and checkpoints.

    ``spark.checkpoint.dir`` when the session names one. A local-mode session (one machine,
    so its disk is seen by every executor thread) without one falls back to a folder under
    its warehouse directory; on a cluster there is no fallback, since a default warehouse
    path may be local to the driver's machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if not spark.sparkContext.master.startswith("local"):
        return None
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    return f"{warehouse.rstrip('/')}/_assay_shared" if warehouse else None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused path under the shared folder for intermediate tables."""
    root = shared_dir(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that stage tables need a shared folder")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage_table(df, name: str):
    """Write ``df`` once to a new folder under the shared directory and read it back.

    Reports that consult one prepared table several times (size checks, several tests)
    then scan compact Parquet instead of recomputing the preparation, and the lineage is
    cut, so a lost executor re-reads the staged files. A missing shared folder is an error.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published_root(spark: SparkSession, name: str, data_dir: str, inputs: str = "") -> str:
    """Where the versions of table ``name`` made from ``data_dir`` are published.

    ``inputs`` tells states of the folder apart: a table made from one is not found from another.
    """
    root = shared_dir(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; published tables need a shared folder")
    source = hashlib.sha256(f"{data_dir.rstrip('/')}\n{inputs}".encode() if inputs else data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/tables/{name}-{source}"


def publish_table(df, name: str, data_dir: str, inputs: str = ""):
    """Publish ``df`` as a new version of the shared table ``name`` and return that version.

    Each data folder, in each state of its ``inputs``, has its own table of that name. Readers see
    the newest version, so a rerun replaces the output whole, also with an empty one.
    """
    from assay.sources import read_snapshot, write_snapshot

    path = published_root(df.sparkSession, name, data_dir, inputs)
    return read_snapshot(df.sparkSession, path, write_snapshot(df, path))


def log_rows(title: str, df) -> None:
    """Log a small report (an audit of a few rows) at INFO level."""
    import logging

    log = logging.getLogger("assay")
    for row in df.collect():
        log.info("%s: %s", title, row.asDict())
