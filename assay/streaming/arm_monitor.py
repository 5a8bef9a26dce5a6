"""Live monitor of an experiment: daily sessions, successes, success rate and users per arm.

Sessions are read as a file stream with a declared schema. Each micro-batch goes through
``ArmMonitorSink``, which counts a session once however late it or its copies arrive:

* ``sessions/`` -- every session counted so far, partitioned by day; a batch looks up only the
  days it holds, so its cost does not grow with the stream's age;
* ``deltas/`` -- per batch and (day, arm): new sessions, new successes and new users;
* ``result/`` -- the running totals, republished as a new snapshot version after each batch.
  Each version records the last batch it includes, and the next version adds only the deltas
  of later batches to it, so the cost of a batch does not grow with the stream's age.

A batch whose deltas are already written is not recorded again, so a replay after a restart
(the stream's checkpoint makes Spark re-run an uncommitted batch with the same id and rows)
never counts twice; the replay still publishes the totals if a stop came between writing
the deltas and publishing them. Nothing is deleted; replayed sessions only repeat
existing rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.numeric import ratio
from assay.sources import read_snapshot, write_snapshot
from assay.sources.schemas import schema_of

KEYS = ["session_date", "test_group"]
RESULT_COLUMNS = ["session_date", "test_group", "sessions", "successes", "success_rate", "users"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class ArmMonitorSink:
    """``foreachBatch`` handler that folds one micro-batch of new sessions into the totals."""

    def __init__(self, root: str, pages: int = 4):
        self.root = root.rstrip("/")
        self.pages = pages

    @property
    def sessions_path(self) -> str:
        return f"{self.root}/sessions"

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/deltas"

    @property
    def result_path(self) -> str:
        return f"{self.root}/result"

    def _committed(self, spark: SparkSession, batch_id: int) -> bool:
        deltas = _read_or_none(spark, f"{self.deltas_path}/batch_id={batch_id}")
        return deltas is not None and not deltas.isEmpty()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not self._committed(spark, batch_id):
            self.record(batch, batch_id)
        self.publish(spark, batch_id)

    def record(self, batch: DataFrame, batch_id: int) -> None:
        """Write the sessions not counted before and their per-(day, arm) deltas."""
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["session_id"]).select(
            *KEYS, "session_id", "user_id", F.when(F.col("page_counter") >= self.pages, 1).otherwise(0).alias("success"))
        # One entry per calendar day in the batch.
        days = [r["session_date"] for r in rows.select("session_date").distinct().collect()]
        if not days:
            return
        seen = _read_or_none(spark, self.sessions_path)
        prior = None if seen is None else seen.filter(F.col("session_date").isin(days) & (F.col("batch_id") < batch_id))
        if prior is not None:
            rows = rows.join(prior.select("session_date", "session_id"), ["session_date", "session_id"], "left_anti")
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("append").partitionBy("session_date").parquet(self.sessions_path))
        written = spark.read.parquet(self.sessions_path).filter(F.col("session_date").isin(days) & (F.col("batch_id") == batch_id))
        new = written.dropDuplicates(["session_id"])
        users = new.select(*KEYS, "user_id").distinct()
        if prior is not None:
            users = users.join(prior.select(*KEYS, "user_id"), [*KEYS, "user_id"], "left_anti")
        counts = new.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("sessions"), F.sum("success").alias("successes"))
        delta = counts.join(users.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("users")), KEYS, "left").fillna({"users": 0})
        (delta.withColumn("batch_id", F.lit(batch_id))
              .write.mode("append").partitionBy("batch_id").parquet(self.deltas_path))

    def _published_through(self, spark: SparkSession) -> tuple[DataFrame | None, int]:
        try:
            prev = read_snapshot(spark, self.result_path)
        except (AnalysisException, FileNotFoundError):
            return None, -1
        row = prev.agg(F.max("through_batch").alias("b")).first()
        if row is None or row["b"] is None:
            return None, -1
        return prev, int(row["b"])

    def publish(self, spark: SparkSession, batch_id: int) -> None:
        """Publish totals through ``batch_id``: the last published totals plus later deltas."""
        prev, through = self._published_through(spark)
        if through >= batch_id:
            return
        # Each batch's deltas have a folder of their own, so earlier ones are not even listed.
        parts = [d.select(*KEYS, "sessions", "successes", "users") for i in range(through + 1, batch_id + 1)
                 if (d := _read_or_none(spark, f"{self.deltas_path}/batch_id={i}")) is not None]
        if prev is not None:
            parts.append(prev.select(*KEYS, "sessions", "successes", "users"))
        if not parts:
            return
        combined = parts[0]
        for p in parts[1:]:
            combined = combined.unionByName(p)
        out = combined.groupBy(*KEYS).agg(F.sum("sessions").alias("sessions"), F.sum("successes").alias("successes"),
                                          F.sum("users").alias("users"))
        write_snapshot(_with_rate(out).withColumn("through_batch", F.lit(batch_id).cast("long")), self.result_path)

    def totals(self, spark: SparkSession) -> DataFrame:
        """Totals recomputed from every recorded delta (a check on the published snapshot)."""
        deltas = spark.read.parquet(self.deltas_path)
        out = deltas.groupBy(*KEYS).agg(F.sum("sessions").alias("sessions"), F.sum("successes").alias("successes"),
                                        F.sum("users").alias("users"))
        return _with_rate(out)


def _with_rate(totals: DataFrame) -> DataFrame:
    return totals.select(*KEYS, F.col("sessions").cast("long"), F.col("successes").cast("long"),
                         ratio(F.col("successes"), F.col("sessions")).alias("success_rate"),
                         F.col("users").cast("long"))


def session_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                   files_per_batch: int = 1) -> DataFrame:
    """Arm sessions from Parquet files arriving in ``source_dir``, copies included."""
    stream = (spark.readStream.schema(schema_of("app_sessions"))
              .option("pathGlobFilter", file_glob).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    return stream.filter(F.col("test_group").isNotNull())


def start_arm_monitor(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet",
                      available_now: bool = True, processing_time: str | None = None, files_per_batch: int = 1):
    """Start the monitor; state, checkpoint and tables live under ``root`` (a shared folder).

    ``files_per_batch`` bounds each micro-batch; files are taken oldest first."""
    sink = ArmMonitorSink(root)
    writer = (session_stream(spark, source_dir, file_glob, files_per_batch).writeStream
              .foreachBatch(sink).option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(), sink


def arm_monitor_result(spark: SparkSession, root: str) -> DataFrame:
    """The newest published totals of a monitor rooted at ``root``; no rows before the first session."""
    try:
        return read_snapshot(spark, f"{root.rstrip('/')}/result").select(*RESULT_COLUMNS)
    except FileNotFoundError:
        return spark.createDataFrame([], "session_date date, test_group string, sessions long, successes long, success_rate double, users long")


def run_arm_monitor(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet",
                    files_per_batch: int = 1) -> DataFrame:
    """Process every file available now, wait for the stream to finish, return the totals."""
    query, _ = start_arm_monitor(spark, source_dir, root, file_glob, files_per_batch=files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return arm_monitor_result(spark, root)
