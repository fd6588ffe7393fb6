"""Running stream queries to the end of their input and reading back what they delivered.

Every stream job delivers through ``foreachBatch`` into a folder with one
sub-folder per micro-batch and write attempt (``batch_id=N/attempt=...``).
Nothing is overwritten: a batch replayed after a failure is written again as a
new attempt with the same rows, and readers take exactly one complete attempt
per batch, so a replay never adds rows. The latest delivered row per key is the
job's current result.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

def attempt_path(path: str, batch_id: int) -> str:
    """A new folder for one write attempt of one micro-batch."""
    return f"{path.rstrip('/')}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch as a new attempt under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(attempt_path(path, batch_id))

    return write


def complete_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Batch number -> folder of one complete attempt, for every batch delivered under ``path``.

    An attempt is complete once Spark has put its ``_SUCCESS`` marker there.
    """
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    attempts = sorted(mark.getPath().getParent().toString() for mark in found or [])
    if not attempts:
        raise FileNotFoundError(f"no complete batch under {path}")
    return {int(attempt.split("/")[-2].partition("=")[2]): attempt for attempt in attempts}


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of one complete attempt per ``batch_id`` (replays of a batch hold the same rows)."""
    chosen = complete_batches(spark, path)
    return spark.read.option("basePath", path).parquet(*chosen.values()).drop("attempt")


def last_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest batch alone, for jobs that deliver their whole result each time."""
    chosen = complete_batches(spark, path)
    return spark.read.parquet(chosen[max(chosen)])


def await_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, however long its backlog; fail if it failed."""
    query.awaitTermination()


def run_until_caught_up(
    stream: DataFrame,
    deliver: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything available now, deliver each micro-batch, commit, and stop.

    Restarting with the same ``checkpoint`` continues after the last committed
    batch, with the state the checkpoint holds.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(deliver)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    await_end(writer.start())


def run_until_idle(
    stream: DataFrame,
    deliver: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger_seconds: int = 1,
    idle_batches: int = 2,
) -> None:
    """Run on a processing-time trigger until ``idle_batches`` batches in a row read no input.

    For queries with processing-time timers, which never end by themselves.
    Timers that are due fire in the batch that sees them; timers still in the
    future stay in the state store and fire in a later run.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(deliver)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )
    seen: set[int] = set()
    idle = 0
    try:
        while idle < idle_batches:
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            for progress in query.recentProgress:
                if progress["batchId"] in seen:
                    continue
                seen.add(progress["batchId"])
                idle = idle + 1 if progress["numInputRows"] == 0 else 0
            time.sleep(0.2)
    finally:
        query.stop()


def delivered(spark: SparkSession, path: str) -> DataFrame:
    """Everything delivered into a batch folder, once per batch, with its ``batch_id``."""
    return read_batches(spark, path)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The row of the latest micro-batch that delivered each key."""
    others = [c for c in columns if c not in keys]
    latest = F.max_by(F.struct(*others), "batch_id").alias("_latest")
    rows = delivered(spark, path).groupBy(*keys).agg(latest)
    return rows.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])
