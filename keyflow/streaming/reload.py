"""Re-reading a reference file whenever it changes, keeping versioned snapshots.

A file that is rewritten in place is invisible to a file stream, which only
sees new names. This job instead polls: a rate source serves as the clock, and
on every tick ``foreachBatch`` lists the file's modification time (a metadata
read). When it is newer than the last snapshot, the whole file is read as a
batch and the snapshot built from it is written under
``snapshot-<epoch ms>-<attempt>``. Readers take the newest complete version;
nothing is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_version(spark: SparkSession, path: str) -> int:
    """The newest modification time (epoch ms) of the files under ``path``; 0 when none."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return 0
    files = fs.listFiles(hadoop_path, True)
    newest = 0
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if not name.startswith((".", "_")):
            newest = max(newest, int(status.getModificationTime()))
    return newest


def _complete_snapshots(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """``(version, path)`` of snapshots written completely (with a ``_SUCCESS`` marker), oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("snapshot-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(name.split("-")[1]), status.getPath().toString()))
    return sorted(found)


def snapshot_versions(spark: SparkSession, out_dir: str) -> list[int]:
    """Versions written so far, oldest first."""
    return sorted({version for version, _ in _complete_snapshots(spark, out_dir)})


def reload_on_change(
    spark: SparkSession,
    source: str,
    out_dir: str,
    build: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    ticks: int = 1,
    poll_seconds: int = 1,
) -> list[int]:
    """Poll ``source`` for ``ticks`` clock ticks; write a snapshot for every new file version.

    ``build`` turns the lines of the file (``value`` column, as read by the
    text reader with LF line ends) into the snapshot. Returns the versions
    written so far.
    """

    done = 0

    def tick(batch: DataFrame, batch_id: int) -> None:
        nonlocal done
        version = file_version(spark, source)
        known = snapshot_versions(spark, out_dir)
        if version and (not known or version > known[-1]):
            lines = spark.read.option("lineSep", "\n").text(source)
            target = f"{out_dir.rstrip('/')}/snapshot-{version}-{uuid.uuid4().hex[:12]}"
            build(lines).write.mode("errorifexists").parquet(target)
        done += 1

    clock = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", 1)
        .load()
        .select(F.col("value").alias("tick"))
    )
    query = (
        clock.writeStream.foreachBatch(tick)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{poll_seconds} seconds")
        .start()
    )
    try:
        while done < ticks:
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            query.awaitTermination(0.2)
    finally:
        query.stop()
    return snapshot_versions(spark, out_dir)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete snapshot."""
    snapshots = _complete_snapshots(spark, out_dir)
    if not snapshots:
        raise FileNotFoundError(f"no snapshot under {out_dir}")
    return spark.read.parquet(snapshots[-1][1])
