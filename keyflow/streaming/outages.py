"""Monitors that fall silent, watched on the live passage topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.times import seconds_between, seconds_since_epoch
from keyflow.operators.records import good_passages
from keyflow.plans.traffic import TOPIC
from keyflow.session import work_dir
from keyflow.sources.tables import stream_table
from keyflow.streaming.runner import batch_folder_writer, last_batch, run_until_caught_up


def activity(passages: DataFrame, max_silence_seconds: int) -> DataFrame:
    """``monitor_id, slot, first, last``: the first and last arrival in each slot of time that has any.

    Slots are as long as a monitor may be silent, so no silence fits inside one,
    and the first and last arrivals hold all that silences depend on. They come
    out alike in any reading order, and copies of a record change nothing.
    """
    slot = F.floor(seconds_since_epoch("arrival") / max_silence_seconds).alias("slot")
    return passages.groupBy("monitor_id", slot).agg(F.min("arrival").alias("first"), F.max("arrival").alias("last"))


def silences(active: DataFrame, max_silence_seconds: int) -> DataFrame:
    """``monitor_id, silent_since, resumed_at`` of each silence; ``resumed_at`` is null while it lasts.

    The clock stands at the latest arrival at any monitor.
    """
    now = active.agg(F.max("last")).first()[0]
    resumed = F.lead("first").over(Window.partitionBy("monitor_id").orderBy("slot"))
    spans = active.select("monitor_id", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    until = F.coalesce("resumed_at", F.lit(now).cast("timestamp_ntz"))
    return spans.where(seconds_between("silent_since", until) > max_silence_seconds)


def monitor_outages(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    max_silence_hours: int = 6,
) -> DataFrame:
    """Monitors without a passage for more than ``max_silence_hours``, and when they came back.

    Each trigger delivers all silences as they stand, so an alert is out while
    its monitor is still silent, and gone if a record read later disproves it.
    State is a row per monitor and slot of ``max_silence_hours``; it outlives
    restarts with the ``checkpoint``.
    """
    base = None if checkpoint and output else work_dir(spark, "monitor_outages")
    checkpoint, output = checkpoint or f"{base}/checkpoint", output or f"{base}/output"
    seconds = max_silence_hours * 3600

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_folder_writer(output)(silences(batch, seconds), batch_id)
        finally:
            batch.unpersist()

    topic = stream_table(spark, root, TOPIC, max_files_per_trigger)
    run_until_caught_up(activity(good_passages(topic), seconds), deliver, checkpoint, output_mode="complete")
    return last_batch(spark, output)
