"""Stream forms of the per-record state jobs: previous speed, running totals
and delayed speeding warnings.

Rows are grouped by vehicle and handed to a stateful processor
(:mod:`keyflow.streaming.state`), so only one shuffle by plate happens and the
Python step sees each vehicle's new rows as one Arrow batch. Re-running with
the same ``checkpoint`` and ``output`` continues from the stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import epoch_millis_utc
from keyflow.operators.records import parse_speed_lines, valid
from keyflow.plans.speed import (
    ARRIVAL,
    FEED,
    NOTICE_DELAY_SECONDS,
    NOTICE_PREFIX,
    NOTICE_SUFFIX,
    SPEED_LIMIT,
    WARNING_DELAY_SECONDS,
    jump_messages,
    notice_readings,
    warning_lines,
)
from keyflow.session import work_dir
from keyflow.sources.tables import stream_table
from keyflow.streaming.runner import (
    batch_folder_writer,
    delivered,
    latest_per_key,
    run_until_caught_up,
    run_until_idle,
)
from keyflow.streaming.state import DelayedAlerts, PreviousValue, RunningSum, use_rocksdb_state

READING = "line_id long, received_at timestamp_ntz, car_id string, speed long"
EPOCH_NTZ = "1970-01-01 00:00:00"


def _paths(spark: SparkSession, name: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    base = None if checkpoint and output else work_dir(spark, name)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/output"


def stream_readings(spark: SparkSession, root: str) -> DataFrame:
    return valid(parse_speed_lines(stream_table(spark, root, FEED)))


def speed_jump_alerts_stream(
    spark: SparkSession, root: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Per reading, as it arrives: an over-speed alert or the plate; the last speed is kept in state."""
    use_rocksdb_state(spark)
    checkpoint, output = _paths(spark, "speed_jump_alerts_stream", checkpoint, output)
    with_prev = stream_readings(spark, root).groupBy("car_id").transformWithStateInPandas(
        PreviousValue(ARRIVAL, "speed", "prev"), f"{READING}, prev long", "Append", "None"
    )
    run_until_caught_up(jump_messages(with_prev), batch_folder_writer(output), checkpoint, output_mode="append")
    return delivered(spark, output).select("line_id", "car_id", "speed", "prev", "message")


def running_speed_total_stream(
    spark: SparkSession, root: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Per reading, as it arrives: the vehicle's running total of speeds, kept in state."""
    use_rocksdb_state(spark)
    checkpoint, output = _paths(spark, "running_speed_total_stream", checkpoint, output)
    totals = stream_readings(spark, root).groupBy("car_id").transformWithStateInPandas(
        RunningSum(ARRIVAL, "speed", "total"), f"{READING}, total long", "Append", "None"
    )
    run_until_caught_up(totals.select("line_id", "car_id", "total"), batch_folder_writer(output), checkpoint,
                        output_mode="append")
    return delivered(spark, output).select("line_id", "car_id", "total")


def car_speed_totals_stream(
    spark: SparkSession, root: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Per-vehicle reading count and speed total as a streaming aggregate; the final state."""
    checkpoint, output = _paths(spark, "car_speed_totals_stream", checkpoint, output)
    totals = stream_readings(spark, root).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("speed").alias("total")
    )
    run_until_caught_up(totals, batch_folder_writer(output), checkpoint)
    return latest_per_key(spark, output, ["car_id"], ["readings", "total"])


def speeding_warnings_stream(
    spark: SparkSession, root: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Warnings from processing-time timers armed 3 s after readings above the limit.

    Pending timers live in the state store and survive restarts; a warning is
    emitted when its timer fires, never before its time.
    """
    use_rocksdb_state(spark)
    checkpoint, output = _paths(spark, "speeding_warnings_stream", checkpoint, output)
    timers = _fired_timers(stream_readings(spark, root), WARNING_DELAY_SECONDS)
    # Idle for longer than the delay, so that timers of the last readings fire too.
    run_until_idle(warning_lines(timers), batch_folder_writer(output), checkpoint, idle_batches=WARNING_DELAY_SECONDS + 2)
    # Equal timers armed in different runs fire in both.
    return delivered(spark, output).select("car_id", "fire_at", "message").distinct()


def speeding_notices_stream(
    spark: SparkSession, root: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Owner notices from processing-time timers armed 5 s after readings above the limit."""
    use_rocksdb_state(spark)
    checkpoint, output = _paths(spark, "speeding_notices_stream", checkpoint, output)
    timers = _fired_timers(notice_readings(stream_table(spark, root, FEED)), NOTICE_DELAY_SECONDS)
    message = F.concat(F.lit(NOTICE_PREFIX), F.col("car_id"), F.lit(NOTICE_SUFFIX))
    notices = timers.select("car_id", "fire_at", message.alias("message"))
    run_until_idle(notices, batch_folder_writer(output), checkpoint, idle_batches=NOTICE_DELAY_SECONDS + 2)
    return delivered(spark, output).select("car_id", "fire_at", "message")


def _fired_timers(readings: DataFrame, delay_seconds: int) -> DataFrame:
    """``(car_id, fire_at)`` for every fired timer of readings above the limit."""
    armed = readings.select("car_id", "speed", epoch_millis_utc("received_at").alias("arrival_ms"))
    fired = armed.groupBy("car_id").transformWithStateInPandas(
        DelayedAlerts("car_id", "speed", "arrival_ms", SPEED_LIMIT, delay_seconds * 1000),
        "car_id string, fire_ms long",
        "Append",
        "ProcessingTime",
    )
    epoch = F.lit(EPOCH_NTZ).cast("timestamp_ntz")
    return fired.select("car_id", F.timestamp_add("MILLISECOND", F.col("fire_ms"), epoch).alias("fire_at"))
