"""Stream forms of the jobs: the same operators on ``readStream`` sources, with checkpoints.

Each job processes what is available, delivers changed keys per micro-batch
(update mode) and stops; run it again with the same ``checkpoint`` and
``output`` to continue after a stop or a crash without counting anything twice.
Without them, a fresh folder under the shared checkpoint folder is used. The
result is the latest delivered row per key, read back from ``output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import tokens_on_space, tokens_on_whitespace
from keyflow.functions.times import minute_text
from keyflow.operators.ordered import hourly
from keyflow.operators.records import good_passages, parse_passages, valid
from keyflow.operators.routes import join_segments, segment_routes
from keyflow.plans.exports import EXPORT, finished_export_lines
from keyflow.plans.traffic import EVENT_ORDER, TOPIC, minute_flow_of, monitor_flow_of
from keyflow.plans.words import FEED as TEXT_FEED
from keyflow.session import work_dir
from keyflow.sinks.files import number_files
from keyflow.sinks.topic import FolderTopic, TopicTarget, latest_values, publish_batch, topic_records
from keyflow.sources.tables import stream_table
from keyflow.sources.topic import decode_records, distinct_records
from keyflow.streaming.runner import (
    await_end,
    batch_folder_writer,
    delivered,
    latest_per_key,
    run_until_caught_up,
)
from keyflow.streaming.state import FirstArrivals, use_rocksdb_state


def _paths(spark: SparkSession, name: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    base = None if checkpoint and output else work_dir(spark, name)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/output"


def stream_passages(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid passages of the topic as a stream, one per broker position; all seen positions stay in state."""
    return distinct_records(valid(parse_passages(stream_table(spark, root, TOPIC, max_files_per_trigger))))


def first_arrivals(records: DataFrame, block: int = 100_000) -> DataFrame:
    """Each broker position of a stream once, however late a copy comes.

    Seen offsets are kept as ranges per ``block`` offsets of a topic partition:
    one small row of state for each block without gaps. Blocks of a partition
    are independent, so a backlog of one partition spreads over many tasks.
    """
    use_rocksdb_state(records.sparkSession)
    keyed = records.withColumn("_block", F.floor(F.col("offset") / block))
    grouped = keyed.groupBy("topic", "partition", "_block")
    return grouped.transformWithStateInPandas(FirstArrivals(records.columns), records.schema, "Append", "None")


def passage_topic_decode_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each topic record once across restarts, decoded; returns everything delivered so far."""
    checkpoint, output = _paths(spark, "passage_topic_decode", checkpoint, output)
    stream = decode_records(first_arrivals(stream_table(spark, root, TOPIC, max_files_per_trigger)))
    run_until_caught_up(stream, batch_folder_writer(output), checkpoint, output_mode="append")
    return delivered(spark, output).drop("batch_id")


def monitor_flow_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running passages per monitor, delivered as updated totals each trigger."""
    checkpoint, output = _paths(spark, "monitor_flow_stream", checkpoint, output)
    counts = monitor_flow_of(stream_passages(spark, root, max_files_per_trigger))
    run_until_caught_up(counts, batch_folder_writer(output), checkpoint)
    return latest_per_key(spark, output, ["monitor_id"], ["passages"])


def minute_flow_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Passages per event-time minute as a stream; late passages update their old minute."""
    checkpoint, output = _paths(spark, "minute_flow_stream", checkpoint, output)
    counts = minute_flow_of(stream_passages(spark, root, max_files_per_trigger))
    run_until_caught_up(counts, batch_folder_writer(output), checkpoint)
    return latest_per_key(spark, output, ["minute"], ["passages"])


def vehicle_route_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every vehicle's event-time route, kept up to date from the topic.

    State is a list of passages per vehicle and event-time hour. A trigger
    rewrites and delivers only the hours that its passages fall into, so its
    work does not grow with how long a vehicle has been on the road. Copies of a
    record meet in their hour and count once.
    """
    checkpoint, output = _paths(spark, "vehicle_route_stream", checkpoint, output)
    points = good_passages(stream_table(spark, root, TOPIC, max_files_per_trigger))
    hours = segment_routes(
        points, ["car_id"], EVENT_ORDER, "monitor_id", hourly("event_time"), segment_name="hour", collapse_copies=True
    )
    run_until_caught_up(hours, batch_folder_writer(output), checkpoint)
    return join_segments(latest_per_key(spark, output, ["car_id", "hour"], ["route", "points"]), ["car_id"], "hour")


def resumable_word_count(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Single-space word count over the text stream that keeps its totals across restarts."""
    checkpoint, output = _paths(spark, "resumable_word_count", checkpoint, output)
    words = stream_table(spark, root, TEXT_FEED, max_files_per_trigger).select(F.explode(tokens_on_space("line")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_until_caught_up(counts, batch_folder_writer(output), checkpoint)
    return latest_per_key(spark, output, ["word"], ["count"])


def word_count_topic(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    target: TopicTarget | None = None,
) -> DataFrame:
    """Running word totals published to a topic: key = word, value = total as text.

    Totals are absolute, so a replayed micro-batch republishes the same values
    and the latest record per key is always the total. The returned rows are
    the latest value per key read back from the topic folder.
    """
    if target is None:
        base = work_dir(spark, "word_count_topic")
        checkpoint = checkpoint or f"{base}/checkpoint"
        target = FolderTopic(f"{base}/topic", "word-counts")
    checkpoint = checkpoint or work_dir(spark, "word_count_topic_checkpoint")
    words = stream_table(spark, root, TEXT_FEED).select(F.explode(tokens_on_whitespace("line")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        publish_batch(topic_records(batch, "word", F.col("count").cast("string")), target, batch_id)

    run_until_caught_up(counts, deliver, checkpoint)
    return latest_values(spark, target)


def export_line_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each line of each finished export file once, across restarts."""
    checkpoint, output = _paths(spark, "export_line_stream", checkpoint, output)
    lines = finished_export_lines(stream_table(spark, root, EXPORT, max_files_per_trigger))
    run_until_caught_up(lines, batch_folder_writer(output), checkpoint, output_mode="append")
    return delivered(spark, output).select("line_id", "file_name", "line")


def rolling_passage_files(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_file_bytes: int = 256 << 20,
    roll_seconds: int | None = None,
    max_trigger_bytes: int = 64 << 30,
) -> DataFrame:
    """Topic values written as UTF-8 lines into one folder per publish hour, read back.

    A file ends when the next line would take it beyond ``max_file_bytes``, and
    at the end of its micro-batch. Micro-batches take at most
    ``max_trigger_bytes`` of input, which should be what the cluster writes
    within the time that a file may cover; ``roll_seconds`` starts one that
    often, otherwise they follow each other at once. Either way the job returns
    when all input is written. Readers see finished files only, and a restart
    neither loses nor repeats lines.
    """
    checkpoint, output = _paths(spark, "rolling_passage_files", checkpoint, output)
    topic = stream_table(spark, root, TOPIC, max_bytes_per_trigger=max_trigger_bytes)
    records = distinct_records(topic).where(F.col("value").isNotNull())
    lines = records.select(
        F.replace(F.substring(minute_text("timestamp"), 1, 13), F.lit(" "), F.lit("--")).alias("bucket"),
        F.col("value").cast("string").alias("value"),
    )
    writer = (
        number_files(lines, "bucket", "value", max_file_bytes)
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .partitionBy("bucket", "file")
    )
    if roll_seconds:
        query = writer.trigger(processingTime=f"{roll_seconds} seconds").start(output)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        await_end(writer.trigger(availableNow=True).start(output))
    return read_rolled_files(spark, output)


def read_rolled_files(spark: SparkSession, path: str) -> DataFrame:
    """``bucket, line`` from the committed files of a rolling text folder."""
    rows = spark.read.schema("value string, bucket string, file string").option("lineSep", "\n").text(path)
    return rows.select("bucket", F.col("value").alias("line"))
