"""Camera export files: scanning the export folder and turning CSV lines into passages.

The export table holds one row per line of the export folder (``line_id,
file_name, line``). Hidden files (``.`` or ``_`` prefix) are never part of the
export; in-flight copies (``_COPYING_``) are skipped by the stream, which only
sees finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.combine import match_across_sources, union_all
from keyflow.operators.records import OK, convert_export_lines, export_files, parse_passage_lines, valid
from keyflow.operators.sharding import shard_balanced as deal
from keyflow.operators.sharding import shard_random as scatter
from keyflow.operators.sharding import write_shards
from keyflow.plans.traffic import TOPIC, passages
from keyflow.sinks.files import kept_at
from keyflow.sources.files import finished_file, visible_file
from keyflow.sources.tables import read_table

EXPORT = "camera_lines"


def export_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every visible export file, once, unchanged."""
    lines = read_table(spark, root, EXPORT)
    return lines.where(visible_file("file_name")).select("line_id", "file_name", "line")


def finished_export_lines(lines: DataFrame) -> DataFrame:
    """Lines of finished, visible files (what a folder stream delivers)."""
    return lines.where(finished_file("file_name")).select("line_id", "file_name", "line")


def passage_export_etl(spark: SparkSession, root: str, quarantine: str | None = None, table: str = EXPORT) -> DataFrame:
    """Converted export lines as ``monitor TAB plate TAB time TAB speed``, ready to publish.

    With ``quarantine`` set, lines that could not be converted (not headers)
    are written there with their ``line_id`` and reason.
    """
    converted = convert_export_lines(export_files(read_table(spark, root, table)))
    if quarantine:
        bad = converted.where((F.col("status") != OK) & (F.col("status") != "header"))
        bad.select("line_id", "status").write.mode("errorifexists").parquet(quarantine)
    return valid(converted).select("line_id", "out_line")


def passage_union(spark: SparkSession, root: str) -> DataFrame:
    """Passages from the export and from the topic as one stream of one shape; every row kept."""
    exported = parse_passage_lines(passage_export_etl(spark, root)).withColumn("source", F.lit("export"))
    topic = passages(spark, root, ["monitor_id", "car_id", "event_time", "speed"]).select("monitor_id", "car_id", "event_time", "speed").withColumn(
        "source", F.lit("topic")
    )
    return union_all(exported, topic).select("source", "monitor_id", "car_id", "event_time", "speed")


def shard_random(spark: SparkSession, root: str, n: int = 4, seed: int = 17, output: str | None = None) -> DataFrame:
    """Speed-reading lines scattered over ``n`` shards by a seeded hash of their id; ``output`` gets one part per shard."""
    lines = read_table(spark, root, "speed_lines").select("line_id")
    return kept_at(scatter(lines, n, ["line_id"], seed), output, lambda df, path: write_shards(df, "shard", n, path))


def shard_balanced(spark: SparkSession, root: str, n: int = 4, output: str | None = None) -> DataFrame:
    """Passage records dealt round-robin over ``n`` shards; sizes differ by at most one; ``output`` gets one part per shard."""
    records = read_table(spark, root, TOPIC).select("partition", "offset")
    dealt = deal(records, n, ["partition", "offset"], collapse_copies=True).select("partition", "offset", "shard")
    return kept_at(dealt, output, lambda df, path: write_shards(df, "shard", n, path))


# Largest event-time gap (seconds) between an export passage and the topic's copy of it.
RECONCILE_SECONDS = 5


def passage_source_reconcile(spark: SparkSession, root: str, tolerance_seconds: int = RECONCILE_SECONDS) -> DataFrame:
    """Which passages both sources saw: every export and topic passage with ``matched``.

    A passage is matched when the other source has a passage of the same car at
    the same monitor within ``tolerance_seconds`` of its event time. The
    unmatched rows are the gaps between the camera export and the topic.
    """
    exported = parse_passage_lines(passage_export_etl(spark, root)).withColumn("source", F.lit("export"))
    topic = passages(spark, root, ["monitor_id", "car_id", "event_time", "speed"]).select(
        F.lit("topic").alias("source"), "monitor_id", "car_id", "event_time", "speed"
    )
    both = union_all(exported.select("source", "monitor_id", "car_id", "event_time", "speed"), topic)
    return match_across_sources(both, "source", ["car_id", "monitor_id"], "event_time", tolerance_seconds)
