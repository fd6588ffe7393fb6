"""The passage warehouse: every real passage once, from all sources that reported it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.combine import union_all
from keyflow.operators.records import parse_passage_lines
from keyflow.plans.delivery import RECORDER_EXPORT
from keyflow.plans.exports import EXPORT, passage_export_etl
from keyflow.plans.traffic import passage_parse, passages
from keyflow.session import work_dir
from keyflow.sinks.tables import latest_version, write_version
from keyflow.streaming.runner import attempt_path

# From the most trusted source to the least.
SOURCES = ("topic", "export", "recorder")
REPORT = ["source", "part", "number", "monitor_id", "car_id", "event_time", "speed"]


def passage_reports(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """Valid passages of all three sources; ``source`` (place in ``SOURCES``), ``part`` and ``number`` identify each.

    Records and lines that do not convert are written below ``quarantine``, with their reasons.
    """
    passage_parse(spark, root, f"{quarantine}/topic")
    topic = passages(spark, root).withColumnsRenamed({"partition": "part", "offset": "number"})
    reports = [topic.withColumn("source", F.lit(0)).select(REPORT)]
    for source, table in ((1, EXPORT), (2, RECORDER_EXPORT)):
        lines = passage_export_etl(spark, root, f"{quarantine}/{SOURCES[source]}", table)
        rows = parse_passage_lines(lines, keep=["line_id"]).withColumnRenamed("line_id", "number")
        reports.append(rows.withColumns({"source": F.lit(source), "part": F.lit(0)}).select(REPORT))
    return union_all(*reports)


def passages_of_reports(reports: DataFrame, max_gap_seconds: int = 5) -> DataFrame:
    """One row per passage with its best report and its number of reports per source.

    Reports of a car at a monitor belong together while each follows the one
    before within ``max_gap_seconds``. Equal reports are counted before the
    shuffle that puts passages together, so a passage reported over and over is
    a few rows there.
    """
    key = ["monitor_id", "car_id"]
    counted = reports.groupBy(*key, "event_time", "source", "speed").agg(F.count(F.lit(1)).alias("n"))
    # A row right at the end of a session still belongs to it.
    session = F.session_window("event_time", f"{max_gap_seconds} seconds")
    best = F.min(F.struct("source", "event_time", "speed")).alias("best")
    per_source = [
        F.sum(F.when(F.col("source") == n, F.col("n")).otherwise(0)).alias(f"{name}_reports") for n, name in enumerate(SOURCES)
    ]
    grouped = counted.groupBy(*key, session).agg(best, *per_source)
    return grouped.select(*key, "best.event_time", "best.speed", *[f"{name}_reports" for name in SOURCES])


def passage_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loads the reports of topic, camera export and recorder export; returns the table of passages.

    ``warehouse`` keeps the reports loaded so far, the passages made of them and
    what was put in quarantine. A load adds the reports that are new and makes
    the passages anew, since a late report can join two of them; without new
    reports the table stays as it is.
    """
    warehouse = warehouse or work_dir(spark, "passage_warehouse")
    _, loads = latest_version(spark, f"{warehouse}/reports")
    found = passage_reports(spark, root, attempt_path(f"{warehouse}/quarantine", loads + 1))
    if loads:
        known = spark.read.parquet(f"{warehouse}/reports").select("source", "part", "number")
        found = found.join(known, ["source", "part", "number"], "left_anti")
    added = spark.read.parquet(write_version(found, f"{warehouse}/reports", loads + 1))
    table, version = latest_version(spark, f"{warehouse}/passages")
    if table is not None and added.isEmpty():
        return table
    whole = passages_of_reports(spark.read.parquet(f"{warehouse}/reports").select(REPORT))
    return spark.read.parquet(write_version(whole, f"{warehouse}/passages", version + 1))
