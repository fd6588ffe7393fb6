"""Jobs that deliver totals to stores and topics and return what is stored there then.

Without a location given, each job writes to a fresh one under the shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.combine import materialize, without_match
from keyflow.operators.records import good_passages, parse_passage_lines
from keyflow.plans.exports import RECONCILE_SECONDS, passage_export_etl
from keyflow.plans.traffic import TOPIC, dedup_passages, monitor_minute_cells_of, passages
from keyflow.plans.words import lines, word_totals_of
from keyflow.session import work_dir
from keyflow.sinks.store import Connection, write_rows
from keyflow.sinks.tables import latest_version, merge_totals, upsert_table, write_version
from keyflow.sinks.topic import FolderTopic, TopicTarget, publish_batch, topic_records
from keyflow.sources.tables import read_table

EXISTING_COUNTS = "word_totals"
HASH_NAME = "wc"
WRITE_THROUGH_DB = 3
RECORDER_EXPORT = "recorder_lines"


def word_count_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """The word-count table after merging this input's word totals into it.

    The merged table is written as a new version of a folder table. The first
    version starts from the input's stored counts, each later one from the
    version before; merging the same input again yields the same table.
    """
    target = table_path or work_dir(spark, "word_counts")
    current, version = latest_version(spark, target)
    existing = read_table(spark, root, EXISTING_COUNTS) if current is None else current
    merged = merge_totals(existing.select("word", "count"), word_totals_of(lines(spark, root)), "word", "count")
    return spark.read.parquet(write_version(merged, target, version + 1))


def put_fields(
    rows: DataFrame, keys: list[str], table: str, connect: Callable[[], Connection] | None, *columns: str
) -> DataFrame:
    """The stored fields after writing ``rows``: a field's last write wins, all others stay.

    They are kept as a versioned table, written and committed by Spark. With
    ``connect``, the rows' ``columns`` then go from there to the external store.
    """
    spark = rows.sparkSession
    written, count = latest_version(spark, f"{table}/written")
    stored, version = latest_version(spark, f"{table}/fields")
    fields = spark.read.parquet(write_version(rows, f"{table}/written", count + 1))
    if connect:
        write_rows(fields.select(*columns), connect)
    before = written if stored is None else stored
    if before is None:
        return fields
    merged = fields.unionByName(before.join(fields, keys, "left_anti"))
    return spark.read.parquet(write_version(merged, f"{table}/fields", version + 1))


def word_count_hash(
    spark: SparkSession, root: str, table: str | None = None, connect: Callable[[], Connection] | None = None
) -> DataFrame:
    """Word totals written as fields of the hash ``wc``; returns the whole hash.

    ``connect`` opens connections that take rows ``(field, value)``, such as
    :class:`~keyflow.sinks.store.RedisHash`.
    """
    totals = word_totals_of(lines(spark, root))
    fields = totals.select(F.lit(HASH_NAME).alias("hash"), F.col("word").alias("field"), F.col("count").cast("string").alias("value"))
    return put_fields(fields, ["field"], table or work_dir(spark, "word_hash"), connect, "field", "value")


def word_count_write_through(
    spark: SparkSession,
    root: str,
    table: str | None = None,
    connect: Callable[[], Connection] | None = None,
    downstream: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Word totals stored under their own keys in database 3; returns the whole database.

    Once they are stored, ``downstream`` is given the written words (column
    ``word``). ``connect`` opens connections that take rows ``(key, value)``.
    """
    table = table or work_dir(spark, "word_keys")
    totals = word_totals_of(lines(spark, root))
    keys = totals.select(F.lit(WRITE_THROUGH_DB).alias("db"), F.col("word").alias("key"), F.col("count").cast("string").alias("value"))
    state = put_fields(keys, ["key"], table, connect, "key", "value")
    if downstream:
        downstream(latest_version(spark, f"{table}/written")[0].select(F.col("key").alias("word")))
    return state


def monitor_minute_cells(
    spark: SparkSession, root: str, table: str | None = None, connect: Callable[[], Connection] | None = None
) -> DataFrame:
    """Cumulative passage counts per monitor put as wide-column cells; returns all cells.

    ``connect`` opens connections that take rows ``(row_key, family, qualifier, value)``.
    """
    cells = monitor_minute_cells_of(read_table(spark, root, TOPIC)).withColumn("value", F.col("value").cast("long"))
    coordinates = ["row_key", "family", "qualifier"]
    return put_fields(cells, coordinates, table or work_dir(spark, "cells"), connect, *coordinates, "value")


PASSAGE_KEY = ["monitor_id", "car_id", "event_time", "speed"]


def upsert_distinct_passages(spark: SparkSession, root: str, table_path: str) -> DataFrame:
    """Distinct passages upserted into a table keyed by their four fields; replays change nothing."""
    distinct = dedup_passages(passages(spark, root, ["arrival", *PASSAGE_KEY]))
    return upsert_table(spark, distinct, table_path, PASSAGE_KEY, "first_arrival")


def topic_gap_backfill(
    spark: SparkSession,
    root: str,
    quarantine: str | None = None,
    target: TopicTarget | None = None,
    batch_id: int = 0,
) -> DataFrame:
    """Publishes the recorders' passages that the topic lost; returns ``line_id, out_line`` of each.

    The topic has a passage when it holds one of the same car at the same
    monitor within a few seconds, as recorder clocks differ. What is missing is
    written to a table first, so exactly the returned lines are published.
    ``batch_id`` numbers the backfills of one folder topic; a retry keeps its
    number. Lines that cannot be converted go to ``quarantine``.
    """
    base = work_dir(spark, "topic_gap_backfill")
    converted = passage_export_etl(spark, root, quarantine or f"{base}/quarantine", RECORDER_EXPORT)
    kept = parse_passage_lines(
        converted.groupBy("out_line").agg(F.min("line_id").alias("line_id")), keep=["line_id", "out_line"]
    )
    topic = good_passages(read_table(spark, root, TOPIC)).select("monitor_id", "car_id", "event_time")
    lost = without_match(kept, topic, ["monitor_id", "car_id"], "event_time", RECONCILE_SECONDS)
    missing, _ = materialize(spark, lost.select("line_id", "out_line"), f"{base}/missing")
    records = topic_records(missing, F.lit(None), "out_line")
    publish_batch(records, target or FolderTopic(f"{base}/topic", "passages"), batch_id)
    return missing
