"""Broker topics as DataFrames of Spark's Kafka record shape.

Records have ``key binary, value binary, topic string, partition int,
offset bigint, timestamp, timestampType int``. The same operators run on a live
Kafka source and on exported topic files (see :mod:`keyflow.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROKER_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Consume ``topic`` with Spark's Kafka source (needs the Kafka connector on the classpath).

    Offsets are tracked by the streaming checkpoint, so a restarted query resumes
    after the last committed batch.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per broker position: copies with equal ``(partition, offset)`` collapse.

    Copies of a position are whole-row copies, so any one of them may stay.
    In batch, rows are grouped on all their columns (or on ``partition``,
    ``offset`` and ``columns`` only), a hash aggregate on keys only, cheaper
    than keeping the first value of every other column. On a stream the seen
    positions are kept in state.
    """
    if columns is None:
        if df.isStreaming:
            return df.dropDuplicates(["partition", "offset"])
        # Copies are whole-row copies, so grouping on every column (a hash
        # aggregate on keys only) keeps one of each.
        return df.distinct()
    keep = ["partition", "offset", *[c for c in columns if c not in ("partition", "offset")]]
    return df.select(*keep).distinct()


def decode_records(df: DataFrame) -> DataFrame:
    """Key and value as UTF-8 strings, unchanged; null stays null."""
    return df.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )
