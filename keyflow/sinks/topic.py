"""Publishing key/value records to a topic.

Records are shaped as UTF-8 ``key`` and ``value`` bytes. A :class:`KafkaTopic`
target writes them with Spark's Kafka sink (at-least-once: a replayed batch may
publish again, which is harmless when values are absolute totals). A
:class:`FolderTopic` keeps the same records as Parquet under a folder, one
sub-folder per batch, for pipelines without a broker and for checking results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.streaming.runner import attempt_path, read_batches


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FolderTopic:
    path: str
    topic: str


TopicTarget = KafkaTopic | FolderTopic


def topic_records(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """``key`` and ``value`` as UTF-8 bytes, ready for a topic."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(k.cast("string").cast("binary").alias("key"), v.cast("string").cast("binary").alias("value"))


def publish_batch(records: DataFrame, target: TopicTarget, batch_id: int) -> None:
    """Publish one batch of ``key, value`` records."""
    if isinstance(target, KafkaTopic):
        writer = records.write.format("kafka").option("kafka.bootstrap.servers", target.bootstrap_servers)
        for k, v in target.options.items():
            writer = writer.option(k, v)
        writer.option("topic", target.topic).save()
        return
    stamped = records.withColumn("topic", F.lit(target.topic))
    stamped.write.mode("errorifexists").parquet(attempt_path(target.path, batch_id))


def latest_values(spark: SparkSession, target: FolderTopic) -> DataFrame:
    """The latest published value per key of a folder topic, decoded as text."""
    rows = read_batches(spark, target.path).where(F.col("topic") == target.topic)
    latest = rows.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return latest.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
