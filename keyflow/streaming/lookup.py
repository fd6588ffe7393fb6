"""Live owner lookups: plate queries answered while the registry keeps changing.

Registry lines and queries form one stream. The plate-to-owner map and the
queries asked so far are keyed state, so an update that arrives late corrects
the answers that it affects; the last answer delivered counts. Every registry
line is acknowledged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.times import seconds_between
from keyflow.operators.records import parse_plate_queries, parse_registry_lines
from keyflow.plans.registry import ACK_SUFFIX, NOT_FOUND, QUERIES, REGISTRY
from keyflow.session import work_dir
from keyflow.sources.tables import stream_table
from keyflow.streaming.runner import batch_folder_writer, delivered, run_until_caught_up
from keyflow.streaming.state import CorrectedLookup, use_rocksdb_state

ANSWER = "key string, share int, number long, line_id long, revision long, value string"
# Tasks over which the queries for one plate are spread; each keeps the plate's updates.
SHARES = 4
# Plates are handled in this many bunches; a bunch and share is the smallest piece of work for a task.
BUNCHES = 2048


def owner_answers(queries: DataFrame, registry: DataFrame, shares: int = SHARES) -> DataFrame:
    """Answers and acknowledgements as they come up; both inputs are streams of ``line_id, received_at, line``."""
    use_rocksdb_state(queries.sparkSession)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    at = (seconds_between(epoch, "received_at") * 1_000_000).cast("long").alias("at")
    updates = parse_registry_lines(registry).select(
        F.col("car_id").alias("key"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), at, "line_id", F.col("name").alias("value"),
    )
    share = F.pmod(F.xxhash64("line_id"), F.lit(shares)).cast("int").alias("share")
    questions = parse_plate_queries(queries).select(F.col("car_id").alias("key"), share, at, "line_id", F.lit(None).cast("string").alias("value"))
    bunch = F.pmod(F.xxhash64("key"), F.lit(BUNCHES)).cast("int")
    rows = updates.unionByName(questions).withColumn("bunch", bunch)
    answers = rows.groupBy("bunch", "share").transformWithState(CorrectedLookup(), ANSWER, "Append", "None")
    loaded = registry.select(
        F.lit("registry").alias("input"), "line_id",
        F.concat(F.regexp_replace("line", "\r\\z", ""), F.lit(ACK_SUFFIX)).alias("message"),
    )
    answered = answers.select(
        F.lit("query").alias("input"), "line_id", F.coalesce("value", F.lit(NOT_FOUND)).alias("message"),
        F.col("key").alias("car_id"), "share", "number", "revision",
    )
    return answered.unionByName(loaded, allowMissingColumns=True)


def start_owner_lookup(
    queries: DataFrame, registry: DataFrame, checkpoint: str, output: str, trigger_seconds: int = 1
) -> StreamingQuery:
    """Answers queries without end; read the answers so far with :func:`last_answers`."""
    writer = owner_answers(queries, registry).writeStream.foreachBatch(batch_folder_writer(output))
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=f"{trigger_seconds} seconds").start()


def last_answers(spark: SparkSession, output: str) -> DataFrame:
    """``input, line_id, car_id, message``: the last answer to each query and all acknowledgements."""
    rows = delivered(spark, output)
    last = F.max_by(F.struct("line_id", "message"), "revision").alias("last")
    answers = rows.where("input = 'query'").groupBy("input", "car_id", "share", "number").agg(last)
    return answers.select("input", "last.line_id", "car_id", "last.message").unionByName(
        rows.where("input = 'registry'").select("input", "line_id", "car_id", "message")
    )


def owner_lookup_asof_stream(
    spark: SparkSession, root: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Plate queries answered with the owner known when each arrived, and every registry line acknowledged.

    Processes what both feeds hold and stops; the next run with the same
    ``checkpoint`` and ``output`` goes on from there.
    """
    base = None if checkpoint and output else work_dir(spark, "owner_lookup_asof_stream")
    checkpoint, output = checkpoint or f"{base}/checkpoint", output or f"{base}/output"
    answers = owner_answers(stream_table(spark, root, QUERIES), stream_table(spark, root, REGISTRY))
    run_until_caught_up(answers, batch_folder_writer(output), checkpoint, output_mode="append")
    return last_answers(spark, output)
