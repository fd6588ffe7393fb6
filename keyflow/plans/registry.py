"""Plate-to-owner lookups against a registry file that is re-read whenever it changes.

Registry lines are updates ``plate SPACE name`` that overwrite and never delete.
Questions are plate lines from a socket feed. The as-of lookup answers each
question with the owner known when it arrived; the current lookup uses the
latest snapshot, which is written as a versioned table and shared with every
task when it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.times import seconds_between
from keyflow.operators.combine import lookup_asof, lookup_current, materialize
from keyflow.operators.ordered import hourly, previous_value
from keyflow.operators.records import parse_plate_queries, parse_registry_lines
from keyflow.plans.speed import readings, warnings_of
from keyflow.plans.traffic import sightings_in_order
from keyflow.session import work_dir
from keyflow.sinks.tables import latest_version, write_version
from keyflow.sources.tables import read_table

REGISTRY = "owner_lines"
QUERIES = "plate_queries"
# Answer for plates without an owner.
NOT_FOUND = "Name not found"
# Acknowledgement appended to each registry line on request ("loaded").
ACK_SUFFIX = " 加载完毕"


def registry_updates(spark: SparkSession, root: str) -> DataFrame:
    return parse_registry_lines(read_table(spark, root, REGISTRY))


def snapshot_of(updates: DataFrame) -> DataFrame:
    """One row per plate: the name of its latest update in arrival order, and when it came."""
    latest = F.max(F.struct("received_at", "line_id", "name")).alias("_last")
    return updates.groupBy("car_id").agg(latest).select(
        "car_id", F.col("_last.name").alias("name"), F.col("_last.received_at").alias("updated_at")
    )


def owner_registry_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current plate-to-owner map after all reloads of the registry."""
    return snapshot_of(registry_updates(spark, root))


def ownership_periods(updates: DataFrame) -> DataFrame:
    """``car_id, name, valid_from, valid_to``: who owned each plate when; the present owner has no ``valid_to``.

    ``updates`` has one row per plate and ``received_at``. Updates that only
    repeat the name are left out first, so what is windowed per plate is its
    changes of owner, however often the registry was read.
    """
    named = previous_value(updates, ["car_id"], ["received_at"], "name", "_before", hourly("received_at"))
    changes = named.where(~F.col("_before").eqNullSafe(F.col("name")))
    until = F.lead("received_at").over(Window.partitionBy("car_id").orderBy("received_at"))
    return changes.select("car_id", "name", F.col("received_at").alias("valid_from"), until.alias("valid_to"))


def apply_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The ownership ``history`` after further ``updates``, received later than those applied before.

    Past periods stay as they are; only each plate's open period goes on.
    Updates that were applied before change nothing.
    """
    is_open = F.col("valid_to").isNull()
    current = history.where(is_open).select("car_id", "name", F.col("valid_from").alias("received_at"))
    since = current.select("car_id", F.col("received_at").alias("_since"))
    later = F.col("_since").isNull() | (F.col("received_at") > F.col("_since"))
    fresh = updates.join(since, "car_id", "left").where(later).drop("_since")
    return history.where(~is_open).unionByName(ownership_periods(fresh.unionByName(current)))


def owner_registry_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every plate's owners with the time that each was registered, over all reloads of the registry.

    The history is kept as a versioned table at ``table``: each run applies the
    lines received since the last one and returns the new version.
    """
    target = table or work_dir(spark, "owner_history")
    history, version = latest_version(spark, target)
    latest = F.max_by("name", "line_id").alias("name")
    updates = registry_updates(spark, root).groupBy("car_id", "received_at").agg(latest)
    periods = ownership_periods(updates) if history is None else apply_updates(history, updates)
    return spark.read.parquet(write_version(periods, target, version + 1))


def snapshot_of_file(lines: DataFrame) -> DataFrame:
    """The map one read of the registry file gives: per plate, its last update in file order.

    ``lines`` is the file as read by the text reader (column ``value``); line
    order within the file decides between repeated plates.
    """
    numbered = lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("line"),
    )
    latest = F.max(F.struct("line_id", "name")).alias("_last")
    return (
        parse_registry_lines(numbered)
        .groupBy("car_id")
        .agg(latest)
        .select("car_id", F.col("_last.name").alias("name"))
    )


def acknowledgements(registry: DataFrame) -> DataFrame:
    """One acknowledgement per line of the registry file: the whole line and a suffix."""
    return registry.select("line_id", F.concat("line", F.lit(ACK_SUFFIX)).alias("ack"))


def owner_lookup_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each plate query answered with the owner known at the moment it arrived."""
    questions = parse_plate_queries(read_table(spark, root, QUERIES))
    answered = lookup_asof(
        questions,
        registry_updates(spark, root).select("car_id", "received_at", "line_id", "name"),
        key="car_id",
        fact_order=["received_at", "line_id"],
        update_order=["received_at", "line_id"],
        value="name",
        segment_of=hourly,
        default=NOT_FOUND,
    )
    return answered.select("line_id", "car_id", "name", "found")


def owner_lookup_current(spark: SparkSession, root: str, snapshot_dir: str | None = None) -> DataFrame:
    """Each plate query enriched from the current registry snapshot.

    The snapshot is written as a table (under ``snapshot_dir`` or a fresh
    folder in the shared checkpoint folder), and its stored size decides
    whether it is broadcast.
    """
    path = snapshot_dir or work_dir(spark, "owner_snapshot")
    snapshot, size = materialize(spark, owner_registry_snapshot(spark, root), path)
    questions = parse_plate_queries(read_table(spark, root, QUERIES))
    answered = lookup_current(questions, snapshot, size, key="car_id", value="name", default=NOT_FOUND)
    return answered.select("line_id", "car_id", "name", "found")


def unregistered_plates(spark: SparkSession, root: str) -> DataFrame:
    """Plates asked for but never registered, with how often and since when they were asked for.

    Questions are aggregated per plate before the anti-join, so only one row per
    plate crosses the join.
    """
    asked = (
        parse_plate_queries(read_table(spark, root, QUERIES))
        .where(F.col("car_id") != "")
        .groupBy("car_id")
        .agg(F.count(F.lit(1)).alias("queries"), F.min("received_at").alias("first_asked"))
    )
    registered = registry_updates(spark, root).select("car_id").distinct()
    return asked.join(registered, on="car_id", how="left_anti")


def speeding_owner_notices(spark: SparkSession, root: str) -> DataFrame:
    """Speeding warnings with the owner known when each warning fires."""
    warnings = warnings_of(readings(spark, root)).select("car_id", "fire_at")
    answered = lookup_asof(
        warnings.withColumn("_tie", F.lit(0).cast("bigint")),
        registry_updates(spark, root).select("car_id", "received_at", "line_id", "name"),
        key="car_id",
        fact_order=["fire_at", "_tie"],
        update_order=["received_at", "line_id"],
        value="name",
        segment_of=hourly,
        default=NOT_FOUND,
    )
    return answered.select("car_id", "fire_at", "name", "found")


def cloned_plate_sightings(spark: SparkSession, root: str, max_gap_seconds: int = 60) -> DataFrame:
    """Plates seen at two monitors too soon after each other for one car, with the registered owner."""
    gap = seconds_between("previous.event_time", "event_time")
    jumps = sightings_in_order(spark, root).where(
        (F.col("previous.monitor_id") != F.col("monitor_id")) & (gap <= max_gap_seconds)
    )
    owners = owner_registry_snapshot(spark, root).select("car_id", "name")
    return jumps.join(owners, "car_id", "left").select(
        "car_id",
        F.col("previous.monitor_id").alias("from_monitor"),
        F.col("previous.event_time").alias("from_time"),
        F.col("monitor_id").alias("to_monitor"),
        F.col("event_time").alias("to_time"),
        F.coalesce("name", F.lit(NOT_FOUND)).alias("owner"),
    )
