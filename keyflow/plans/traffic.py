"""Road-traffic jobs over the passage topic (``monitor TAB plate TAB time TAB speed``).

Valid passages are the records that parse, one per broker position; re-sent
passages (same text at a new offset) count again. Arrival order is
``(arrival, partition, offset)``; event order is ``event_time`` with arrival as
the tie-breaker. Order-dependent jobs split each vehicle into event-time hours
so that fleet vehicles seen everywhere do not land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import strip_chars
from keyflow.functions.times import minute_text, seconds_between, seconds_since_epoch, truncate_ntz
from keyflow.operators.aggregates import count_by, distinct_count_estimate, top_k
from keyflow.operators.combine import materialize
from keyflow.operators.ordered import daily, first_occurrence, hourly, last_known, previous_value, running_aggregates
from keyflow.operators.records import good_passages, parse_passages, rejects, valid_passages
from keyflow.operators.routes import drop_adjacent_copies, full_routes, route_prefixes, segment_routes, transitions
from keyflow.session import work_dir
from keyflow.sources.tables import read_table
from keyflow.sources.topic import decode_records, distinct_records

TOPIC = "passage_records"
ARRIVAL = ["arrival", "partition", "offset"]
EVENT_ORDER = ["event_time", *ARRIVAL]
ROUTE_COLUMNS = ["arrival", "car_id", "monitor_id", "event_time"]
SIGHTING = ["event_time", "monitor_id"]


def passages(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Valid passages of the passage topic under ``root`` (optionally only ``columns``)."""
    return valid_passages(read_table(spark, root, TOPIC), columns)


# --- record level -------------------------------------------------------------


def passage_topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each topic record once, with key and value decoded as UTF-8 and its broker position."""
    return decode_records(distinct_records(read_table(spark, root, TOPIC)))


def passage_parse(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every record once, parsed, with status ``ok`` or the first failing check.

    With ``quarantine`` set, rejected records and their reasons are also
    written there as Parquet.
    """
    parsed = distinct_records(parse_passages(read_table(spark, root, TOPIC)))
    if quarantine:
        rejects(parsed).write.mode("errorifexists").parquet(quarantine)
    return parsed


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Records per publish day and validation status."""
    return count_by(parsed, [F.to_date("arrival").alias("day"), "status"], "records")


def passage_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Feed quality: records per publish day and status."""
    return reject_summary(distinct_records(parse_passages(read_table(spark, root, TOPIC))))


def dedup_passages(valid: DataFrame) -> DataFrame:
    """One row per distinct passage text with its first arrival and number of copies."""
    first = F.min(F.struct(*ARRIVAL)).alias("_first")
    return (
        valid.groupBy("monitor_id", "car_id", "event_time", "speed")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(
            "monitor_id",
            "car_id",
            "event_time",
            "speed",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            F.col("_first.arrival").alias("first_arrival"),
            "copies",
        )
    )


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent and doubly exported passages collapsed, keeping the first arrival."""
    return dedup_passages(passages(spark, root, ["arrival", "monitor_id", "car_id", "event_time", "speed"]))


# --- flow counts --------------------------------------------------------------


def monitor_flow_of(valid: DataFrame) -> DataFrame:
    return count_by(valid, ["monitor_id"], "passages")


def monitor_flow(spark: SparkSession, root: str) -> DataFrame:
    """Passages per monitor over the whole topic (passages, not distinct cars)."""
    return monitor_flow_of(passages(spark, root, ["monitor_id"]))


def minute_flow_of(valid: DataFrame) -> DataFrame:
    return count_by(valid, [minute_text("event_time").alias("minute")], "passages")


def minute_flow(spark: SparkSession, root: str) -> DataFrame:
    """Passages per event-time minute over all monitors; late passages count in their minute."""
    return minute_flow_of(passages(spark, root, ["event_time"]))


def monitor_minute_flow_of(valid: DataFrame) -> DataFrame:
    return count_by(valid, ["monitor_id", truncate_ntz("event_time", "minute").alias("minute_start")], "passages")


def monitor_live_stats(spark: SparkSession, root: str) -> DataFrame:
    """After each passage: its monitor's mean and top speed and number of different vehicles so far.

    All values are exact. A vehicle counts with its first passage at the
    monitor, so the number of vehicles is a running sum like the others.
    """
    rows = passages(spark, root, [*ARRIVAL, "monitor_id", "car_id", "speed"])
    marked = first_occurrence(rows, ["monitor_id", "car_id"], ARRIVAL, "new_car").drop("car_id")
    stats = running_aggregates(
        marked, ["monitor_id"], ARRIVAL, hourly("arrival"),
        sums={"total": "speed", "passages": F.lit(1).cast("long"), "cars": "new_car"}, maxima={"max_speed": "speed"},
    )
    mean = (F.col("total") / F.col("passages")).alias("mean_speed")
    return stats.select("partition", "offset", "monitor_id", mean, "max_speed", F.col("cars").cast("double").alias("cars"))


def monitor_minute_flow(spark: SparkSession, root: str) -> DataFrame:
    """Passages per monitor per event-time minute."""
    return monitor_minute_flow_of(passages(spark, root, ["monitor_id", "event_time"]))


def top_monitors_by_flow(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest monitors, ties by monitor id."""
    ranked = top_k(monitor_flow(spark, root), k, [F.col("passages").desc(), F.col("monitor_id").asc()])
    return ranked.select("rank", "monitor_id", "passages")


def approx_distinct_cars_per_monitor(spark: SparkSession, root: str, precision: int = 14) -> DataFrame:
    """Estimated distinct plates per monitor, from HyperLogLog sketches of ``2**precision`` registers.

    Copies of a record cannot raise a distinct count, so broker copies need no
    de-duplication here.
    """
    valid = good_passages(read_table(spark, root, TOPIC)).select("monitor_id", "car_id")
    return distinct_count_estimate(valid, "monitor_id", "car_id", precision, out="cars")


def approx_speed_quantiles_per_monitor(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th-percentile speed per monitor (rank error about 1/accuracy).

    Monitors with fewer than ``accuracy`` passages get exact lower quantiles.
    """
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return (
        passages(spark, root, ["monitor_id", "speed"])
        .groupBy("monitor_id")
        .agg(q.alias("_q"))
        .select("monitor_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def monitor_minute_cells_of(records: DataFrame) -> DataFrame:
    """Cumulative record count per monitor as wide-column cells, one per publish minute.

    Only the monitor field is read; records with a null value or an empty
    monitor are skipped. The running sum runs over one row per (monitor,
    minute), after the per-minute counts have been aggregated.
    """
    monitor = strip_chars(F.get(F.split(F.col("value").cast("string"), "\t", -1), 0), " ")
    per_minute = count_by(
        distinct_records(
            records.where(F.col("value").isNotNull()).select(
                "partition", "offset", monitor.alias("row_key"), F.translate(minute_text("timestamp"), "- :", "").alias("qualifier")
            ),
            ["row_key", "qualifier"],
        ).where(F.col("row_key") != ""),
        ["row_key", "qualifier"],
        "_n",
    )
    upto = Window.partitionBy("row_key").orderBy("qualifier").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.select(
        "row_key",
        F.lit("count").alias("family"),
        "qualifier",
        F.sum("_n").over(upto).alias("value"),
    )


# --- per-vehicle order ----------------------------------------------------------


def car_last_position(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's latest passage by event time (ties: latest arrival), and its passage count."""
    latest = F.max(F.struct(*EVENT_ORDER, "monitor_id", "speed")).alias("_last")
    return (
        passages(spark, root, ["arrival", "monitor_id", "car_id", "event_time", "speed"])
        .groupBy("car_id")
        .agg(latest, F.count(F.lit(1)).alias("passages"))
        .select(
            "car_id",
            F.col("_last.monitor_id").alias("monitor_id"),
            F.col("_last.event_time").alias("event_time"),
            F.col("_last.speed").alias("speed"),
            "passages",
        )
    )


def vehicle_routes_of(valid: DataFrame, collapse_copies: bool = False) -> DataFrame:
    return full_routes(
        valid, ["car_id"], EVENT_ORDER, "monitor_id", hourly("event_time"), collapse_copies=collapse_copies
    )


def good_route_points(spark: SparkSession, root: str) -> DataFrame:
    """Parsed passages with broker copies still present; the route jobs collapse them per vehicle."""
    return good_passages(read_table(spark, root, TOPIC)).select("partition", "offset", *ROUTE_COLUMNS)


def vehicle_routes(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle's whole route: monitors in event-time order, each followed by a TAB.

    Broker copies are identical rows; they meet in their vehicle's hour group
    and count once there, so no separate de-duplicating shuffle runs.
    """
    return vehicle_routes_of(good_route_points(spark, root), collapse_copies=True)


def vehicle_routes_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's route within each tumbling event-time hour."""
    routes = segment_routes(
        good_route_points(spark, root),
        ["car_id"],
        EVENT_ORDER,
        "monitor_id",
        truncate_ntz("event_time", "hour"),
        segment_name="window_start",
        collapse_copies=True,
    )
    return routes.select("car_id", "window_start", "route", "points")


def vehicle_route_updates(spark: SparkSession, root: str) -> DataFrame:
    """After each passage (in arrival order), the vehicle's route so far sorted by event time.

    Busy vehicles are dealt over tasks by arrival day (days rather than hours:
    every day's task reads the earlier passages too, so fewer cost less).
    """
    updates = route_prefixes(
        good_route_points(spark, root),
        ["car_id"],
        ARRIVAL,
        EVENT_ORDER,
        "monitor_id",
        collapse_copies=True,
        segment=daily("arrival"),
    )
    return updates.select("partition", "offset", "car_id", "route")


def car_monitor_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often vehicles go from one monitor directly to the next, in event-time order."""
    pairs = transitions(
        good_route_points(spark, root), ["car_id"], EVENT_ORDER, "monitor_id", hourly("event_time"),
        collapse_copies=True,
    )
    return pairs.select(
        F.col("from_label").alias("from_monitor"), F.col("to_label").alias("to_monitor"), "n"
    )


def sightings_in_order(spark: SparkSession, root: str) -> DataFrame:
    """``car_id, event_time, monitor_id, hour, sighting, previous``: each car's distinct sightings in event-time order.

    ``previous`` is the sighting (time and monitor) before this one. Copies and
    re-sent passages sort next to each other and count once.
    """
    points = good_passages(read_table(spark, root, TOPIC)).select("car_id", *SIGHTING).withColumn("hour", hourly("event_time"))
    distinct = drop_adjacent_copies(points, ["car_id", "hour"], SIGHTING).withColumn("sighting", F.struct(*SIGHTING))
    return previous_value(distinct, ["car_id"], SIGHTING, "sighting", "previous", F.col("hour"))


def trip_origin_destination(spark: SparkSession, root: str, max_pause_minutes: int = 30) -> DataFrame:
    """Trips between each origin and destination monitor, and their mean duration.

    A pause longer than ``max_pause_minutes`` between two sightings of a car
    ends its trip; a single sighting is no trip.
    """
    pause = seconds_between("previous.event_time", "event_time")
    starts = F.col("previous").isNull() | (pause > max_pause_minutes * 60)
    marked = sightings_in_order(spark, root).withColumn("_start", F.when(starts, F.col("sighting"))).drop("previous")
    # Written once, as the trips below read it twice.
    marked, _ = materialize(spark, marked, work_dir(spark, "sightings"))
    trips = (
        last_known(marked, ["car_id"], SIGHTING, "_start", "first", F.col("hour"))
        .groupBy("car_id", "first")
        .agg(F.max("sighting").alias("last"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return trips.groupBy(F.col("first.monitor_id").alias("origin"), F.col("last.monitor_id").alias("destination")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(seconds_since_epoch("last.event_time") - seconds_since_epoch("first.event_time")).alias("mean_seconds"),
    )
