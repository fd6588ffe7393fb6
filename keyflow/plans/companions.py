"""Vehicles that travel together: pairs that keep meeting at different monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import seconds_since_epoch, time_of_seconds
from keyflow.operators.meetings import keep_meeting
from keyflow.operators.records import good_passages
from keyflow.plans.traffic import TOPIC
from keyflow.sources.tables import read_table


def companion_vehicles(
    spark: SparkSession, root: str, max_gap_seconds: int = 300, min_monitors: int = 3
) -> DataFrame:
    """Pairs of plates that met at ``min_monitors`` or more different monitors, and when they first and last did.

    Cars that passed fewer monitors than that have no companions and are left
    out before anything is paired.
    """
    records = read_table(spark, root, TOPIC)
    seen = good_passages(records).select(
        F.col("car_id").alias("key"), F.col("monitor_id").alias("place"), seconds_since_epoch("event_time").alias("at")
    )
    pairs = keep_meeting(seen, records.count(), max_gap_seconds, min_monitors)
    return pairs.select(
        F.col("a").alias("car_a"), F.col("b").alias("car_b"), F.col("places").alias("monitors"),
        time_of_seconds("first").alias("first_met"), time_of_seconds("last").alias("last_met"),
    )
