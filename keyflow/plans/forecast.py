"""Forecasts of traffic flow from what the monitors have counted so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import days_since_epoch
from keyflow.operators.combine import materialize
from keyflow.plans.traffic import passages
from keyflow.session import work_dir


def hourly_counts(learnt: DataFrame, day: str, history_days: int) -> DataFrame:
    """``monitor_id, hour, age, n``: passages per monitor, hour of day and days before ``day``.

    Monitors that were silent for longer keep a row without an age.
    """
    age = days_since_epoch(F.lit(day).cast("date")) - days_since_epoch("event_time")
    recent = F.when(age <= history_days, age)
    return learnt.groupBy("monitor_id", F.hour("event_time").alias("hour"), recent.alias("age")).agg(F.count(recent).alias("n"))


def monitor_flow_forecast(
    spark: SparkSession, root: str, day: str = "2024-04-07", history_days: int = 28, prior: float = 200.0
) -> DataFrame:
    """Expected passages of each monitor in each hour of ``day``, from passages that arrived before it.

    A monitor's mean daily flow is spread over the hours as its own passages
    were, blended with ``prior`` passages spread as those of all monitors, so
    quiet monitors follow the common daily curve. The whole forecast is scaled
    by how the same weekday compares with the other days.
    """
    midnight = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    known = (F.col("arrival") < midnight) & (F.col("event_time") < midnight)
    learnt = passages(spark, root, ["arrival", "monitor_id", "event_time"]).where(known)
    # At most one row per monitor, hour and day: small, and read several times.
    counts, _ = materialize(spark, hourly_counts(learnt, day, history_days), work_dir(spark, "hourly_counts"))

    by_day = counts.where(F.col("age").isNotNull()).groupBy("age").agg(F.sum("n").alias("n"))
    same_weekday = F.avg(F.when(F.col("age") % 7 == 0, F.col("n")))
    factor = by_day.agg(F.coalesce(same_weekday / F.avg("n"), F.lit(1.0))).first()[0]

    curve = counts.groupBy("hour").agg(F.sum("n").alias("of_all"))
    total = curve.agg(F.sum("of_all")).first()[0] or 1
    own = counts.groupBy("monitor_id", "hour").agg(F.sum("n").alias("own"))
    monitors = counts.groupBy("monitor_id").agg(F.sum("n").alias("seen"), F.max("age").alias("days"))
    rows = monitors.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    # The curve has 24 rows.
    joined = rows.join(F.broadcast(curve), "hour", "left").join(own, ["monitor_id", "hour"], "left")
    usual = F.coalesce("of_all", F.lit(0)) / F.lit(float(total))
    share = (F.coalesce("own", F.lit(0)) + F.lit(prior) * usual) / (F.col("seen") + F.lit(prior))
    daily = F.coalesce(F.col("seen") / F.col("days"), F.lit(0.0))
    return joined.select("monitor_id", "hour", (daily * share * F.lit(factor)).alias("expected"))
