"""Jobs over the integer feed: parsing, routing, running sums, iteration and sharding.

Valid numbers come from :func:`keyflow.operators.records.parse_number_lines`
and are taken in arrival order ``(received_at, line_id)``. Routing and sharding
jobs write each route or shard as an output of its own when given ``output``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import hours_since_epoch
from keyflow.operators.iterate import countdown_step, iterate_until, still_positive
from keyflow.operators.ordered import hourly, running_total
from keyflow.operators.records import parse_number_lines, valid
from keyflow.operators.routing import route, split_labels
from keyflow.operators.sharding import shard_by_key as place_by_key
from keyflow.operators.sharding import shard_rescale as rescale
from keyflow.operators.sharding import write_shards
from keyflow.sinks.files import kept_at, write_routes
from keyflow.sources.tables import read_table

FEED = "number_lines"
ARRIVAL = ["received_at", "line_id"]

# Score grades: below 60 fails, above 89 is excellent, the rest is the main route.
FAIL_BELOW = 60
EXCELLENT_ABOVE = 89
# Threshold routes: above 100 is main, 51..100 is "gt", the rest "lt".
MAIN_ABOVE = 100
GT_ABOVE = 50
DEFAULT_MAX_PASSES = 1000


def number_parse(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every line parsed: ``x`` and status ``ok``, or ``bad_number``."""
    parsed = parse_number_lines(read_table(spark, root, FEED))
    if quarantine:
        parsed.where(F.col("status") != "ok").write.mode("errorifexists").parquet(quarantine)
    return parsed


def numbers(spark: SparkSession, root: str) -> DataFrame:
    return valid(parse_number_lines(read_table(spark, root, FEED)))


def parity_split(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each number labelled ``even`` or ``odd``; select a label with ``select_label``."""
    even = F.pmod(F.col("x"), F.lit(2)) == 0
    labelled = split_labels(numbers(spark, root), {"even": even, "odd": ~even})
    return kept_at(labelled.select("line_id", "x", F.element_at("labels", 1).alias("label")), output, partial(write_routes, route="label"))


def grade_routes(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each score routed to Failed, Excellent or Main."""
    x = F.col("x")
    routed = route(numbers(spark, root), [("Failed", x < FAIL_BELOW), ("Excellent", x > EXCELLENT_ABOVE)], "Main")
    return kept_at(routed.select("line_id", "x", "route"), output, write_routes)


def threshold_routes(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Numbers above 100 to ``main``; side routes ``gt`` and ``lt`` get a suffix on their text."""
    x = F.col("x")
    routed = route(numbers(spark, root), [("main", x > MAIN_ABOVE), ("gt", x > GT_ABOVE)], "lt")
    decimal = x.cast("string")
    text = F.when(F.col("route") == "main", decimal).otherwise(F.concat(decimal, F.lit(" "), F.col("route")))
    return kept_at(routed.select("line_id", "route", text.alias("text")), output, write_routes)


def parity_running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running sum under the key ``x % 2`` (sign of x), one row per number, without overflow.

    There are only three keys, so the running sum is computed per key and
    arrival hour and carried across hours instead of in three tasks.
    """
    keyed = numbers(spark, root).withColumn("key", (F.col("x") % 2).cast("int"))
    summed = running_total(
        keyed, ["key"], ARRIVAL, F.col("x").cast("decimal(38,0)"), "running", hourly("received_at")
    )
    return summed.select("line_id", "key", F.col("running").cast("decimal(38,0)").alias("running"))


def countdown_iterate(spark: SparkSession, root: str, max_passes: int = DEFAULT_MAX_PASSES) -> DataFrame:
    """Each number fed back through a decrement step until it is no longer positive."""
    looped = iterate_until(numbers(spark, root).select("line_id", "x"), "x", countdown_step, still_positive, max_passes)
    return looped.select("line_id", "x", "result", "passes", "status")


def shard_rescale(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Numbers dealt into 2 shards in arrival order, each split into 2 without mixing."""
    placed = rescale(numbers(spark, root), 2, 2, ARRIVAL, hours_since_epoch("received_at"))
    return kept_at(placed.select("line_id", "x", "in_shard", "out_shard"), output, lambda df, path: write_shards(df, "out_shard", 4, path))


def shard_by_key(spark: SparkSession, root: str, n: int = 4, output: str | None = None) -> DataFrame:
    """Each number in shard ``x mod n`` (non-negative)."""
    placed = place_by_key(numbers(spark, root), "x", n).select("line_id", "x", "shard")
    return kept_at(placed, output, lambda df, path: write_shards(df, "shard", n, path))
