"""Per-vehicle jobs over the speed-reading socket feed (``plate SPACE speed``).

Valid readings come from :func:`keyflow.operators.records.parse_speed_lines`
and are taken in arrival order ``(received_at, line_id)``. Running values are
computed per vehicle and arrival hour, then carried across hours, so a fleet
vehicle with readings everywhere does not become one long task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import is_integer_text
from keyflow.functions.times import epoch_millis_utc
from keyflow.operators.ordered import hourly, previous_value, running_total
from keyflow.operators.records import keep_rows, parse_speed_lines, valid
from keyflow.sources.tables import read_table

FEED = "speed_lines"
ARRIVAL = ["received_at", "line_id"]

# Speed above which a timer is armed, and the timer delays (seconds) of the
# owner notice and of the warning line.
SPEED_LIMIT = 100
NOTICE_DELAY_SECONDS = 5
WARNING_DELAY_SECONDS = 3
# Owner notice text around the plate: "Dear owner of plate <plate>, you were speeding".
NOTICE_PREFIX = "车牌号是"
NOTICE_SUFFIX = "的车主您好, 您超速了"
# Speed rise over the previous reading that raises an alert.
JUMP_THRESHOLD = 30


def speed_reading_parse(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every reading line parsed, with status ``ok``, ``bad_shape`` or ``bad_speed``."""
    parsed = parse_speed_lines(read_table(spark, root, FEED))
    if quarantine:
        parsed.where(F.col("status") != "ok").write.mode("errorifexists").parquet(quarantine)
    return parsed


def readings(spark: SparkSession, root: str) -> DataFrame:
    return valid(parse_speed_lines(read_table(spark, root, FEED)))


def speed_jumps(rows: DataFrame, threshold: int = JUMP_THRESHOLD) -> DataFrame:
    """Flag readings whose speed rose by more than ``threshold`` over the previous one.

    A previous speed of 0 means no history, so 0 then 80 raises nothing.
    """
    with_prev = previous_value(
        rows, ["car_id"], ARRIVAL, "speed", "prev", hourly("received_at"), default=F.lit(0).cast("bigint")
    )
    return jump_messages(with_prev, threshold)


def jump_messages(with_prev: DataFrame, threshold: int = JUMP_THRESHOLD) -> DataFrame:
    """``message``: an over-speed alert when ``speed - prev > threshold`` (and prev != 0), else the plate."""
    jump = (F.col("prev") != 0) & ((F.col("speed") - F.col("prev")) > threshold)
    alert = F.concat(F.lit("Over speed CarInfo("), F.col("car_id"), F.lit(","), F.col("speed").cast("string"), F.lit(")"))
    return with_prev.select(
        "line_id", "car_id", "speed", "prev", F.when(jump, alert).otherwise(F.col("car_id")).alias("message")
    )


def speed_jump_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per reading: an over-speed alert when the speed jumped, else the plate."""
    return speed_jumps(readings(spark, root))


def running_speed_total(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the vehicle's running total of speeds."""
    totals = running_total(readings(spark, root), ["car_id"], ARRIVAL, "speed", "total", hourly("received_at"))
    return totals.select("line_id", "car_id", "total")


def car_speed_totals_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("speed").alias("total")
    )


def car_speed_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final per-vehicle reading count and speed total."""
    return car_speed_totals_of(readings(spark, root))


def speeding_timers(rows: DataFrame, delay_seconds: int, limit: int = SPEED_LIMIT) -> DataFrame:
    """Timers armed by readings above ``limit``: one per distinct ``(car_id, fire_at)``.

    ``fire_at`` is the arrival time truncated to the millisecond plus the
    delay. Timers are never cancelled and equal timers of a car fire once.
    """
    truncated = _truncate_to_millis(F.col("received_at"))
    return (
        rows.where(F.col("speed") > limit)
        .select("car_id", F.timestamp_add("SECOND", F.lit(delay_seconds), truncated).alias("fire_at"))
        .dropDuplicates(["car_id", "fire_at"])
    )


def _truncate_to_millis(ts: Column) -> Column:
    """Drop the microseconds below one millisecond, staying ``timestamp_ntz``."""
    sub_milli = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts) % 1000
    return F.timestamp_add("MICROSECOND", -sub_milli, ts)


def notice_readings(lines: DataFrame) -> DataFrame:
    """Readings as the notice job parses them: single spaces, no trimming, int speed."""
    fields = F.split(F.col("line"), " ", -1)
    plate, speed = F.get(fields, 0), F.get(fields, 1)
    staged = lines.select(
        "line_id", "received_at", F.size(fields).alias("_n"), plate.alias("car_id"), speed.alias("_speed")
    )
    ok = (F.col("_n") >= 2) & (F.col("car_id") != "") & is_integer_text("_speed", bits=32)
    typed = staged.withColumn("speed", F.col("_speed").try_cast("bigint"))
    return keep_rows(typed, F.coalesce(ok, F.lit(False)), ["line_id", "received_at", "car_id", "speed"])


def speeding_notices(spark: SparkSession, root: str) -> DataFrame:
    """Owner notices five seconds after a vehicle is read above the limit."""
    timers = speeding_timers(notice_readings(read_table(spark, root, FEED)), NOTICE_DELAY_SECONDS)
    message = F.concat(F.lit(NOTICE_PREFIX), F.col("car_id"), F.lit(NOTICE_SUFFIX))
    return timers.select("car_id", "fire_at", message.alias("message"))


def warning_lines(timers: DataFrame) -> DataFrame:
    """``message`` of a fired warning timer: its time in epoch milliseconds and the plate."""
    message = F.concat(
        F.lit("warn ... time: "), epoch_millis_utc("fire_at").cast("string"), F.lit(" carId: "), F.col("car_id")
    )
    return timers.select("car_id", "fire_at", message.alias("message"))


def warnings_of(rows: DataFrame) -> DataFrame:
    return warning_lines(speeding_timers(rows, WARNING_DELAY_SECONDS))


def speeding_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Warning lines three seconds after a vehicle is read above the limit."""
    return warnings_of(readings(spark, root))
