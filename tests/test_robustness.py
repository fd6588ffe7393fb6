"""Dirty records, time zones, hot keys and repeated deliveries that must not change results."""

from __future__ import annotations

import os
import time

from keyflow.functions.text import is_integer_text
from keyflow.functions.times import (
    epoch_millis_utc,
    hours_since_epoch,
    parse_datetime_text,
    seconds_between,
    seconds_since_epoch,
)
from keyflow.plans import delivery, registry, traffic
from keyflow.plans.words import lines, word_totals_of
from keyflow.streaming.runner import delivered
from tests.conftest import data_root


def test_a_final_line_break_is_no_part_of_numbers_and_times(spark):
    df = spark.createDataFrame([("72\n", "2024-03-31 02:30:00\n"), ("105\r", "2024-03-31 02:30:00")], "n string, t string")
    rows = df.select(is_integer_text("n").alias("n"), parse_datetime_text("t").isNotNull().alias("t")).collect()
    assert [tuple(r) for r in rows] == [(False, False), (False, True)]


def test_minute_flow_is_the_same_in_every_session_zone(spark):
    root = data_root("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            cells = traffic.monitor_minute_cells_of(spark.read.parquet(f"{root}/passage_records.parquet"))
            results.append((sorted(traffic.minute_flow(spark, root).collect()), sorted(cells.collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]


def test_elapsed_times_are_the_same_in_every_session_zone(spark):
    # Berlin clocks skip the hour after 02:00 on this day.
    df = spark.sql("SELECT timestamp_ntz'2024-03-31 01:59:59.75' AS a, timestamp_ntz'2024-03-31 02:30:00.0009' AS b")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(
                seconds_between("a", "b").cast("double"), epoch_millis_utc("b"), seconds_since_epoch("b"), hours_since_epoch("b")
            ).first()
            assert tuple(row) == (1800.2509, 1711852200000, 1711852200, 475514)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_half_written_attempts_are_ignored(spark, scratch):
    for attempt, value in (("b", 1), ("a", 2)):
        spark.createDataFrame([(value,)], "x int").write.parquet(f"{scratch}/batch_id=0/attempt={attempt}")
    os.remove(f"{scratch}/batch_id=0/attempt=a/_SUCCESS")
    assert [r.x for r in delivered(spark, scratch).collect()] == [1]


def test_a_second_merge_keeps_the_words_of_the_first(spark, scratch):
    table = os.path.join(scratch, "table")
    first = {r.word for r in delivery.word_count_upsert(spark, data_root("odd"), table).collect()}
    second = delivery.word_count_upsert(spark, data_root("sf0.001"), table)
    totals = {r.word: r["count"] for r in word_totals_of(lines(spark, data_root("sf0.001"))).collect()}
    rows = second.collect()
    assert {r.word for r in rows} == first | totals.keys()
    assert all(r["count"] == totals[r.word] for r in rows if r.word in totals)


def test_acknowledgements_repeat_the_whole_line(spark):
    made = spark.createDataFrame([(1, "京A00001 Ann Lee"), (2, "")], "line_id long, line string")  # invented registry lines
    assert [r.ack for r in registry.acknowledgements(made).orderBy("line_id").collect()] == ["京A00001 Ann Lee 加载完毕", " 加载完毕"]
