"""Physical plan checks for the batch jobs.

The batch paths stay in the JVM (no Python evaluation except where iteration
or a store client is the job), move data to a single partition only for tables
with a small bound, and read only the columns they use.
"""

from __future__ import annotations

import re

import pytest

from keyflow.plans import clicks, exports, numbers, registry, speed, traffic, words
from tests.conftest import data_root

BATCH_JOBS = {
    "passage_topic_decode": traffic.passage_topic_decode,
    "passage_parse": traffic.passage_parse,
    "passage_reject_summary": traffic.passage_reject_summary,
    "passage_dedup": traffic.passage_dedup,
    "monitor_flow": traffic.monitor_flow,
    "minute_flow": traffic.minute_flow,
    "monitor_minute_flow": traffic.monitor_minute_flow,
    "top_monitors_by_flow": traffic.top_monitors_by_flow,
    "approx_distinct_cars_per_monitor": traffic.approx_distinct_cars_per_monitor,
    "approx_speed_quantiles_per_monitor": traffic.approx_speed_quantiles_per_monitor,
    "car_last_position": traffic.car_last_position,
    "vehicle_routes": traffic.vehicle_routes,
    "vehicle_routes_windowed": traffic.vehicle_routes_windowed,
    "vehicle_route_updates": traffic.vehicle_route_updates,
    "car_monitor_transitions": traffic.car_monitor_transitions,
    "speed_jump_alerts": speed.speed_jump_alerts,
    "running_speed_total": speed.running_speed_total,
    "car_speed_totals": speed.car_speed_totals,
    "speeding_warnings": speed.speeding_warnings,
    "owner_lookup_asof": registry.owner_lookup_asof,
    "unregistered_plates": registry.unregistered_plates,
    "speeding_owner_notices": registry.speeding_owner_notices,
    "parity_running_sum": numbers.parity_running_sum,
    "shard_rescale": numbers.shard_rescale,
    "shard_balanced": exports.shard_balanced,
    "passage_union": exports.passage_union,
    "passage_source_reconcile": exports.passage_source_reconcile,
    "word_count": words.word_count,
    "word_count_updates": words.word_count_updates,
    "url_referer_counts": clicks.url_referer_counts,
    "top_urls": clicks.top_urls,
}

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|PythonMapInArrow|FlatMapGroupsInPandas")
# Jobs whose single-partition step runs on a table of at most k rows or one row per bucket.
BOUNDED_SINGLE_PARTITION = {"top_monitors_by_flow", "top_urls", "shard_rescale", "shard_balanced"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_plan_stays_in_the_jvm(spark, name):
    plan = plan_of(BATCH_JOBS[name](spark, data_root("sf0.001")))
    assert not PYTHON_NODES.search(plan), name
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, name


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(traffic.monitor_flow(spark, data_root("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("key:" not in s and "topic:" not in s for s in schemas)


def test_iteration_is_the_only_python_step(spark):
    plan = plan_of(numbers.countdown_iterate(spark, data_root("sf0.001")))
    assert plan.count("MapInPandas") + plan.count("PythonMapInArrow") == 1


def test_segmented_running_total_shuffles_the_rows_once(spark):
    plan = plan_of(speed.running_speed_total(spark, data_root("sf0.001")))
    row_shuffles = re.findall(r"Exchange hashpartitioning\(car_id#\d+, _segment#\d+L?, \d+\)", plan)
    # One exchange of the readings for the window, one of partial sums for the carry table.
    assert len(row_shuffles) <= 2
