"""Laws the jobs promise, checked on the test tables: tolerances, balance, totals."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keyflow.plans import exports, speed, traffic
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_cars_within_five_percent(spark, scale):
    root = data_root(scale)
    exact = traffic.passages(spark, root).groupBy("monitor_id").agg(F.countDistinct("car_id").alias("exact"))
    est = traffic.approx_distinct_cars_per_monitor(spark, root)
    rows = est.join(exact, "monitor_id", "full").collect()
    assert rows and all(r.cars is not None and r.exact is not None for r in rows)
    assert all(abs(r.cars - r.exact) <= 0.05 * r.exact for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_speed_quantiles_within_rank_band(spark, scale):
    root = data_root(scale)
    speeds = traffic.passages(spark, root).groupBy("monitor_id").agg(F.sort_array(F.collect_list("speed")).alias("s"))
    q = {r.monitor_id: (r.p50, r.p95) for r in traffic.approx_speed_quantiles_per_monitor(spark, root).collect()}
    for r in speeds.collect():
        values, m = r.s, len(r.s)
        p50, p95 = q[r.monitor_id]
        assert p50 <= p95
        for got, frac in ((p50, 0.5), (p95, 0.95)):
            lo = values.index(got)
            hi = m - 1 - values[::-1].index(got)
            if m < 100:
                assert got == values[max(math.ceil(frac * m), 1) - 1]
            else:
                assert lo + 1 <= (frac + 0.01) * m and hi + 1 >= (frac - 0.01) * m


def test_random_shards_are_balanced_and_stable(spark):
    root = data_root("sf0.1")
    first = exports.shard_random(spark, root)
    sizes = [r["count"] for r in first.groupBy("shard").count().collect()]
    n = sum(sizes)
    assert len(sizes) == 4 and n >= 10000
    assert all(0.95 * n / 4 <= s <= 1.05 * n / 4 for s in sizes)
    again = exports.shard_random(spark, root)
    assert first.exceptAll(again).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_balanced_shards_differ_by_at_most_one(spark, scale):
    out = exports.shard_balanced(spark, data_root(scale))
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    assert out.select("partition", "offset").distinct().count() == out.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flow_totals_agree(spark, scale):
    root = data_root(scale)
    valid = traffic.passages(spark, root).count()
    assert traffic.monitor_flow(spark, root).agg(F.sum("passages")).first()[0] == valid
    assert traffic.minute_flow(spark, root).agg(F.sum("passages")).first()[0] == valid
    cars = traffic.passages(spark, root).select("car_id").distinct().count()
    assert traffic.car_monitor_transitions(spark, root).agg(F.sum("n")).first()[0] == valid - cars


def test_last_route_update_equals_route(spark):
    root = data_root("sf0.01")
    updates = traffic.vehicle_route_updates(spark, root)
    valid = traffic.passages(spark, root).select("partition", "offset", "arrival")
    last = (updates.join(valid, ["partition", "offset"])
            .groupBy("car_id").agg(F.max_by("route", F.struct("arrival", "partition", "offset")).alias("route")))
    routes = traffic.vehicle_routes(spark, root).select("car_id", "route")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, routes.collect()))


def test_running_total_ends_at_final_total(spark):
    root = data_root("sf0.01")
    running = speed.running_speed_total(spark, root)
    readings = speed.readings(spark, root)
    last = (running.join(readings.select("line_id", "received_at"), "line_id")
            .groupBy("car_id").agg(F.max_by("total", F.struct("received_at", "line_id")).alias("total")))
    totals = speed.car_speed_totals(spark, root).select("car_id", "total")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, totals.collect()))
