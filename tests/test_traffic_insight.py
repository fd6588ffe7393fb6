"""Companions, forecasts, outages, ownership history and the warehouse on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from keyflow.operators import meetings
from keyflow.plans.companions import companion_vehicles
from keyflow.plans.forecast import monitor_flow_forecast
from keyflow.plans.registry import owner_registry_history
from keyflow.plans.traffic import passages
from keyflow.plans.warehouse import SOURCES, passage_warehouse, passages_of_reports
from keyflow.streaming.jobs import vehicle_route_stream
from keyflow.streaming.outages import monitor_outages
from keyflow.streaming.runner import last_batch
from tests.compare import spark_rows
from tests.conftest import data_root, disk_bytes
from tests.test_live_lookup import add_lines

T0 = dt.datetime(2024, 3, 25)
RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp_ntz, timestampType int"


def after(**spans) -> dt.datetime:
    return T0 + dt.timedelta(**spans)


def add_passages(spark, root, rows, first_offset=0):
    """Topic records of ``(monitor, car, event time, arrival)`` as a further part file."""
    made = [
        (None, f"{m}\t{c}\t{t:%Y-%m-%d %H:%M:%S}\t50".encode(), "passages", 0, first_offset + n, arrival, 0)
        for n, (m, c, t, arrival) in enumerate(rows)
    ]
    spark.createDataFrame(made, RECORD).coalesce(1).write.mode("append").parquet(f"{root}/passage_records.parquet")


def test_companions_meet_at_several_monitors(spark, scratch):
    rows = [(m, car, after(hours=h, seconds=s), T0)
            for h, m in enumerate(["M1", "M2", "M3"])
            for car, s in [("a", 0), ("B", 300), ("c", 601)]]
    # "d" meets "a" three times, but at one monitor.
    rows += [("M1", "d", after(seconds=s), T0) for s in (0, 1, 2)]
    add_passages(spark, scratch, rows + rows)
    got = spark_rows(companion_vehicles(spark, scratch), ["car_a", "car_b", "monitors", "first_met", "last_met"])
    assert got == [("B", "a", 3, T0.isoformat(), after(hours=2, seconds=300).isoformat())]


def test_chance_meetings_are_not_stored(spark, scratch):
    # Made up: 2,000 cars meet at one busy monitor, two million pairs; only "0" and "1" do at others as well.
    rows = [("M", str(n), after(seconds=n % 60), T0) for n in range(2000)]
    rows += [(f"{m}{n // 2 if n < 2 else n}", str(n), after(hours=1), T0) for n in range(2000) for m in "AB"]
    add_passages(spark, scratch, rows)
    before = disk_bytes(spark)
    got = spark_rows(companion_vehicles(spark, scratch), ["car_a", "car_b", "monitors"])
    assert got == [("0", "1", 3)]
    assert disk_bytes(spark) - before < 2_000_000


def test_companions_are_the_same_however_work_is_cut(monkeypatch):
    rng = np.random.default_rng(5)
    seen = sorted({(f"k{k}", f"p{p}", int(t)) for k, p, t in rng.integers(0, [40, 6, 400], (900, 3))})
    seen += [("k99", "p0", t) for t in range(200)]  # one key with very many sightings
    expected: dict = {}
    for a, p, s in seen:
        for b, q, t in seen:
            if a < b and p == q and abs(s - t) <= 3:
                expected.setdefault((a, b), []).append((p, min(s, t), max(s, t)))
    expected = {k: (len({m[0] for m in v}), min(m[1] for m in v), max(m[2] for m in v)) for k, v in expected.items()}
    expected = {k: v for k, v in expected.items() if v[0] >= 3}
    assert len(expected) > 50
    table = pa.table(dict(zip(("key", "place", "at"), map(list, zip(*seen)))))
    for block, held in ((10**6, 10**6), (150, 10**6), (150, 20), (10**6, 1)):
        monkeypatch.setattr(meetings, "BLOCK", block)
        monkeypatch.setattr(meetings, "MEETINGS", held)
        packed = [b.to_pylist()[0] for b in meetings.pack_sightings(3)(iter(table.to_batches(max_chunksize=50)))]
        assert (len(packed) > 3) == (block == 150)
        blocks = [{**b, "block": n} for n, b in enumerate(packed)]
        found = {}
        for pair in itertools.product(blocks, blocks):
            for columns in meetings.compare_blocks(3, 3)(pair):
                for a, b, *rest in zip(*columns):
                    assert tuple(sorted((a, b))) not in found
                    found[tuple(sorted((a, b)))] = tuple(rest)
        assert found == expected


def test_packed_sightings_are_sorted_by_place_and_time():
    seen = [("a", "p9", 5), ("a", "p10", 7), ("a", "p1", 9), ("b", "p1", 3), ("b", "p9", 1), ("b", "p2", 4), ("c", "p0", 2)]
    table = pa.table(dict(zip(("key", "place", "at"), map(list, zip(*seen)))))
    (block,) = (b.to_pylist()[0] for b in meetings.pack_sightings(3)(iter(table.to_batches())))
    key, place, at = (np.frombuffer(block[c], t).tolist() for c, t in (("key", np.int32), ("place", np.int32), ("at", np.int64)))
    rows = [(block["places"][p], t, block["keys"][k]) for k, p, t in zip(key, place, at)]
    # "c" was seen at one place only.
    assert rows == sorted((p, t, k) for k, p, t in seen if k != "c")


def test_forecast_beats_repeating_the_day_before(spark):
    root, day = data_root("sf0.1"), dt.datetime(2024, 4, 7)
    forecast = monitor_flow_forecast(spark, root, f"{day:%Y-%m-%d}")
    rows = {(r.monitor_id, r.hour): r.expected for r in forecast.collect()}
    assert len(rows) % 24 == 0 and min(rows.values()) >= 0

    def counts(start, known_only):
        seen = passages(spark, root, ["arrival", "monitor_id", "event_time"])
        seen = seen.where((F.col("event_time") >= start) & (F.col("event_time") < start + dt.timedelta(days=1)))
        seen = seen.where(F.col("arrival") < day) if known_only else seen
        return {(r[0], r[1]): r[2] for r in seen.groupBy("monitor_id", F.hour("event_time")).count().collect()}

    truth, before = counts(day, False), counts(day - dt.timedelta(days=1), True)
    error = sum((rows[k] - truth.get(k, 0)) ** 2 for k in rows)
    assert error <= 0.6 * sum((before.get(k, 0) - truth.get(k, 0)) ** 2 for k in rows)


def test_forecast_ignores_what_arrives_later(spark, scratch):
    days = [("M1", "a", after(days=d, hours=h), after(days=d, hours=h)) for d in range(7) for h in (8, 8, 9)]
    old = [("M2", "a", after(days=-60), after(days=-60))]
    add_passages(spark, scratch, days + old)
    columns = ["monitor_id", "hour", "expected"]
    first = spark_rows(monitor_flow_forecast(spark, scratch, "2024-04-01"), columns)
    add_passages(spark, scratch, [("M1", "a", after(days=2), after(days=7)), ("M3", "a", after(days=8), after(days=6))], 100)
    assert spark_rows(monitor_flow_forecast(spark, scratch, "2024-04-01"), columns) == first
    assert len(first) == 48
    per_hour = {(m, h): n for m, h, n in first}
    assert abs(per_hour["M1", 8] - 2) < 1e-6 and abs(per_hour["M1", 9] - 1) < 1e-6
    assert all(per_hour["M2", h] == 0 for h in range(24))


def test_outages_are_raised_then_corrected_across_restarts(spark, scratch):
    state = {"checkpoint": f"{scratch}/ck", "output": f"{scratch}/out"}
    outages = lambda: spark_rows(monitor_outages(spark, scratch, **state), ["monitor_id", "silent_since", "resumed_at"])
    passage = lambda m, **spans: (m, "a", T0, after(**spans))
    add_passages(spark, scratch, [passage("M1"), passage("M2", hours=6), passage("M2", hours=6, seconds=1), passage("M3", hours=1)])
    assert outages() == [("M1", T0.isoformat(), None)]
    # M1 comes back late; the record that disproves a silence of M3 is read last.
    add_passages(spark, scratch, [passage("M1", hours=9), passage("M2", hours=9)], 10)
    assert outages() == [("M1", T0.isoformat(), after(hours=9).isoformat()), ("M3", after(hours=1).isoformat(), None)]
    add_passages(spark, scratch, [passage("M3", hours=4), passage("M1", hours=5)], 20)
    assert outages() == []


def test_ownership_history_grows_with_each_reload(spark, scratch):
    columns = ["car_id", "name", "valid_from", "valid_to"]
    history = lambda: spark_rows(owner_registry_history(spark, scratch, f"{scratch}/history"), columns)
    add_lines(spark, scratch, "owner_lines", [(1, 1, "A1 Li"), (2, 2, "B2 Wu"), (3, 5, "A1 Li"), (4, 5, "B2 Xu"), (5, 5, "B2 Yu")])
    first = history()
    at = lambda minute: after(minutes=minute).isoformat()
    assert first == [("A1", "Li", at(1), None), ("B2", "Wu", at(2), at(5)), ("B2", "Yu", at(5), None)]
    assert history() == first
    add_lines(spark, scratch, "owner_lines", [(6, 8, "A1 Zhao"), (7, 9, "A1 Li"), (8, 9, "B2 Yu"), (9, 9, "C3 Sun")])
    grown = history()
    assert grown == spark_rows(owner_registry_history(spark, scratch), columns)
    assert [r for r in grown if r[0] == "A1"] == [("A1", "Li", at(1), at(8)), ("A1", "Li", at(9), None), ("A1", "Zhao", at(8), at(9))]


def test_reports_of_one_passage_are_joined(spark):
    rows = [("topic", 10, 60), ("export", 5, 61), ("recorder", 0, 62), ("topic", 10, 59), ("export", 16, 70), ("export", 16, 70)]
    made = [(SOURCES.index(s), "M1", "a", after(seconds=t), v) for s, t, v in rows]
    reports = spark.createDataFrame(made, "source int, monitor_id string, car_id string, event_time timestamp_ntz, speed long")
    got = spark_rows(passages_of_reports(reports), ["event_time", "speed", *[f"{s}_reports" for s in SOURCES]])
    assert got == [(after(seconds=10).isoformat(), 59, 2, 1, 1), (after(seconds=16).isoformat(), 70, 0, 2, 0)]


def test_loading_the_warehouse_again_changes_nothing(spark, scratch):
    first = passage_warehouse(spark, data_root("sf0.001"), scratch)
    again = passage_warehouse(spark, data_root("sf0.001"), scratch)
    assert spark_rows(again, again.columns) == spark_rows(first, first.columns)
    assert again.inputFiles() == first.inputFiles()
    rejected = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/quarantine")
    assert rejected.count() > 0


def test_a_new_passage_updates_only_its_hour_of_the_route(spark, scratch):
    state = {"checkpoint": f"{scratch}/ck", "output": f"{scratch}/out"}
    add_passages(spark, scratch, [(f"M{h}", "a", after(hours=h), T0) for h in range(5)])
    routes = lambda: spark_rows(vehicle_route_stream(spark, scratch, **state), ["car_id", "route", "points"])
    assert routes() == [("a", "M0\tM1\tM2\tM3\tM4\t", 5)]
    late = ("M9", "a", after(hours=2, minutes=30), after(hours=6))
    add_passages(spark, scratch, [late], 10)
    # The same record once more.
    add_passages(spark, scratch, [late], 10)
    assert routes() == [("a", "M0\tM1\tM2\tM9\tM3\tM4\t", 6)]
    assert spark_rows(last_batch(spark, state["output"]), ["route", "points"]) == [("M2\tM9\t", 2)]
