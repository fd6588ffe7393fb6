"""Stream forms: restarting on the same checkpoint continues without losing or double counting.

Inputs are the test tables cut into part files; a run sees some parts, the
restart sees the rest as new files.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans import registry, speed, traffic, words
from keyflow.sinks.files import number_files
from keyflow.sources.files import stream_text_folder
from keyflow.sources.tables import stream_table
from keyflow.streaming import jobs, keyed
from keyflow.streaming.runner import batch_folder_writer, delivered, run_until_caught_up
from keyflow.streaming.state import merged_ranges
from tests.compare import spark_rows
from tests.conftest import data_root


def split_table(source_root: str, name: str, target_root: str, parts: int) -> list[str]:
    """Write ``name`` as ``parts`` files under ``target_root/name.parquet/``; returns the file paths."""
    table = pq.read_table(os.path.join(source_root, f"{name}.parquet"))
    folder = os.path.join(target_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target_root, f"staged-{name}-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def publish(path: str, target_root: str, name: str) -> None:
    """Move a staged part into the table folder, as a finished file appears."""
    os.rename(path, os.path.join(target_root, f"{name}.parquet", os.path.basename(path)))


def run_in_two_goes(spark, scratch, name, job, **kwargs):
    root = os.path.join(scratch, "input")
    parts = split_table(data_root("sf0.01"), name, root, 3)
    state = {"checkpoint": os.path.join(scratch, "ck"), **kwargs}
    publish(parts[0], root, name)
    publish(parts[1], root, name)
    first = job(spark, root, **state)
    first.count()
    publish(parts[2], root, name)
    return first, job(spark, root, **state)


def test_monitor_flow_stream_resumes(spark, scratch):
    _, final = run_in_two_goes(spark, scratch, "passage_records", jobs.monitor_flow_stream,
                               output=os.path.join(scratch, "out"))
    batch = traffic.monitor_flow(spark, data_root("sf0.01"))
    assert spark_rows(final, ["monitor_id", "passages"]) == spark_rows(batch, ["monitor_id", "passages"])
    history = spark.read.parquet(os.path.join(scratch, "out")).collect()
    by_monitor: dict = {}
    for r in sorted(history, key=lambda r: r.batch_id):
        assert r.passages >= by_monitor.get(r.monitor_id, 0)
        by_monitor[r.monitor_id] = r.passages


def test_vehicle_route_stream_resumes(spark, scratch):
    _, final = run_in_two_goes(spark, scratch, "passage_records", jobs.vehicle_route_stream,
                               output=os.path.join(scratch, "out"))
    batch = traffic.vehicle_routes(spark, data_root("sf0.01"))
    cols = ["car_id", "route", "points"]
    assert spark_rows(final, cols) == spark_rows(batch, cols)


def test_resumable_word_count(spark, scratch):
    _, final = run_in_two_goes(spark, scratch, "text_lines", jobs.resumable_word_count,
                               output=os.path.join(scratch, "out"))
    from keyflow.functions.text import tokens_on_space

    batch = (words.lines(spark, data_root("sf0.01")).select(F.explode(tokens_on_space("line")).alias("word"))
             .groupBy("word").count())
    assert spark_rows(final, ["word", "count"]) == spark_rows(batch, ["word", "count"])


def test_rolling_files_stay_small_and_restart_keeps_lines(spark, scratch):
    limit = 20_000  # some junk values of the table have several kilobytes
    _, final = run_in_two_goes(spark, scratch, "passage_records", jobs.rolling_passage_files,
                               output=os.path.join(scratch, "files"), max_file_bytes=limit, roll_seconds=1)
    once = jobs.rolling_passage_files(spark, data_root("sf0.01"))
    assert spark_rows(final, ["bucket", "line"]) == spark_rows(once, ["bucket", "line"])
    sizes = [os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(os.path.join(scratch, "files")) for f in files if f.endswith(".txt")]
    assert max(sizes) <= limit


def test_seen_offsets_merge_into_ranges():
    rng = random.Random(1)
    starts, ends, seen = np.array([], np.int64), np.array([], np.int64), set()
    for _ in range(40):
        fresh = np.array([n for n in rng.sample(range(300), 10) if n not in seen], np.int64)
        seen.update(fresh.tolist())
        starts, ends = merged_ranges(np.append(starts, fresh), np.append(ends, fresh + 1))
        assert [n for s, e in zip(starts, ends) for n in range(s, e)] == sorted(seen)
        assert (starts[1:] > ends[:-1]).all()


def test_late_copies_count_once(spark, scratch):
    def publish_offsets(offsets):
        rows = spark.createDataFrame([(0, n, "t", str(n).encode()) for n in offsets], "partition int, offset long, topic string, value binary")
        rows.write.mode("append").parquet(os.path.join(scratch, "records.parquet"))

    for offsets in ([3, 4, 4, 0, 9], [4, 1, 2, 12], [0, 5, 12, 13]):
        publish_offsets(offsets)
        stream = jobs.first_arrivals(stream_table(spark, scratch, "records"), block=10)
        run_until_caught_up(stream, batch_folder_writer(f"{scratch}/out"), f"{scratch}/ck", output_mode="append")
    assert sorted((r.offset, r.value) for r in delivered(spark, f"{scratch}/out").collect()) == [
        (n, str(n).encode()) for n in (0, 1, 2, 3, 4, 5, 9, 12, 13)
    ]


def test_files_end_before_the_byte_limit(spark, scratch):
    sizes = [10, 600, 10, 499, 499, 2000, 700, 1, 1, 300, 300, 300, 300]
    rows = [(n % 2 and "a" or None, "é" * (s // 2)) for n, s in enumerate(sizes * 4)]
    numbered = number_files(spark.createDataFrame(rows, "bucket string, value string").repartition(2), "bucket", "value", 1000)
    with_task = numbered.withColumn("task", F.spark_partition_id()).collect()
    files = defaultdict(list)
    for r in with_task:
        files[r.task, r.bucket, r.file].append(len(r.value.encode()) + 1)
    assert len(with_task) == len(rows) and all(sum(f) <= 1000 or len(f) == 1 for f in files.values())
    assert len(files) < len(rows)


def test_text_folder_stream_skips_hidden_and_in_flight(spark, scratch):
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    # Made-up export files: a finished one, a hidden one, an in-flight copy and a swap file.
    files = {"a.csv": "l1\nl2\r\n\n", ".a.csv.swp": "hidden\n", "_tmp.csv": "hidden\n",
             "b.csv._COPYING_": "partial\n", "c.swp": "swap\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    run_until_caught_up(stream_text_folder(spark, folder), batch_folder_writer(out), ck, output_mode="append")
    with open(os.path.join(folder, "d.csv"), "w", encoding="utf-8") as fh:
        fh.write("l3\n")
    run_until_caught_up(stream_text_folder(spark, folder), batch_folder_writer(out), ck, output_mode="append")
    got = sorted((r.file_name, r.line) for r in delivered(spark, out).collect())
    assert got == [("a.csv", ""), ("a.csv", "l1"), ("a.csv", "l2\r"), ("c.swp", "swap"), ("d.csv", "l3")]


def test_topic_values_never_decrease(spark, scratch):
    from keyflow.sinks.topic import FolderTopic

    target = FolderTopic(os.path.join(scratch, "topic"), "wc")
    _, final = run_in_two_goes(spark, scratch, "text_lines", jobs.word_count_topic, target=target)
    published = spark.read.parquet(target.path).collect()
    seen: dict = {}
    for r in sorted(published, key=lambda r: r.batch_id):
        value = int(r.value.decode())
        assert value >= seen.get(r.key, 0)
        seen[r.key] = value
    batch = words.word_count(spark, data_root("sf0.01"))
    expected = sorted((r.word, str(r["count"])) for r in batch.collect())
    assert sorted((r.key, r.value) for r in final.collect()) == expected


def median_arrival(source_root: str, name: str):
    times = sorted(pq.read_table(os.path.join(source_root, f"{name}.parquet")).column("received_at").to_pylist())
    return times[len(times) // 2]


def split_by_time(source_root: str, name: str, target_root: str, cuts: list) -> list[str]:
    """Cut ``name`` at the given arrival times into staged part files, as a feed delivers it."""
    import pyarrow.compute as pc

    table = pq.read_table(os.path.join(source_root, f"{name}.parquet"))
    os.makedirs(os.path.join(target_root, f"{name}.parquet"), exist_ok=True)
    paths, lower = [], None
    for i, upper in enumerate([*cuts, None]):
        mask = None
        col = table.column("received_at")
        if lower is not None:
            mask = pc.greater(col, lower)
        if upper is not None:
            below = pc.less_equal(col, upper)
            mask = below if mask is None else pc.and_(mask, below)
        part = table if mask is None else table.filter(mask)
        path = os.path.join(target_root, f"staged-{name}-{i}.parquet")
        pq.write_table(part, path)
        paths.append(path)
        lower = upper
    return paths


@pytest.mark.parametrize(
    "stream_name, batch_job, tables",
    [
        ("speed_jump_alerts_stream", speed.speed_jump_alerts, ["speed_lines"]),
        ("running_speed_total_stream", speed.running_speed_total, ["speed_lines"]),
        ("car_speed_totals_stream", speed.car_speed_totals, ["speed_lines"]),
        ("speeding_warnings_stream", speed.speeding_warnings, ["speed_lines"]),
        ("speeding_notices_stream", speed.speeding_notices, ["speed_lines"]),
    ],
)
def test_keyed_stream_restart_equals_batch(spark, scratch, stream_name, batch_job, tables):
    root = os.path.join(scratch, "input")
    cut = median_arrival(data_root("sf0.01"), tables[-1])
    staged = {t: split_by_time(data_root("sf0.01"), t, root, [cut]) for t in tables}
    for t in tables:
        publish(staged[t][0], root, t)
    job = getattr(keyed, stream_name)
    state = {"checkpoint": os.path.join(scratch, "ck"), "output": os.path.join(scratch, "out")}
    job(spark, root, **state).count()
    for t in tables:
        publish(staged[t][1], root, t)
    final = job(spark, root, **state)
    expected = batch_job(spark, data_root("sf0.01"))
    assert spark_rows(final, expected.columns) == spark_rows(expected, expected.columns)
