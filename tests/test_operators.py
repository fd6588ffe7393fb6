"""Small hand-built cases for the operators, including odd rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.functions.text import tokens_on_space, tokens_on_whitespace
from keyflow.functions.times import epoch_millis_utc, parse_datetime_text
from keyflow.operators.aggregates import count_by, fan_out, top_k
from keyflow.operators.combine import lookup_asof, union_all
from keyflow.operators.iterate import countdown_step, iterate_until, still_positive
from keyflow.operators.ordered import dense_index, hourly, last_known, previous_value, running_aggregates, running_total
from keyflow.operators.records import (
    convert_export_lines,
    parse_number_lines,
    parse_passages,
    parse_registry_lines,
    parse_speed_lines,
    valid,
)
from keyflow.operators.routing import route, select_label, split_labels
from keyflow.operators.sharding import shard_balanced, shard_by_key, shard_rescale, write_shards
from keyflow.plans.speed import speed_jumps, speeding_timers
from keyflow.sinks.tables import merge_totals

T0 = dt.datetime(2024, 3, 31, 22, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def tokens(spark, fn, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", fn("line").alias("t")).orderBy("i").collect()
    return [r.t for r in rows]


def test_single_space_tokens(spark):
    got = tokens(spark, tokens_on_space, [" a  b ", "", "  ", "a\tb\r", "x"])
    assert got == [["", "a", "", "b"], [""], [], ["a\tb\r"], ["x"]]


def test_whitespace_tokens(spark):
    got = tokens(spark, tokens_on_whitespace, ["\ta  b\n", "", " \t ", "a b", "a\x0bb\x0cc"])
    assert got == [["", "a", "b"], [""], [], ["a b"], ["a", "b", "c"]]


def test_datetime_text(spark):
    texts = ["2024-02-29 10:00:00", "2023-02-29 10:00:00", "2024-03-25T10:00:00", "2024-3-25 10:00:00",
             "2024-03-25 24:00:00", "2024-03-25 10:00:00 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_datetime_text("t").alias("v")).collect()]
    assert got == [dt.datetime(2024, 2, 29, 10), None, None, None, None, None, None]
    ms = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 1, 500000),)], "t timestamp_ntz")
    assert ms.select(epoch_millis_utc("t").alias("m")).first().m == 1500


def test_number_parse(spark):
    lines = [" 12 ", "+7", "-3\r", "abc", "1.5", "12abc", "１２", "1e3", "0x1F", "--4",
             "99999999999999999999", "9223372036854775807", ""]
    df = spark.createDataFrame([(i, T0, s) for i, s in enumerate(lines)], "line_id int, received_at timestamp_ntz, line string")
    got = [(r.x, r.status) for r in parse_number_lines(df).orderBy("line_id").collect()]
    ok = [(12, "ok"), (7, "ok"), (-3, "ok")]
    assert got[:3] == ok
    assert got[-2] == (9223372036854775807, "ok")
    assert all(s == "bad_number" and x is None for x, s in got[3:-2] + got[-1:])


def test_speed_parse(spark):
    lines = ["A 72", "A", "A fast", "A 1.5", "  B\t 80 \r", "C 72 km/h", "", "D -3"]
    df = spark.createDataFrame([(i, T0, s) for i, s in enumerate(lines)], "line_id int, received_at timestamp_ntz, line string")
    got = [(r.car_id, r.speed, r.status) for r in parse_speed_lines(df).orderBy("line_id").collect()]
    assert got == [("A", 72, "ok"), (None, None, "bad_shape"), (None, None, "bad_speed"), (None, None, "bad_speed"),
                   ("B", 80, "ok"), (None, None, "bad_shape"), (None, None, "bad_shape"), ("D", -3, "ok")]


def test_passage_parse_statuses(spark):
    values = ["M1\tA\t2024-01-01 08:00:05\t72", None, "M1\tA", "M1\t \t2024-01-01 08:00:05\t72",
              "M1\tA\t2024-01-01T08:00:05\t72", "M1\tA\t2024-01-01 08:00:05\t72.5", " M2 \tb\t2024-01-01 08:00:05\t 64\textra"]
    rows = [(v.encode() if v is not None else None, 0, i, T0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp_ntz")
    got = [(r.status, r.monitor_id, r.speed) for r in parse_passages(df).orderBy("offset").collect()]
    assert got == [("ok", "M1", 72), ("null_value", None, None), ("too_few_fields", None, None),
                   ("empty_field", None, None), ("bad_time", None, None), ("bad_speed", None, None), ("ok", "M2", 64)]


def test_export_conversion(spark):
    lines = ["'M1',_,'A',_,'2024-01-01 08:00:05',_,72", "monitor_id,camera_id,car,road,time,area,speed",
             "'M1','c','A','R1','2024-01-01 08:00:05','a1'", "'M1',_,'A',_,'2024-01-01 08:00:05',_,NULL",
             " 'M2' ,_, 'B' ,_,'2024-01-01 08:00:06',_,64\r"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id int, line string")
    got = [(r.out_line, r.status) for r in convert_export_lines(df).orderBy("line_id").collect()]
    assert got == [("M1\tA\t2024-01-01 08:00:05\t72", "ok"), (None, "header"), (None, "too_few_fields"),
                   (None, "bad_speed"), ("M2\tB\t2024-01-01 08:00:06\t64", "ok")]


def test_registry_lines_keep_first_word(spark):
    lines = ["123 张三", "124 Ines Rui\r", "125", "126  x", ""]
    df = spark.createDataFrame([(i, T0, s) for i, s in enumerate(lines)], "line_id int, received_at timestamp_ntz, line string")
    got = [(r.car_id, r.name) for r in parse_registry_lines(df).orderBy("line_id").collect()]
    assert got == [("123", "张三"), ("124", "Ines")]


def test_routes_and_labels(spark):
    df = spark.createDataFrame([(x,) for x in [59, 60, 89, 90, -3]], "x long")
    x = F.col("x")
    routed = route(df, [("Failed", x < 60), ("Excellent", x > 89)], "Main")
    assert [r.route for r in routed.collect()] == ["Failed", "Main", "Main", "Excellent", "Failed"]
    even = F.pmod(x, F.lit(2)) == 0
    labelled = split_labels(df, {"even": even, "odd": ~even})
    assert sorted(r.x for r in select_label(labelled, "odd").collect()) == [-3, 59, 89]


def test_union_keeps_every_row(spark):
    a = spark.createDataFrame([(1,), (3,)], "x long")
    b = spark.createDataFrame([(3,), (4,)], "x long")
    assert sorted(r.x for r in union_all(a, b).collect()) == [1, 3, 3, 4]


def test_fan_out_counts(spark):
    df = spark.createDataFrame([("u1", "r1"), ("u1", "r2"), ("u2", "r1")], "url string, referer string")
    counts = count_by(fan_out(df, {"url": F.col("url"), "referer": F.col("referer")}), ["kind", "key"], "n")
    assert {(r.kind, r.key, r.n) for r in counts.collect()} == {
        ("url", "u1", 2), ("url", "u2", 1), ("referer", "r1", 2), ("referer", "r2", 1)}


def test_running_total_carries_across_segments(spark):
    # Numbers 1..9 arrive one hour apart, so every row sits in its own segment.
    rows = [(i, at(3600 * i), i) for i in range(1, 10)]
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp_ntz, x long").withColumn("key", F.col("x") % 2)
    out = running_total(df, ["key"], ["received_at", "line_id"], "x", "running", hourly("received_at"))
    got = {r.line_id: r.running for r in out.collect()}
    assert [got[i] for i in (1, 3, 5, 7, 9)] == [1, 4, 9, 16, 25]
    assert [got[i] for i in (2, 4, 6, 8)] == [2, 6, 12, 20]


def test_speed_jump_across_hours(spark):
    speeds = [50, 80, 111, 0, 90, 40]
    rows = [(i, at(1800 * i), "A", s) for i, s in enumerate(speeds)]
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp_ntz, car_id string, speed long")
    got = [r.message for r in speed_jumps(df).orderBy("line_id").collect()]
    assert got == ["A", "A", "Over speed CarInfo(A,111)", "A", "A", "A"]


def test_previous_value_matches_lag(spark):
    rows = [(i, at(700 * i), f"c{i % 3}", i * 7 % 11) for i in range(60)]
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp_ntz, car_id string, speed long")
    seg = previous_value(df, ["car_id"], ["received_at", "line_id"], "speed", "prev", hourly("received_at"), F.lit(-1))
    from pyspark.sql import Window

    w = Window.partitionBy("car_id").orderBy("received_at", "line_id")
    plain = df.withColumn("prev", F.lag("speed", 1, -1).over(w))
    assert sorted(seg.select("line_id", "prev").collect()) == sorted(plain.select("line_id", "prev").collect())


def test_asof_lookup(spark):
    updates = spark.createDataFrame(
        [(10, at(1), "123", "张三"), (11, at(5000), "123", "李四")],
        "line_id long, received_at timestamp_ntz, car_id string, name string")
    questions = spark.createDataFrame(
        [(1, at(0), "123"), (2, at(1), "123"), (3, at(4000), "123"), (4, at(9000), "123"), (5, at(9000), "999"), (6, at(2), "")],
        "line_id long, received_at timestamp_ntz, car_id string")
    out = lookup_asof(questions, updates, "car_id", ["received_at", "line_id"], ["received_at", "line_id"], "name",
                      hourly, "Name not found")
    got = [(r.name, r.found) for r in out.orderBy("line_id").collect()]
    assert got == [("Name not found", False), ("张三", True), ("张三", True), ("李四", True),
                   ("Name not found", False), ("Name not found", False)]


def test_last_known_carries_over_empty_segments(spark):
    rows = [("k", at(0), 0, "a"), ("k", at(3 * 3600), 1, None), ("k", at(5 * 3600), 2, None)]
    df = spark.createDataFrame(rows, "key string, t timestamp_ntz, seq int, v string")
    out = last_known(df, ["key"], ["t", "seq"], "v", "known", hourly("t"))
    assert [r.known for r in out.orderBy("seq").collect()] == ["a", "a", "a"]


def passages(spark, rows):
    return spark.createDataFrame(
        rows, "car_id string, monitor_id string, event_time timestamp_ntz, arrival timestamp_ntz, partition int, offset long")


ORDER = ["event_time", "arrival", "partition", "offset"]


def test_shard_goldens(spark):
    df = spark.createDataFrame([(i, at(i), i) for i in range(1, 11)], "line_id long, received_at timestamp_ntz, x long")
    by_key = shard_by_key(df, "x", 4).collect()
    groups = {s: sorted(r.x for r in by_key if r.shard == s) for s in range(4)}
    assert groups == {0: [4, 8], 1: [1, 5, 9], 2: [2, 6, 10], 3: [3, 7]}
    rescaled = shard_rescale(df, 2, 2, ["received_at", "line_id"], hourly("received_at")).collect()
    out = {s: sorted(r.x for r in rescaled if r.out_shard == s) for s in range(4)}
    assert out == {0: [1, 5, 9], 1: [3, 7], 2: [2, 6, 10], 3: [4, 8]}
    assert all(r.out_shard // 2 == r.in_shard for r in rescaled)


def test_balanced_shards_with_a_hot_key(spark):
    rows = [(p, o, "hot" if o % 3 else f"m{o}") for p in range(3) for o in range(1000)]
    df = spark.createDataFrame(rows, "partition int, offset long, monitor string")
    out = shard_balanced(df, 4, ["partition", "offset"], buckets=64)
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 3000
    hot_shards = {r.shard for r in out.where("monitor = 'hot'").select("shard").distinct().collect()}
    assert hot_shards == {0, 1, 2, 3}


def test_dense_index_is_a_permutation(spark):
    df = spark.range(0, 5000).withColumn("b", F.col("id") % 7)
    idx = dense_index(df, F.col("b"), ["id"], "i", bucket_bound=7)
    assert sorted(r.i for r in idx.collect()) == list(range(5000))


def test_write_shards_places_rows(spark, scratch):
    df = shard_by_key(spark.range(1, 41).withColumnRenamed("id", "x"), "x", 4)
    path = os.path.join(scratch, "shards")
    write_shards(df, "shard", 4, path)
    back = spark.read.parquet(path).withColumn("file", F.input_file_name())
    files = back.groupBy("file").agg(F.collect_set("shard").alias("s")).collect()
    assert len(files) == 4 and all(len(r.s) == 1 for r in files)


def test_iteration_and_cap(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate([3, 1, 0, -2, 7])], "line_id long, x long")
    out = iterate_until(df, "x", countdown_step, still_positive, max_passes=5).orderBy("line_id").collect()
    assert [(r.result, r.passes, r.status) for r in out] == [
        (0, 3, "done"), (0, 1, "done"), (0, 1, "done"), (-2, 1, "done"), (None, 5, "capped")]


def test_timers_fire_once_per_instant(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, 0, 400), "A", 100), (2, dt.datetime(2024, 1, 1, 0, 0, 1, 900), "A", 101),
            (3, dt.datetime(2024, 1, 1, 0, 0, 1, 100), "A", 150), (4, dt.datetime(2024, 1, 1, 0, 0, 2), "A", 20)]
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp_ntz, car_id string, speed long")
    timers = speeding_timers(df, 3).collect()
    assert [(r.car_id, r.fire_at) for r in timers] == [("A", dt.datetime(2024, 1, 1, 0, 0, 4))]


def test_merge_is_idempotent(spark):
    existing = spark.createDataFrame([("a", 5), ("a", 7), ("b ", None), ("c", None)], "word string, count long")
    totals = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count long")
    once = merge_totals(existing, totals, "word", "count")
    twice = merge_totals(once, totals, "word", "count")
    expected = sorted([("a", 2), ("a", 2), ("b ", None), ("c", None), ("b", 1)], key=str)
    assert sorted(map(tuple, once.collect()), key=str) == expected
    assert sorted(map(tuple, twice.collect()), key=str) == expected


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "k string, n long")
    out = top_k(df, 3, [F.col("n").desc(), F.col("k").asc()]).collect()
    assert [(r.rank, r.k) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_valid_drops_status(spark):
    df = spark.createDataFrame([(1, "ok"), (2, "bad")], "x int, status string")
    assert valid(df).columns == ["x"] and [r.x for r in valid(df).collect()] == [1]


def test_dense_index_distinct_collapses_copies(spark):
    from keyflow.operators.ordered import dense_index_distinct

    rows = [(p, o) for p in range(3) for o in range(500)] + [(1, 7), (1, 7), (2, 9)]
    df = spark.createDataFrame(rows, "partition int, offset long")
    bucket = F.pmod(F.xxhash64("partition", "offset"), F.lit(16))
    out = dense_index_distinct(df, bucket, ["partition", "offset"], "i", bucket_bound=16).collect()
    assert len(out) == 1500 and sorted(r.i for r in out) == list(range(1500))


def test_text_sink_writes_one_file_per_writer(spark, scratch):
    from keyflow.sinks.files import write_text

    path = os.path.join(scratch, "text")
    write_text(spark.range(0, 20).withColumn("s", F.col("id").cast("string")), "s", path, writers=2)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 2
    back = spark.read.text(path).collect()
    assert sorted(int(r.value) for r in back) == list(range(20))


def test_route_outputs_and_written_routes(spark, scratch):
    from keyflow.operators.routing import route_outputs
    from keyflow.sinks.files import write_routes

    df = spark.createDataFrame([(x,) for x in [10, 55, 120, 101, 50]], "x long")
    x = F.col("x")
    routed = route(df, [("main", x > 100), ("gt", x > 50)], "lt")
    outs = route_outputs(routed, ["main", "gt", "lt"])
    assert {k: sorted(r.x for r in v.collect()) for k, v in outs.items()} == {
        "main": [101, 120], "gt": [55], "lt": [10, 50]}
    path = os.path.join(scratch, "routes")
    write_routes(routed, path)
    assert sorted(f for f in os.listdir(path) if f.startswith("route=")) == ["route=gt", "route=lt", "route=main"]


def test_running_aggregates_match_one_window_per_key(spark):
    df = spark.range(400).selectExpr(
        "id", "cast(if(id % 3 = 0, 1, id % 7) AS string) AS k", "pmod(hash(id), 50) AS t", "if(id % 5 = 0, null, pmod(hash(id, 1), 90)) AS v"
    ).withColumn("v", F.col("v").cast("long"))
    running = running_aggregates(df, ["k"], ["t", "id"], F.floor(F.col("t") / 9), sums={"total": "v"}, maxima={"top": "v"})
    window = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumns({"total": F.sum("v").over(window), "top": F.max("v").over(window)})
    assert sorted(map(str, running.select(plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_running_values_read_their_input_once(spark, scratch):
    path = os.path.join(scratch, "readings")
    spark.range(3000).selectExpr("id AS line_id", "cast(id % 5 AS string) AS car_id", "id AS t", "id % 90 AS speed").write.parquet(path)
    df = spark.read.parquet(path)
    segment = F.floor(F.col("t") / 100)
    order = ["t", "line_id"]
    for out in (
        running_total(df, ["car_id"], order, "speed", "total", segment),
        previous_value(df, ["car_id"], order, "speed", "prev", segment),
        last_known(df, ["car_id"], order, "speed", "known", segment),
        dense_index(df.select(*order), segment, order, "i"),
    ):
        out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan") == 1, plan


def test_connect_keeps_sides_apart(spark):
    from keyflow.operators.combine import connect

    left = spark.createDataFrame([("a",), ("a",)], "word string")
    right = spark.createDataFrame([("a",)], "word string")
    counts = count_by(connect(left, right), ["side", "word"], "n")
    assert sorted(map(tuple, counts.collect())) == [("left", "a", 2), ("right", "a", 1)]


def test_without_match_boundaries(spark):
    from keyflow.operators.combine import without_match

    base = dt.datetime(2024, 3, 31, 23, 59, 58)
    left = spark.createDataFrame(
        [(1, "A", "M1", base), (2, "A", "M1", base + dt.timedelta(seconds=20)), (3, "B", "M1", base),
         (4, "A", "M2", base)],
        "id long, car_id string, monitor_id string, event_time timestamp_ntz")
    right = spark.createDataFrame(
        [("A", "M1", base + dt.timedelta(seconds=5)), ("A", "M1", base + dt.timedelta(seconds=25, microseconds=1)),
         ("B", "M1", base - dt.timedelta(seconds=4, microseconds=999999)), ("A", "M3", base)],
        "car_id string, monitor_id string, event_time timestamp_ntz")
    for width in (1, 60):
        out = without_match(left, right, ["car_id", "monitor_id"], "event_time", 5, bucket_seconds=width)
        assert out.columns == left.columns
        assert sorted(r.id for r in out.collect()) == [2, 4]


def test_match_across_sources_boundaries(spark):
    from keyflow.operators.combine import match_across_sources

    base = dt.datetime(2024, 3, 31, 23, 59, 58)
    rows = [("export", "A", "M1", base), ("export", "A", "M1", base + dt.timedelta(seconds=20)),
            ("export", "B", "M1", base), ("export", "A", "M2", base),
            ("topic", "A", "M1", base + dt.timedelta(seconds=5)),
            ("topic", "A", "M1", base + dt.timedelta(seconds=25, microseconds=1)),
            ("topic", "B", "M1", base - dt.timedelta(seconds=4, microseconds=999999)),
            ("topic", "A", "M3", base), ("export", "A", "M3", base + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "source string, car_id string, monitor_id string, event_time timestamp_ntz")
    out = match_across_sources(df, "source", ["car_id", "monitor_id"], "event_time", 5)
    got = sorted((r.source, r.car_id, r.monitor_id, r.event_time, r.matched) for r in out.collect())
    expected = sorted([
        ("export", "A", "M1", base, True), ("export", "A", "M1", base + dt.timedelta(seconds=20), False),
        ("export", "B", "M1", base, True), ("export", "A", "M2", base, False),
        ("topic", "A", "M1", base + dt.timedelta(seconds=5), True),
        ("topic", "A", "M1", base + dt.timedelta(seconds=25, microseconds=1), False),
        ("topic", "B", "M1", base - dt.timedelta(seconds=4, microseconds=999999), True),
        ("topic", "A", "M3", base, True), ("export", "A", "M3", base + dt.timedelta(seconds=1), True)])
    assert got == expected
