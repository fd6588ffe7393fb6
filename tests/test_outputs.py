"""Jobs that deliver separate outputs: one folder per route, one part per shard, and quarantine tables."""

from __future__ import annotations

import os

import pytest

from keyflow.plans import exports, numbers, speed, traffic
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize(
    ("job", "column"), [(numbers.parity_split, "label"), (numbers.grade_routes, "route"), (numbers.threshold_routes, "route")]
)
def test_each_route_is_an_output_of_its_own(spark, scratch, job, column):
    root, path = data_root("sf0.001"), os.path.join(scratch, "routes")
    whole = job(spark, root)
    assert spark_rows(job(spark, root, output=path), whole.columns) == spark_rows(whole, whole.columns)
    for name in {r[column] for r in whole.collect()}:
        others = [c for c in whole.columns if c != column]
        schema = whole.select(others).schema
        only = spark.read.schema(schema).parquet(os.path.join(path, f"{column}={name}"))
        assert spark_rows(only, others) == spark_rows(whole.where(whole[column] == name), others)


@pytest.mark.parametrize(
    ("job", "column"),
    [(exports.shard_random, "shard"), (exports.shard_balanced, "shard"), (numbers.shard_by_key, "shard"), (numbers.shard_rescale, "out_shard")],
)
def test_each_shard_is_a_part_of_its_own(spark, scratch, job, column):
    root, path = data_root("sf0.001"), os.path.join(scratch, "shards")
    whole = job(spark, root)
    assert spark_rows(job(spark, root, output=path), whole.columns) == spark_rows(whole, whole.columns)
    parts = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    shards = [{r[0] for r in spark.read.parquet(p).select(column).distinct().collect()} for p in parts]
    assert all(len(s) <= 1 for s in shards) and sum(map(len, shards)) == len(set().union(*shards)) == 4


@pytest.mark.parametrize(("job", "key"), [(numbers.number_parse, "line_id"), (speed.speed_reading_parse, "line_id"), (traffic.passage_parse, "offset")])
def test_rejected_records_go_to_quarantine_with_a_reason(spark, scratch, job, key):
    root, path = data_root("sf0.01"), os.path.join(scratch, "rejects")
    parsed = job(spark, root, quarantine=path)
    rejected = spark_rows(parsed.where("status <> 'ok'"), [key, "status"])
    assert rejected and spark_rows(spark.read.parquet(path), [key, "status"]) == rejected


def test_unconvertible_export_lines_go_to_quarantine(spark, scratch):
    root, path = data_root("sf0.01"), os.path.join(scratch, "rejects")
    good = {r.line_id for r in exports.passage_export_etl(spark, root, quarantine=path).collect()}
    bad = spark.read.parquet(path).collect()
    assert bad and not good & {r.line_id for r in bad} and not {"ok", "header"} & {r.status for r in bad}
