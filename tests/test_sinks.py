"""Writers and readers: idempotent upserts, store read-back, snapshot reloads, decode restarts."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from keyflow.plans import delivery, registry, traffic
from keyflow.sinks.store import write_rows
from keyflow.streaming import jobs
from keyflow.streaming.reload import latest_snapshot, reload_on_change
from tests.compare import spark_rows
from tests.conftest import data_root
from tests.test_streaming import run_in_two_goes


def test_passage_upsert_replay_changes_nothing(spark, scratch):
    root = data_root("sf0.01")
    table = os.path.join(scratch, "passages")
    first = delivery.upsert_distinct_passages(spark, root, table)
    second = delivery.upsert_distinct_passages(spark, root, table)
    cols = first.columns
    assert spark_rows(first, cols) == spark_rows(second, cols)
    assert first.count() == traffic.passage_dedup(spark, root).count()


class FolderConnection:
    """Stands in for a store: what is committed becomes one file of a folder."""

    def __init__(self, folder, fails_at=None):
        self.folder, self.fails_at, self.rows = folder, fails_at, []

    def put(self, rows):
        self.rows += rows
        if self.fails_at in [r[0] for r in rows]:
            raise ConnectionError("made up for the test")

    def commit(self):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w", encoding="utf-8") as file:
            json.dump(self.rows, file)

    def close(self):
        self.rows = None


def received(folder):
    rows = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            rows += map(tuple, json.load(file))
    return sorted(rows)


def test_a_store_receives_every_row_and_none_of_a_failed_task(spark, scratch):
    rows = spark.range(1000, numPartitions=4).selectExpr("cast(id as string) AS k", "id AS v")
    write_rows(rows, lambda: FolderConnection(scratch))
    assert received(scratch) == sorted((str(n), n) for n in range(1000)) and len(os.listdir(scratch)) == 4
    partial = os.path.join(scratch, "partial")
    os.mkdir(partial)
    with pytest.raises(Exception, match="made up for the test"):
        write_rows(rows, lambda: FolderConnection(partial, fails_at="990"))
    # Whole tasks or nothing, and never the one that failed.
    assert len(received(partial)) % 250 == 0 and not {str(n) for n in range(750, 1000)} & {k for k, _ in received(partial)}


def test_word_counts_reach_store_and_downstream(spark, scratch):
    root, store, heard = data_root("sf0.001"), os.path.join(scratch, "store"), []
    os.mkdir(store)
    state = delivery.word_count_write_through(
        spark, root, os.path.join(scratch, "table"), lambda: FolderConnection(store),
        downstream=lambda words: heard.extend((r.word, len(received(store))) for r in words.collect()),
    )
    totals = sorted((r.key, r.value) for r in state.collect())
    assert totals == received(store)
    # Words are handed on after all of them were stored.
    assert sorted(heard) == [(word, len(totals)) for word, _ in totals]


def test_fields_keep_their_last_write(spark, scratch):
    table = os.path.join(scratch, "hash")
    for rows in ([("a", "1"), ("b", "1")], [("a", "2")], [("c", "3"), ("a", "2")]):
        state = delivery.put_fields(spark.createDataFrame(rows, "field string, value string"), ["field"], table, None)
    assert sorted(map(tuple, state.collect())) == [("a", "2"), ("b", "1"), ("c", "3")]


def test_registry_reload_versions(spark, scratch):
    path = os.path.join(scratch, "registry", "owners.txt")
    os.makedirs(os.path.dirname(path))
    # Made-up registry file: plates and owner names.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("A1 Zhang\nB2 Li Wei\nA1 Wang\r\nC3\n")
    out, ck = os.path.join(scratch, "snapshots"), os.path.join(scratch, "ck")
    versions = reload_on_change(spark, path, out, registry.snapshot_of_file, ck, ticks=2)
    assert len(versions) == 1
    assert sorted(map(tuple, latest_snapshot(spark, out).collect())) == [("A1", "Wang"), ("B2", "Li")]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("A1 Zhao\nB2 Li\nD4 Sun\n")
    later = versions[0] / 1000 + 60
    os.utime(path, (later, later))
    versions = reload_on_change(spark, path, out, registry.snapshot_of_file, ck, ticks=2)
    assert len(versions) == 2
    assert sorted(map(tuple, latest_snapshot(spark, out).collect())) == [("A1", "Zhao"), ("B2", "Li"), ("D4", "Sun")]


def test_topic_decode_stream_reads_each_record_once(spark, scratch):
    _, final = run_in_two_goes(spark, scratch, "passage_records", jobs.passage_topic_decode_stream,
                               output=os.path.join(scratch, "out"))
    batch = traffic.passage_topic_decode(spark, data_root("sf0.01"))
    assert spark_rows(final, batch.columns) == spark_rows(batch, batch.columns)
