"""Live owner lookups: late updates, restarts and a registry file that is rewritten meanwhile.

All plates and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import time

from pyspark.sql import Row

from keyflow.plans import registry
from keyflow.sources.rewritten import RewrittenFileReader, stream_rewritten_file
from keyflow.sources.tables import stream_table
from keyflow.streaming.lookup import last_answers, owner_lookup_asof_stream, start_owner_lookup
from keyflow.streaming.state import CorrectedLookup
from tests.compare import spark_rows
from tests.conftest import data_root

LINES = "line_id long, received_at timestamp_ntz, line string"


def add_lines(spark, root, table, rows):
    """Rows ``(line_id, minute, line)`` as a further part file of a feed."""
    day = dt.datetime(2024, 3, 25)
    made = spark.createDataFrame([(n, day + dt.timedelta(minutes=m), line) for n, m, line in rows], LINES)
    made.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))


def test_late_updates_correct_answers_across_restarts(spark, scratch):
    state = {"checkpoint": f"{scratch}/ck", "output": f"{scratch}/out"}
    add_lines(spark, scratch, "plate_queries", [(1, 10, "A1"), (2, 20, " A1\r"), (3, 30, "A1"), (3, 30, "A1"), (4, 5, ""), (5, 15, "B2")])
    add_lines(spark, scratch, "owner_lines", [(1, 12, "A1 Li"), (2, 25, "A1 Wu x\r"), (3, 1, "no-name")])
    first = owner_lookup_asof_stream(spark, scratch, **state).where("input = 'query'")
    none = "Name not found"
    assert spark_rows(first, ["line_id", "car_id", "message"]) == [
        (1, "A1", none), (2, "A1", "Li"), (3, "A1", "Wu"), (3, "A1", "Wu"), (4, "", none), (5, "B2", none)
    ]
    # Older than everything read so far, between two updates, and at the same time as a query.
    add_lines(spark, scratch, "owner_lines", [(4, 1, "A1 Xu"), (5, 18, "A1 Yu"), (6, 15, "B2 Za"), (7, 15, "B2 Zo")])
    add_lines(spark, scratch, "plate_queries", [(6, 11, "A1"), (7, 19, "A1")])
    final = owner_lookup_asof_stream(spark, scratch, **state)
    assert spark_rows(final.where("input = 'query'"), ["line_id", "message"]) == [
        (1, "Xu"), (2, "Yu"), (3, "Wu"), (3, "Wu"), (4, none), (5, "Zo"), (6, "Xu"), (7, "Yu")
    ]
    loaded = [r.message for r in final.where("input = 'registry'").orderBy("line_id").collect()]
    assert loaded == [f"{t} 加载完毕" for t in ("A1 Li", "A1 Wu x", "no-name", "A1 Xu", "A1 Yu", "B2 Za", "B2 Zo")]


class KeptState(dict):
    """Map state of a single group that counts how often it is accessed."""

    accesses = 0

    def getMapState(self, name, *schemas):
        return self.setdefault(name, KeptState())

    def exists(self):
        return bool(self)

    def getValue(self, key):
        self.accesses += 1
        return self.get(key)

    def updateValue(self, key, value):
        self.accesses += 1
        self[key] = value


def test_plates_of_a_bunch_are_answered_in_one_call():
    rng = random.Random(3)
    plates = ["A1", "a1", "", None, *map(str, range(30))]
    state, lookup, answers, told, asked = KeptState(), CorrectedLookup(), {}, [], []
    lookup.init(state)
    for trigger in range(4):
        rows = []
        for n in range(3000):
            # "A1" has a third of the questions; every 20th row is an update, often older than past questions.
            plate = "A1" if n % 3 == 0 else rng.choice(plates)
            value = rng.choice("xyz") if n % 20 == 0 else None
            rows.append(Row(key=plate, at=rng.randrange(500), line_id=trigger * 3000 + n, value=value))
        told += [r for r in rows if r.value is not None]
        asked += [r for r in rows if r.value is None]
        for r in lookup.handleInputRows((7, 2), iter(rows), None):
            assert r.share == 2 and r.revision >= answers.get((r.key, r.number), r).revision
            answers[r.key, r.number] = r
        if trigger == 0:
            # A write per plate, and one for each full page of questions; nothing is read.
            assert state["keys"].accesses == len(plates) and state["questions"].accesses < 20
    expected = {}
    for q in asked:
        past = [(u.at, u.line_id, u.value) for u in told if u.key == q.key and u.at <= q.at]
        expected[q.line_id] = (q.key, max(past)[2] if past else None)
    assert len(answers) == len(asked)
    assert {r.line_id: (r.key, r.value) for r in answers.values()} == expected


def test_answers_equal_the_batch_job(spark):
    root = data_root("sf0.01")
    live = owner_lookup_asof_stream(spark, root).where("input = 'query'").withColumnRenamed("message", "name")
    assert spark_rows(live, ["line_id", "car_id", "name"]) == spark_rows(registry.owner_lookup_asof(spark, root), ["line_id", "car_id", "name"])


def replace_file(path, text):
    with open(f"{path}.new", "w", encoding="utf-8") as file:
        file.write(text)
    os.replace(f"{path}.new", path)


def wait_for(ready, seconds=180):
    until = time.time() + seconds
    while time.time() < until:
        try:
            if ready():
                return True
        except FileNotFoundError:  # nothing delivered yet
            pass
        time.sleep(1)
    return False


def test_rewriting_the_registry_file_changes_answers_while_running(spark, scratch):
    path = f"{scratch}/owners.txt"
    replace_file(path, "A1 Li\nB2 Wu\n")
    # Asked long after the file's versions, so each version answers anew.
    add_lines(spark, scratch, "plate_queries", [(1, 10**7 * 2, "A1"), (2, 10**7 * 2, "B2")])
    query = start_owner_lookup(stream_table(spark, scratch, "plate_queries"), stream_rewritten_file(spark, path), f"{scratch}/ck", f"{scratch}/out")
    answers = lambda: [r.message for r in last_answers(spark, f"{scratch}/out").where("input = 'query'").orderBy("line_id").collect()]
    try:
        assert wait_for(lambda: answers() == ["Li", "Wu"])
        replace_file(path, "A1 Zhao\nB2 Wu\nC3 Sun\n")
        assert wait_for(lambda: answers() == ["Zhao", "Wu"])
    finally:
        query.stop()
    assert last_answers(spark, f"{scratch}/out").where("input = 'registry'").count() == 5


def test_parts_of_a_rewritten_file_hold_each_line_once(scratch):
    path = f"{scratch}/lines.txt"
    lines = ["", "é", "a longer line\r", "x" * 50, "", "last"]
    replace_file(path, "\n".join(lines))
    for part_bytes in (1, 2, 7, 1000):
        reader = RewrittenFileReader(path, part_bytes)
        end = reader.latestOffset()
        parts = reader.partitions(reader.initialOffset(), end)
        assert [line for part in parts for _, _, line in reader.read(part)] == lines
        assert reader.partitions(end, reader.latestOffset()) == []
    assert RewrittenFileReader(f"{scratch}/none", 10).latestOffset() == {"version": 0, "size": 0}
