"""Per-key state for stream forms of the order-dependent jobs.

Each processor receives, per key and micro-batch, that key's new rows as
pandas frames. It sorts them by their arrival columns (a shuffle does not keep
arrival order), continues from the value it keeps in the state store, and
saves the value it ends with. Between micro-batches the order is the order of
arrival, so the stream equals the batch job when the input is replayed in
order. State lives in the RocksDB state store and survives restarts with the
query's checkpoint.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PAGE = 100  # questions stored together


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed-state processors need the RocksDB state store; select it for new queries."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _rows(frames: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    pdf = pd.concat(list(frames), ignore_index=True)
    return pdf.sort_values(list(order), kind="stable").reset_index(drop=True)


class PreviousValue(StatefulProcessor):
    """Adds ``out`` = the key's previous ``value`` (``default`` for its first row ever)."""

    def __init__(self, order: Sequence[str], value: str, out: str, default: int = 0) -> None:
        self.order, self.value, self.out, self.default = list(order), value, out, default

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "value long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        start = self.last.get()[0] if self.last.exists() else self.default
        values = pdf[self.value].astype("int64")
        pdf[self.out] = values.shift(1, fill_value=start).astype("int64")
        self.last.update((int(values.iloc[-1]),))
        yield pdf

    def close(self) -> None:
        pass


class RunningSum(StatefulProcessor):
    """Adds ``out`` = the key's running sum of ``value`` including the row."""

    def __init__(self, order: Sequence[str], value: str, out: str) -> None:
        self.order, self.value, self.out = list(order), value, out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        carried = self.total.get()[0] if self.total.exists() else 0
        running = pdf[self.value].astype("int64").cumsum() + carried
        pdf[self.out] = running
        self.total.update((int(running.iloc[-1]),))
        yield pdf

    def close(self) -> None:
        pass


class CorrectedLookup(StatefulProcessor):
    """As-of lookup that corrects itself: rows with a ``value`` are dated updates, the others questions.

    ``at`` alone decides what came first, not the order of reading. A question
    gets the latest update at or before it (of equals, the one with the highest
    ``line_id``). An update that is read later than a question which it precedes
    changes the answer, and the question is answered once more with a higher
    ``revision``. ``number`` counts the questions for a ``key``, so equal ones stay apart.

    Rows are grouped by ``bunch`` and ``share``, and a bunch holds many keys:
    Spark's calls per group cost far more than a key's few rows do, and so does
    each access to the state. It has one entry per key, with all updates and the
    last questions. Earlier questions lie in pages, which are only read back for
    an update that is older than the newest question.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.keys = handle.getMapState(
            "keys", "key string",
            "times array<long>, line_ids array<long>, values array<string>, "
            "asked_ids array<long>, asked_times array<long>, pages long, revisions long, newest long",
        )
        self.questions = handle.getMapState("questions", "key string, page long", "line_ids array<long>, times array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.keys.exists()  # a new bunch's empty state is not asked for each key
        while chunk := list(islice(rows, 10_000)):
            by_key = defaultdict(list)
            for row in chunk:
                by_key[row.key].append(row)
            for name, some in by_key.items():
                seen = self.keys.getValue((name,)) if stored else None
                for answer in self.looked_up(name, some, seen or ([], [], [], [], [], 0, 0, -(2**63))):
                    yield Row(key=name, share=key[1], **answer)
            stored = True

    def looked_up(self, key, rows: list[Row], seen: tuple) -> Iterator[dict]:
        """Answers to the new questions for a key, and to past ones that its new updates change."""
        *updates, asked_ids, asked_times, pages, revision, newest = seen
        known, past = list(zip(*updates)), list(zip(asked_ids, asked_times))
        fresh = {(r.at, r.line_id, r.value) for r in rows if r.value is not None}.difference(known)
        if fresh:
            before, known = known, sorted([*known, *fresh])
            if min(fresh)[0] <= newest:
                revision += 1
                stored = (zip(*self.questions.getValue((key, page))) for page in range(pages))
                yield from self.corrections(chain(*stored, past), before, known, min(fresh)[0], revision)
        asked = [(r.line_id, r.at) for r in rows if r.value is None]
        if asked:
            times = [at for _, at in asked]
            for number, ((line_id, _), value) in enumerate(zip(asked, latest_values(known, times)), pages * PAGE + len(past)):
                yield {"number": number, "line_id": line_id, "revision": revision, "value": value}
            past, newest = past + asked, max(newest, *times)
            while len(past) >= PAGE:
                self.questions.updateValue((key, pages), columns(past[:PAGE], 2))
                past, pages = past[PAGE:], pages + 1
        self.keys.updateValue((key,), (*columns(known, 3), *columns(past, 2), pages, revision, newest))

    @staticmethod
    def corrections(past: Iterable[tuple], before: list, after: list, since: int, revision: int) -> Iterator[dict]:
        """New answers for past questions from ``since`` on, where the updates ``after`` change them."""
        numbered = enumerate(past)
        while chunk := list(islice(numbered, 10_000)):
            times = [at for _, (_, at) in chunk]
            for (number, (line_id, at)), old, new in zip(chunk, latest_values(before, times), latest_values(after, times)):
                if at >= since and old != new:
                    yield {"number": number, "line_id": line_id, "revision": revision, "value": new}

    def close(self) -> None:
        pass


def columns(rows: list[tuple], width: int) -> tuple[list, ...]:
    """The columns of rows that have ``width`` fields."""
    return tuple([row[n] for row in rows] for n in range(width))


def latest_values(updates: list[tuple], times: list[int]) -> list:
    """For each time, the value of the last of the sorted ``updates`` at or before it, or none."""
    dates = [u[0] for u in updates]
    places = (bisect_right(dates, at) for at in times)
    return [updates[p - 1][2] if p else None for p in places]


class DelayedAlerts(StatefulProcessor):
    """Arms a processing-time timer ``delay_ms`` after each reading above ``limit``.

    ``fire_ms`` (milliseconds of the reading's arrival plus the delay) is the
    timer time; timers are never cancelled, and a key's timers with equal times
    are one timer. Each fired timer emits ``(key, fire_ms)``; a timer never
    fires before its time.
    """

    def __init__(self, key: str, speed: str, arrival_ms: str, limit: int, delay_ms: int) -> None:
        self.key, self.speed, self.arrival_ms = key, speed, arrival_ms
        self.limit, self.delay_ms = limit, delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fire = set()
        for pdf in rows:
            fast = pdf[pdf[self.speed] > self.limit]
            fire.update((fast[self.arrival_ms].astype("int64") + self.delay_ms).tolist())
        for at in sorted(fire):
            self.handle.registerTimer(int(at))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = np.int64(expiredTimerInfo.getExpiryTimeInMs())
        yield pd.DataFrame({self.key: [key[0]], "fire_ms": [fired]})

    def close(self) -> None:
        pass


class FirstArrivals(StatefulProcessor):
    """Passes rows on whose ``offset`` was not seen before under the key.

    Seen offsets are kept as ranges, so a key whose offsets have no gaps needs a
    single one, however many rows it had.
    """

    def __init__(self, columns: Sequence[str]) -> None:
        self.columns = list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "starts array<long>, ends array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in (self.seen.get() if self.seen.exists() else ([], [])))
        for frame in rows:
            frame = frame.drop_duplicates("offset")
            offsets = frame["offset"].to_numpy(np.int64)
            last = np.searchsorted(starts, offsets, side="right") - 1
            known = (last >= 0) & (offsets < np.append(ends, 0)[last])
            if known.all():
                continue
            starts, ends = merged_ranges(np.append(starts, offsets[~known]), np.append(ends, offsets[~known] + 1))
            yield frame.loc[~known, self.columns]
        self.seen.update((starts.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


def merged_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that do not overlap (ends excluded), in order and joined where they touch."""
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1]
    return starts[np.append(True, apart)], ends[np.append(apart, True)]
