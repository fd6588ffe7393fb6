"""Exact removal of long repeated byte strings within and across documents.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts
somewhere else. Such strings are found by sorting suffixes, in buckets small
enough for a task:

1. Each window belongs to the bucket of its anchor, the least hash among its
   ``GRAM``-byte substrings. Equal windows have equal anchors at the same place,
   and neighbouring windows mostly share one, so they travel as one segment.
2. Equal segments are collapsed while Spark aggregates; all their windows are
   repeated. Only buckets with several different segments are sorted.
3. In a bucket all suffixes are aligned at their anchors. Every ``STEP``-th
   position is then a difference cover: any two suffixes reach a covered
   position after the same few bytes. The cover is ranked first, by doubling.
   The suffixes are then sorted for one alignment at a time, and long common
   beginnings are settled by the ranks instead of being compared.

Anchors with very many segments, such as those in a passage that stands in
countless documents, are not sorted. There the 128-bit hashes of all windows are
counted, which Spark aggregates in parts, so no task holds an anchor's segments.

Defined cases: null and empty texts have no bytes and lose none; documents
shorter than a window stay whole; repeated rows repeat each other, so long ones
are removed from all of them; an empty table gives an empty result; other
columns are not needed and not returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.frames import kept_in_worker, stored

WINDOW, GRAM, STEP = 400, 64, 16
GRAMS = WINDOW - GRAM + 1
PIECE = 1 << 21  # bytes of a document looked at together
ROWS_AT_ONCE = 8192  # segments sorted together; a larger bucket is sorted alone
HOT = 50_000  # segments of an anchor from which its windows are counted instead of sorted
BASE = 0x9E3779B97F4A7C15 | 1
SEGMENT = "id long, t long, start long, windows int, lead int, a long, c long"


class Hashes:
    """Hashes of all substrings of a piece, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self) -> None:
        rng = np.random.default_rng(400)
        self.of_byte = rng.integers(0, 1 << 64, 256, np.uint64)
        inverse = pow(BASE, -1, 1 << 64)
        size = PIECE + WINDOW
        self.up, self.down = (
            np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64) for base in (BASE, inverse)
        )

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(self.of_byte[data] * self.up[: len(data)], dtype=np.uint64))

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.down[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads a hash over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def segments(data: np.ndarray, hashes: Hashes) -> tuple[np.ndarray, ...]:
    """``start, windows, lead, a, c`` of a piece: runs of windows with one anchor ``lead`` bytes after the first one's start."""
    sums = hashes.sums(data)
    at = np.arange(len(data) - GRAM + 1)
    gram = hashes.between(sums, at, at + GRAM)
    bits = np.uint64(PIECE.bit_length() + 1)
    ranked = (gram >> bits << bits) | at.astype(np.uint64)
    # Least anchor of each window, from minima to the right and to the left of block borders.
    padded = np.full(-(-len(ranked) // GRAMS) * GRAMS, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, GRAMS)
    right = np.minimum.accumulate(blocks, axis=1).ravel()
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - WINDOW + 1
    anchor = (np.minimum(left[:windows], right[GRAMS - 1 : GRAMS - 1 + windows]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    count = np.diff(np.append(start, windows))
    lead = anchor[start] - start
    whole = hashes.between(sums, start, start + count - 1 + WINDOW)
    content = mixed(whole ^ (lead * 1024 + count).astype(np.uint64))
    return start, count, lead, gram[anchor[start]].view(np.int64), content.view(np.int64)


def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of every document; each starts at its byte in the document."""
    hashes = kept_in_worker("substring-hashes", Hashes)
    names = [c.split()[0] for c in SEGMENT.split(", ")]
    for batch in batches:
        found: list[list[np.ndarray]] = [[] for _ in names]
        for row, text in enumerate(batch.column(2)):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            for first in range(0, len(data) - WINDOW + 1, PIECE):
                start, count, *rest = segments(data[first : first + PIECE + WINDOW - 1], hashes)
                for column, values in zip(found, (np.full(len(start), row), start, start + first, count, *rest)):
                    column.append(values)
        row, _, start, count, lead, a, c = (np.concatenate(x) if x else np.empty(0, np.int64) for x in found)
        take = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(take), batch.column(1).take(take), pa.array(start, pa.int64()), pa.array(count, pa.int32()),
             pa.array(lead, pa.int32()), pa.array(a, pa.int64()), pa.array(c, pa.int64())],
            names,
        )


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of wanted segments, with their anchor as the bucket."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column(0), batch.column(1)):
            data = memoryview(text.as_buffer())
            for w in wanted.as_py():
                start, end = w["start"], w["start"] + w["windows"] - 1 + WINDOW
                rows.append((w["a"], w["id"], w["t"], start, w["lead"], bytes(data[start:end])))
        columns = list(zip(*rows)) or [[]] * 6
        types = [pa.int64()] * 5 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "id", "t", "start", "lead", "bytes"])


def count_windows(parts: DataFrame) -> DataFrame:
    """Spans ``id, t, start, end`` of the windows that occur in several of the segments ``parts``."""
    parts = stored(parts.select("id", "t", "start", "bytes"), "crowded-segments")
    window = F.substring("bytes", F.col("k") + 1, F.lit(WINDOW))
    windows = parts.select("*", F.explode(F.sequence(F.lit(0), F.length("bytes") - WINDOW)).alias("k")).select(
        "id", "t", "start", "k", F.xxhash64(window).alias("h1"), F.xxhash64(F.lit(1), window).alias("h2")
    )
    again = stored(windows.groupBy("h1", "h2").count().where("count > 1").select("h1", "h2"), "repeated-windows")
    # Neighbouring windows of a segment become one span: their numbers grow in step with their places.
    number = F.dense_rank().over(Window.partitionBy("id", "t", "start").orderBy("k"))
    runs = windows.join(again, ["h1", "h2"], "left_semi").withColumn("run", F.col("k") - number)
    return (
        runs.groupBy("id", "t", "start", "run")
        .agg(F.min("k").alias("first"), F.max("k").alias("last"))
        .select("id", "t", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + WINDOW).alias("end"))
    )


def ranks(*keys: np.ndarray) -> np.ndarray:
    """Ranks of rows by several keys, equal for equal rows."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def repeated_windows(lead: np.ndarray, parts: list[bytes]) -> np.ndarray:
    """Which windows of which segments occur in another segment: a row per segment, a column per alignment.

    Column ``x`` is the window that starts ``GRAMS - 1 - x`` bytes before the anchor.
    """
    width = -(-(GRAMS + WINDOW) // STEP) * STEP + 2 * STEP
    grid = np.zeros((len(parts), width), np.uint8)
    first = GRAMS - 1 - lead
    last = first + np.fromiter(map(len, parts), np.int64, len(parts)) - WINDOW
    for row, at, part in zip(grid, first.tolist(), parts):
        row[at : at + len(part)] = np.frombuffer(part, np.uint8)
    cover = np.ascontiguousarray(grid).view(np.uint64).reshape(len(parts), -1, 2)
    level = [ranks(cover[:, c, 0], cover[:, c, 1]) for c in range(cover.shape[1])]  # 16 bytes from each covered position
    by_length = {STEP: level}
    length = STEP
    while length < 256:
        half = length // STEP
        level = [ranks(level[c], level[c + half]) for c in range(len(level) - half)]
        length *= 2
        by_length[length] = level
    found = np.zeros((len(parts), GRAMS), bool)
    for c in range(-(-(GRAMS - 1) // STEP) + 1):
        # Ranks of the 384 bytes from a covered position, for the suffixes whose first covered position it is.
        middle = ranks(by_length[256][c], by_length[128][c + 256 // STEP])
        for x in range(max(0, (c - 1) * STEP + 1), min(c * STEP, GRAMS - 1) + 1):
            rows = np.flatnonzero((first <= x) & (x <= last))
            if len(rows) < 2:
                continue
            # The 16 bytes that are left: those before the covered position and those at the window's end.
            rest = np.concatenate([grid[rows, x : c * STEP], grid[rows, c * STEP + 384 : x + WINDOW]], axis=1)
            words = np.ascontiguousarray(rest).view(np.uint64)
            keys = (middle[rows], words[:, 0], words[:, 1])
            order = np.lexsort(keys)
            same = np.ones(len(rows) - 1, bool)
            for key in keys:
                same &= key[order[1:]] == key[order[:-1]]
            found[rows[order], x] = np.append(same, False) | np.append(False, same)
    return found


def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows, as spans ``id, t, start, end`` of their documents."""
    waiting: list[pa.RecordBatch] = []
    rows = 0

    def settle(table: pa.Table) -> pa.RecordBatch:
        lead, start = table.column("lead").to_numpy(), table.column("start").to_numpy()
        found = repeated_windows(lead, table.column("bytes").to_pylist())
        edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        zero = (start - (GRAMS - 1 - lead))[row]
        ids = table.select(["id", "t"]).take(pa.array(row)).combine_chunks()
        spans = [pa.array(zero + begin), pa.array(zero + end - 1 + WINDOW)]
        flat = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in ids.columns]
        return pa.RecordBatch.from_arrays([*flat, *spans], ["id", "t", "start", "end"])

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        rows += batch.num_rows
        last = batch.column(0)[-1].as_py()
        if rows >= ROWS_AT_ONCE and waiting[0].column(0)[0].as_py() != last:
            table = pa.Table.from_batches(waiting)
            cut = int(np.searchsorted(table.column(0).to_numpy(), last))
            yield settle(table.slice(0, cut))
            waiting, rows = table.slice(cut).combine_chunks().to_batches(), table.num_rows - cut
    if waiting:
        yield settle(pa.Table.from_batches(waiting))


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without their repeated spans."""
    for batch in batches:
        rows = []
        for key, text, spans in zip(*(batch.column(n) for n in range(3))):
            data = memoryview(text.as_buffer() or b"")
            kept, removed, count, end = [], 0, 0, 0
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if span[0] > end or not count:
                    kept.append(data[end : span[0]])
                    count, removed, end = count + 1, removed + span[1] - span[0], span[1]
                elif span[1] > end:
                    removed, end = removed + span[1] - end, span[1]
            kept.append(data[end:])
            rows.append((key.as_py(), len(data), removed, count, b"".join(kept)))
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64()] * 4 + [pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row; ``kept`` are the bytes that remain.

    Rows with the same id and text are treated alike, so a document is known by
    its id and a hash of its text.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    keyed = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("t"), content.alias("text"))
    found = stored(keyed.mapInArrow(find_segments, SEGMENT), "segments")
    crowded = stored(found.groupBy("a").count().where(F.col("count") > HOT).select(F.col("a").alias("of_a")), "crowded-anchors")
    place = F.min(F.struct("id", "t", "start", "windows", "lead")).alias("place")
    classes = found.groupBy("a", "c").agg(F.count("*").alias("n"), place)
    classes = classes.join(crowded, F.col("a") == F.col("of_a"), "left").withColumn("crowded", F.col("of_a").isNotNull()).drop("of_a")
    # Nobody asks how many segments a crowded anchor has, so they need not meet for this count.
    others = F.count("*").over(Window.partitionBy("a", F.when(F.col("crowded"), F.col("c"))))
    classes = stored(classes.withColumn("others", others).where("n > 1 or others > 1 or crowded"), "segment-classes")
    copies = found.join(classes.where("n > 1").select("a", "c"), ["a", "c"], "left_semi").select(
        "id", "t", "start", (F.col("start") + F.col("windows") - 1 + WINDOW).alias("end")
    )
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("t") == F.col("of_t"))

    def cut(chosen: DataFrame) -> DataFrame:
        wanted = (
            chosen.select("place.*", "a")
            .groupBy(F.col("id").alias("of_id"), F.col("t").alias("of_t"))
            .agg(F.collect_list(F.struct("a", "id", "t", "start", "windows", "lead")).alias("wanted"))
        )
        schema = "bucket long, id long, t long, start long, lead long, bytes binary"
        return keyed.join(wanted, same).select("text", "wanted").mapInArrow(cut_segments, schema)

    buckets = cut(classes.where("others > 1 and not crowded")).repartition("bucket").sortWithinPartitions("bucket")
    spans = buckets.mapInArrow(sort_buckets, "id long, t long, start long, end long").union(copies)
    if not crowded.isEmpty():
        spans = spans.union(count_windows(cut(classes.where("crowded"))))
    by_document = spans.groupBy(F.col("id").alias("of_id"), F.col("t").alias("of_t")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return (
        keyed.join(by_document, same, "left")
        .select("id", "text", "spans")
        .mapInArrow(remove_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
