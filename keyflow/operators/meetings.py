"""Pairs of keys that keep meeting: seen at the same place at nearly the same time, at several places.

Nearly all meetings are chance ones, and their number grows with the square of
the traffic, so they are never shuffled or stored. Sightings are packed into
blocks of whole keys instead, a few bytes each. Every block is then compared
with every other one by tasks of their own (a Cartesian product of the blocks).
All meetings of two keys come up in one comparison, which keeps only the pairs
that met at enough places. Each block is sorted by place and time once, when it
is packed, so comparing two of them is a walk along both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.combine import materialize
from keyflow.session import work_dir

BLOCK = 1 << 18  # sightings packed together; a key with more has a block of its own
MEETINGS = 1 << 22  # meetings held at once
PACKED = "keys array<string>, places array<string>, key binary, place binary, at binary"
PAIRS = "a array<string>, b array<string>, places array<long>, first array<long>, last array<long>"


def pack_sightings(min_places: int):
    """Packs sightings ``key, place, at`` that come sorted by key, without keys seen at fewer places.

    In a block they are sorted by place and time, and ``places`` by name.
    """

    def packed(table: pa.Table) -> pa.RecordBatch:
        key, place = (table.column(c).combine_chunks().dictionary_encode() for c in ("key", "place"))
        keys, places = key.indices.to_numpy().astype(np.int64), place.indices.to_numpy().astype(np.int64)
        visited = np.bincount(np.unique(keys * len(place.dictionary) + places) // len(place.dictionary))
        kept = visited[keys] >= min_places
        new = np.cumsum(visited >= min_places) - 1
        by_name = pc.sort_indices(place.dictionary)
        keys, places, at = new[keys][kept], np.argsort(by_name)[places][kept], table.column("at").to_numpy()[kept]
        order = np.lexsort((at, places))
        columns = (keys[order].astype(np.int32), places[order].astype(np.int32), at[order])
        names = [key.dictionary.filter(pa.array(visited >= min_places)).to_pylist(), place.dictionary.take(by_name).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [*(pa.array([n], pa.list_(pa.string())) for n in names), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
            ["keys", "places", "key", "place", "at"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.column("key")[-1]
            if rows + batch.num_rows > BLOCK and waiting[0].column("key")[0] != last:
                table = pa.Table.from_batches([*waiting, batch])
                same = pc.equal(table.column("key"), last)
                cut = pc.index(same, True).as_py()
                yield packed(table.slice(0, cut))
                waiting, rows = table.slice(cut).to_batches(), table.num_rows - cut
            else:
                waiting.append(batch)
                rows += batch.num_rows
        if waiting:
            yield packed(pa.Table.from_batches(waiting))

    return pack


def frequent_pairs(a: tuple, b: tuple, max_gap: int, min_places: int, span: int) -> Iterator[tuple]:
    """``key of a, key of b, places, first, last`` of the pairs that met at ``min_places`` or more.

    Both sides are ``key, line`` arrays sorted by line. A line is a place's
    number times ``span`` plus the time, so sightings at different places are
    never near each other. Keys of ``a`` meet greater ones.
    """
    (key_a, line_a), (key_b, line_b) = a, b
    if not len(key_a) or not len(key_b):
        return
    begin = np.searchsorted(line_b, line_a - max_gap)
    count = np.searchsorted(line_b, line_a + max_gap, side="right") - begin
    ends = np.cumsum(count)
    if ends[-1] > MEETINGS:
        for side, (key, line) in enumerate((a, b)):
            low, high = key.min(), key.max()
            if low != high:
                lower = key <= (low + high) // 2
                for part in (lower, ~lower):
                    half = key[part], line[part]
                    yield from frequent_pairs(*((a, half) if side else (half, b)), max_gap, min_places, span)
                return
    row = np.repeat(np.arange(len(key_a)), count)
    other = np.arange(ends[-1]) - np.repeat(ends - count - begin, count)
    size = int(key_b.max()) + 1
    key, other_key = np.repeat(key_a, count), key_b[other]
    pair = key * size + other_key
    # Most pairs meet once; counting them in shared slots leaves few to be looked at closely.
    slot = pair % ((1 << 22) - 3)
    often = (np.bincount(slot)[slot] >= min_places) & (key < other_key)
    row, other, pair = row[often], other[often], pair[often]
    if not len(pair):
        return
    place = line_a[row] // span
    order = np.lexsort((place, pair))
    row, other, pair, place = row[order], other[order], pair[order], place[order]
    new_pair = np.append(True, pair[1:] != pair[:-1])
    new_place = new_pair | np.append(True, place[1:] != place[:-1])
    start = np.flatnonzero(new_pair)
    places = np.add.reduceat(new_place.astype(np.int64), start)
    first = np.minimum.reduceat(np.minimum(line_a[row], line_b[other]) % span, start)
    last = np.maximum.reduceat(np.maximum(line_a[row], line_b[other]) % span, start)
    kept = places >= min_places
    yield pair[start][kept] // size, pair[start][kept] % size, places[kept], first[kept], last[kept]


def compare_blocks(max_gap: int, min_places: int):
    """Pairs of the keys of two blocks, as columns of lists; a block is also compared with itself."""

    def unpacked(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        types = (("key", np.int32), ("place", np.int32), ("at", np.int64))
        return tuple(np.frombuffer(block[c], t).astype(np.int64) for c, t in types)

    def compare(blocks) -> Iterator[tuple]:
        a, b = blocks
        if a["block"] > b["block"]:
            return
        (key_a, place_a, at_a), (key_b, place_b, at_b) = unpacked(a), unpacked(b)
        if not len(key_a) or not len(key_b):
            return
        keys = a["keys"]
        if a["block"] != b["block"]:
            key_b, keys = key_b + len(keys), keys + b["keys"]
        # Both blocks number their places by name, so the numbers of a keep b sorted.
        number = {place: n for n, place in enumerate(a["places"])}
        place_b = np.array([number.get(place, -1) for place in b["places"]])[place_b]
        zero = min(at_a.min(), at_b.min()) - max_gap
        span = int(max(at_a.max(), at_b.max()) - zero) + max_gap + 1
        shared = place_b >= 0
        line_b = (place_b * span + at_b - zero)[shared]
        sides = (key_a, place_a * span + at_a - zero), (key_b[shared], line_b)
        for one, two, places, first, last in frequent_pairs(*sides, max_gap, min_places, span):
            for n in range(0, len(one), 10_000):
                part = slice(n, n + 10_000)
                names = ([keys[k] for k in x[part].tolist()] for x in (one, two))
                yield (*names, places[part].tolist(), (first[part] + zero).tolist(), (last[part] + zero).tolist())

    return compare


def keep_meeting(sightings: DataFrame, rows: int, max_gap: int, min_places: int) -> DataFrame:
    """``a, b, places, first, last``: pairs of keys seen within ``max_gap`` at ``min_places`` or more places.

    ``sightings`` are ``key, place, at`` (whole numbers of any unit) and about
    ``rows`` many; equal ones count once. ``a`` is the smaller key, and
    ``first`` and ``last`` are the earliest and latest time of a meeting.
    """
    spark, min_places = sightings.sparkSession, max(min_places, 1)
    by_key = sightings.repartition("key").distinct().sortWithinPartitions("key").select("key", "place", F.col("at").cast("long"))
    packed = by_key.coalesce(math.ceil(rows / BLOCK) or 1).mapInArrow(pack_sightings(min_places), PACKED)
    blocks, _ = materialize(spark, packed.withColumn("block", F.monotonically_increasing_id()), work_dir(spark, "sightings"))
    pairs = spark.createDataFrame(
        blocks.rdd.cartesian(blocks.rdd).flatMap(compare_blocks(max_gap, min_places)), PAIRS, verifySchema=False
    )
    return pairs.select(F.inline(F.arrays_zip("a", "b", "places", "first", "last"))).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "places", "first", "last"
    )
