"""Near-duplicate groups by SimHash fingerprints.

A fingerprint is cut into small segments and each segment is replaced by its
number of ones. The Manhattan distance between two such count vectors is never
more than the number of differing bits, so near fingerprints lie in near cells
of the grid of counts. Of two halves of a fingerprint at least one holds at
most half of the differing bits, which keeps the range join to cells within
that smaller distance. Pairs that meet in a cell are verified on all bits, and
the links of a cell leave it as a spanning forest, never as all pairs.

Equal fingerprints are joined as one from the start, so groups of copies cost
no more than single documents.

Defined cases: texts without words (null, empty, blank) have fingerprint zero
and form a group like any other; a null id takes part and is ignored in the
smallest id of its group; repeated rows return as often as they occur; an empty
table gives an empty result; other columns are not needed and not returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.frames import give_back_memory, stored, text_slices

# Lower-cases A-Z and turns every separator into a space.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
PAIRS_AT_ONCE = 4_000_000


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash over word shingles: a bit is set if more than half of the shingles' hashes have it."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").translate(PLAIN).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(starts) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for part in text_slices(batch.column(1)) for t in part]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "fingerprint"])
        give_back_memory()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, "doc_id long, fingerprint long")


def nearby_cells(segments: int, distance: int) -> list[list[tuple[int, int]]]:
    """Count changes ``(segment, by how much)`` up to a Manhattan distance, one of each pair of opposites, without the zero change."""
    found = []
    for n in range(1, distance + 1):
        for where in combinations(range(segments), n):
            for step in product([s for s in range(-distance, distance + 1) if s], repeat=n):
                if sum(map(abs, step)) <= distance and step[0] > 0:
                    found.append(list(zip(where, step)))
    return found


def cells(bits: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """``cell, rows, home``: the cells in which fingerprints are looked for; each lives in one of them per half."""
    changes = nearby_cells(8, max_distance // 2)
    everyone = np.arange(len(bits))
    for half in range(2):
        x = (bits >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        x = x - ((x >> np.uint64(1)) & np.uint64(0x55555555))
        counts = ((x & np.uint64(0x33333333)) + ((x >> np.uint64(2)) & np.uint64(0x33333333))).astype(np.int64)
        yield counts | (half << 32), everyone, True
        for change in changes:
            inside = np.ones(len(bits), bool)
            for segment, step in change:
                moved = ((counts >> (4 * segment)) & 15) + step
                inside &= (moved >= 0) & (moved <= 4)
            rows = np.flatnonzero(inside)
            yield (counts[rows] + sum(step << (4 * segment) for segment, step in change)) | (half << 32), rows, False


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between each node and the smallest of its component, as few as connect the same nodes."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while len(open_ := np.flatnonzero(label[a] != label[b])):
        x, y = label[a[open_]], label[b[open_]]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (further := label[label])).any():
            label = further
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def links_in_cells(cell: np.ndarray, bits: np.ndarray, home: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints that meet in a cell: residents with each other and with visitors."""
    order = np.lexsort((~home, cell))
    cell, bits, home = cell[order], bits[order], home[order]
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    sizes = np.diff(np.append(first, len(cell)))
    start = np.repeat(first, sizes)
    partners = np.minimum(np.arange(len(cell)) - start, np.repeat(np.add.reduceat(home.astype(np.int64), first), sizes))
    total = np.cumsum(partners)
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    at = 0
    while at < len(cell):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        row = np.repeat(np.arange(at, to), partners[at:to])
        other = np.arange(len(row)) - np.repeat(total[at:to] - partners[at:to] - done, partners[at:to]) + start[row]
        near = np.bitwise_count(bits[row] ^ bits[other]) <= max_distance
        if near.any():
            a, b = spanning_forest(np.append(a, bits[row[near]].view(np.int64)), np.append(b, bits[other[near]].view(np.int64)))
        at = to
    return a, b


def near_links(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (column ``fingerprint``, no value twice) within ``max_distance`` bits."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for cell, rows, home in cells(bits.view(np.uint64), max_distance):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(bits[rows]), pa.array(np.full(len(rows), home))], ["cell", "bits", "home"]
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0

        def link(table: pa.Table) -> pa.RecordBatch:
            cell, bits, home = (table.column(n).to_numpy() for n in ("cell", "bits", "home"))
            a, b = links_in_cells(cell, bits.view(np.uint64), home, max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            rows += batch.num_rows
            last = batch.column(0)[-1].as_py()
            if rows >= 500_000 and waiting[0].column(0)[0].as_py() != last:
                table = pa.Table.from_batches(waiting)
                cut = int(np.searchsorted(table.column(0).to_numpy(), last))
                yield link(table.slice(0, cut))
                waiting = table.slice(cut).combine_chunks().to_batches()
                rows = table.num_rows - cut
        if waiting:
            yield link(pa.Table.from_batches(waiting))
        give_back_memory()

    visits = distinct.select("fingerprint").mapInArrow(visit, "cell long, bits long, home boolean")
    return visits.repartition("cell").sortWithinPartitions("cell").mapInArrow(meet, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row; a component's id is the smallest document id in it.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` (1 to 7) bits; a component is everything reachable by links.
    """
    marked = stored(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    stars = connected_components(near_links(distinct, max_distance))
    rooted = distinct.join(stars, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
