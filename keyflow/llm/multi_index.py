"""Nearest neighbours by inner product with an inverted multi-index.

Each half of a vector is quantised on its own, so two small codebooks make a
fine grid of cells. A query goes through pairs of centroids from the largest
sum of inner products downwards, taking them from a heap, until the cells it
has met hold enough rows; those rows are then compared exactly.

Rows are stored in blocks by cell, so the exact comparison is a matrix product
of a block of queries and a block of rows. A cell with very many rows is just
several blocks, and each query keeps only its best rows of a block.

Vectors that are null, zero, of another length, or hold a null or non-finite
component take no part. Repeated ids are separate rows. An empty table gives an
empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.frames import stored

BLOCK = 2048  # rows that meet in one task, and queries
ROUNDING = 1e-12  # more than an inner product can round off, as a share of both vectors' lengths
QUERIES_AT_ONCE = 32  # queries of a block compared at once; all rows of a block may tie


def proper(vector: Column) -> Column:
    """Whether a vector takes part in the search."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def codebook(sample: np.ndarray, size: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Centroids of a sample by k-means."""
    rng = np.random.default_rng(seed)
    points = np.unique(sample, axis=0)
    centroids = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = quantise(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def quantise(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) / 2 - points @ centroids.T).argmin(1)


def cells_by_nearness(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
    """Cells ``i * len(second) + j`` in the order of ``first[i] + second[j]``, largest first, until they hold enough rows."""
    order_1, order_2 = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    a, b = first[order_1].tolist(), second[order_2].tolist()
    heap, found, rows = [(-a[0] - b[0], 0, 0)], [], 0
    while heap and rows < enough:
        _, i, j = heapq.heappop(heap)
        cell = order_1[i] * len(b) + order_2[j]
        if sizes[cell]:
            found.append(cell)
            rows += int(sizes[cell])
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
    return found


def search(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
    codes: int = 16, share: float = 0.75, sample_rows: int = 20_000, seed: int = 7,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows nearest to each query row, the row itself left out.

    ``codes`` is the size of each half's codebook, fitted on at most about
    ``sample_rows`` rows; ``share`` is the share of all rows that the cells of
    a query must hold before it stops, which trades time for recall.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
    rows = rows.where(proper(F.col("v")) & F.col("id").isNotNull())
    found = rows.agg(F.count("*"), F.mode(F.size("v"))).first()
    total, width = found[0], found[1] or 2
    rows = rows.where(F.size("v") == width)
    fraction = min(1.0, sample_rows / max(total, 1))
    picked = rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20)) < fraction * (1 << 20)).select("id", "v").toPandas()
    half = width // 2
    sample = np.array(picked["v"].tolist() or [[0.0] * width])
    books = [codebook(sample[:, :half], codes, seed), codebook(sample[:, half:], codes, seed + 1)]
    cells = len(books[0]) * len(books[1])
    sample_id = picked["id"].to_numpy()
    sample_cell = quantise(sample[:, :half], books[0]) * len(books[1]) + quantise(sample[:, half:], books[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, width)
            cell = quantise(x[:, :half], books[0]) * len(books[1]) + quantise(x[:, half:], books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], ["id", "v", "q", "cell"])

    placed = stored(rows.mapInArrow(place, "id long, v array<double>, q boolean, cell long"), "index")
    sizes = np.zeros(cells, np.int64)
    for row in placed.groupBy("cell").count().collect():  # at most one row per cell
        sizes[row["cell"]] = row["count"]
    group, parts = cell_groups(sizes)
    enough = max(share * total, k + 1)  # small tables: all neighbours and the query itself
    query_parts = -(-placed.where("q").count() // BLOCK) or 1

    def sample_bound(x: np.ndarray, own: int, order: np.ndarray) -> float:
        """A score that at least ``k`` rows of a query's cells reach, from those rows that are in the sample."""
        wants = np.zeros(cells, bool)
        wants[order] = True
        score = sample[: len(sample_id)][wants[sample_cell[: len(sample_id)]] & (sample_id != own)] @ x
        return float(np.partition(score, -k)[-k]) if len(score) >= k else float("-inf")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every part of every group that holds cells it wants."""
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, width)
            near_1, near_2 = x[:, :half] @ books[0].T, x[:, half:] @ books[1].T
            ids = batch.column(0).to_numpy()
            row, groups, part, wanted, least = [], [], [], [], []
            for n in range(len(x)):
                order = np.array(cells_by_nearness(near_1[n], near_2[n], sizes, enough), np.int64)
                bound = sample_bound(x[n], ids[n], order)
                for g in np.unique(group[order]).tolist():
                    mine = order[group[order] == g]
                    for p in range(int(parts[g])):
                        row.append(n)
                        groups.append(g)
                        part.append(p)
                        wanted.append(mine)
                        least.append(bound)
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups, pa.int64()), pa.array(part, pa.int64()), batch.column(0).take(pa.array(row, pa.int64())),
                 batch.column(1).take(pa.array(row, pa.int64())), pa.array(wanted, pa.list_(pa.int64())), pa.array(least, pa.float64())],
                ["grp", "part", "id", "v", "wanted", "least"],
            )

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        """The best rows of a block for each query that wants their cells."""
        if not queries.num_rows or not block.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        q, x = (t.column("v").combine_chunks().flatten().to_numpy().reshape(-1, width) for t in (queries, block))
        q_id, x_id = queries.column("id").to_numpy(), block.column("id").to_numpy()
        cell = block.column("cell").to_numpy()
        bound = queries.column("least").to_numpy()
        longest = np.linalg.norm(x, axis=1).max()
        wants = np.zeros((len(q), cells), bool)
        lists = queries.column("wanted").combine_chunks()
        wants[np.repeat(np.arange(len(q)), np.diff(np.asarray(lists.offsets))), lists.flatten().to_numpy()] = True
        found = []
        for at in range(0, len(q), QUERIES_AT_ONCE):
            some, some_id = q[at : at + QUERIES_AT_ONCE], q_id[at : at + QUERIES_AT_ONCE]
            allowed = wants[at : at + QUERIES_AT_ONCE, cell] & (some_id[:, None] != x_id)
            score = np.where(allowed, some @ x.T, -np.inf)
            # Matrix products round equal vectors differently, so ties at the end are kept until scores are exact.
            least = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(some), -np.inf)
            least = np.maximum(least, bound[at : at + QUERIES_AT_ONCE]) - ROUNDING * longest * np.linalg.norm(some, axis=1)
            i, j = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            exact = (some[i] * x[j]).sum(1)
            order = np.lexsort((x_id[j], -exact, i))
            i, j, exact = i[order], j[order], exact[order]
            best = np.arange(len(i)) - np.searchsorted(i, i) < k
            found.append((some_id[i[best]], x_id[j[best]], exact[best]))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))

    keys = ["grp", "part", "query_part"]
    wanting = placed.where("q").select("id", "v").mapInArrow(
        visit, "grp long, part long, id long, v array<double>, wanted array<long>, least double"
    ).withColumn("query_part", F.pmod(F.xxhash64("id"), F.lit(query_parts)))
    of_group = F.array(*[F.lit(int(g)) for g in group])
    of_parts = F.array(*[F.lit(int(p)) for p in parts])
    held = (
        placed.withColumn("grp", F.get(of_group, F.col("cell")).cast("long"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.get(of_parts, F.col("grp"))).cast("long"))
        .select("grp", "part", "id", "v", "cell", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"))
        .withColumn("query_part", F.col("query_part").cast("long"))
    )
    best = wanting.groupBy(keys).cogroup(held.groupBy(keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def cell_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each cell, and the parts of each group: neighbouring cells fill a block, large cells several."""
    group, parts, rows = np.zeros(len(sizes), np.int64), [0], 0
    for cell, size in enumerate(sizes.tolist()):
        if rows and rows + size > BLOCK:
            parts.append(0)
            rows = 0
        rows += size
        group[cell] = len(parts) - 1
        parts[-1] = max(1, -(-rows // BLOCK))
    return group, np.array(parts)
