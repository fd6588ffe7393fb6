"""Whitening of embeddings: centred, rotated onto principal components and scaled to unit variance.

Entries are first rounded down to multiples of ``1 / SCALE`` and held as whole
numbers, so that sums over any number of tasks are exact and do not depend on
their order. The covariance comes from variances alone: the squared centred
values are summed for every dimension and for the sum of every two dimensions,
and ``(var(i + j) - var(i) - var(j)) / 2`` is the covariance of ``i`` and ``j``.
Being differences of whole numbers, these lose no digits. Only such sums, a few
thousand numbers for 64 dimensions, reach the driver, which finds the
eigenvectors.

The components are fitted to each distinct vector once, so copies weigh nothing.

Defined cases: vectors that are null, empty, or hold null or non-finite entries
take no part; where vectors differ in length, so do those whose length is not
the most common one (the longest of equals); entries beyond ``LARGEST`` in size
count as that; components without variance have null values; input columns
named like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.frames import free_names, stored

SCALE, SHIFT = 64, 1_000_000  # an entry c becomes floor(SCALE * c) + SHIFT
LARGEST = 1 << 45  # keeps all sums within 38 digits
CHUNK = 1 << 20  # entries that are worked on at a time


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its whitened components."""

    n: int  # distinct vectors fitted
    sums: list[int]  # of each dimension over them
    basis: np.ndarray  # dimensions x components: unit eigenvectors over the root of their variance
    explained: list[float | None]  # each component's share of the total variance

    @property
    def centre(self) -> np.ndarray:
        """The whole numbers next to the mean; what is subtracted first, exactly."""
        return np.array([round(Fraction(s, self.n)) for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """What the sums keep when every vector is centred."""
        return [s - self.n * int(c) for s, c in zip(self.sums, self.centre)]


def whole_entries(vector: Column) -> Column:
    """A vector's entries as whole numbers; null where it takes no part."""

    def whole(c: Column) -> Column:
        size = F.greatest(F.least(F.floor(c.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST))
        return size.cast("long") + SHIFT

    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when((F.size(vector) > 0) & usable, F.transform(vector, whole))


def matrices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Arrow batches in pieces of bounded size, each with a column of equally long vectors as a matrix."""
    for batch in batches:
        if not len(batch):
            continue
        width = len(batch.column(column)[0])
        step = max(1, CHUNK // width)
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            yield part, part.column(column).flatten().to_numpy().reshape(-1, width)


def sum_over_rows(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``measure(matrix)`` (one value per place) over all rows of ``fit``; tasks add up their own rows."""
    to_row = (lambda v: Decimal(int(v))) if kind.startswith("decimal") else float
    arrow = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in matrices(batches, "x"):
            part = measure(matrix)
            total = part if total is None else total + part
        if total is not None:
            values = pa.array([to_row(v) for v in total], arrow)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], ["place", "value"])

    sums = fit.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [r.value for r in sorted(sums.collect())]


def exact_sums(matrix: np.ndarray) -> np.ndarray:
    """Column sums as Python integers, after a first place with the number of rows."""
    low = (matrix & 0xFFFFFFFF).sum(0).astype(object)
    return np.append(np.array([len(matrix)], object), ((matrix >> 32).sum(0).astype(object) << 32) + low)


def squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of squares of each centred dimension and of each sum of two of them: (0), (0+1), ... (1), (1+2), ..."""

    def measure(matrix: np.ndarray) -> np.ndarray:
        z = matrix - centre
        if int(np.abs(z).max()) ** 2 * 4 * len(z) >= 1 << 63:
            z = z.astype(object)  # rare: too large for machine integers
        found = []
        for i in range(z.shape[1]):
            pair = z[:, i:] + z[:, i : i + 1]
            pair[:, 0] = z[:, i]
            found.append((pair * pair).sum(0).astype(object))
        return np.concatenate(found)

    return measure


def covariance(n: int, rest: list[int], square_sums: list[int]) -> np.ndarray:
    """The covariance matrix from the sums of squares of dimensions and of their pairwise sums."""
    d = len(rest)
    rows, columns = np.triu_indices(d)
    # n * n times the variance, a whole number.
    spread = {
        (i, j): n * int(q) - (rest[i] + (rest[j] if i != j else 0)) ** 2
        for i, j, q in zip(rows.tolist(), columns.tolist(), square_sums)
    }
    out = np.empty((d, d))
    for (i, j), s in spread.items():
        between = Fraction(s) if i == j else Fraction(s - spread[i, i] - spread[j, j], 2)
        out[i, j] = out[j, i] = float(between / n**2)
    return out


def distinct_vectors(entries: DataFrame) -> DataFrame:
    """Each vector of whole numbers ``x`` once, all of the most common length."""
    fit = stored(entries.where("x IS NOT NULL").select("x").distinct(), "vectors")
    lengths = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(2).collect()
    return fit.where(F.size("x") == lengths[0].width) if len(lengths) > 1 else fit


def fit_whitening(fit: DataFrame, components: int = 16) -> Whitening | None:
    """Whitening for the vectors ``x`` of ``fit``; none for an empty table."""
    n, *sums = [int(v) for v in sum_over_rows(fit, exact_sums, "decimal(38,0)")] or [0]
    if not n:
        return None
    model = Whitening(n, sums, np.empty((0, 0)), [])
    v = covariance(n, model.rest, sum_over_rows(fit, squares(model.centre), "decimal(38,0)"))
    values, vectors = np.linalg.eigh(v)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = float(np.trace(v))
    scale = np.where(values > total * len(v) * np.finfo(float).eps, values, np.nan)
    return Whitening(n, sums, vectors / np.sqrt(scale), [float(e) / total if total else None for e in values])


def centred(matrix: np.ndarray, model: Whitening) -> np.ndarray:
    return (matrix - model.centre) - np.array([float(Fraction(r, model.n)) for r in model.rest])


def identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    basis = model.basis[:, ~np.isnan(model.basis).any(0)]
    k = basis.shape[1]
    if not k:
        return None

    def measure(matrix: np.ndarray) -> np.ndarray:
        w = centred(matrix, model) @ basis
        return np.append(w.sum(0), w.T @ w)

    sums = np.array(sum_over_rows(fit, measure, "double")) / model.n
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())


def distances(matrix: np.ndarray, model: Whitening) -> list[int | None]:
    """Each vector's exact squared distance from the mean, times ``n`` squared; null beyond 63 bits."""
    z = matrix - model.centre
    if (int(np.abs(z).max()) * model.n + model.n) ** 2 * z.shape[1] >= 1 << 63:
        z = z.astype(object)
    away = z * model.n - np.array(model.rest, z.dtype)
    return [d if d < 1 << 63 else None for d in (away * away).sum(1).tolist()]


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """``vectors`` that take part, plus ``whitened``, ``explained``, ``n``, ``deviation`` and ``identity_error``.

    ``whitened`` holds the vector's components by falling variance and
    ``explained`` their shares of the total variance. ``deviation`` is the exact
    squared distance from the mean, in units of ``1 / n`` of a rounding step.
    ``identity_error`` tells how far the fitted vectors' covariance is from the
    identity after whitening.
    """
    made = {"whitened", "explained", "n", "deviation", "identity_error"}
    kept = [c for c in vectors.columns if c.lower() not in made]
    (x,) = free_names(vectors, "x")
    entries = whole_entries(F.col(f"`{vector}`"))
    fit = distinct_vectors(vectors.select(entries.alias("x")))
    model = fit_whitening(fit, components)
    results = T.DataType.fromDDL("whitened array<double>, deviation long")
    given = vectors.select(*[F.col(f"`{c}`") for c in kept], entries.alias(x))
    if model is None:
        given, error = given.where(F.lit(False)), None
    else:
        given, error = given.where(F.size(x) == len(model.sums)), identity_error(fit, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in matrices(batches, x):
            found = pa.array(list(centred(matrix, model) @ model.basis), pa.list_(pa.float64()), from_pandas=True)
            arrays = [*(part.column(c) for c in kept), found, pa.array(distances(matrix, model), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, "whitened", "deviation"])

    out = given.mapInArrow(run, T.StructType([vectors.schema[c] for c in kept] + results.fields))
    explained = F.array(*[F.lit(e) for e in model.explained]) if model else F.array()
    return out.withColumns(
        {
            "whitened": F.transform("whitened", lambda w: F.when(~F.isnan(w), w)),
            "explained": explained.cast("array<double>"),
            "n": F.lit(model.n if model else 0).cast("long"),
            "identity_error": F.lit(error).cast("double"),
        }
    )
