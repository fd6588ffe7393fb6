"""Bounded feedback loops over rows.

Each row goes through ``step`` again while ``keep_going`` holds, up to
``max_passes``; rows leave as soon as the test fails. Rows loop independently,
so the loop runs inside each task on Arrow batches: every pass is one
vectorized step over the rows still in flight, with no shuffle and no job per
pass. Rows that reach the cap leave with a null result and status ``capped``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def iterate_until(
    df: DataFrame,
    column: str,
    step: Callable[[np.ndarray], np.ndarray],
    keep_going: Callable[[np.ndarray], np.ndarray],
    max_passes: int,
    result: str = "result",
    passes: str = "passes",
    status: str = "status",
) -> DataFrame:
    """Loop ``column`` through ``step`` while ``keep_going``; add ``result``, ``passes``, ``status``.

    ``step`` and ``keep_going`` take and return NumPy arrays (vectorized over
    the rows in flight). Every row makes at least one pass. ``column`` must be
    a non-null bigint.
    """
    if max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    schema = T.StructType(
        [
            *df.schema.fields,
            T.StructField(result, T.LongType(), True),
            T.StructField(passes, T.LongType(), False),
            T.StructField(status, T.StringType(), False),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            value = pdf[column].to_numpy(dtype=np.int64, copy=True)
            count = np.zeros(len(value), dtype=np.int64)
            active = np.ones(len(value), dtype=bool)
            for _ in range(max_passes):
                idx = np.flatnonzero(active)
                if idx.size == 0:
                    break
                value[idx] = step(value[idx])
                count[idx] += 1
                active[idx] = keep_going(value[idx])
            out = pdf.copy()
            out[result] = pd.array(np.where(active, 0, value), dtype="Int64")
            out.loc[active, result] = pd.NA
            out[passes] = count
            out[status] = np.where(active, "capped", "done")
            yield out

    return df.mapInPandas(run, schema)


def countdown_step(x: np.ndarray) -> np.ndarray:
    """Decrement positive values; others stay."""
    return np.where(x > 0, x - 1, x)


def still_positive(x: np.ndarray) -> np.ndarray:
    return x > 0
