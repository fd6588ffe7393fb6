"""Keyed counts and sums, fan-out counts and top-k reports.

All aggregates are plain ``groupBy``s, so Spark aggregates partially on the map
side before the shuffle and a hot key costs one row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], out: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def explode_tokens(df: DataFrame, tokens: Column, keep: Sequence[str], pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per token with its 0-based position."""
    return df.select(*keep, F.posexplode(tokens).alias(pos, token))


def fan_out(df: DataFrame, branches: Mapping[str, Column], kind: str = "kind", key: str = "key") -> DataFrame:
    """Send every row to every branch: one output row per (row, branch) from a single scan."""
    tagged = F.array(*[F.struct(F.lit(name).alias(kind), value.alias(key)) for name, value in branches.items()])
    return df.select(F.inline(tagged))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``order`` must be total (break ties explicitly). Each task keeps its own
    best ``k`` before the final merge, so no full sort happens.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_count_estimate(df: DataFrame, key: str, item: str, precision: int = 14, out: str = "estimate") -> DataFrame:
    """Distinct ``item`` per ``key`` from one HyperLogLog sketch each, with ``2**precision`` registers.

    Sketches merge across tasks without shuffling the items. Small sets are
    kept as lists of hashes, so their counts are practically exact.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(item, precision)).cast("double")
    return df.groupBy(key).agg(estimate.alias(out))
