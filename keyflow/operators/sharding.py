"""Laying a table out in ``n`` shards, with a visible ``shard`` column.

Each function computes the shard of every row as a column, so the placement
can be checked, and :func:`write_shards` writes one output part per shard
(``repartitionById`` places row ``r`` in partition ``shard(r)`` without hashing
it again).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import dense_index, dense_index_distinct


def shard_random(df: DataFrame, n: int, id_columns: Sequence[str], seed: int = 0, out: str = "shard") -> DataFrame:
    """A pseudo-random shard from a seeded hash of the row's id.

    It ignores content and arrival order, and a retried task computes the same
    shards, unlike ``rand()`` after a shuffle.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_columns])
    return df.withColumn(out, F.pmod(h, F.lit(n)).cast("int"))


def shard_balanced(
    df: DataFrame,
    n: int,
    id_columns: Sequence[str],
    buckets: int = 1024,
    out: str = "shard",
    collapse_copies: bool = False,
) -> DataFrame:
    """Deal rows round-robin: shard sizes differ by at most one whatever the key skew.

    Rows get a dense global index from ``buckets`` hash buckets of their id
    (numbered inside each bucket, offset by the counts of earlier buckets), and
    the shard is the index modulo ``n``. The bucket table is bounded by
    ``buckets`` rows and is broadcast. With ``collapse_copies``, rows with equal
    ids count once and only the id columns are kept; the same shuffle does both.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in id_columns]), F.lit(buckets))
    if collapse_copies:
        indexed = dense_index_distinct(df, bucket, list(id_columns), "_idx", bucket_bound=buckets)
    else:
        indexed = dense_index(df, bucket, list(id_columns), "_idx", bucket_bound=buckets)
    return indexed.withColumn(out, F.pmod(F.col("_idx"), F.lit(n)).cast("int")).drop("_idx")


def shard_rescale(
    df: DataFrame,
    shards_in: int,
    factor: int,
    order: Sequence[str],
    bucket: Column,
    in_out: tuple[str, str] = ("in_shard", "out_shard"),
) -> DataFrame:
    """Split each of ``shards_in`` round-robin shards into ``factor`` shards, without mixing them.

    Rows are ranked in ``order`` (``bucket`` is a coarse, order-preserving
    function of it that spreads the ranking); rank ``r`` (0-based) is in input
    shard ``r mod shards_in`` at position ``p = r div shards_in``, and goes to
    output shard ``in_shard * factor + p mod factor``.
    """
    indexed = dense_index(df, bucket, list(order), "_r")
    s = F.pmod(F.col("_r"), F.lit(shards_in))
    p = F.floor(F.col("_r") / F.lit(shards_in))
    return (
        indexed.withColumn(in_out[0], s.cast("int"))
        .withColumn(in_out[1], (s * factor + F.pmod(p, F.lit(factor))).cast("int"))
        .drop("_r")
    )


def shard_by_key(df: DataFrame, key: str, n: int, out: str = "shard") -> DataFrame:
    """The shard the key selects: ``key mod n``, taken non-negative."""
    return df.withColumn(out, F.pmod(F.col(key), F.lit(n)).cast("int"))


def write_shards(df: DataFrame, shard: str, n: int, path: str, fmt: str = "parquet") -> None:
    """Write one output part per shard: part ``k`` holds exactly the rows of shard ``k``."""
    placed = df.repartitionById(n, F.col(shard))
    placed.write.mode("errorifexists").format(fmt).save(path)
