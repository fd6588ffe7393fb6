"""Two-input operators: union, connected maps and lookups against reference data.

A lookup answers each fact with the reference value for its key. The as-of
form uses the value known when the fact arrived: facts and updates are merged
into one ordered stream per key and the latest update is carried forward
(:func:`keyflow.operators.ordered.last_known`), which is linear in the input
and never pairs a fact with every update of its key. The current form joins
against a snapshot; the snapshot is broadcast only when its measured size is
under a limit, and joined by a shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import seconds_between, seconds_since_epoch
from keyflow.operators.ordered import last_known

# Decompressed rows take several times their Parquet size in memory.
PARQUET_EXPANSION = 5
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of all inputs, matched by column name; no de-duplication and no order."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect(left: DataFrame, right: DataFrame, side: str = "side", names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Two inputs of one shape as one, each row tagged with the input it came from."""
    return left.withColumn(side, F.lit(names[0])).unionByName(right.withColumn(side, F.lit(names[1])))


def lookup_asof(
    facts: DataFrame,
    updates: DataFrame,
    key: str,
    fact_order: Sequence[str],
    update_order: Sequence[str],
    value: str,
    segment_of,
    default: str,
    out: str = "name",
) -> DataFrame:
    """Answer each fact with the latest update of its key at or before it.

    ``fact_order`` and ``update_order`` are equally long lists of columns
    (time first, then a tie-breaker); an update at the same time as a fact
    counts as earlier. ``segment_of(time_column)`` gives the segment used to
    spread hot keys. Adds ``out`` (``default`` when nothing matched) and
    ``found``; the fact columns are kept.
    """
    order_names = [f"_o{i}" for i in range(len(fact_order))]
    fact_cols = facts.columns
    f = facts.select(
        *[F.col(c) for c in fact_cols],
        *[F.col(c).alias(n) for c, n in zip(fact_order, order_names)],
        F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_value"),
    )
    u = updates.select(
        F.col(key),
        *[F.col(c).alias(n) for c, n in zip(update_order, order_names)],
        F.lit(0).alias("_kind"),
        F.col(value).cast("string").alias("_value"),
    )
    for c in fact_cols:
        if c != key:
            u = u.withColumn(c, F.lit(None).cast(facts.schema[c].dataType))
    order = [order_names[0], "_kind", *order_names[1:]]
    merged = last_known(f.unionByName(u), [key], order, "_value", "_known", segment_of(order_names[0]))
    return (
        merged.where(F.col("_kind") == 1)
        .select(
            *fact_cols,
            F.coalesce(F.col("_known"), F.lit(default)).alias(out),
            F.col("_known").isNotNull().alias("found"),
        )
    )


def table_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` according to its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def materialize(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` as Parquet under ``path`` and read it back, with its stored size.

    The written table cuts lineage: later steps and retried tasks read it
    instead of recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), table_bytes(spark, path)


def lookup_current(
    facts: DataFrame,
    snapshot: DataFrame,
    snapshot_bytes: int,
    key: str,
    value: str,
    default: str,
    out: str = "name",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Enrich facts with the snapshot's value for their key, or ``default``.

    ``snapshot`` has one row per key and ``snapshot_bytes`` is its stored size
    (see :func:`materialize`). Below ``max_broadcast_bytes`` after expansion
    every task gets a copy of the snapshot; above it both sides are shuffled
    by key, and adaptive execution splits skewed keys.
    """
    side = snapshot.select(F.col(key), F.col(value).alias("_value"))
    if snapshot_bytes * PARQUET_EXPANSION <= max_broadcast_bytes:
        side = F.broadcast(side)
    joined = facts.join(side, on=key, how="left")
    return joined.select(
        *facts.columns,
        F.coalesce(F.col("_value"), F.lit(default)).alias(out),
        F.col("_value").isNotNull().alias("found"),
    )


def without_match(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, tolerance_seconds: int, bucket_seconds: int = 60
) -> DataFrame:
    """The left rows that no right row with equal ``keys`` comes within ``tolerance_seconds`` of.

    A range join made an equi-join: times fall into buckets, and each right row
    is offered to every bucket that its tolerance reaches, mostly one. Rows
    meet on ``keys`` plus bucket and are then checked exactly, so no key's rows
    are paired wholesale.
    """
    bucket_seconds = max(bucket_seconds, 2 * tolerance_seconds + 1)
    seconds = seconds_since_epoch(time)

    def bucket(shift: int) -> Column:
        return F.floor((seconds + F.lit(shift)) / F.lit(bucket_seconds))

    # One more second on each side covers the fractions that whole seconds cut off.
    reach = tolerance_seconds + 1
    offers = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col(time).alias("_r_time"),
        F.explode(F.array_distinct(F.array(bucket(-reach), bucket(reach)))).alias("_r_bucket"),
    )
    close = F.abs(seconds_between(time, "_r_time")) <= tolerance_seconds
    same = F.col("_bucket") == F.col("_r_bucket")
    for k in keys:
        same = same & (F.col(k) == F.col(f"_r_{k}"))
    return left.withColumn("_bucket", bucket(0)).join(offers, same & close, "left_anti").drop("_bucket")


def match_across_sources(
    df: DataFrame,
    source: str,
    keys: Sequence[str],
    time: str,
    tolerance_seconds: int,
    out: str = "matched",
) -> DataFrame:
    """Flag every row that has a row of another ``source`` with equal ``keys`` within the tolerance.

    One shuffle and no join: each row goes to its own time bucket (one
    tolerance wide) as a probe and to that bucket and both neighbours as an
    offer; rows are grouped by ``keys`` and bucket, and each probe is checked
    against the offers of its group. A group holds only rows of one key within
    three tolerances, so groups stay small however large a key is overall.
    """
    bucket = F.floor(seconds_since_epoch(time) / F.lit(tolerance_seconds))
    columns = df.columns
    row = F.struct(*[F.col(c) for c in columns])
    placed = df.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        row.alias("_row"),
        F.inline(
            F.array(
                F.struct((bucket - 1).alias("_bucket"), F.lit(False).alias("_probe")),
                F.struct(bucket.alias("_bucket"), F.lit(True).alias("_probe")),
                F.struct((bucket + 1).alias("_bucket"), F.lit(False).alias("_probe")),
            )
        ),
    )
    grouped = placed.groupBy(*[f"_k_{k}" for k in keys], "_bucket").agg(
        F.collect_list(F.struct(F.col("_probe"), F.col("_row"))).alias("_items")
    )

    def verdict(p: Column) -> Column:
        near = F.exists(
            F.col("_items"),
            lambda o: (o["_row"][source] != p["_row"][source])
            & (F.abs(seconds_between(p["_row"][time], o["_row"][time])) <= tolerance_seconds),
        )
        return F.struct(*[p["_row"][c].alias(c) for c in columns], near.alias(out))

    probes = F.filter(F.col("_items"), lambda i: i["_probe"])
    return grouped.select(F.inline(F.transform(probes, verdict)))
