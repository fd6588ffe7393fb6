"""Order-dependent per-key operators that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key holding a third of the data becomes a third of the job on a
single core. These operators split each key into *segments*, a coarse,
order-preserving function of the ordering columns (by default the hour of the
leading timestamp), and work in two levels:

1. a window over ``(key, segment)`` computes the answer inside each segment;
2. a small table with one row per ``(key, segment)`` carries the effect of all
   earlier segments (a sum, a last value), and is joined back.

The table comes from the last row of each segment, so it needs the columns that
the rows need anyway, and Spark reads and shuffles the input once for both,
unless rows carry further columns. Key columns must not be null, and ordering
columns are ascending; ``segment`` must never decrease along the ordering.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.times import days_since_epoch, hours_since_epoch

_SEG = "_segment"


def hourly(column: str) -> Column:
    """The default segment: whole hours since the epoch of a timestamp column."""
    return hours_since_epoch(column)


def daily(column: str) -> Column:
    """A coarser segment: whole days since the epoch of a timestamp column."""
    return days_since_epoch(column)


def _segmented(df: DataFrame, keys: Sequence[str], segment: Column) -> tuple[DataFrame, list[str]]:
    part = [*keys, _SEG]
    return _without_nulls(df.withColumn(_SEG, segment), part), part


def _without_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops what the join with the carried values would drop, before the shuffle and alike for both of its sides."""
    return df.where(reduce(and_, [F.col(c).isNotNull() for c in columns]))


def _ends_segment(part: Sequence[str], order: Sequence[str]) -> Column:
    """Whether a row is the last of its segment.

    Taking what a segment carries on from this row, rather than from an
    aggregate, needs the same columns as the rows themselves, so Spark shuffles
    and reads the input once for both.
    """
    return F.lead(F.lit(1)).over(Window.partitionBy(*part).orderBy(*order)).isNull()


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: Column,
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add each named sum and maximum over the key's rows up to and including this one.

    Both can be merged, so a segment takes over what all earlier ones came to.
    So can whatever follows from sums: a mean from a sum and a count, distinct
    values from a count of first occurrences (:func:`first_occurrence`).
    """
    named = {**(sums or {}), **(maxima or {})}
    merge = {name: F.sum if name in (sums or {}) else F.max for name in named}
    inputs = [c if isinstance(c, str) else f"_v{n}" for n, c in enumerate(named.values())]
    computed = {name: c for name, c in zip(inputs, named.values()) if not isinstance(c, str)}
    seg_df, part = _segmented(df.withColumns(computed), keys, segment)
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    inner = seg_df.withColumns({f"_in{n}": f(v).over(upto) for n, (v, f) in enumerate(zip(inputs, merge.values()))})
    carry = inner.withColumn("_end", _ends_segment(part, order)).where("_end").select(
        *part, *[f(f"_in{n}").over(before).alias(f"_carry{n}") for n, f in enumerate(merge.values())]
    )
    joined = inner.join(carry, on=part)
    out = {}
    for n, (name, f) in enumerate(merge.items()):
        here, earlier = F.col(f"_in{n}"), F.col(f"_carry{n}").cast(inner.schema[f"_in{n}"].dataType)
        out[name] = F.coalesce(here + earlier, here, earlier) if f is F.sum else F.greatest(here, earlier)
    made = [f"{c}{n}" for n in range(len(named)) for c in ("_in", "_carry")]
    return joined.withColumns(out).drop(_SEG, *computed, *made)


def first_occurrence(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = 1 for the first row of each distinct ``keys``, 0 for all others."""
    first = F.lag(F.lit(1)).over(Window.partitionBy(*keys).orderBy(*order)).isNull()
    return df.withColumn(out, first.cast("long"))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    out: str,
    segment: Column,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one."""
    return running_aggregates(df, keys, order, segment, sums={out: value})


def running_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, segment: Column
) -> DataFrame:
    """Add ``out`` = number of the key's rows up to and including this one."""
    return running_total(df, keys, order, F.lit(1).cast("bigint"), out, segment)


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    segment: Column,
    default: Column | None = None,
) -> DataFrame:
    """Add ``out`` = ``value`` of the key's previous row, or ``default`` for its first row."""
    seg_df, part = _segmented(df, keys, segment)
    w = Window.partitionBy(*part).orderBy(*order)
    inner = seg_df.withColumn("_prev_in", F.lag(value).over(w)).withColumn(
        "_first", F.lag(F.lit(1)).over(w).isNull()
    )
    before = Window.partitionBy(*keys).orderBy(_SEG)
    ends = inner.withColumn("_end", _ends_segment(part, order)).where("_end")
    carry = ends.select(*part, F.lag(value).over(before).alias("_carry"))
    joined = inner.join(carry, on=part)
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_in"))
    if default is not None:
        prev = F.coalesce(prev, default)
    return joined.withColumn(out, prev).drop("_prev_in", "_first", "_carry", _SEG)


def last_known(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    segment: Column,
) -> DataFrame:
    """Add ``out`` = the latest non-null ``value`` of the key up to and including this row.

    This is an as-of lookup when updates (with a value) and questions (with
    null) share one ordered stream per key.
    """
    seg_df, part = _segmented(df, keys, segment)
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = seg_df.withColumn("_last_in", F.last(value, ignorenulls=True).over(upto))
    before = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    ends = inner.withColumn("_end", _ends_segment(part, order)).where("_end")
    carry = ends.select(*part, F.last("_last_in", ignorenulls=True).over(before).alias("_carry"))
    joined = inner.join(carry, on=part)
    return joined.withColumn(out, F.coalesce("_last_in", "_carry")).drop("_last_in", "_carry", _SEG)


def dense_index(
    df: DataFrame,
    bucket: Column,
    order: Sequence[str],
    out: str,
    bucket_bound: int | None = None,
) -> DataFrame:
    """Add ``out`` = a dense 0-based position of each row in the order ``(bucket, *order)``.

    Rows are numbered inside each bucket, and buckets are offset by the row
    counts of all earlier buckets. The offset table has one row per bucket; when
    ``bucket_bound`` caps the number of buckets it is broadcast, otherwise the
    join is left to adaptive execution, which measures it first.
    """
    staged = _without_nulls(df.withColumn("_b", bucket), ["_b"])
    inner = staged.withColumn("_local", F.row_number().over(Window.partitionBy("_b").orderBy(*order)) - 1)
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ends = inner.withColumn("_end", _ends_segment(["_b"], order)).where("_end")
    offsets = ends.select("_b", F.coalesce(F.sum(F.col("_local") + 1).over(earlier), F.lit(0)).alias("_offset"))
    if bucket_bound is not None:
        offsets = F.broadcast(offsets)
    return (
        inner.join(offsets, on="_b")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_b", "_local", "_offset")
    )


def dense_index_distinct(
    df: DataFrame, bucket: Column, ids: Sequence[str], out: str, bucket_bound: int | None = None
) -> DataFrame:
    """One row per distinct ``ids`` tuple with ``out`` = its dense 0-based position in ``(bucket, *ids)``.

    ``bucket`` must be a function of ``ids``, so copies of a tuple share a
    bucket: one shuffle by bucket both collapses copies (adjacent after the
    sort) and numbers the tuples.
    """
    w = Window.partitionBy("_b").orderBy(*ids)
    staged = df.select(*ids).withColumn("_b", bucket)
    prev = [F.lag(c).over(w) for c in ids]
    is_copy = F.lit(True)
    for c, p in zip(ids, prev):
        is_copy = is_copy & p.eqNullSafe(F.col(c))
    numbered = (
        staged.withColumn("_copy", F.coalesce(is_copy, F.lit(False)))
        .withColumn("_local", F.dense_rank().over(w) - 1)
        .where(~F.col("_copy"))
    )
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_b")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    )
    if bucket_bound is not None:
        offsets = F.broadcast(offsets)
    return (
        numbered.join(offsets, on="_b")
        .select(*ids, (F.col("_offset") + F.col("_local")).alias(out))
    )
