"""File outputs: text files per parallel writer, routed outputs and quarantine tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, column: str, path: str, writers: int | None = None) -> None:
    """Write one column as UTF-8 lines; ``writers`` files when given (one per writer)."""
    out = df.select(F.col(column).cast("string").alias("value"))
    if writers:
        out = out.repartition(writers)
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_routes(df: DataFrame, path: str, route: str = "route") -> None:
    """Write every route as its own output folder (``route=<name>``) in one pass."""
    df.write.mode("errorifexists").partitionBy(route).parquet(path)


def kept_at(df: DataFrame, output: str | None, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """``df`` itself, or with an ``output`` folder what ``write(df, output)`` put there."""
    if output is None:
        return df
    write(df, output)
    return df.sparkSession.read.schema(df.schema).parquet(output).select(df.columns)


def write_rejects(df: DataFrame, path: str, status: str = "status") -> None:
    """Quarantine the rows whose status is not ``ok``, with their reason."""
    df.where(F.col(status) != "ok").write.mode("errorifexists").parquet(path)


def number_files(lines: DataFrame, bucket: str, value: str, max_bytes: int) -> DataFrame:
    """``lines`` plus ``file``: a number per task and bucket that changes before a file would exceed ``max_bytes``.

    To be written with ``partitionBy(bucket, "file")``. Lines are added up as
    they pass through a task, without a shuffle, so this works on streams too.
    Files reach at least half the limit; a line of more than half has its own.
    """
    half = max_bytes // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, long_lines = defaultdict(int), 0  # bytes of ordinary lines so far, by bucket
        for batch in batches:
            size = pc.add(pc.fill_null(pc.binary_length(batch.column(value)), 0), 1).to_pandas().astype("int64")
            long = size > half
            rows = pd.DataFrame({"bucket": batch.column(bucket).to_pandas(), "size": size.where(~long, 0)})
            upto = rows.groupby("bucket", dropna=False)["size"].cumsum() + rows["bucket"].map(lambda b: filled[b])
            # Ordinary lines get even numbers, long ones odd numbers.
            number = (upto - rows["size"]) // half * 2
            number[long] = (long_lines + long.cumsum()[long]) * 2 - 1
            long_lines += int(long.sum())
            for name, size_of in rows.groupby("bucket", dropna=False)["size"].sum().items():
                filled[name] += int(size_of)
            yield batch.append_column("file", pa.array(number.to_numpy("int64")))

    return lines.mapInArrow(run, lines.select("*", F.lit(0).cast("long").alias("file")).schema)
