"""Input tables as Parquet, read as a batch or as a stream of files.

A table ``name`` under ``root`` is ``root/name.parquet``: one file, or a folder
of part files. Streams read the same path through a glob so that both layouts
work with the file stream source, and new part files dropped into a folder
table become new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the same table, with the schema taken from its footer.

    At most one of the two limits may be given.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    # The last character as a one-letter class turns the path into a glob
    # matching exactly this name, which the file stream source accepts for
    # both a single file and a folder.
    glob = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(glob)
