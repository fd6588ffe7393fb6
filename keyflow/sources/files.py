"""Text folders and integer ranges.

A text folder is read line by line. Files whose names start with ``.`` or
``_`` are hidden (editor swap files, job markers) and in-flight copies carry
``_COPYING_`` in their name until they are renamed; batch scans skip hidden
files, streams also skip in-flight ones and see each finished file once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def visible_file(name: Column | str) -> Column:
    """File name does not start with ``.`` or ``_``."""
    c = F.col(name) if isinstance(name, str) else name
    return ~(c.startswith(".") | c.startswith("_"))


def finished_file(name: Column | str) -> Column:
    """Visible, and not an in-flight copy."""
    c = F.col(name) if isinstance(name, str) else name
    return visible_file(c) & ~c.contains("_COPYING_")


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def scan_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every visible file under ``path`` once: ``file_name, line``.

    Lines end at LF only, so a CR stays part of its line.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    return _with_file_name(df).where(visible_file("file_name"))


def stream_text_folder(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New finished files under ``path`` as a stream of ``file_name, line``.

    The checkpoint remembers which files were read, so a restart delivers each
    file once. Files must be complete when they get their final name.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_file_name(reader.text(path)).where(finished_file("file_name"))
