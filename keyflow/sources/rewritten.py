"""A text file that is rewritten in place, as an endless stream of its lines.

Spark's file stream sees new names only. Here the offset is the file's version
(modification time and size): whenever it changes, the next micro-batch holds
every line of the file again. Lines look like those of a recorded feed:
``line_id`` (where the line begins), ``received_at`` (when the file was
written, as UTC) and ``line``.

The file must lie where the executors can read it, under a path or URI that
``pyarrow.fs`` knows, and should be replaced by renaming a finished one, so
that no reader meets half a file. Versions that come and go between two
micro-batches are skipped, and a batch that is repeated after a failure reads
the file as it is then; the version after it is read as usual.
"""

from __future__ import annotations

import datetime as dt
import io
import os
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

LINES = "line_id long, received_at timestamp_ntz, line string"
PART_BYTES = 64 << 20
EPOCH = dt.datetime(1970, 1, 1)


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


@dataclass
class Range(InputPartition):
    """Lines of one version that begin in a range of bytes."""

    start: int
    end: int
    version: int


class RewrittenFileReader(DataSourceStreamReader):
    def __init__(self, path: str, part_bytes: int) -> None:
        self.path, self.part_bytes = path, part_bytes

    def initialOffset(self) -> dict:
        return {"version": 0, "size": 0}

    def latestOffset(self) -> dict:
        files, path = located(self.path)
        found = files.get_file_info(path)
        if found.type != fs.FileType.File:
            return self.last if hasattr(self, "last") else self.initialOffset()
        self.last = {"version": found.mtime_ns // 1000, "size": found.size}
        return self.last

    def partitions(self, start: dict, end: dict) -> list[Range]:
        if start == end:
            return []
        return [Range(s, s + self.part_bytes, end["version"]) for s in range(0, end["size"], self.part_bytes)]

    def read(self, partition: Range) -> Iterator[tuple]:
        files, path = located(self.path)
        written = EPOCH + dt.timedelta(microseconds=partition.version)
        with io.BufferedReader(files.open_input_file(path)) as file:
            at = partition.start
            if at:
                # The line that the byte before belongs to is another range's.
                file.seek(at - 1)
                at += len(file.readline()) - 1
            while at < partition.end and (line := file.readline()):
                yield at, written, line.removesuffix(b"\n").decode(errors="replace")
                at += len(line)


class RewrittenFile(DataSource):
    """``spark.readStream.format("rewritten_file").load(path)``, once registered."""

    @classmethod
    def name(cls) -> str:
        return "rewritten_file"

    def schema(self) -> str:
        return LINES

    def streamReader(self, schema) -> RewrittenFileReader:
        return RewrittenFileReader(self.options["path"], int(self.options.get("partBytes", PART_BYTES)))


def stream_rewritten_file(spark: SparkSession, path: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The lines of every version of the file at ``path``, for as long as the stream runs."""
    spark.dataSource.register(RewrittenFile)
    return spark.readStream.format("rewritten_file").option("partBytes", str(part_bytes)).load(path)
