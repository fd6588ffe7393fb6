"""Delivery to key-value and wide-column stores.

Rows leave through a Spark data source writer: every task opens one connection,
hands over its rows in Arrow batches and commits them together at its end, so a
task that fails leaves nothing behind. Values are absolute totals, so a task
that runs again, or a whole job that does, writes the same values once more.

``connect`` builds the connection on the executors. :class:`RedisHash` and
:class:`RedisKeys` are connections for Redis; any class with the methods of
:class:`Connection` will do for other stores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


class Connection(Protocol):
    def put(self, rows: list[tuple]) -> None:
        """Takes rows, which stay invisible until :meth:`commit`."""

    def commit(self) -> None:
        """Makes all rows taken so far visible at once."""

    def close(self) -> None:
        """Ends the connection; rows that were not committed are dropped."""


class RedisHash:
    """Fields of one hash: rows ``(field, value)``. Needs the ``redis`` package on the executors."""

    def __init__(self, name: str, **options) -> None:
        import redis

        self.name = name
        self.client = redis.Redis(**options)
        self.pipeline = self.client.pipeline(transaction=True)

    def put(self, rows: list[tuple]) -> None:
        if rows:
            self.pipeline.hset(self.name, mapping=dict(rows))

    def commit(self) -> None:
        self.pipeline.execute()

    def close(self) -> None:
        self.client.close()


class RedisKeys(RedisHash):
    """Keys of one database: rows ``(key, value)``."""

    def __init__(self, db: int, **options) -> None:
        super().__init__("", db=db, **options)

    def put(self, rows: list[tuple]) -> None:
        if rows:
            self.pipeline.mset(dict(rows))


@dataclass
class Written(WriterCommitMessage):
    rows: int


class StoreWriter(DataSourceArrowWriter):
    def __init__(self, connect: Callable[[], Connection]) -> None:
        self.connect = connect

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        connection, rows = self.connect(), 0
        try:
            for batch in iterator:
                connection.put(list(zip(*(column.to_pylist() for column in batch.columns))))
                rows += len(batch)
            connection.commit()
        finally:
            connection.close()
        return Written(rows)


def write_rows(df: DataFrame, connect: Callable[[], Connection]) -> None:
    """Puts every row of ``df``, as a tuple of its columns, into the store; returns when all are visible."""

    class Store(DataSource):
        @classmethod
        def name(cls) -> str:
            return "keyflow_store"

        def writer(self, schema, overwrite) -> StoreWriter:
            return StoreWriter(connect)

    df.sparkSession.dataSource.register(Store)
    df.write.format("keyflow_store").mode("append").save()
