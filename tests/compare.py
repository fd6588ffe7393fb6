"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "passage_records",
    "camera_lines", "recorder_lines",
    "speed_lines",
    "owner_lines",
    "plate_queries",
    "text_lines",
    "url_records",
    "number_lines",
    "word_totals",
)


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(normalize(r[c]) for c in columns) for r in df.collect()), key=_key)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    rows = [tuple(normalize(v) for v in row) for row in cursor.fetchall()]
    con.close()
    return columns, sorted(rows, key=_key)


def first_difference(left: list[tuple], right: list[tuple]) -> str:
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:3]
    only_right = list((b - a).elements())[:3]
    return f"only in Spark: {only_left}; only in reference: {only_right}"
