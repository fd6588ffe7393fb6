"""Routing rows to named outputs in one pass.

A router adds a column naming the output of each row; outputs are then
filters on that column (lazy, sharing one scan when cached or written with
``partitionBy``). Split/select attaches a list of labels, so one row may go to
several selections.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, out: str = "route") -> DataFrame:
    """Add ``out``: the name of the first rule whose condition holds, else ``default``."""
    expr = None
    for name, condition in rules:
        expr = F.when(condition, F.lit(name)) if expr is None else expr.when(condition, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def route_outputs(df: DataFrame, names: Iterable[str], column: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route name."""
    return {name: df.where(F.col(column) == name) for name in names}


def split_labels(df: DataFrame, labels: Mapping[str, Column], out: str = "labels") -> DataFrame:
    """Add ``out``: the array of every label whose condition holds for the row."""
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in labels.items()])
    return df.withColumn(out, F.filter(tags, lambda t: t.isNotNull()))


def select_label(df: DataFrame, label: str, column: str = "labels") -> DataFrame:
    """Rows carrying ``label``."""
    return df.where(F.array_contains(column, label))
