"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.session import work_dir

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text (runs of non-separators) as an array; null and blank texts have none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """How many words a text has, without building them: word starts follow a separator or the beginning."""
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    return F.coalesce(F.regexp_count(spaced, F.lit("[^ ]+")), F.lit(0)).cast("long")


def free_names(df: DataFrame, *bases: str) -> list[str]:
    """Column names that ``df`` does not have (compared as Spark does, without case), one per base."""
    taken = {c.lower() for c in df.columns}
    names = []
    for base in bases:
        name = f"_{base}"
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage and lets several later steps read the same result, also
    after executors were lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_in_worker(name: str, build: Callable[[], object]) -> object:
    """``build()`` once per Python worker process, shared by the tasks that run in it.

    Functions reach the workers by value, so their module's globals start anew
    with each task; loaded vocabularies and caches live in a module of their own.
    """
    store = sys.modules.setdefault("keyflow_worker_store", types.ModuleType("keyflow_worker_store"))
    if not hasattr(store, name):
        setattr(store, name, build())
    return getattr(store, name)


def give_back_memory() -> None:
    """Returns freed memory to the system; idle workers otherwise keep what their largest batch took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # part of the GNU C library only
    if trim:
        trim(0)


def text_slices(texts: pa.Array, size: int = 4_000_000) -> Iterator[list[str]]:
    """An Arrow column's texts as Python strings, in runs of about ``size`` bytes; nulls are empty."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // size
    cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist() if len(block) else []
    for start, end in zip(cuts, [*cuts[1:], len(texts)]):
        yield [t or "" for t in texts.slice(start, end - start).to_pylist()]


def distinct_parts(texts: list[str], separator: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts split at a separator: the distinct parts, each part's number among them, and the parts before each text."""
    parts = pc.split_pattern(pa.array(texts, pa.large_string()), separator)
    codes = parts.flatten().dictionary_encode()
    before = np.asarray(parts.offsets)
    return codes.dictionary.to_pylist(), np.asarray(codes.indices), before - before[0]
