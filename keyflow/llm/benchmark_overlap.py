"""Finds benchmark passages inside documents, as a set join on shingles with a prefix filter.

An item's windows of a fixed number of words are sets of three-word shingles.
A document can only hold a window if it holds all of its shingles, so it is
enough to join on the rarest one: windows are looked up where that shingle
stands, and a window with a shingle that no document has is left out at once.
How often shingles occur is counted over all documents. The place of the
shingle then fixes where the window would begin and end; those that would reach
beyond the document go, and the rest are compared word by word.

Everything runs as DataFrame expressions. A frequent shingle meets the
benchmark in joins of a few columns. The benchmark's shingles are counted and
broadcast up to a fixed number; beyond it, adaptive execution splits the
partitions of frequent ones.

Defined cases: null texts and texts without words hold nothing and are in
nothing; items shorter than a window are one window; items of the same id count
once; an item without an id marks words but is not listed; repeated rows get
the same result each; input columns named like the results are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.frames import free_names, stored

SHINGLE = 3  # words
MAX_BROADCAST = 2_000_000  # shingles, of 8 bytes each
UPPER = "".join(map(chr, range(65, 91)))
MARKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def plain_words(text: Column) -> Column:
    """Runs of digits, lower-cased Latin letters and all characters beyond ASCII."""
    spaced = F.btrim(F.translate(text, UPPER + MARKS, UPPER.lower() + " " * len(MARKS)))
    return F.when(F.length(spaced) > 0, F.split(spaced, " +")).otherwise(F.array().cast("array<string>"))


def shingles(words: str, size: int) -> Column:
    """A hash for each run of ``size`` words, in order; ``words`` names an array column."""
    hashed = ", ".join(f"get({words}, i + {k})" for k in range(size))
    return F.expr(f"transform(if(size({words}) < {size}, array(), sequence(0, size({words}) - {size})), i -> xxhash64({hashed}))")


def item_windows(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """``passage, length, items``: every distinct window of the items' texts and whose it is."""
    worded = items.select(F.col(item).alias("item"), plain_words(F.col(text)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    cut = worded.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, window))).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items"))


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    doc: str = "doc_id",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit`` (words inside any window's occurrence), ``items`` and ``contaminated``.

    ``items`` are the ids, sorted, of the items of which a window occurs.
    """
    made = {"n_words", "n_hit", "items", "contaminated"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in made]
    key, words, found = free_names(docs, "key", "words", "found")
    # Should two documents share this hash, both are compared with the windows of either.
    identity, worded = F.xxhash64(f"`{doc}`", f"`{text}`"), plain_words(F.col(f"`{text}`"))
    windows = stored(item_windows(items, item, item_text, window), "windows")
    begins = candidates(docs.select(identity.alias("key"), worded.alias("words")), windows).toDF(key, found)
    # The join moves texts, which are smaller than their words.
    matched = docs.select(*kept, identity.alias(key)).join(begins, key, "left").withColumn(words, worded)
    return verified(matched, words, found).drop(key, words, found)


def placed_shingles(texts: DataFrame, size: int, *columns: Column | str) -> DataFrame:
    """A row for each run of ``size`` words: ``at`` (where it begins), ``shingle`` and these columns."""
    return texts.select(*columns, F.posexplode(shingles("words", size)).alias("at", "shingle"))


def candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key, found``: where in each document a window's rarest shingle stands, and so where the window would begin."""
    size = F.least(F.size("words"), F.lit(SHINGLE))  # smaller only for items of one or two words
    sizes = [r[0] for r in windows.select(size).distinct().collect()] or [SHINGLE]
    parts = [placed_shingles(windows.where(size == n), n, "words") for n in sizes]
    sought = stored(reduce(DataFrame.unionByName, parts), "shingles")
    parts = [placed_shingles(docs, n, "key", F.size("words").alias("n")) for n in sizes]
    wanted = stored(sought.select("shingle").distinct(), "wanted")
    if wanted.count() <= MAX_BROADCAST:
        wanted = F.broadcast(wanted)
    places = stored(reduce(DataFrame.unionByName, parts).join(wanted, "shingle"), "places")
    counted = places.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest = (
        sought.join(counted, "shingle", "left")
        .groupBy("words")
        .agg(
            F.min(F.struct("frequency", "shingle", "at")).alias("rarest"),
            F.bool_and(F.col("frequency").isNotNull()).alias("possible"),
        )
        .where("possible")
        .join(windows, "words")
        .select("rarest.shingle", F.col("rarest.at").alias("offset"), F.size("words").alias("length"),
                F.array_join("words", " ").alias("passage"), "items")
    )
    start = F.col("at") - F.col("offset")
    fitting = places.join(stored(rarest, "prefixes"), "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n")))
    return fitting.groupBy("key").agg(F.collect_set(F.struct(start.alias("start"), "length", "passage", "items")).alias("found"))


def verified(matched: DataFrame, words: str, found: str) -> DataFrame:
    """Compares each candidate with the document's words and sums up what holds."""
    holds = F.filter(found, lambda w: F.array_join(F.slice(words, w["start"] + 1, w["length"]), " ") == w["passage"])
    covered = F.expr(
        f"""aggregate(array_sort(transform({found}, w -> struct(w.start AS start, w.start + w.length AS end))),
            struct(0L AS n, 0 AS upto),
            (a, w) -> struct(a.n + greatest(0, w.end - greatest(a.upto, w.start)) AS n, greatest(a.upto, w.end) AS upto),
            a -> a.n)"""
    )
    listed = F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda w: w["items"]))))
    return matched.withColumn(found, holds).withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "n_hit": F.coalesce(covered, F.lit(0)).cast("long"),
            "items": F.coalesce(listed, F.array()),
            "contaminated": F.coalesce(F.size(found) > 0, F.lit(False)),
        }
    )
