"""Removes boilerplate lines: those that appear on many different sites.

How far a line spreads is the number of distinct sites it appears on. It is
estimated by HyperLogLog sketches per line hash, which merge while Spark
aggregates; where an estimate is too near the threshold to be trusted, the
sites are counted exactly. A boilerplate line stays in the document with the
smallest id that has it, so that no content vanishes with its last copy.

Lines are compared by a 128-bit hash of their trimmed text. A sentence that eight
sites share was hardly written eight times, but a short line may well have been,
so short ones must in addition be on a large share of all sites. Lines without a
letter, such as brackets and rules, are layout and stay.

Defined cases: a null text stays null and has no lines; a null site is no site;
a null id counts as larger than any other; repeated rows are treated alike; an
empty table gives an empty result; other columns pass through, and those named
like the results are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.frames import SPACES, free_names, stored

SHORT = 30  # characters
SHORT_SHARE = 0.5  # of all sites, that a short line must be on
MARGIN = 0.1  # estimates within this share of the threshold are counted exactly; six standard errors of a sketch


def line_keys(line: Column) -> tuple[Column, Column]:
    trimmed = F.btrim(line, F.lit(SPACES))
    return F.xxhash64(trimmed).alias("h1"), F.xxhash64(F.lit(1), trimmed).alias("h2")


def text_lines(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """``id, site, t, pos, short, h1, h2`` of every line with a letter; ``t`` is a hash of the whole text."""
    split = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.col(site).alias("site"), F.xxhash64(text).alias("t"), F.split(text, "\n").alias("lines")
    )
    lines = split.select("id", "site", "t", F.posexplode("lines").alias("pos", "line"))
    short = F.length(F.btrim("line", F.lit(SPACES))) < SHORT
    return lines.where(F.col("line").rlike(r"\p{L}")).select("id", "site", "t", "pos", short.alias("short"), *line_keys(F.col("line")))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``h1, h2, keeper``: lines on enough sites and the smallest document id that has them."""
    n_sites = lines.select("site").distinct().where("site is not null").count()
    needed = F.when(F.col("short"), max(min_sites, math.ceil(SHORT_SHARE * n_sites))).otherwise(min_sites)
    spread = stored(
        lines.groupBy("h1", "h2")
        .agg(F.hll_sketch_agg(F.xxhash64("site")).alias("sites"), F.min("id").alias("keeper"), F.count("site").alias("n"), F.first("short").alias("short"))
        .withColumn("needed", needed)
        .where("n >= needed")
        .select("h1", "h2", "keeper", "needed", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= F.col("needed") * (1 - MARGIN)),
        "line-spread",
    )
    sure = F.col("sites") > F.col("needed") * (1 + MARGIN)
    near = spread.where(~sure)
    counted = (
        lines.join(near.select("h1", "h2", "needed"), ["h1", "h2"])
        .where("site is not null")
        .select("h1", "h2", "needed", "site")
        .distinct()
        .groupBy("h1", "h2", "needed")
        .count()
        .where("count >= needed")
    )
    return spread.where(sure).union(near.join(counted, ["h1", "h2"], "left_semi")).select("h1", "h2", "keeper")


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 8, doc_id: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, plus ``n_lines`` and ``n_removed_lines``."""
    lines = stored(text_lines(docs, doc_id, text, site), "lines")
    found = stored(boilerplate_lines(lines, min_sites), "boilerplate")
    removed = (
        lines.join(found, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "t")
        .agg(F.collect_set("pos").alias("removed"))
    )
    parts, of_id, of_text, gone = free_names(docs, "parts", "of_id", "of_text", "gone")
    removed = removed.withColumnsRenamed({"id": of_id, "t": of_text, "removed": gone})
    kept = F.expr(
        f"transform(array_except(sequence(0, size({parts}) - 1), {gone}), i -> get({parts}, i))"
    )
    changed = F.col(gone).isNotNull()
    return (
        docs.drop("n_lines", "n_removed_lines")
        .join(
            removed,
            F.col(doc_id).cast("long").eqNullSafe(F.col(of_id)) & (F.xxhash64(text) == F.col(of_text)),
            "left",
        )
        .withColumn(parts, F.split(text, "\n"))
        .withColumns(
            {
                text: F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(text)),
                "n_lines": F.coalesce(F.size(parts), F.lit(0)).cast("long"),
                "n_removed_lines": F.coalesce(F.size(gone), F.lit(0)).cast("long"),
            }
        )
        .drop(parts, of_id, of_text, gone)
    )
