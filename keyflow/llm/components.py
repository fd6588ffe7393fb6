"""Connected components of a graph given as a table of links.

Alternating star contraction: every node first links its larger neighbours to
the smallest node it knows, then its smaller ones, until each component is a
star around its smallest node. The links stay in tables; a node with very many
links meets them only in partial minima and in joins whose skew adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that is not its component's smallest, from links ``a, b`` (long).

    Links of a node to itself and links with a null end are ignored.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    state = fingerprint(stars)
    while state[0]:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (
            both.withColumnRenamed("root", "other")
            .join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (
            large.join(least, "node")
            .where("root > least")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least)
            .distinct()
        )
        stars, before = stored(small, "links"), state
        state = fingerprint(stars)
        if state == before:
            break
    return stars


def fingerprint(links: DataFrame) -> tuple:
    """Row count and a checksum that does not depend on the order of rows."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
