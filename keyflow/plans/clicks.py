"""Click counts over the long-URL topic (``url WHITESPACE referer``)."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.aggregates import count_by, fan_out, top_k
from keyflow.operators.records import parse_click_records
from keyflow.sources.tables import read_table

TOPIC = "url_records"


def url_referer_counts_of(records: DataFrame) -> DataFrame:
    """Two independent counts from one scan: per URL and per referer."""
    clicks = parse_click_records(records)
    both = fan_out(clicks, {"url": F.col("url"), "referer": F.col("referer")})
    return count_by(both, ["kind", "key"], "n")


def url_referer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per URL and per referer."""
    return url_referer_counts_of(read_table(spark, root, TOPIC))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, ASCII letters in lower case; else ``''``."""
    return F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)


def site_referrals(spark: SparkSession, root: str) -> DataFrame:
    """Clicks that each referring host brings to each clicked site, and their share of the site's clicks.

    Direct visits have the referrer ``''``. The totals per site are summed from
    the counted pairs, so no site's clicks meet in one task.
    """
    clicks = parse_click_records(read_table(spark, root, TOPIC))
    hosts = clicks.select(host_of(F.col("url")).alias("site"), host_of(F.col("referer")).alias("referrer"))
    pairs = count_by(hosts.where(F.col("site") != ""), ["site", "referrer"], "clicks")
    totals = pairs.groupBy("site").agg(F.sum("clicks").alias("_all"))
    return pairs.join(totals, "site").select("site", "referrer", "clicks", (F.col("clicks") / F.col("_all")).alias("share"))


def top_urls(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most clicked URLs, ties by URL."""
    urls = (
        parse_click_records(read_table(spark, root, TOPIC))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(urls, k, [F.col("n").desc(), F.col("url").asc()]).select("rank", "url", "n")
