"""Word counts over the text feeds (two channels, ``feed-a`` and ``feed-b``).

Two tokenizers are in use: runs of JVM whitespace (:func:`tokens_on_whitespace`)
for the word counts, and the single space (:func:`tokens_on_space`) for token
splitting and the resumable count. Occurrence order is the line's arrival
``(received_at, line_id)``, then the token position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import tokens_on_space, tokens_on_whitespace
from keyflow.operators.aggregates import count_by, explode_tokens
from keyflow.operators.ordered import hourly, running_count
from keyflow.operators.records import drop_containing
from keyflow.sources.tables import read_table

FEED = "text_lines"
LEFT_CHANNEL = "feed-a"
RIGHT_CHANNEL = "feed-b"
# The substring whose lines are dropped.
DROP_NEEDLE = "abc"


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED)


def words_of(text: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per whitespace-separated word: ``*keep, pos, word``."""
    return explode_tokens(text, tokens_on_whitespace("line"), list(keep), token="word")


def word_totals_of(text: DataFrame) -> DataFrame:
    return count_by(words_of(text, ()), ["word"], "count")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all text lines of both channels."""
    return word_totals_of(lines(spark, root))


def word_count_updates(spark: SparkSession, root: str) -> DataFrame:
    """Each word's running count after every occurrence, in arrival order.

    The running count is computed per word and arrival hour and carried across
    hours, so the most frequent word is spread over many tasks.
    """
    occurrences = words_of(lines(spark, root), ("line_id", "received_at"))
    counted = running_count(
        occurrences, ["word"], ["received_at", "line_id", "pos"], "running", hourly("received_at")
    )
    return counted.select("line_id", F.col("pos").cast("int").alias("pos"), "word", "running")


def token_split(spark: SparkSession, root: str) -> DataFrame:
    """Every line split on single spaces: one row per token with its position."""
    tokens = explode_tokens(lines(spark, root), tokens_on_space("line"), ["line_id"])
    return tokens.select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def drop_lines_containing(spark: SparkSession, root: str, needle: str = DROP_NEEDLE) -> DataFrame:
    """Lines that do not contain ``needle`` (case-sensitive), unchanged."""
    return drop_containing(lines(spark, root), "line", needle).select("line_id", "line")


def _side(channel_col: str, names: tuple[str, str]) -> F.Column:
    c = F.col(channel_col)
    return F.when(c == LEFT_CHANNEL, F.lit(names[0])).when(c == RIGHT_CHANNEL, F.lit(names[1]))


def co_map_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the two feeds side by side; a word in both feeds gives two rows."""
    tagged = lines(spark, root).withColumn("side", _side("channel", ("left", "right")))
    words = words_of(tagged.where(F.col("side").isNotNull()), ("side",))
    return count_by(words, ["side", "word"], "count")


def co_flat_map_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Single-space tokens of both feeds as one stream, tagged with their feed."""
    tagged = lines(spark, root).withColumn("side", _side("channel", ("first", "second")))
    tokens = explode_tokens(tagged.where(F.col("side").isNotNull()), tokens_on_space("line"), ["side", "line_id"])
    return tokens.select("side", "line_id", F.col("pos").cast("int").alias("pos"), "token")
