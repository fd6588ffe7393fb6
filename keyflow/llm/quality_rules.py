"""Host-level quality rules: judge documents by their own text and by their host's record.

Each document is measured on its own (length, symbols, repeated lines and
repeated phrases). How often a host's documents fail these base rules is then
shrunk towards what is usual across hosts, with a beta prior fitted to all
hosts, so that one bad page does not condemn a small host. A host whose shrunk
failure rate is above the limit takes its remaining documents down with it, if
its own rate is above the limit too: other hosts' failures condemn no host.

Everything runs as DataFrame expressions. One host may hold a third of all
documents: its rows meet only as partial sums, and the join back leaves the
split of a skewed side to adaptive execution.

Defined cases: a null or blank text has no words and fails the base rules; a
null host is no host, so its documents are judged by themselves; repeated rows
count as often as they occur; an empty table gives an empty result; columns
named like the measures are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.frames import SPACES, free_names, words

SYMBOLS = "#*$%&|<>"


def measure_documents(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` plus ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``.

    ``n_repeat_words`` counts the words lying in any three-word window that
    occurs at least twice in the text. Windows are compared by a 64-bit hash
    after sorting them, so long texts cost n log n.
    """
    w, lines, windows, starts = free_names(docs, "words", "lines", "windows", "starts")
    content = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns(
        {
            "word_chars": F.length(F.translate(content, SPACES, "")).cast("long"),
            "n_symbols": (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long"),
            lines: F.filter(F.split(content, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0),
            w: words(content),
        }
    )
    out = out.withColumns(
        {
            "n_words": F.size(w).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            windows: F.expr(
                f"""sort_array(transform(if(size({w}) < 3, array(), sequence(0, size({w}) - 3)),
                    i -> struct(xxhash64(get({w}, i), get({w}, i + 1), get({w}, i + 2)) AS h, i AS i)))"""
            ),
        }
    )
    repeated = f"""filter({windows}, (x, k) ->
        x.h <=> get({windows}, k - 1).h OR x.h <=> get({windows}, k + 1).h)"""
    out = out.withColumn(starts, F.expr(f"sort_array(transform({repeated}, x -> x.i))"))
    covered = f"""aggregate({starts}, struct(0L AS n, -3 AS last),
        (a, s) -> struct(a.n + least(3, s - a.last) AS n, s AS last), a -> a.n)"""
    out = out.withColumn("n_repeat_words", F.expr(covered))
    return out.withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    ).drop(w, lines, windows, starts)


def judge_hosts(measured: DataFrame, host: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """One row per host: ``host, n_docs, n_failed, failure_rate, host_failed``.

    The prior's mean and weight come from the mean and variance of the hosts'
    own rates (method of moments). Only that single row of statistics passes
    through the driver.
    """
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    found = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean, spread = found["mean"] or 0.0, mean_spread(found["mean"], found["var"], found["noise"])
    shrunk = (F.col("n_failed") + F.lit(mean * spread)) / (F.col("n_docs") + F.lit(spread))
    failed = (F.col("failure_rate") > max_failure_rate) & (rate > max_failure_rate)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_failed", failed)


def mean_spread(mean: float | None, var: float | None, noise: float | None) -> float:
    """The weight of the prior, in documents: small where hosts truly differ, large where they look alike.

    ``noise`` is the mean of 1/documents; the variance that counting alone
    would give is taken off before the moments are matched.
    """
    if not mean or mean >= 1:
        return 1.0
    alone = mean * (1 - mean)
    true_var = max((var or 0.0) - alone * (noise or 0.0), alone / 1000)
    return max(1.0, alone / true_var - 1)


def apply_host_verdicts(measured: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` plus ``host_failure_rate`` and ``kept``: false if the document or its host failed."""
    key, rate, failed = free_names(measured, "host", "rate", "host_failed")
    verdicts = hosts.select(F.col("host").alias(key), F.col("failure_rate").alias(rate), F.col("host_failed").alias(failed))
    joined = measured.join(verdicts, F.col(host) == F.col(key), "left")
    return joined.withColumns(
        {
            "host_failure_rate": F.col(rate),
            "kept": ~F.col("base_failed") & ~F.coalesce(F.col(failed), F.lit(False)),
        }
    ).drop(key, rate, failed)
