"""Mixing sources to target weights by choosing how often each document is taken.

Every source gets a share of the words to take by its weight, up to a multiple
of its own size; what exceeds that goes to the other sources by weight. The
expected copies of a document are then a whole number plus a probability. Those
probabilities are rounded by dependent pivotal sampling: two documents exchange
probability, weighed by their words, until one of them is 0 or 1, so a source's
words stay at its target while the choice stays random. Long documents are
decided while shorter ones are open to make up for them, so what is left in the
end is a short document. Bounded groups of a
source are rounded in parallel; the one undecided document that each group
leaves goes up a reduction tree until each source has a single one left.

Results depend only on the documents and the seed, not on how they lie in
partitions.

Defined cases: a null text has size 0 and takes nothing; a null source is a
source of its own; rows with the same id in the same source are taken together,
and of the rows without an id those that are equal in all columns;
an empty table gives an empty result.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.frames import free_names, stored

GROUP = 4096  # documents rounded together
FAN_IN = 64  # groups whose remainders meet in the next level


def mix_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """``sources`` (``source, weight, source_size``) plus ``target``, the words to take from each.

    The targets add up to all words. Each round of sharing out is one
    aggregate; only its single row of sums passes through the driver.
    """
    cap = F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, -1
    while total:
        full = cap <= F.col("weight") * F.lit(rate)
        found = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("words"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).alias("weight"),
            F.count_if(full).alias("full"),
        ).first()
        if found["full"] == capped or not found["weight"]:
            break
        rate, capped = (total - found["words"]) / found["weight"], found["full"]
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(rate))))


def settle(chance: list[float], words: list[int], held: int, rest: range, draw: Callable[[], float]) -> None:
    """Decides document ``held`` now and passes the words that this adds or takes on to the documents of ``rest``."""
    room = sum((1 - chance[j]) * words[j] for j in rest if 0 < chance[j] < 1)
    given = sum(chance[j] * words[j] for j in rest if 0 < chance[j] < 1)
    lost, gained = chance[held] * words[held], (1 - chance[held]) * words[held]
    taken = draw() < chance[held]
    if (gained > given) if taken else (lost > room):  # the others cannot make up for it: what leaves the smaller error
        taken = gained - given < lost - room
    chance[held] = float(taken)
    for j in rest:
        if 0 < chance[j] < 1:
            part = max(0.0, 1 - gained / given) * chance[j] if taken else 1 - max(0.0, 1 - lost / room) * (1 - chance[j])
            chance[j] = decided(part)


def decided(chance: float) -> float:
    """Without what rounding leaves near 0 and 1."""
    return float(round(chance)) if abs(chance - round(chance)) < 1e-9 else chance


def round_group(group: pd.DataFrame, seed: str, last: bool) -> pd.DataFrame:
    """Decides all of a group's probabilities but one, a short document's; with ``last``, that one by chance."""
    group = group.sort_values(["words", "unit"], ascending=[False, True], kind="stable").reset_index(drop=True)
    key = group.loc[0, ["source", "chunk"]].tolist()
    draw = random.Random(f"{seed}|{key}").random
    chance, words = group["chance"].tolist(), group["words"].tolist()
    open_words = sum(w for p, w in zip(chance, words) if 0 < p < 1)  # of this document and all shorter ones
    held = None
    for i, w in enumerate(words):
        if not 0 < chance[i] < 1:
            continue
        if held is not None and open_words < 4 * words[held]:
            # Soon too few words will be left to balance a long document, so it cannot wait.
            settle(chance, words, held, range(i, len(words)), draw)
            held = None
            open_words = sum(v for p, v in zip(chance[i:], words[i:]) if 0 < p < 1)
            if not 0 < chance[i] < 1:
                continue
        open_words -= w
        if held is None:
            held = i
            continue
        # Probability times words moves between the two until one is decided.
        a, b, q, p = words[held], w, chance[held], chance[i]
        up, down = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)
        moved = up if draw() * (up + down) < down else -down
        q, p = decided(q + moved / a), decided(p - moved / b)
        chance[held], chance[i] = q, p
        held = i if 0 < p < 1 else held if 0 < q < 1 else None
    if last and held is not None:
        chance[held] = float(draw() < chance[held])
    return group.assign(chance=[float(c) for c in chance])


def rounding(seed: str, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """``round_group`` with its settings, in the form that Spark calls with a group."""

    def decide(group: pd.DataFrame) -> pd.DataFrame:
        return round_group(group, seed, last)

    return decide


def choose_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """``unit, source, copies`` from ``unit, source, words, expected``: whole copies that keep each source's words."""
    schema = "unit long, source string, words long, whole long, chance double, chunk long"
    sizes = units.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / GROUP).alias("chunks"))
    chunk = F.pmod(F.xxhash64("unit"), F.col("chunks"))
    whole = F.floor(F.col("expected") + 1e-12)
    current = units.join(sizes, F.col("source").eqNullSafe(F.col("of"))).select(
        "unit",
        "source",
        "words",
        whole.alias("whole"),
        F.when(F.col("words") > 0, F.greatest(F.col("expected") - whole, F.lit(0.0))).otherwise(0.0).alias("chance"),
        chunk.alias("chunk"),
    )
    chunks = sizes.agg(F.max("chunks")).first()[0] or 1
    decided, level = None, 0
    while True:
        last = chunks == 1
        decide = rounding(f"{seed}|{level}", last)
        rounded = current.groupBy("source", "chunk").applyInPandas(decide, schema)
        rounded = stored(rounded, "mix")
        done = rounded.where("chance = 0 or chance = 1")
        decided = done if decided is None else decided.union(done)
        if last:
            break
        current = rounded.where("chance > 0 and chance < 1").withColumn("chunk", F.floor(F.col("chunk") / FAN_IN))
        chunks, level = -(-chunks // FAN_IN), level + 1
    return decided.select("unit", "source", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def mix_sources(
    sized: DataFrame, weights: DataFrame, doc_id: str = "doc_id", size: str = "size", source: str = "source",
    max_repeats: float = 3.0, seed: int = 0,
) -> DataFrame:
    """``sized`` plus ``source_size``, ``target`` (words to take from its source) and ``copies`` of each row.

    ``weights`` has one row per source: ``source, weight``. ``sized`` should be
    a stored table or cheap to read, as it is read several times.
    """
    unit, of, words, unit_2, of_2, of_target = free_names(sized, "unit", "of", "words", "unit_2", "of_2", "of_target")
    whole = F.xxhash64(*[F.col(f"`{f.name}`") for f in sized.schema if "map<" not in f.dataType.simpleString()])
    identity = F.coalesce(F.col(doc_id).cast("long"), whole)
    named = sized.withColumns({unit: identity, of: F.col(source), words: F.coalesce(F.col(size), F.lit(0))})
    units = named.groupBy(F.col(unit).alias("unit"), F.col(of).alias("source")).agg(F.sum(words).cast("long").alias("words"))
    sums = units.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = weights.select(F.col("source").alias("of"), "weight")
    shares = sums.join(weights, F.col("source").eqNullSafe(F.col("of"))).select("source", "weight", "source_size")
    targets = stored(mix_targets(stored(shares, "shares"), max_repeats), "targets")
    expected = F.when(F.col("source_size") > 0, F.least(F.lit(max_repeats), F.col("target") / F.col("source_size"))).otherwise(0.0)
    wanted = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "unit", "source", "words", expected.alias("expected")
    )
    copies = choose_copies(wanted, seed).withColumnsRenamed({"unit": unit_2, "source": of_2})
    targets = targets.select(F.col("source").alias(of_target), "source_size", "target")
    kept = named.drop("source_size", "target", "copies")
    return (
        kept.join(copies, F.col(unit).eqNullSafe(F.col(unit_2)) & F.col(of).eqNullSafe(F.col(of_2)))
        .join(targets, F.col(of).eqNullSafe(F.col(of_target)))
        .drop(unit, of, words, unit_2, of_2, of_target)
    )
