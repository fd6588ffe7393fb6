"""One job per corpus operator: each reads a whole input table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm import (
    benchmark_overlap,
    chat_format,
    html_text,
    line_dedup,
    multi_index,
    packing,
    quality_rules,
    repeated_spans,
    simhash,
    source_mix,
    token_alignment,
    token_counts,
    whitening,
)
from keyflow.llm.frames import stored, word_count
from keyflow.sources.tables import read_table

END_OF_TEXT = 2  # the id that closes each document in a packed sequence


def vocabulary(name: str) -> str:
    """A file in the folder of tokenizer vocabularies that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, judged by their own text and by their host's failures."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    measured = stored(quality_rules.measure_documents(docs).drop("text"), "quality")
    verdicts = quality_rules.apply_host_verdicts(measured, quality_rules.judge_hosts(measured))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "source", "host_failure_rate",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return multi_index.search(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def weights_by_order(sized: DataFrame) -> DataFrame:
    """Sources in code point order, null last, weigh 1, 2, 3, 1, ... (``source, weight``)."""
    sources = sized.select("source").distinct()
    # One row per source: few enough for the single task that numbers them.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return sources.select("source", ((place - 1) % 3 + 1).alias("weight"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    docs = read_table(spark, root, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = source_mix.mix_sources(sized, weights_by_order(sized))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), END_OF_TEXT)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what reads back from the result."""
    formatted = chat_format.format_conversations(turns)
    text = chat_format.rendered_text("segments")
    learned = chat_format.learned_text("segments")
    read = formatted.select("conv_id", text.alias("formatted"), learned.alias("learned"))
    read = read.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the strings of 400 bytes that repeat, with how much went and a digest of what remains.

    A cut may split a character; ``text`` shows its remains as U+FFFD, the digest covers the bytes as they are.
    """
    found = repeated_spans.remove_repeated_spans(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.octet_length("kept").cast("long").alias("n_kept"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen whitened components of every embedding, one row each."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(vectors, components=16).select(
        "vec_id",
        F.posexplode("whitened").alias("at", "whitened"),
        "n", "deviation", "explained", "identity_error",
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )


def documents_with_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items every document repeats in ten or more words, and how much of it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_items(docs, read_table(spark, root, "benchmark"))
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def aligned_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
