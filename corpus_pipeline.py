"""From raw documents to packed training sequences, one stage after another.

Every stage is a function of ``(spark, docs, root)``. All but the last return
documents with the columns they were given; their results are written before
the next stage reads them, so a lost executor costs a stage's tasks, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import line_dedup, packing, quality_rules, simhash, source_mix
from keyflow.llm.frames import SPACES, stored, word_count
from keyflow.llm.queries import END_OF_TEXT, vocabulary, weights_by_order
from keyflow.sources.tables import read_table


def with_row(docs: DataFrame) -> DataFrame:
    """Documents as a column ``row`` beside what the operators need, so that no column of theirs can clash."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")


def reject_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    measured = stored(quality_rules.measure_documents(with_row(docs)).drop("text"), "quality")
    verdicts = quality_rules.apply_host_verdicts(measured, quality_rules.judge_hosts(measured))
    return verdicts.where("kept").select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without boilerplate lines; those that consisted of nothing else go."""
    cleaned = line_dedup.remove_boilerplate(with_row(docs))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    emptied = (F.col("n_removed_lines") > 0) & (F.length(F.btrim("text", F.lit(SPACES))) == 0)
    return cleaned.where(~emptied).select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    # Different texts may share an id or have none, so a document is known by a hash of both.
    rows = with_row(docs).withColumn("id", F.col("doc_id").cast("long")).withColumn("doc_id", F.xxhash64("id", "text"))
    found = simhash.near_duplicates(rows).select("doc_id", "component_id").distinct()
    ranked = F.struct(F.col("id").isNull(), "id", "doc_id")
    first = found.join(rows.select("doc_id", "id"), "doc_id").groupBy("component_id").agg(F.min(ranked).alias("first"))
    return rows.join(first.select("first.doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    sized = with_row(docs).select("row", "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = source_mix.mix_sources(sized, weights_by_order(sized))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), END_OF_TEXT)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
