"""The corpus pipeline's stages one by one and in a row, on made-up documents with nulls, copies and odd texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row int"


def made_documents() -> list[tuple]:
    rng = random.Random(14)
    texts = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(rng.choice([60, 90, 400]))) for _ in range(60)]
    notice = "this notice stands below every page of all sites"
    texts = [f"{t}\n{notice}" for t in texts] + [None, "", "too short", "again and again " * 60, texts[3], texts[3]]
    return [(n, t, "en", f"site{n % 12}", len(t or ""), n) for n, t in enumerate(texts)] + [(None, texts[5], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_documents(), SCHEMA)


def test_poor_documents_go_and_clean_ones_stay_whole(spark, docs):
    kept = corpus_pipeline.reject_poor_documents(spark, docs, "")
    clean = [r for r in made_documents() if r[0] not in (60, 61, 62, 63)]
    assert kept.columns == docs.columns and sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, clean))


def test_shared_lines_go(spark, docs):
    kept = corpus_pipeline.remove_shared_lines(spark, docs, "")
    rows = kept.collect()
    assert kept.columns == docs.columns and len(rows) == docs.count()
    assert sum("this notice" in (r.text or "") for r in rows) == 1
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)


def test_mixing_keeps_rows_as_they_are(spark, docs):
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    given, taken = Counter(map(str, docs.collect())), Counter(map(str, mixed.collect()))
    assert mixed.columns == docs.columns and set(taken) <= set(given)
    assert all(n <= 3 * given[row] for row, n in taken.items())


def test_all_stages_in_a_row_and_on_an_empty_table(spark, scratch, docs):
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert pieces and {p.doc_id for p in pieces} <= {r[0] for r in made_documents()}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
