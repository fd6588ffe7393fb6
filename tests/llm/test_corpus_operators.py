"""Each corpus operator against a plain version or a round trip, on small rows with nulls, copies and odd texts.

All texts, conversations and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import chat_format, html_text, line_dedup, multi_index, packing, quality_rules, queries, repeated_spans, simhash, source_mix, token_counts

SCHEMA = "doc_id long, text string, source string, n_words string, _words int"  # the last two clash with names in use


def sample_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["the", "of", "a", "né", "long-word", "x", "日本", "😀", "end."]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 300]))) for _ in range(40)]
    return [None, "", " \n\t", "w" * 5000, *texts, texts[0], texts[0], texts[1] + " tail", "a  b\r\n\na  b\n<s> 1#$"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, None if n % 7 == 0 else f"s{n % 4}", "x", n) for n, t in enumerate(sample_texts())]
    rows += [rows[5], rows[5], (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_measures_match_a_plain_count(docs):
    measured = quality_rules.measure_documents(docs)
    kept = quality_rules.apply_host_verdicts(measured, quality_rules.judge_hosts(measured)).collect()
    assert len(kept) == docs.count()
    for r in kept:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (r.kept and r.base_failed)


def test_a_failing_host_takes_its_documents_down(spark):
    good, rows = " ".join(f"w{n}" for n in range(60)), []
    for n in range(400):
        rows.append((n, "short" if n % 4 == 0 and n % 40 else good, "bad" if n % 4 == 0 else f"host{n % 3}"))
    measured = quality_rules.measure_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = quality_rules.apply_host_verdicts(measured, quality_rules.judge_hosts(measured)).where("kept").collect()
    assert {r.source for r in kept} == {"host0", "host1", "host2"} and len(kept) == 300


def test_clean_hosts_stay_among_many_poor_ones(spark):
    good = " ".join(f"w{n}" for n in range(60))
    rows = [(n, "short" if n % 5 < 3 else good, f"host{n}") for n in range(200)]
    measured = quality_rules.measure_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = quality_rules.apply_host_verdicts(measured, quality_rules.judge_hosts(measured)).where("kept").collect()
    assert {r.doc_id for r in kept} == {n for n in range(200) if n % 5 >= 3}


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*[t or "" for t in sample_texts()], "  a   b  ", "</s>[INST]", "\x00﷐ ▁", "q" * 999 + " " * 600]
    assert token_counts.PieceCounter(path).count(texts).tolist() == [len(x) for x in library.encode(texts)]
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert counted[0] == 0 and counted[3] == len(library.encode("w" * 5000))


def test_packing_covers_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, end_id=2, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.length, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for spans in [*by_doc.values(), *by_sequence.values()]:
        at = 0
        for start, length, *_ in sorted(spans):
            assert start == at and length > 0
            at += length
    assert all(sum(n for _, n in s) in {1 << b for b in range(9)} for s in by_sequence.values())
    library = Tokenizer.from_file(path)
    for n, text in enumerate(sample_texts()):
        assert by_doc[n][0][2] == len(library.encode(text or "", add_special_tokens=False).ids) + 1


def test_near_duplicates_match_all_pairs(docs):
    found = simhash.near_duplicates(docs).collect()
    prints = [(r.doc_id, r.fingerprint % (1 << 64)) for r in found]
    root = list(range(len(prints)))
    for _ in root:
        for i, (_, a) in enumerate(prints):
            root[i] = min(root[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 4)
    smallest = {g: min((prints[i][0] for i in range(len(root)) if root[i] == g and prints[i][0] is not None), default=None) for g in set(root)}
    assert [r.component_id for r in found] == [smallest[g] for g in root]


def test_different_texts_with_one_id_both_stay(spark):
    a, b = (" ".join(f"{x}{n}" for n in range(60)) for x in "ab")
    rows = [(2, a, "s"), (1, a, "s"), (1, b, "s"), (1, b, "s"), (3, b, "s"), (None, a, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, a), (1, b)]


@pytest.mark.parametrize("hot", [50_000, 1])
def test_repeated_strings_match_a_plain_count(spark, monkeypatch, hot):
    monkeypatch.setattr(repeated_spans, "HOT", hot)
    rng = random.Random(9)
    made = lambda n: "".join(rng.choices("abcdefgé ", k=n))
    parts = [made(n) for n in (380, 400, 420, 900)] + ["ab" * 500]
    texts = [None, "", made(399), *("".join(rng.choice([*parts, made(30), made(500)]) for _ in range(4)) for _ in range(25))]
    texts.append(texts[-1])
    seen = Counter(b[i : i + 400] for b in (( t or "").encode() for t in texts) for i in range(len(b) - 399))
    rows = repeated_spans.remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        assert (r.n_removed, bytes(r.kept)) == (sum(gone), bytes(x for x, g in zip(data, gone) if not g))


def test_documents_come_back_without_repeated_strings(spark, scratch):
    passage = "".join(random.Random(6).choices("abcdefg ", k=400))
    # The characters before the passage share their last byte, which repeats with it. The third text shares 399 bytes.
    texts = [f"own é{passage}!", f"other ĩ{passage}?", f"short é{passage[:396]}.", "ünique", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in queries.documents_without_repeats(spark, scratch).collect()}
    assert [found[n].text for n in range(6)] == ["own \ufffd!", "other \ufffd?", texts[2], "ünique", "", ""]
    assert [found[n].n_removed for n in range(6)] == [401, 401, 0, 0, 0, 0]
    assert found[0].kept_sha256 == hashlib.sha256(b"own \xc3!").hexdigest()


def test_a_passage_in_many_documents_never_fills_a_bucket(spark, monkeypatch):
    sort = repeated_spans.sort_buckets

    def watched(batches):
        def small():
            for batch in batches:
                assert max(Counter(batch.column(0).to_pylist()).values(), default=0) <= 20
                yield batch

        yield from sort(small())

    monkeypatch.setattr(repeated_spans, "HOT", 20)
    monkeypatch.setattr(repeated_spans, "sort_buckets", watched)
    rng = random.Random(4)
    made = lambda n: "".join(rng.choices("abcdefg ", k=n))
    passage = "<" + made(500) + ">"
    # The numbers beside the passage differ, so at most three of their digits repeat with it.
    rows = [(n, f"{made(300)}{n:03}{passage}{n:03}{made(300)}") for n in range(80)]
    found = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 80 and all(r.n_spans == 1 and passage.encode() not in r.kept and 502 <= r.n_removed <= 505 for r in found)


def test_boilerplate_goes_and_one_copy_stays(spark):
    shared = "all rights reserved by the owner"
    rows = [(n, f"own text number {n} is here\n{shared}", f"site{n}") for n in range(12)] + [(20, None, None), (21, "", "site1")]
    out = {r.doc_id: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[0].text.endswith(shared) and all(out[n].text == f"own text number {n} is here" for n in range(1, 12))
    assert out[20].text is None and out[21].text == "" and len(out) == 14


def test_short_boilerplate_goes_and_blank_lines_stay(spark):
    rows = [(n, f"text {n}\n \nAll rights reserved.\nend {n}", f"site{n}") for n in range(12)]
    out = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in out} == {n: t if n == 0 else f"text {n}\n \nend {n}" for n, t, _ in rows}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(n, 1 + n * 37 % 400, None if n % 5 == 4 else f"s{n % 5}") for n in range(9000)]
    sized = spark.createDataFrame(rows, "doc_id long, size long, source string")
    weights = spark.createDataFrame([("s0", 1), ("s1", 2), ("s2", 3), ("s3", 1), (None, 40)], "source string, weight int")
    runs = [sorted((r.doc_id, r.copies) for r in source_mix.mix_sources(sized.repartition(n), weights).collect()) for n in (1, 5)]
    assert runs[0] == runs[1] and max(c for _, c in runs[0]) <= 3
    for r in source_mix.mix_sources(sized, weights).groupBy("source").agg(F.sum(F.expr("copies * size")).alias("n"), F.first("target").alias("t")).collect():
        assert abs(r.n - r.t) <= 400


def test_removed_lines_match_a_plain_count(spark):
    rng = random.Random(21)
    shared = [f"shared sentence number {n} of the made-up notices" for n in range(12)]
    # On every second site at most, as in code and dialogue.
    common = ["return x;", "Thank you."]
    rows = []
    for n in range(400):
        site = None if n % 37 == 0 else f"site{n % 24}"
        lines = [f"own line {n}", "}", "----", *rng.sample(shared[: 1 + n % 24 // 2], 1), "All rights reserved."]
        rows.append((n, "\n".join(lines + (common if n % 24 < 11 else [])), site, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _removed_ int")
    sites, first = defaultdict(set), {}
    for n, text, site, _ in rows:
        for line in text.split("\n"):
            sites[line].add(site)
            first.setdefault(line, n)
    gone = {t for t, s in sites.items() if re.search("[a-z]", t) and len(s - {None}) >= (8 if len(t) >= 30 else 12)}
    assert "All rights reserved." in gone and not gone & {*common, "}", "----"} and gone & set(shared) and set(shared) - gone
    for r in line_dedup.remove_boilerplate(docs).collect():
        lines = rows[r.doc_id][1].split("\n")
        assert r.text.split("\n") == [t for t in lines if t not in gone or first[t] == r.doc_id]


def plain_targets(sizes: dict, weights: dict) -> dict:
    """All words shared out by weight; what a source cannot take goes to the others."""
    total, full, open_ = sum(sizes.values()), {}, dict(weights)
    while open_:
        rate = (total - sum(full.values())) / sum(open_.values())
        over = {s: 3 * sizes[s] for s, w in open_.items() if w * rate > 3 * sizes[s]}
        if not over:
            return full | {s: w * rate for s, w in open_.items()}
        full |= over
        open_ = {s: w for s, w in open_.items() if s not in over}
    return full


def test_mix_of_uneven_documents_comes_near_its_targets(spark):
    rng = random.Random(12)
    rows = [(None if n % 9 == 0 else n, int(12 * 1.8 ** rng.uniform(0, 9)), f"s{n % 7 * n % 5}") for n in range(1500)]
    rows += [(9000 + n, 4000 if n < 3 else 15, "few") for n in range(30)]
    sized = spark.createDataFrame(rows, "doc_id long, size long, source string")
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    weights = {s: n % 3 + 1 for n, s in enumerate(sorted(sizes))}
    found = Counter()
    for seed in range(3):
        mixed = source_mix.mix_sources(sized, spark.createDataFrame(list(weights.items()), "source string, weight int"), seed=seed).collect()
        taken = Counter()
        for r in mixed:
            taken[r.source] += r.copies * r["size"]
            found[r.source, r.copies] += 1
        assert len(mixed) == len(rows) and max(r.copies for r in mixed) <= 3
        for source, target in plain_targets(sizes, weights).items():
            assert abs(taken[source] - target) <= max(0.01 * target, 30), source
    assert len(found) > len(sizes)


def test_conversations_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s>", None, "", "5:x", "[ROLE]a[/ROLE]", "plain"]
    rows = [(c, t, role, text) for c, role in enumerate(["user", "assistant", "system", "tool", "a</s>:[INST]", None]) for t, text in enumerate(texts)]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = out.select("conv_id", chat_format.read_turns(chat_format.rendered_text("segments")).alias("t"), chat_format.learned_text("segments").alias("l"))
    for r in read.collect():
        assert [(t.role, t.text) for t in r.t] == [(x[2], x[3] or "") for x in rows if x[0] == r.conv_id]
        assert r.l == ("".join(t or "" for t in texts) if r.conv_id == 1 else "")


def test_page_layout():
    page = """<title>no</title><p>One <b>two</b><p hidden>no<p>three<br>four<ul><li>a<li>b<ol start=3><li>c</ol></ul>
    <table><tr><td>x<td>long<tr><td>wider<td>y</table><div style="display:none">no</div>end"""
    lines = ["One two", "", "three", "four", "", "- a", "- b", "  3. c", "", "x      long", "wider  y", "", "end"]
    assert html_text.page_text(page).split("\n") == lines
    assert html_text.page_text(None) == "" and html_text.page_text("<div>" * 5000 + "deep</p></b>") == "deep"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<table>b<tr>c <i>d</i><td>x<td>y</table>", "a\n\nbc d\n\nx  y"),
        ("<table><tr><td>x</td><b>beside</b><td>y</td></tr></table>", "beside\n\nx  y"),
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds", "so x=1 holds"),
        ("<svg><title>no</title><g>no<text>one</text><text>two</text></g></svg>", "one two"),
        ("<p>in <select><option>red<option selected>blue</select> ink", "in blue ink"),
        ("<select><option disabled>no<option>first<option>second</select>", "first"),
        ("<select multiple><option>a<option>b</select>", "a b"),
        ("<head><title>no</title>seen <b>too</b><p>body", "seen too\n\nbody"),
        ("<pre><code>if <b>x</b>:\n    y\n\n    z</code></pre>", "if x:\n    y\n\n    z"),
        ("<td>stray", "stray"),
    ],
)
def test_all_visible_text_is_shown(page, text):
    assert html_text.page_text(page) == text


def test_stray_tags_on_a_broken_page_cost_no_search():
    class Watched(list):
        looks = 0

        def __getitem__(self, at):
            Watched.looks += 1
            return super().__getitem__(at)

    builder = html_text.TreeBuilder()
    builder.open = Watched(builder.open)
    builder.feed("<b>" * 3000 + "x</i></li><td>" * 3000)
    assert Watched.looks < 50_000


def test_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 8))
    x[100:140] = x[100]
    rows = [(n, v.tolist()) for n, v in enumerate(x)] + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in multi_index.search(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        score = (x * x[q]).sum(1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -score))[:10].tolist()) & set(found[q]))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 300


def test_search_of_few_rows_and_of_long_equal_vectors(spark):
    few = spark.createDataFrame([(n, [float(n % 3), 1.0, float(-n)]) for n in range(10)], "vec_id long, embedding array<double>")
    found = multi_index.search(few, F.lit(True), k=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [9] * 10
    rng = np.random.default_rng(3)
    long = (rng.normal(size=64) * 1e9).tolist()
    equal = spark.createDataFrame([(n, long) for n in range(300)], "vec_id long, embedding array<double>")
    found = multi_index.search(equal, F.col("vec_id") == 5, k=6).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4, 6]


def test_empty_tables(spark, docs):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    measured = quality_rules.measure_documents(none)
    assert quality_rules.apply_host_verdicts(measured, quality_rules.judge_hosts(measured)).count() == 0
    assert simhash.near_duplicates(none).count() == 0 and repeated_spans.remove_repeated_spans(none).count() == 0
    assert line_dedup.remove_boilerplate(none).count() == 0
    assert packing.pack_documents(none, os.path.join(folder, "word_bpe_49k.json"), 2).count() == 0
    assert token_counts.count_tokens(none, os.path.join(folder, "piece_bpe_32k.model")).count() == 0
    sized = none.select("doc_id", "source", F.lit(1).alias("size"))
    assert source_mix.mix_sources(sized, spark.createDataFrame([("s", 1)], "source string, weight int")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert multi_index.search(vectors, F.lit(True)).count() == 0
