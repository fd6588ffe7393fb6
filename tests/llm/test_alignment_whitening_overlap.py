"""Token alignment, whitening and benchmark overlap against plain versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyflow.llm import benchmark_overlap, queries, token_alignment, whitening

ODD_TEXTS = [
    None, "", " ", "\n", "a", "  two  spaces ", " \n b\n\n c\t\td \r\n e", "don't <|endoftext|> </s> <0x41> <unk>",
    "日本語のテキスト　全角 空白", "▁ is not a space", "no-break  space   x", "\x00\x1c \x85 é é 😀😀", "w" * 3000,
    "tail   ", "same words same words", "same words same words", "1234567 12.5 $%&/ ---- ====",
]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Groups and links by comparing all byte ranges of whole texts."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(queries.vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=queries.vocabulary("piece_bpe_32k.model"))
    chars = {c: n for n, c in token_alignment.byte_characters()}
    found = []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        bytes_a = [bytes(chars[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        whole = (" " + text).encode() if text else b""
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append((0, 0, "", []))
            continue
        ranges = []
        for tokens in (bytes_a, bytes_b):
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            ranges.append(list(zip([0, *ends], ends)))
        links = [(x, y) for x, (s, e) in zip(ids_a, ranges[0]) for y, (t, f) in zip(ids_b, ranges[1]) if s < f and t < e]
        cuts = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
        groups = [
            "|".join(",".join(str(i) for i, (_, e) in zip(ids, r) if low < e <= high) for ids, r in zip((ids_a, ids_b), ranges))
            for low, high in zip([0, *cuts], cuts)
        ]
        found.append((len(ids_a), len(ids_b), ";".join(groups), links))
    return found


def test_alignment_matches_all_byte_ranges(spark):
    rng = random.Random(5)
    pieces = ["the", "thing ", " ", "\n", "  ", "Über", "x1", "…", "\t", "ing", "日本", "'s", "Hello ", "　"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(150)]
    schema = "doc_id long, text string, n_a string, _row int, _content int"  # the last three clash with names in use
    docs = spark.createDataFrame([(n, t, "x", n, n) for n, t in enumerate(texts)], schema)
    aligned = token_alignment.align_tokens(docs, queries.vocabulary("byte_bpe_50k.json"), queries.vocabulary("piece_bpe_32k.model"))
    rows = {r.doc_id: r for r in token_alignment.score_links(aligned).collect()}
    expected = plain_alignment(texts)
    count = Counter(pair for *_, links in expected for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    assert len(rows) == len(texts) and rows[5]["_row"] == 5
    for n, (n_a, n_b, groups, links) in enumerate(expected):
        r = rows[n]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), texts[n]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links))


def test_common_words_are_aligned_once_however_many_rare_ones_follow(monkeypatch):
    vocabularies = queries.vocabulary("byte_bpe_50k.json"), queries.vocabulary("piece_bpe_32k.model")
    aligner, learned = token_alignment.Aligner(*vocabularies), []
    learn = aligner.learn
    monkeypatch.setattr(token_alignment, "MAX_REMEMBERED", 100_000)
    monkeypatch.setattr(aligner, "learn", lambda parts, *more: (learned.extend(map(str, parts)), learn(parts, *more)))
    for n in range(30):
        texts = ["some common words, " * 3 + " ".join(f"rare{n}x{k}" for k in range(300)), "▁ is not a space"]
        found = aligner.align_texts(texts)
    assert learned.count(" common") == 1
    assert len(aligner.parts) < 3000
    assert found.equals(token_alignment.Aligner(*vocabularies).align_texts(texts))


def test_galloping_search_finds_every_rank():
    rng = random.Random(2)
    for _ in range(300):
        long = sorted(rng.sample(range(400), rng.randint(1, 300)))
        short = sorted(rng.sample(range(long[-1] + 1), min(long[-1] + 1, rng.randint(1, 20))))
        ranks = [sum(x < s for x in long) for s in short]
        known = np.array([rng.randint(0, r) for r in ranks])
        assert token_alignment.gallop(np.array(short), np.array(long), known).tolist() == ranks


def test_whitening_matches_exact_covariance(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(700, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    x[300:500] = x[300]  # copies weigh nothing
    rows = [(n, v.tolist(), "x", n) for n, v in enumerate(x)]
    bad = [None, [], [1.0] * 3, [None] * 20, [float("nan")] * 20, [float("inf"), *[0.0] * 19]]
    table = spark.createDataFrame(rows + [(900 + n, v, None, 0) for n, v in enumerate(bad)], "vec_id long, embedding array<float>, N string, _x int")
    out = whitening.whiten(table.repartition(5), components=8).collect()
    whole = np.floor(64 * x.astype(float)).astype(np.int64)
    fit = np.unique(whole, axis=0)
    n, centre = len(fit), fit.mean(0)
    values, vectors = np.linalg.eigh((fit - centre).T @ (fit - centre) / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    assert sorted(r.vec_id for r in out) == list(range(700)) and {r.n for r in out} == {n}
    assert max(r.identity_error for r in out) < 1e-9
    for r in out:
        expected = (whole[r.vec_id] - centre) @ vectors / np.sqrt(values)
        assert np.allclose(np.abs(r.whitened), np.abs(expected), atol=1e-8)
        assert np.allclose(r.explained, values / np.trace(np.cov(fit.T, bias=True)))
        assert r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(whole[r.vec_id], fit.sum(0)))


def test_whitening_of_huge_equal_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    rng = np.random.default_rng(6)
    huge = [(n, [float(v) * 1e11, float(w), 7.0]) for n, (v, w) in enumerate(rng.normal(size=(50, 2)))]
    out = whitening.whiten(spark.createDataFrame(huge, schema)).collect()
    assert len(out) == 50 and out[0].identity_error < 1e-4
    # The third entry never changes, so its component has no values.
    assert all(r.whitened[2] is None and r.whitened[0] is not None for r in out)
    same = whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in same] == [(1, 0, [None, None], None)] * 2
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0


def plain_overlap(text: str | None, items: list[tuple]) -> tuple[int, int, list]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, ids = split(text), set(), set()
    for item, item_text in items:
        of_item = split(item_text)
        for s in range(max(1, len(of_item) - 9)) if of_item else ():
            window = of_item[s : s + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids |= {item} - {None}
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("frequent", [False, True])
def test_benchmark_overlap_matches_a_plain_search(spark, frequent):
    rng = random.Random(8)
    words = ["the", "of", "A", "né", "x1"] if frequent else [f"w{n}" for n in range(60)] + ["The"]
    made = lambda n: " ".join(rng.choices(words, k=n))
    items = [(n, made(rng.choice([10, 14, 25]))) for n in range(12)]
    items += [(20, None), (21, " .,"), (22, "Short one"), (23, "solo"), (24, "three short WORDS"), (None, made(12)), items[0], (25, items[1][1])]
    texts = [None, "", "—", "short-one. three short words!", "a solo É"]
    for n in range(60):
        item = rng.choice([t for _, t in items if t]).split()
        cut = rng.randint(0, len(item))
        texts.append(f"{made(rng.randint(0, 40))}, {'. '.join(item[cut:])}\x00{made(5)} {' '.join(item)} {made(3)}".upper())
    rows = [(n, t, "x", n) for n, t in enumerate(texts)] + [(5, texts[5], "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string, _words int")
    out = benchmark_overlap.find_items(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(out) == len(rows)
    for r in out:
        n_words, n_hit, ids = plain_overlap(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (n_words, n_hit, ids, n_hit > 0)


def test_overlap_and_alignment_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap.find_items(docs, items).collect()] == [(3, 0, [])]
    assert benchmark_overlap.find_items(docs.limit(0), items).count() == 0
    aligned = token_alignment.align_tokens(docs.limit(0), *(queries.vocabulary(v) for v in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    assert token_alignment.score_links(aligned).count() == 0
