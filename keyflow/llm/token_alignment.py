"""Aligns the tokens that two vocabularies cut the same text into.

Both token lists end at certain byte offsets. The shorter list of ends drives a
galloping search through the longer one: steps that double, then a binary
search between the last two. Ends found in both cut the lists into groups of
tokens that cover the same bytes, and how far the search moved from one end to
the next tells which tokens overlap. What overlaps is a link; links are counted
over all documents, and each document is scored by how common its links are.

Neither vocabulary joins text across a space or line break that follows a
visible character, so texts are cut there first. Each worker aligns such a part
once, many new ones together, and remembers it; beyond a bound of memory it
forgets those used least. Parts without spaces may be whole texts.

Defined cases: null and empty texts, and texts that a vocabulary does not give
back byte by byte, have no tokens; special strings inside a text are ordinary
text; repeated rows count as documents of their own; input columns named like
the results are replaced.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.frames import free_names, give_back_memory, kept_in_worker, stored, text_slices

ID_BITS = 22  # two ids fit one integer
MAX_REMEMBERED = 60_000_000  # bytes of parts and alignments remembered per worker process
RESULT = "groups string, n_a long, n_b long, n_groups long, n_links long, links array<struct<pair:long,times:int>>"


def gallop(short: np.ndarray, long: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each number of ``short``, how many numbers of ``long`` are smaller; both ascend.

    ``rank`` holds lower bounds of the answers, from which the searches start,
    all of them at the same time. No number of ``short`` is beyond the last of ``long``.
    """
    low, high = rank.copy(), rank.copy()
    open_, step = np.arange(len(short)), 1
    while len(open_):
        high[open_] = np.minimum(low[open_] + step - 1, len(long) - 1)
        open_ = open_[long[high[open_]] < short[open_]]
        low[open_] = high[open_] + 1
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        smaller = long[middle] < short[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
        open_ = open_[low[open_] < high[open_]]
    return low


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``sizes[0]`` numbers, then from ``starts[1]``, and so on."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def align(ends_a: np.ndarray, ends_b: np.ndarray, begins_a: np.ndarray, begins_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Aligns two token lists by where tokens end.

    ``begins_a`` and ``begins_b`` hold, for each token, how many tokens of the
    *other* list certainly end before it. Returns whether each token ends a
    group, for either list, and the links as positions in both lists.
    """
    if len(ends_b) < len(ends_a):
        last_b, last_a, link_b, link_a = align(ends_b, ends_a, begins_b, begins_a)
        return last_a, last_b, link_a, link_b
    rank = gallop(ends_a, ends_b, begins_a)
    last_a = ends_b[rank] == ends_a
    last_b = np.zeros(len(ends_b), bool)
    last_b[rank[last_a]] = True
    # A token overlaps what lies between its predecessor's end and its own.
    first = np.append(0, (rank + last_a)[:-1])[: len(rank)]
    size = rank - first + 1
    return last_a, last_b, np.repeat(np.arange(len(rank)), size), ragged(first, size)


class Vocabulary:
    """What the ids of one vocabulary stand for."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))

    def gives_back(self, ids: list[list[int]], texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each list, joined, are the text."""
        return np.array([b"".join([self.tokens[i] for i in of_text]) == text for of_text, text in zip(ids, texts)], bool)


class Aligner:
    """Aligns texts cut by a byte-level vocabulary (``a``) and a sentencepiece one (``b``)."""

    def __init__(self, a: str, b: str) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(a), sentencepiece.SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True
        of_char = {c: bytes([n]) for n, c in byte_characters()}
        names = {i: t for t, i in self.a.get_vocab().items()}
        tokens = [b"".join(of_char.get(c, c.encode()) for c in names.get(i, "")) for i in range(max(names) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.of_a = Vocabulary(tokens)
        self.of_b = Vocabulary([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        newline = self.b.encode("\n", out_type=str)
        if newline != ["▁", "<0x0A>"] or any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("only vocabularies that cut texts at spaces and line breaks are supported")
        if max(len(tokens), len(pieces)) >> ID_BITS:
            raise ValueError(f"only vocabularies of up to {1 << ID_BITS} ids are supported")
        # How ids are written: those of a inside a group and at the end of their list there, then those of b.
        marks = [(tokens, ","), (tokens, "|"), (pieces, ","), (pieces, ";")]
        self.written = pa.array([f"{i}{mark}" for ids, mark in marks for i in range(len(ids))], pa.large_string())
        # By a character's last two bytes, whether it may be white space.
        self.blank = np.zeros((256, 256), bool)
        for c in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
            *before, last = c.encode()
            self.blank[before[-1] if before else slice(None), last] = True
        self.parts = self.groups = pa.array([], pa.large_string())  # each group with the mark that ends it
        self.counts = np.empty((0, 5), np.int64)  # tokens of a, of b, groups, links, whether the bytes are the text's
        self.links = np.empty(0, np.int64)  # of all known parts, one after another
        self.uses = np.empty(0, np.int64)  # of each part, halved whenever parts are forgotten

    def forget(self) -> None:
        """Forgets the less used half of the known parts, or more."""
        kept = self.uses > np.median(self.uses)
        self.links = self.links[np.repeat(kept, self.counts[:, 3])]
        self.parts, self.groups = self.parts.filter(pa.array(kept)), self.groups.filter(pa.array(kept))
        self.counts, self.uses = self.counts[kept], self.uses[kept] // 2

    def cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts, one after another, and how many each text has."""
        # Texts begin with a space of their own in both vocabularies.
        encoded = [(" " + t).encode() if t else b"" for t in texts]
        bounds = np.cumsum([0, *map(len, encoded)])
        data = b"".join(encoded)
        value = np.frombuffer(data, np.uint8)
        at = np.flatnonzero((value == ord(" ")) | (value == ord("\n")))
        at = at[at > 1]
        begins = np.zeros(len(data) + 1, bool)
        begins[at[~self.blank[value[at - 2], value[at - 1]]]] = True
        begins[bounds] = True
        starts = np.flatnonzero(begins)  # and the end of all
        parts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        return parts, np.diff(np.searchsorted(starts, bounds))

    def learn(self, parts: pa.Array, together: int = 256) -> None:
        """Aligns parts that are not known yet, all in one go: their bytes follow each other."""
        texts = parts.to_pylist()
        # Parts are encoded ``together``, as if they were one text; after white space a new one begins.
        starts = sorted({*range(0, len(texts), together), *(n for n, t in enumerate(texts[:-1], 1) if t[-1].isspace())})
        sizes = np.diff([*starts, len(texts)])
        runs = ["".join(texts[s : s + n]) for s, n in zip(starts, sizes.tolist())]
        ids_a = [e.ids for e in self.a.encode_batch_fast(runs, add_special_tokens=False)]
        # A line break before the run keeps the space that belongs to a text's beginning away from it.
        ids_b = [ids[2:] for ids in self.b.encode(["\n" + r for r in runs], num_threads=1)]
        data = [r.encode() for r in runs]
        right = self.of_a.gives_back(ids_a, data) & self.of_b.gives_back(ids_b, data)
        whole = np.repeat(right, sizes)
        if together > 1 and not right.all():
            # Some parts of these runs are not given back: shorter runs show which.
            self.learn(parts.filter(pa.array(~whole)), together // 16)
            parts, whole = parts.filter(pa.array(whole)), whole[whole]
        a, b = (np.fromiter(chain.from_iterable(compress(ids, right)), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.of_a.lengths[a]), np.cumsum(self.of_b.lengths[b])
        ends = np.cumsum(np.where(whole, pc.binary_length(parts).to_numpy(), 0))
        upto_a, upto_b = (np.searchsorted(e, ends, "right") for e in (ends_a, ends_b))
        n_a, n_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
        last_a, last_b, link_a, link_b = align(ends_a, ends_b, np.repeat(upto_b - n_b, n_a), np.repeat(upto_a - n_a, n_b))
        part_a = np.repeat(np.arange(len(parts)), n_a)
        per_part = lambda rows: np.bincount(rows, minlength=len(parts))
        # Written out, a token follows all tokens of its own list before it, and the other list's of earlier groups;
        # tokens of b follow those of a in their own group too.
        end_a, end_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        order = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        size_a, size_b = len(self.of_a.tokens), len(self.of_b.tokens)
        order[np.arange(len(a)) + np.append(0, end_b)[group_a]] = a + size_a * last_a
        order[np.arange(len(b)) + end_a[group_b]] = b + size_b * last_b + 2 * size_a
        groups = joined(self.written, order, n_a + n_b)
        counts = np.stack([n_a, n_b, per_part(part_a[last_a]), per_part(part_a[link_a]), whole], axis=1)
        self.parts, self.groups = pa.concat_arrays([self.parts, parts]), pa.concat_arrays([self.groups, groups])
        self.counts = np.concatenate([self.counts, counts])
        self.links = np.concatenate([self.links, a[link_a] << ID_BITS | b[link_b]])
        self.uses = np.append(self.uses, np.zeros(len(parts), np.int64))

    def find(self, parts: pa.Array) -> np.ndarray:
        """The numbers of different parts among the known ones; those not known yet are learned."""
        found = pc.index_in(parts, self.parts)
        if found.null_count:
            new, before = parts.filter(found.is_null()), len(self.parts)
            self.learn(new)
            learned = pc.add(pc.index_in(new, self.parts[before:]), pa.scalar(before, pa.int32()))
            found = pc.replace_with_mask(found, found.is_null(), learned)
        return found.to_numpy()

    def align_texts(self, texts: list[str]) -> pa.StructArray:
        """The alignment of each text, in the order of ``RESULT``."""
        while sum(kept.nbytes for kept in (self.parts, self.groups, self.counts, self.links)) > MAX_REMEMBERED:
            self.forget()
        parts, n_parts = self.cut(texts)
        parts = parts.dictionary_encode()
        flat = self.find(parts.dictionary)[parts.indices.to_numpy()]
        self.uses += np.bincount(flat, minlength=len(self.uses))
        row = np.repeat(np.arange(len(texts)), n_parts)
        whole = np.ones(len(texts), bool)
        whole[row[self.counts[flat, 4] == 0]] = False
        flat, row = flat[whole[row]], row[whole[row]]
        totals = [np.bincount(row, self.counts[flat, k], len(texts)).astype(np.int64) for k in range(4)]
        groups = pc.ascii_rtrim(joined(self.groups, flat, np.where(whole, n_parts, 0)), ";")
        # Every part's links, copied to where the part stands, then counted by row and pair.
        n_links = self.counts[flat, 3]
        pairs = self.links[ragged((np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[flat], n_links)]
        both, times = np.unique(np.repeat(row, n_links) << 2 * ID_BITS | pairs, return_counts=True)
        offsets = np.append(0, np.cumsum(np.bincount(both >> 2 * ID_BITS, minlength=len(texts))))
        pairs = pa.array(both & (1 << 2 * ID_BITS) - 1)
        links = pa.StructArray.from_arrays([pairs, pa.array(times.astype(np.int32))], ["pair", "times"])
        links = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), links)
        arrays = [groups.cast(pa.string()), *map(pa.array, totals), links]
        return pa.StructArray.from_arrays(arrays, ["groups", "n_a", "n_b", "n_groups", "n_links", "links"])


def joined(strings: pa.Array, order: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The strings at the positions ``order``, the first ``sizes[0]`` of them joined, then the next ``sizes[1]``, and so on."""
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, strings.take(pa.array(order))), pa.scalar("", strings.type))


def byte_characters() -> list[tuple[int, str]]:
    """The character by which byte-level vocabularies write each byte: itself if visible, else one from 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [n for n in range(256) if n not in visible]
    return [(n, chr(n)) for n in visible] + [(n, chr(256 + k)) for k, n in enumerate(hidden)]


def align_tokens(docs: DataFrame, a: str, b: str, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus its alignment.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3`` (token ids);
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    links; ``links`` holds each pair of linked ids and how often it occurs. ``a``
    and ``b`` are paths of a byte-level and a sentencepiece vocabulary that every
    worker can read.
    """
    made = T.DataType.fromDDL(RESULT)
    names = {n.lower() for n in made.names}
    kept = [c for c in docs.columns if c != text and c.lower() not in names]
    (content,) = free_names(docs, "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_in_worker(f"aligner:{os.path.abspath(a)}:{os.path.abspath(b)}", lambda: Aligner(a, b))
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(content)):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                arrays = [*(rows.column(c) for c in kept), *aligner.align_texts(texts).flatten()]
                yield pa.RecordBatch.from_arrays(arrays, [*kept, *made.names])
        give_back_memory()

    given = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias(content))
    return given.mapInArrow(run, T.StructType([docs.schema[c] for c in kept] + made.fields))


def link_table(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many documents hold each pair of ids linked, and whether its first id has no commoner one."""
    counted = aligned.select(F.inline("links")).groupBy("pair").agg(F.count("*").alias("count"))
    # At most as many rows per first id as the other vocabulary has ids.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counted.select("pair", "count", (F.col("count") == highest).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` plus ``n_best`` (links that are their first id's commonest) and ``count_sum`` (of all links' counts).

    The links are shuffled by pair whatever the table's size: the number of
    pairs grows with the corpus for long, so a broadcast would only do for a while.
    """
    (row,) = free_names(aligned, "row")
    numbered = stored(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned")
    table = stored(link_table(numbered), "links")
    times, best = F.col("times").cast("long"), F.col("best").cast("long")
    scores = (
        numbered.select(F.col(row).alias("row"), F.inline("links"))
        .join(table.hint("merge"), "pair")
        .groupBy("row")
        .agg(F.sum(times * best).alias("n_best"), F.sum(times * F.col("count")).alias("count_sum"))
        .withColumnRenamed("row", row)
    )
    zeros = {c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")}
    return numbered.drop("n_best", "count_sum").join(scores, row, "left").drop(row).withColumns(zeros)
