"""Cost-balanced packing of tokenized documents into training sequences.

A sequence's cost is its tokens plus, for attention, the squares of its pieces'
lengths. Documents are taken in descending length and each goes to the
sequence of lowest cost that still has token capacity; what does not fit is cut
there and goes on in the next one. Documents are packed while they stream
through a task, a bounded number of tokens at a time, so nothing is shuffled.
A block's last tokens fill sequences of 2048, 1024, 512 ... tokens, whose
lengths need no padding, and every other sequence is filled to capacity.

Defined cases: a null or empty text is one end-of-document token; repeated rows
are packed once each; documents longer than a sequence fill whole sequences
first; an empty table gives no pieces; other columns of the input are ignored.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.frames import distinct_parts, give_back_memory, kept_in_worker, text_slices

BLOCK_TOKENS = 1 << 22  # tokens packed together
MAX_REMEMBERED = 600_000  # words remembered per worker process
# Texts with these are encoded in whole: strings that may be special tokens,
# and separators that Python and the vocabulary's pattern treat differently.
UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
MARKS = frozenset(".,;:!?")

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordEncoder:
    """Token ids as ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)`` gives them.

    For vocabularies that drop white space and lower-case the text: words are
    then independent, and each worker encodes a word once.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        if self.whole.get_vocab_size() > 1 << 16 or self.ids(self.whole, ["É  b"]) != self.ids(self.whole, ["é".upper() + "\nB"]):
            raise ValueError("only lower-casing vocabularies without white space and with up to 65,536 ids are supported")
        self.plain.normalizer = normalizers.Sequence([])
        self.known: dict[str, bytes] = {}

    @staticmethod
    def ids(tokenizer, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u2").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as little-endian 16-bit integers."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        whole = {n: self.ids(self.whole, [t])[0] for n, t in enumerate(texts) if any(u in t for u in UNUSUAL)}
        texts = [
            "" if n in whole else unicodedata.normalize("NFC", t).replace("Σ", "σ").lower().replace("\n", " ")
            for n, t in enumerate(texts)
        ]
        parts, codes, before = distinct_parts(texts, " ")
        self.learn([p for p in parts if p not in self.known])
        known = [self.known[p] for p in parts]
        pool = np.frombuffer(b"".join(known), "<u2")
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 2
        starts = np.cumsum(sizes) - sizes
        # Each word's ids are copied from the pool to where the word stands.
        of_part = sizes[codes]
        ends = np.append(0, np.cumsum(of_part))
        ids = pool[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], of_part)]
        cuts = ends[before]
        return [
            np.frombuffer(whole[n], "<u2") if n in whole else ids[a:b] for n, (a, b) in enumerate(zip(cuts, cuts[1:]))
        ]


    def learn(self, new: list[str]) -> None:
        """Encodes new words; a mark after a word is a token of its own."""
        marked = [w for w in new if w[-1:] in MARKS and w[:-1].isalpha()]
        rest = set(new).difference(marked).union((w[:-1] for w in marked), MARKS) - self.known.keys()
        odd = [w for w in rest if len(w.split()) != 1]  # tabs and other rare separators inside
        plain = list(rest.difference(odd))
        self.known.update(zip(plain, self.ids(self.plain, plain)))
        self.known.update(zip(odd, self.ids(self.whole, odd)))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in marked)


def assign(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents with these token counts.

    Sequences are numbered from 0. All are full: ``capacity`` tokens each, and
    the remainder of the division in powers of two.
    """
    pieces = []
    full, rest = divmod(int(lengths.sum()), capacity)
    sequence = 0
    left = []
    for d in np.argsort(-lengths, kind="stable").tolist():
        whole, tail = divmod(int(lengths[d]), capacity)
        for n in range(whole):
            pieces.append((d, n * capacity, capacity, sequence, 0))
            sequence += 1
        if tail:
            left.append((tail, d, whole * capacity))
    left.sort(key=lambda x: (-x[0], x[1]))
    open_ = [(0.0, s, 0, capacity) for s in range(sequence, full)]  # cost, sequence, tokens, capacity
    small = [(s, 1 << bit) for s, bit in enumerate((b for b in range(capacity.bit_length(), -1, -1) if rest >> b & 1), full)]
    for length, d, start in left:
        while length:
            if not open_:  # only the powers of two remain, for the shortest documents
                number, size = small.pop(0)
                open_.append((0.0, number, 0, size))
            cost, number, used, size = open_[0]
            taken = min(length, size - used)
            pieces.append((d, start, taken, number, used))
            if used + taken == size:
                heapq.heappop(open_)
            else:
                heapq.heapreplace(open_, (cost + taken + quadratic * taken * taken, number, used + taken, size))
            length, start = length - taken, start + taken
    return pieces


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
    quadratic: float = 1 / 4096,
) -> DataFrame:
    """One row per piece of a document: where it starts there, and where it lies in which sequence.

    ``vocabulary`` is the path of a ``tokenizers`` file that every worker can
    read; ``end_id`` closes each document. ``quadratic`` is the attention cost
    of a token pair relative to the linear cost of a token. ``ids_crc32`` is
    the checksum of the piece's ids as little-endian 32-bit integers.
    """
    end = np.array([end_id], "<u2")

    def packed(keys: list[int | None], ids: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(i) for i in ids], np.int64)
        rows = assign(lengths, capacity, quadratic)
        wide = [i.astype("<u4") for i in ids]
        d, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*rows))
        sums = [zlib.crc32(wide[r[0]][r[1] : r[1] + r[2]]) for r in rows]
        columns = [[keys[i] for i in d.tolist()], start, length, sums, lengths[d], sequence + first, offset]
        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names), first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker("words:" + os.path.abspath(vocabulary), lambda: WordEncoder(vocabulary))
        sequence = TaskContext.get().partitionId() << 40
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        tokens = 0
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                encoded = [np.append(i, end) for i in encoder.encode(part)]
                keys += batch.column(0).slice(at, len(part)).to_pylist()
                ids += encoded
                at, tokens = at + len(part), tokens + sum(map(len, encoded))
                if tokens >= BLOCK_TOKENS:
                    out, sequence = packed(keys, ids, sequence)
                    yield out
                    keys, ids, tokens = [], [], 0
        if keys:
            yield packed(keys, ids, sequence)[0]
        give_back_memory()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, PIECE_SCHEMA)
