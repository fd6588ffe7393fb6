"""Exact token counts for sentencepiece BPE vocabularies, without encoding.

Texts fall apart into pre-tokens that no merge can cross. A batch's new
pre-tokens are held as one ragged numpy array of symbols; in each step every
pre-token merges its best-ranked pair (the leftmost of equals), all at the same
time, until no pair is left, and the surviving symbols are counted. Each worker
remembers the counts of pre-tokens it has met, up to a bound.

Defined cases: null and empty texts have no tokens; characters that the
vocabulary lacks count as many tokens as they have UTF-8 bytes; control strings
such as ``</s>`` inside a text are ordinary text. Input columns of the same
names as the results are replaced; everything else passes through. There is no
shuffle, and long texts are handled in whole.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.frames import distinct_parts, give_back_memory, kept_in_worker, text_slices

SPACE = "▁"  # how sentencepiece writes a space
RUN = re.compile(f"{SPACE}{{2,}}|{SPACE}$")
MORE, END = "\ufdd0", "\ufdd1"  # further spaces of a run, end of text: code points that no character has
NO_PAIR = np.int64(2**62)
LONG = 256  # pre-tokens with more symbols are merged one by one, in n log n steps
MAX_REMEMBERED = 600_000  # pre-tokens remembered per worker process


class PieceCounter:
    """Counts tokens as ``SentencePieceProcessor(model_file=path).encode`` would return them."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sp = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        pieces = [sp.id_to_piece(i) for i in ids]
        if sp.normalize("a") != SPACE + "a" or not any(sp.is_byte(i) for i in range(sp.get_piece_size())):
            raise ValueError("only BPE vocabularies with a leading space and byte fallback are supported")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("vocabularies with spaces inside pieces are not supported")
        symbol = {p: n for n, p in enumerate(pieces)}
        inner = {c for p in pieces for c in p} - symbol.keys()
        symbol |= {c: len(symbol) + n for n, c in enumerate(sorted(inner))}
        self.of_char = np.full(0x110000, -1, np.int64)
        for p, n in symbol.items():
            if len(p) == 1:
                self.of_char[ord(p)] = n
        # A bare character that is no piece of its own still counts its bytes in the end.
        self.weight = np.ones(len(symbol), np.int64)
        for c in inner:
            self.weight[symbol[c]] = len(c.encode())
        self.base = np.int64(len(symbol))
        scores = np.array([sp.get_score(i) for i in ids])
        ranks = np.searchsorted(np.unique(-scores), -scores)
        pairs = {}
        for p, rank in zip(pieces, ranks):
            for cut in range(1, len(p)):
                left, right = symbol.get(p[:cut]), symbol.get(p[cut:])
                if left is not None and right is not None:
                    pairs[left * int(self.base) + right] = (int(rank) << 32) | symbol[p]
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in sorted(pairs)], np.int64)
        self.known: dict[str, int] = {}

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged symbol of each pair, packed in one number; NO_PAIR where nothing merges."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.values[at], NO_PAIR)

    def count_new(self, tokens: list[str]) -> list[int]:
        """Token counts of pre-tokens, none of them empty."""
        chars = np.frombuffer("".join(tokens).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts = np.cumsum(lengths) - lengths
        symbols = self.of_char[chars]
        missing = symbols < 0
        size = np.where(missing, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), 0)
        counts = np.add.reduceat(size, starts)
        owner = np.repeat(np.arange(len(tokens)), lengths)
        long = lengths > LONG
        for t in np.flatnonzero(long):
            counts[t] += self.count_long(symbols[starts[t] : starts[t] + lengths[t]])
        keep = ~long[owner]
        symbols, owner = symbols[keep], owner[keep]
        same = np.append(owner[1:] == owner[:-1], False)
        merge = np.where(same, self.merges(symbols, np.roll(symbols, -1)), NO_PAIR)
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(merge >> 32, first)
            open_ = best < NO_PAIR >> 32
            lens = np.diff(np.append(first, len(symbols)))
            done = np.repeat(~open_, lens)
            alive = done & (symbols >= 0)
            np.add.at(counts, owner[alive], self.weight[symbols[alive]])
            # The leftmost pair of the best rank in each pre-token that still has one.
            hits = np.flatnonzero((merge >> 32 == np.repeat(best, lens)) & ~done)
            if not len(hits):
                break
            hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])]
            symbols[hits] = merge[hits] & 0xFFFFFFFF
            gone = done
            gone[hits + 1] = True
            new = np.cumsum(~gone) - 1
            hits = new[hits]
            symbols, owner, merge = symbols[~gone], owner[~gone], merge[~gone]
            for at in (hits, hits[hits > 0] - 1):
                after = np.minimum(at + 1, len(symbols) - 1)
                joined = (after > at) & (owner[after] == owner[at])
                merge[at] = np.where(joined, self.merges(symbols[at], symbols[after]), NO_PAIR)
        return counts.tolist()

    def count_long(self, symbols: np.ndarray) -> int:
        """The same merges for one long pre-token, taken from a heap of pairs."""
        sym, n, base, pairs = symbols.tolist(), len(symbols), int(self.base), self.pairs
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j >= 0 and sym[i] >= 0 and sym[j] >= 0 and (found := pairs.get(sym[i] * base + sym[j])) is not None:
                heapq.heappush(heap, (found >> 32, i, sym[i] * base + sym[j], found & 0xFFFFFFFF))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, pair, merged = heapq.heappop(heap)
            j = after[i]
            if j < 0 or sym[i] is None or sym[i] * base + sym[j] != pair:
                continue
            sym[i], sym[j], after[i] = merged, None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return sum(int(self.weight[s]) for s in sym if s is not None and s >= 0)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        texts = [self.model.normalize(t) for t in texts]
        whole = {n: t for n, t in enumerate(texts) if MORE in t or END in t}
        texts = [
            "" if n in whole else RUN.sub(marked_run, t) if SPACE * 2 in t or t.endswith(SPACE) else t
            for n, t in enumerate(texts)
        ]
        parts, codes, before = distinct_parts(texts, SPACE)
        if new := [p for p in parts if p and p not in self.known]:
            plain = [SPACE + p.replace(MORE, SPACE).replace(END, "") for p in new]
            self.known.update(zip(new, self.count_new(plain)))
        # Texts begin with a space, so the part before it is empty and counts nothing.
        tokens = np.fromiter((self.known[p] if p else 0 for p in parts), np.int64, len(parts))
        total = np.append(0, np.cumsum(tokens[codes]))
        counts = total[before[1:]] - total[before[:-1]]
        for n, t in whole.items():
            counts[n] = self.count_new([t])[0]
        return counts


def marked_run(run: re.Match) -> str:
    """A run of spaces with all but its first one marked, so that a split at spaces leaves them with the next word."""
    return SPACE + MORE * (len(run[0]) - 1) + (END if run.end() == len(run.string) else "")


def count_tokens(docs: DataFrame, model: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """``docs`` without its text, plus ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the path of a sentencepiece BPE vocabulary; its folder must be
    readable by every worker.
    """
    made = {"n_bytes", "n_tokens", "over_limit"}
    kept = [c for c in docs.columns if c != text and c.lower() not in made]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("n_tokens", T.LongType())])
    length = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_in_worker("pieces:" + os.path.abspath(model), lambda: PieceCounter(model))
        for batch in batches:
            table = pa.Table.from_batches([batch])
            counts = [counter.count(part) for part in text_slices(batch.column("text_to_count"))]
            column = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield from table.drop_columns(["text_to_count"]).append_column("n_tokens", column).to_batches()
        give_back_memory()

    given = docs.select(*[F.col(f"`{c}`") for c in kept], length.alias("n_bytes"), F.col(text).alias("text_to_count"))
    schema = T.StructType([*schema.fields[:-1], T.StructField("n_bytes", T.LongType()), schema.fields[-1]])
    return given.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)
