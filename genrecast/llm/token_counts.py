"""Counts the tokens of texts under a byte-pair vocabulary without building the tokens.

Texts become arrays of symbol numbers, cut wherever no piece of the vocabulary spans two
characters. Equal runs between cuts are counted once. All of them are merged together as one
ragged array: in every round each run joins its lowest-ranked pair, until no run has a pair
left; the symbols that survive are the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Characters that are looked at together; a longer text is cut where no piece spans the cut.
WINDOW = 2_000_000
_SPACE = "▁"
_NO_PAIR = np.iinfo(np.int32).max


class MergeCounter:
    """Token counts under a sentencepiece model of the byte-pair kind with byte fallback."""

    def __init__(self, model: bytes) -> None:
        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        if not any(map(vocabulary.is_byte, ids)):
            raise ValueError("the model has no byte pieces for characters that it does not know")
        normal = [i for i in ids if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        pieces = [vocabulary.id_to_piece(i) for i in normal]
        # Characters found only inside longer pieces can be joined too, but stay bytes if they are left over.
        loose = sorted({c for p in pieces for c in p} - set(pieces))
        number = {p: i for i, p in enumerate([*pieces, *loose])}
        unknown = len(number)  # four symbols for unknown characters, by their length in bytes
        self.cost = np.array([1] * len(pieces) + [len(c.encode()) for c in loose] + [1, 2, 3, 4])
        score = np.array([vocabulary.get_score(i) for i in normal])
        self.rank = np.full(unknown + 5, _NO_PAIR, np.int32)
        self.rank[: len(pieces)] = np.unique(-score, return_inverse=True)[1]

        sizes = 1 + sum((np.arange(0x110000) > top).astype(np.int32) for top in (0x7F, 0x7FF, 0xFFFF))
        self.symbol = unknown - 1 + sizes
        for p, i in number.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        self.symbol[ord(" ")] = self.symbol[ord(_SPACE)]

        neighbours = {(self.symbol[ord(a)], self.symbol[ord(b)]) for p in pieces for a, b in zip(p, p[1:])}
        self.before, self.after = np.zeros((2, unknown + 4), np.int32)
        for table, symbols in ((self.before, {a for a, _ in neighbours}), (self.after, {b for _, b in neighbours})):
            table[sorted(symbols)] = np.arange(1, len(symbols) + 1)
        self.spanned = np.zeros((self.before.max() + 1, self.after.max() + 1), bool)
        for a, b in neighbours:
            self.spanned[self.before[a], self.after[b]] = True

        splits = [(number.get(p[:k]), number.get(p[k:]), i) for i, p in enumerate(pieces) for k in range(1, len(p))]
        pairs = np.array([s for s in splits if None not in s], np.int64).reshape(-1, 3)
        self._place(pairs, unknown + 4)
        self.factors = np.random.default_rng(0).integers(1, 2**63, 4096, np.uint64) | np.uint64(1)

    def _place(self, pairs: np.ndarray, n_symbols: int) -> None:
        """Fills a table in which the pair (a, b) stands at ``shift[a] + b``, marked with a."""
        draw = np.random.default_rng(0)
        self.shift = np.zeros(n_symbols, np.int64)
        self.owner = np.full(n_symbols + 8 * len(pairs) + 1, -1, np.int32)
        self.joined = np.full(len(self.owner), n_symbols, np.int32)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        rows = np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1) if len(pairs) else []
        for row in sorted(rows, key=len, reverse=True):
            at = row[:, 1]
            while (self.owner[at] >= 0).any():
                at = row[:, 1] + (shift := int(draw.integers(0, len(self.owner) - n_symbols)))
                self.shift[row[0, 0]] = shift
            self.owner[at], self.joined[at] = row[:, 0], row[:, 2]

    def _join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, else -1."""
        at = self.shift[a] + b
        return np.where(self.owner[at] == a, self.joined[at], -1)

    def _spans(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.spanned[self.before[a], self.after[b]]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; None and the empty text have none."""
        found = np.zeros(len(texts), np.int64)
        parts: list[str] = []
        owners: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            for part in self._windows(_SPACE + text) if text else ():
                if parts and size + len(part) > WINDOW:
                    np.add.at(found, owners, self._count(parts))
                    parts, owners, size = [], [], 0
                parts.append(part)
                owners.append(i)
                size += len(part)
        if parts:
            np.add.at(found, owners, self._count(parts))
        return found

    def _windows(self, text: str) -> Iterator[str]:
        begin = 0
        while len(text) - begin > WINDOW:
            end = begin + WINDOW
            while end < len(text) and self._spans(*self.symbol[[ord(text[end - 1]), ord(text[end])]]):
                end += 1
            yield text[begin:end]
            begin = end
        if begin < len(text):
            yield text[begin:]

    def _count(self, parts: list[str]) -> np.ndarray:
        points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol[points]
        first = np.cumsum([0, *map(len, parts)])[:-1]
        cut = np.concatenate([[True], ~self._spans(symbols[:-1], symbols[1:])])
        cut[first] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(symbols))
        place = np.arange(len(symbols)) - np.repeat(starts, lengths)
        mixed = (symbols.astype(np.uint64) + np.uint64(1)) * self.factors[place & 4095]
        same, _ = pd.factorize(np.add.reduceat(mixed, starts))
        shown = np.empty(same.max() + 1, np.int64)
        shown[same[::-1]] = np.arange(len(same))[::-1]  # the first run of each kind
        model = shown[same]
        # Runs that only share the sum with their model are counted on their own.
        alike = lengths == lengths[model]
        at = np.minimum(np.repeat(starts[model], lengths) + place, len(symbols) - 1)
        alike &= np.logical_and.reduceat(symbols == symbols[at], starts)
        model[~alike] = np.flatnonzero(~alike)
        chosen = np.flatnonzero(model == np.arange(len(model)))
        taken = np.zeros(len(starts), bool)
        taken[chosen] = True
        counts = np.zeros(len(starts), np.int64)
        counts[chosen] = self._merge(symbols[np.repeat(taken, lengths)], lengths[chosen])
        return np.add.reduceat(counts[model], np.searchsorted(starts, first))

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The tokens left of each run of ``symbols`` once no pair can be joined."""
        found, runs = np.zeros(len(lengths), np.int64), np.arange(len(lengths))
        while len(runs):
            starts = np.cumsum(lengths) - lengths
            joined = np.append(self._join(symbols[:-1], symbols[1:]), -1)
            joined[starts[1:] - 1] = -1
            rank = self.rank[joined]  # the last rank stands for no pair
            lowest = np.minimum.reduceat(rank, starts)
            going = lowest != _NO_PAIR
            if not going.all():
                found[runs[~going]] = np.add.reduceat(self.cost[symbols], starts)[~going]
                stay = np.repeat(going, lengths)
                symbols, joined, rank = symbols[stay], joined[stay], rank[stay]
                runs, lengths, lowest = runs[going], lengths[going], lowest[going]
                if not len(runs):
                    break
            run = np.repeat(np.arange(len(runs)), lengths)
            hits = np.flatnonzero(rank == lowest[run])
            # Of pairs that overlap, as in "aaa", every other one is joined, from the left.
            opens = np.diff(hits, prepend=-2) > 1
            hits = hits[(hits - np.maximum.accumulate(np.where(opens, hits, 0))) % 2 == 0]
            hits = hits[self._in_turn(symbols, joined[hits], hits, run, lowest)]
            symbols[hits] = joined[hits]
            lengths = lengths - np.bincount(run[hits], minlength=len(runs))
            symbols = np.delete(symbols, hits + 1)
        return found


    def _in_turn(self, symbols: np.ndarray, made: np.ndarray, hits: np.ndarray, run: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Which ``hits`` of a round would be joined one after the other, too.

        A piece that finds a neighbour of its own rank or a lower one joins it first, so the
        later hits of that run have to wait.
        """
        of = run[hits]
        left, right = np.maximum(hits - 1, 0), np.minimum(hits + 2, len(symbols) - 1)
        new = [
            np.where(run[left] == of, self._join(symbols[left], made), -1),
            np.where(run[right] == of, self._join(made, symbols[right]), -1),
            self._join(made, made),
        ]
        early = np.minimum.reduce([self.rank[n] for n in new]) <= lowest[of]
        before = np.cumsum(early) - early
        return before == before[np.searchsorted(of, of)]


@lru_cache(maxsize=1)
def _counter(model: bytes) -> MergeCounter:
    """One counter per Python worker."""
    return MergeCounter(model)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row of ``docs``.

    Only doc_id and text are used; other columns are ignored. A null text counts as empty,
    with no bytes and no tokens. Repeated rows and rows without a doc_id are counted like any
    other. ``model_file`` is a sentencepiece model; its special tokens are never added, and
    their names inside a text are ordinary text.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(_counter(model).count(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text")
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
