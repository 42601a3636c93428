"""Writes documents as compact token files and reads them back.

A file is a Parquet table of blocks, so any store that Spark can write to will do. Within a
block, token ids are replaced by their frequency rank: the commonest 256 ids take one byte,
the next 65,280 two. A separate run of control bytes holds the byte lengths, four tokens
to a byte, so decoding is a table lookup. The block stores its ids in rank order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_CHARS = 2_000_000
CACHED_PIECES = 700_000
JOINED_PIECES = 50
BLOCKS = "part int, block int, doc_ids array<long>, lengths array<long>, ids binary, control binary, data binary"
#: Splits a text before each space that follows a character other than white space. The
#: tokenizer always starts a new piece there, so the parts can be encoded on their own.
_PIECES = re.compile(r"(?<=\S)(?= )")
_RUNS = re.compile(r" (?<=\s )")
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


class _Codes(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str | tuple) -> int:
        self[key] = code = len(self)
        return code


class Encoder:
    """Token ids of texts by a byte-level tokenizer; the ids of pieces seen lately are looked up.

    A piece is known by its text after the leading space; the first piece of a text, which
    has none, and the end of a text are known by tuples.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]  # one character stands for one byte
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes({(): 0})
        self.table, self.sizes = np.array([self.end_id], np.uint32), np.ones(1, np.int64)

    def _pieces(self, text: str) -> list[str | tuple]:
        # Only a space after a character that is no white space begins a piece.
        parts = [p[i > 0 :] for i, p in enumerate(_PIECES.split(text))] if _RUNS.search(text) else text.split(" ")
        parts[0] = (parts[0],)
        parts.append(())
        return parts

    def _learn(self, new: list[str | tuple]) -> None:
        whole = [p[0] if isinstance(p, tuple) else " " + p for p in new]
        # Many pieces are encoded as one text, which saves most of the time that a text takes. The
        # next piece begins another text unless it is sure to stay apart from the one before it.
        cuts = [i for i, p in enumerate(whole) if i % JOINED_PIECES == 0 or p[:1] != " " or whole[i - 1][-1:].isspace()]
        texts = ["".join(whole[i:j]) for i, j in zip(cuts, [*cuts[1:], len(whole)])]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        ends = np.cumsum(pc.binary_length(pa.array(whole, pa.string())).to_numpy().astype(np.int64))
        until = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, side="right")
        self.sizes = np.concatenate([self.sizes, np.diff(until, prepend=0)])
        self.table = np.concatenate([self.table, ids])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, each text ended by the end id, and the number of ids per text."""
        if len(self.codes) > CACHED_PIECES:
            self._forget()
        known = len(self.codes)
        pieces = [self._pieces(t or "") for t in texts]
        n = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(pieces)), np.int64, n.sum())
        if len(self.codes) > known:
            self._learn(list(islice(self.codes, known, None)))
        length, begin = self.sizes[codes], (np.cumsum(self.sizes) - self.sizes)[codes]
        shift = begin - (np.cumsum(length) - length)
        flat = self.table[np.arange(length.sum()) + np.repeat(shift, length)]
        return flat, np.add.reduceat(length, np.cumsum(n) - n)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> Encoder:
    """One encoder per Python worker, so that later tasks know the pieces of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Encoder(tokenizer_json, end_id)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids in rank order, control bytes, data bytes) of unsigned 32-bit ``ids``."""
    inverse, values = pd.factorize(ids)
    order = np.argsort(-np.bincount(inverse), kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order))
    ranks = rank[inverse]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    four = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    control = (four << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return values[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(values: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    begin = np.cumsum(length, dtype=np.int64) - length
    raw = np.frombuffer(data, np.uint8)
    ranks = raw[begin].astype(np.uint32)
    for k in range(1, int(length.max(initial=1))):
        long = np.flatnonzero(length > k)
        ranks[long] |= raw[begin[long] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(values, "<u4")[ranks]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Writes the token ids of every row of ``docs`` to ``path`` in ascending doc_id order.

    Only doc_id and text are used. A null text is empty and has the end id alone. Rows with
    the same doc_id are all written. A block ends after ``BLOCK_CHARS`` characters or with
    the document that passes them.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, count = _encoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // BLOCK_CHARS, append=-1)) + 1
            for a, b in zip([0, *cuts[:-1]], cuts):
                rows = batch.slice(a, b - a)
                ids, lengths = encoder.encode(rows["text"].to_pylist())
                packed = pack(ids)
                row = [part, count, rows["doc_id"].to_pylist(), lengths.tolist(), *packed]
                count += 1
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _TYPES)], _NAMES)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


_NAMES = [c.split()[0] for c in BLOCKS.split(", ")]
_TYPES = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the token files at ``path``.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids
    as little-endian 32-bit integers) and, if ``with_ids``, ``ids``.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                lengths = np.array(r["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(r["ids"], r["control"], r["data"], int(ends[-1]))
                texts = np.split(ids, ends[:-1])
                out = {
                    "part": np.full(len(ends), r["part"], np.int32),
                    "block": np.full(len(ends), r["block"], np.int32),
                    "doc_id": pa.array(r["doc_ids"], pa.int64()),
                    "before": ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": np.array([zlib.crc32(t.tobytes()) for t in texts], np.int64),
                }
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), ids.astype(np.int64))
                yield pa.RecordBatch.from_pydict(out)

    columns = "part int, block int, doc_id long, before long, n_tokens long, ids_crc32 long"
    rows = blocks.mapInArrow(run, columns + ", ids array<long>" * with_ids)
    # Ids before each part are summed over parts, then within a part over its blocks.
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", earlier(Window.orderBy("part")).alias("skip"))
    within = sizes.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("inner"))
    offsets = within.join(parts, "part").select("part", "block", (F.col("skip") + F.col("inner")).alias("first"))
    found = rows.join(offsets, ["part", "block"])
    return found.select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
