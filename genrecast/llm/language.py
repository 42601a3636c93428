"""Identifies languages with error-correcting output codes.

Every language has a codeword of bits. For each bit, a classifier over character n-grams
tells the languages with a 1 from those with a 0. The language whose codeword loses least
on all bits wins; a bit weighs more for a language the surer it is there. Since codewords
differ in many bits, a few wrong bits do not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 15
SLICE_CHARS = 1_000_000
SHARPNESS = 20.0
AMBIGUOUS_BELOW = 0.7
UNKNOWN = "und"


def row_slices(texts: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` characters, so that memory does not follow batch size."""
    size = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts])
    cuts = np.flatnonzero(np.diff(size // limit, append=-1)) + 1
    yield from zip([0, *cuts[:-1].tolist()], cuts.tolist())


def _slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all 3-byte runs of the lower-cased texts, and the runs per text."""
    raw = [b" " + (t or "").lower().encode("utf-8", "surrogatepass") + b" \0" for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return np.append(code >> np.uint32(17), [0, 0]).astype(np.int64), np.array([len(r) for r in raw])


def codewords(n: int) -> np.ndarray:
    """(n, bits) codes of +1 and -1: every way to split up to five classes, else random ones."""
    if n <= 5:
        bits = 2 ** max(0, n - 1) - 1
        return np.array([[1 if i == 0 or c >> (i - 1) & 1 else -1 for c in range(bits)] for i in range(n)], int).reshape(n, bits)
    rng, bits = np.random.default_rng(0), 15 + 4 * int(np.ceil(np.log2(n)))
    tries = [np.where(rng.permuted(np.tile(np.arange(n) % 2, (bits, 1)), axis=1), 1, -1).T for _ in range(100)]
    return max(tries, key=lambda m: -(m @ m.T - 2 * bits * np.eye(n)).max())


class LanguageModel:
    """Bit classifiers and codewords for the languages of ``counts`` (languages, slots)."""

    def __init__(self, names: list[str], counts: np.ndarray) -> None:
        self.names, self.code = np.array([*names, UNKNOWN], object), codewords(len(names))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        group = lambda sign: (self.code.T == sign).astype(float) @ share / np.maximum(1, (self.code.T == sign).sum(1))[:, None]
        self.weights = np.log(group(1)).astype(np.float32) - np.log(group(-1)).astype(np.float32)
        # The margin that a bit has on average for a language is its weight there.
        sure = np.maximum(1e-6, self.code * (share @ self.weights.T))
        self.trust = sure / sure.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(language, share of the evidence from 0 to 1) of each text; a single language has it all."""
        if len(self.code) == 1:
            return np.zeros(len(texts), int), np.ones(len(texts))
        slots, size = _slots(texts)
        begin = np.cumsum(size) - size
        margin = np.stack([np.add.reduceat(w[slots], begin, dtype=np.float64) for w in self.weights], 1) / size[:, None]
        loss = (np.logaddexp(0, -SHARPNESS * margin[:, None, :] * self.code[None]) * self.trust[None]).sum(2)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        best = loss.argmin(1)
        return best, 1 / share.sum(1)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """A model of all rows of ``docs`` with a text and a lang.

    n-grams are counted in the tasks; only one row per language and slot reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in batches:
            for i, j in row_slices(b["text"]):
                slots, size = _slots(b["text"].slice(i, j - i).to_pylist())
                code, names = pd.factorize(np.array(b["lang"].slice(i, j - i).to_pylist(), object))
                found = np.bincount(np.repeat(code, size) * SLOTS + slots, minlength=len(names) * SLOTS)
                for name, row in zip(names, found.reshape(-1, SLOTS)):
                    total[name] = total.get(name, 0) + row
        for name, row in total.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "slot": at, "n": row[at]})

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    rows = known.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows.lang.unique())
    counts = np.zeros((len(names), SLOTS))
    counts[rows.lang.map({n: i for i, n in enumerate(names)}).astype(int), rows.slot] = rows.n
    return LanguageModel(names, counts)


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ``ambiguous`` of every row.

    Texts that are null or have no letter get ``und`` and score 0, as all do if the model
    knows no language. ``docs`` needs doc_id and text; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in batches:
            for i, j in row_slices(b["text"]):
                rows = b.slice(i, j - i)
                letters = np.array(rows["letters"].to_pylist(), bool) & (len(m.names) > 1)
                best, score = m.predict(rows["text"].to_pylist()) if letters.any() else (np.zeros(j - i, int), np.zeros(j - i))
                best, score = np.where(letters, best, -1), np.where(letters, score, 0.0)
                names = pa.array(m.names[best].tolist(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], names, pa.array(score), pa.array(score < AMBIGUOUS_BELOW)],
                    ["doc_id", "lang_pred", "score", "ambiguous"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    ready = docs.select(F.col("doc_id").cast("long"), "text", letters)
    return ready.mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")
