"""Scores texts for toxicity with a small bidirectional gated recurrent network.

Each word enters the network as two numbers: how much more often the word itself, and its
runs of four characters, occur in toxic than in clean labelled texts. The network reads
overlapping windows of words in both directions, pools them by attention, and a text scores
as its most toxic window. It is trained in numpy on a bounded number of labelled texts.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.llm.language import row_slices

#: At most so many labelled texts of each class, the first by a hash of doc_id, train the model.
TRAINING_TEXTS = 2500
WINDOW, STEP, HIDDEN = 32, 16, 8
EPOCHS, LEAST_STEPS, BATCH, RATE = 8, 400, 128, 0.01
_WORDS, _GRAMS = 1 << 18, 1 << 16
_CACHED = 500_000


class _Codes(dict):
    def __missing__(self, key: str) -> int:
        self[key] = code = len(self)
        return code


def _hashed(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each word; slots of all four-byte runs inside the words; where each word's begin."""
    raw = [f"<{w.strip(string.punctuation)}>".encode("utf-8", "surrogatepass") + b"\0\0" for w in words]
    data = np.frombuffer(b"".join(raw) + b"\0\0\0", np.uint8).astype(np.uint32)
    code = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    size = np.fromiter(map(len, raw), np.int64, len(raw))
    word = np.fromiter(map(zlib.crc32, raw), np.int64, len(raw)) % _WORDS
    # A run that would go on into the next word gives way to the last one of its own word.
    inside = np.minimum(np.arange(len(code)), np.repeat(np.cumsum(size) - 4, size))
    return word, ((code[inside] * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), np.cumsum(size) - size


def _odds(toxic: np.ndarray, clean: np.ndarray, n: tuple[int, int]) -> np.ndarray:
    rate = lambda c, m: np.log(np.maximum(c, 0) + 0.5) - np.log(m + 1)
    return (np.clip(rate(toxic, n[1]) - rate(clean, n[0]), -2, 8) / 4).astype(np.float32)


def _inputs(word: np.ndarray, gram: np.ndarray, begin: np.ndarray) -> np.ndarray:
    return np.stack([word, np.maximum.reduceat(gram, begin)], 1)


def _windows(inputs: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows (WINDOW, n, 2) and the text each is from; ends are padded."""
    count = 1 + np.maximum(0, -(-(size - WINDOW) // STEP))
    room = (count - 1) * STEP + WINDOW
    at = np.cumsum(room) - room
    padded = np.zeros((int(room.sum()), 2), np.float32)
    padded[np.arange(len(inputs)) + np.repeat(at - (np.cumsum(size) - size), size)] = inputs
    text = np.repeat(np.arange(len(size)), count)
    first = at[text] + STEP * (np.arange(len(text)) - (np.cumsum(count) - count)[text])
    return padded[first[None, :] + np.arange(WINDOW)[:, None]], text


class _Network:
    """Two gated recurrent units, attention pooling and a logistic output."""

    def __init__(self) -> None:
        rng, h = np.random.default_rng(7), HIDDEN
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.p = {f"{k}{d}": v for d in "fb" for k, v in {"x": draw(2, 3 * h), "h": draw(h, 3 * h), "c": draw(3 * h)}.items()}
        self.p |= {"att": draw(2 * h), "out": draw(2 * h), "bias": draw(1)}

    def _read(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        h, k = np.zeros((x.shape[1], HIDDEN), np.float32), 2 * HIDDEN
        given, states, kept = x @ self.p["x" + d] + self.p["c" + d], [], []
        for a in given:
            back = h @ self.p["h" + d]
            gate = 0.5 * np.tanh(0.5 * (a[:, :k] + back[:, :k])) + 0.5
            keep, reset = gate[:, :HIDDEN], gate[:, HIDDEN:]
            new = np.tanh(a[:, k:] + reset * back[:, k:])
            kept.append((h, keep, reset, new, back[:, k:]))
            h = new + keep * (h - new)
            states.append(h)
        return np.stack(states), kept

    def _pool(self, x: np.ndarray) -> tuple:
        (forth, kf), (back, kb) = self._read(x, "f"), self._read(x[::-1], "b")
        states = np.concatenate([forth, back[::-1]], 2)
        score = states @ self.p["att"]
        weight = np.exp(score - score.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        return states, weight, pooled, kf, kb

    def logits(self, x: np.ndarray) -> np.ndarray:
        parts = np.array_split(x, max(1, x.shape[1] // 4096), axis=1)
        return np.concatenate([self._pool(p)[2] @ self.p["out"] + self.p["bias"] for p in parts])

    def _unread(self, x: np.ndarray, kept: list, grad: np.ndarray, d: str, out: dict) -> None:
        """Adds the gradients of one direction to ``out``, from the last word to the first."""
        carry = np.zeros_like(grad[0])
        for t in range(len(x) - 1, -1, -1):
            h, keep, reset, new, inner = kept[t]
            dh = grad[t] + carry
            dnew = dh * (1 - keep) * (1 - new**2)
            dkeep, dreset = dh * (h - new) * keep * (1 - keep), dnew * inner * reset * (1 - reset)
            given = np.concatenate([dkeep, dreset, dnew], 1)
            back = np.concatenate([dkeep, dreset, dnew * reset], 1)
            carry = dh * keep + back @ self.p["h" + d].T
            out["x" + d] += x[t].T @ given
            out["h" + d] += h.T @ back
            out["c" + d] += given.sum(0)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        states, weight, pooled, kf, kb = self._pool(x)
        error = (1 / (1 + np.exp(-(pooled @ self.p["out"] + self.p["bias"]))) - y) / len(y)
        out = {k: np.zeros_like(v) for k, v in self.p.items()}
        out["out"], out["bias"] = pooled.T @ error, error.sum(keepdims=True)
        dpool = error[:, None] * self.p["out"]
        dweight = (states * dpool).sum(2)
        dscore = weight * (dweight - (weight * dweight).sum(0))
        out["att"] = np.einsum("tn,tnh->h", dscore, states)
        grad = weight[:, :, None] * dpool + dscore[:, :, None] * self.p["att"]
        self._unread(x, kf, grad[:, :, :HIDDEN], "f", out)
        self._unread(x[::-1], kb, grad[::-1, :, HIDDEN:], "b", out)
        return out

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Adam over shuffled batches."""
        rng, step = np.random.default_rng(7), 0
        mean, var = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        batches = max(1, len(y) // BATCH)
        for _ in range(max(EPOCHS, -(-LEAST_STEPS // batches))):
            for rows in np.array_split(rng.permutation(len(y)), batches):
                step += 1
                for k, g in self.gradients(x[:, rows], y[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    var[k] += 0.001 * (g * g - var[k])
                    size = RATE * mean[k] / (1 - 0.9**step)
                    self.p[k] -= (size / (np.sqrt(var[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


class ToxicityModel:
    """Trained on ``texts`` and their labels (1 toxic, 0 clean); scores 0 if a class is missing."""

    def __init__(self, texts: list[str], labels: list[int]) -> None:
        y = np.array(labels, np.int64)
        self.ready = 0 < y.sum() < len(y)
        if not self.ready:
            return
        n = (int((1 - y).sum()), int(y.sum()))
        words, grams = np.zeros((2, _WORDS), np.int32), np.zeros((2, _GRAMS), np.int32)
        hashed = [_hashed(t.lower().split() or [""]) for t in texts]
        for label, (w, g, _) in zip(y, hashed):
            words[label, np.unique(w)] += 1
            grams[label, np.unique(g)] += 1
        # A text's own words must look to it as they would to a new text, so it is left out.
        x, text = [], []
        for i, (label, (w, g, begin)) in enumerate(zip(y, hashed)):
            less = (n[0] - (1 - label), n[1] - label)
            own = [_odds(c[1, s] - label, c[0, s] - (1 - label), less) for c, s in ((words, w), (grams, g))]
            windows = _windows(_inputs(*own, begin), np.array([len(w)]))[0]
            x.append(windows)
            text += [i] * windows.shape[1]
        x, text = np.concatenate(x, 1), np.array(text)
        # The window with the strongest words stands for its text; clean texts add a second.
        strength = np.sort(x[:, :, 0], axis=0)[-3:].sum(0)
        order = np.lexsort((-strength, text))
        place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        chosen = order[place < 1 + (y[text[order]] == 0)]
        self.words, self.grams = _odds(words[1], words[0], n), _odds(grams[1], grams[0], n)
        self.network = _Network()
        self.network.fit(x[:, chosen], y[text[chosen]].astype(np.float32))
        top = np.full(len(y), -np.inf)
        np.maximum.at(top, text, self.network.logits(x))
        self.cutoff = self._best_cutoff(top, y)

    @staticmethod
    def _best_cutoff(top: np.ndarray, y: np.ndarray) -> float:
        """The middle of the widest gap among the cutoffs with the fewest errors."""
        order = np.argsort(top)
        s, t = top[order], y[order]
        errors = np.cumsum(t)[:-1] / t.sum() + 3 * (1 - np.cumsum(1 - t)[:-1] / (1 - t).sum())
        best = np.flatnonzero(errors <= errors.min() + 1e-12)
        i = best[np.argmax(np.diff(s)[best])]
        return float((s[i] + s[i + 1]) / 2)

    def learn(self, words: list[str]) -> np.ndarray:
        w, g, begin = _hashed(words)
        return _inputs(self.words[w], self.grams[g], begin)

    def score(self, inputs: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The score of each text, given the inputs of all words and the words per text."""
        x, text = _windows(inputs, size)
        top = np.full(len(size), -np.inf)
        np.maximum.at(top, text, self.network.logits(x))
        return 1 / (1 + np.exp(np.clip(self.cutoff - top, -30, 30)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model of up to ``per_class`` labelled texts of each class.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; other values are ignored).
    """
    marks = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    ids = docs.where("text is not null").select("doc_id").join(marks, "doc_id")
    first = [ids.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = first[0].union(first[1])  # bounded by per_class
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    return ToxicityModel(rows.text.tolist(), rows.toxic.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every row; texts without words score low, not null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, codes, table = shared.value, _Codes(), np.empty((0, 2), np.float32)
        for b in batches:
            for i, j in row_slices(b["text"]):
                rows = b.slice(i, j - i)
                scores = np.zeros(j - i)
                if m.ready:
                    if len(codes) > _CACHED:
                        codes, table = _Codes(), table[:0]
                    words = [(t or "").lower().split() or [""] for t in rows["text"].to_pylist()]
                    size = np.fromiter(map(len, words), np.int64, len(words))
                    at = np.fromiter(map(codes.__getitem__, chain.from_iterable(words)), np.int64, size.sum())
                    if len(codes) > len(table):
                        table = np.concatenate([table, m.learn(list(islice(codes, len(table), None)))])
                    scores = m.score(table[at], size)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
