"""Groups near-duplicate documents by the bits in which their fingerprints differ.

Fingerprints are compared as points in Hamming space. They are first dealt into shards: 64
bits are cut into six blocks, and two fingerprints with at most four differing bits agree
in at least two blocks, so they meet in the shard of those two blocks. Inside a shard, a
vantage-point tree finds the near ones: points are split by their distance from a vantage
point, and the triangle inequality tells which points near the split both sides need.
Only as many links as connect each group leave a shard, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.session import written

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
_LEAF = 64


def fingerprint(text: str | None, k: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's ``k``-word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= k:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[:-k].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(begins, (ends[k - 1 :] - 1).tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed long, of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t.as_py(), k) for t in b["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found)], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def near_links(points: np.ndarray, radius: int) -> np.ndarray:
    """Links (n, 2) that connect exactly the points that chains of near points connect."""
    links, todo = [np.empty((0, 2), np.uint64)], [points]
    while todo:
        s = todo.pop()
        if len(s) <= _LEAF:
            i, j = np.nonzero(np.triu(np.bitwise_count(s[:, None] ^ s[None, :]) <= radius, 1))
            links.append(np.stack([s[i], s[j]], 1))
            continue
        d = np.bitwise_count(s ^ s[0])
        ball, rest, far = s[d <= radius], s[d > radius], d[d > radius]
        links.append(np.stack([np.full(len(ball), s[0]), ball], 1)[1:])
        # The ball is one group now: each outer point needs one link into it at most.
        edge = rest[far <= 2 * radius]
        for part in np.array_split(edge, max(1, len(edge) * len(ball) // 4_000_000)) if len(edge) and len(ball) > 1 else []:
            close = np.bitwise_count(part[:, None] ^ ball[None, :]) <= radius
            hit = close.any(axis=1)
            links.append(np.stack([part[hit], ball[close[hit].argmax(axis=1)]], 1))
        if len(rest):
            split = int(np.median(far))
            inner, outer = rest[far <= split + radius], rest[far > split]
            todo += [inner, outer] if len(inner) < 0.9 * len(rest) else [rest]
    return np.concatenate(links)


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal shard keys; the rows come sorted by key."""

    def linked(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        begin, end = np.r_[0, cuts], np.r_[cuts, len(keys)]
        found = []
        small = np.repeat(end - begin <= 16, end - begin)
        for step in range(1, 16):
            a, b = bits[:-step], bits[step:]
            hit = (keys[:-step] == keys[step:]) & small[step:]
            if not hit.any():
                break
            a, b = a[hit], b[hit]
            near = np.bitwise_count(a ^ b) <= radius
            found.append(np.stack([a[near], b[near]], 1))
        found += [near_links(bits[i:j], radius) for i, j in zip(begin, end) if j - i > 16]
        pairs = np.unique(np.concatenate(found), axis=0).view(np.int64) if found else np.empty((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    keys, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        bits = np.concatenate([bits, batch["bits"].to_numpy().view(np.uint64)])
        done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if done > 100_000:
            yield linked(keys[:done], bits[:done])
            keys, bits = keys[done:], bits[done:]
    if len(keys):
        yield linked(keys, bits)


def links(points: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct ``bits`` that connect all groups of near fingerprints."""
    n = radius + 2
    cuts = [round(64 * i / n) for i in range(n + 1)]
    blocks = [F.shiftrightunsigned("bits", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
    keys = [
        F.shiftleft(F.shiftleft(blocks[i], 12).bitwiseOR(blocks[j]), 6).bitwiseOR(F.lit(c))
        for c, (i, j) in enumerate(combinations(range(n), 2))
    ]
    dealt = points.select("bits", F.explode_outer(F.array(*keys)).alias("key"))
    shards = dealt.repartition("key").sortWithinPartitions("key")
    return shards.mapInArrow(lambda b: _search(b, radius), "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b); root is the smallest.

    Each round points all neighbours of a node at the smallest one around it. Rounds end
    when nothing changes; their tables are written, so a lost executor costs one round and
    Spark can split the links of a node that has very many.
    """
    now = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        low = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "smallest")
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = written(larger.groupBy("a").agg(F.min("b").alias("low")), "smallest")
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        now = written(smaller.where("a != b").distinct(), "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())


def group_near_duplicates(docs: DataFrame, k: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """doc_id, ``bits`` and ``component_id`` of every document row.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    component_id is the smallest doc_id that links reach. Null and empty texts share the
    fingerprint 0. ``docs`` needs doc_id and text; other columns are ignored.
    """
    marked = written(fingerprints(docs, k), "fingerprints")
    points = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = written(components(links(points, radius)), "components")
    rooted = points.join(roots, F.col("bits") == F.col("node"), "left").withColumn("root", F.coalesce("root", "bits"))
    rooted = written(rooted.select("bits", "root", "first_id"), "rooted-fingerprints")
    # Both sides are read from tables, so that Spark can split the fingerprints of one large group.
    ids = written(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-roots")
    named = written(rooted.join(ids, "root").select("bits", "component_id"), "component-ids")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")
