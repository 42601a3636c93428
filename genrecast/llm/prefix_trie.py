"""Builds the trie of shared conversation openings.

Every turn becomes a 16-byte id and every conversation the chain of its ids, so that the order
of the chains is the order of the trie. Spark deals the chains out in that order; each task
builds an adaptive radix tree of its own stretch: nodes that grow with their children, and one
edge for a run of bytes without a branch. Only depths at which a turn ends become nodes of the
result. The nodes on the paths to a task's first and last chain may go on in the tasks next to
it, so these few are joined in a second, small tree.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrecast.llm.text import spaced_words
from genrecast.session import written

#: Bytes of a turn id.
WIDTH = 16
_ROWS = 20_000


class _Few:
    """Up to 16 children, beside their bytes in order."""

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        i = self.bytes.find(byte)
        return self.nodes[i] if i >= 0 else None

    def put(self, byte: int, node: Node) -> _Few | _Some:
        i = self.bytes.find(byte)
        if i >= 0:
            self.nodes[i] = node
        elif len(self.nodes) == 16:
            return _Some(self).put(byte, node)
        else:
            i = bisect(self.bytes, byte)
            self.bytes.insert(i, byte)
            self.nodes.insert(i, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class _Some:
    """Up to 48 children, found by the place that a table holds for each byte."""

    def __init__(self, few: _Few) -> None:
        self.places, self.nodes = bytearray(256), list(few.nodes)
        for i, byte in enumerate(few.bytes):
            self.places[byte] = i + 1

    def get(self, byte: int) -> Node | None:
        i = self.places[byte]
        return self.nodes[i - 1] if i else None

    def put(self, byte: int, node: Node) -> _Some | _All:
        if i := self.places[byte]:
            self.nodes[i - 1] = node
        elif len(self.nodes) == 48:
            return _All(self).put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[i - 1] for i in self.places if i)


class _All:
    """A place for every byte."""

    def __init__(self, some: _Some) -> None:
        self.nodes = [some.get(b) for b in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> _All:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (n for n in self.nodes if n)


class Sums:
    """What is known of a node, or of several together, from the conversations below.

    ``rows`` are places in the result of children that wait for their parent's conv_id.
    """

    __slots__ = ("n_convs", "first", "children", "leaves", "saved", "digest", "name", "rows")

    def __init__(self, n_convs=0, first=None, children=0, leaves=0, saved=0, digest=None, name=None, rows=()) -> None:
        self.n_convs, self.first, self.children, self.leaves, self.saved = n_convs, first, children, leaves, saved
        self.digest, self.name, self.rows = digest, name, list(rows)

    def add(self, other: Sums) -> None:
        self.n_convs += other.n_convs
        self.first = min((x for x in (self.first, other.first) if x is not None), default=None)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.digest, self.name = self.digest or other.digest, self.name or other.name
        if len(self.rows) < len(other.rows):
            self.rows, other.rows = other.rows, self.rows
        self.rows += other.rows


class Node:
    """A tree node with the bytes that lead to it and the word counts of the turns on the way."""

    __slots__ = ("edge", "words", "own", "kids")

    def __init__(self, edge: bytes, words: list[int], own: Sums | None = None) -> None:
        self.edge, self.words, self.own, self.kids = edge, words, own, _Few()

    def insert(self, key: bytes, words: list[int], own: Sums) -> None:
        """Adds ``own`` at ``key``, seen from this node as the root."""
        node, at = self, 0
        while at < len(key):
            child = node.kids.get(key[at])
            if child is None:
                node.kids = node.kids.put(key[at], Node(key[at:], words, own))
                return
            edge = child.edge
            if not key.startswith(edge, at):
                n = next((i for i, (a, b) in enumerate(zip(edge, key[at:])) if a != b), len(key) - at)
                upper = Node(edge[:n], child.words)
                child.edge = edge[n:]
                upper.kids = upper.kids.put(edge[n], child)
                node.kids = node.kids.put(edge[0], upper)
                child = upper
            node, at = child, at + len(child.edge)
        if node.own:
            node.own.add(own)
        else:
            node.own = own


NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: ``above`` names a parent that other tasks share, ``name`` a shared node itself. Shared nodes have
#: their turn and its words; ``place`` lists the nodes of a path from the root down.
PARTS = NODES + ", above binary, name binary, place long, turn binary, words long"
_NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _name(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=WIDTH).digest()


def trie_nodes(root: Node, ends: tuple[bytes, ...] = ()) -> list[list]:
    """The nodes of the tree at ``root`` as rows of PARTS.

    Nodes on the paths to ``ends`` are shared with other tasks: their rows hold the sums over
    their other children only.
    """
    rows: list[list] = []
    shared: list[tuple[bool, int, list]] = []
    # Each step has a node, its depth in bytes, the ends below it, its sums and its open children.
    steps = [(root, 0, ends, root.own or Sums(), iter(root.kids))]
    while steps:
        node, end, on, sums, kids = steps[-1]
        if kid := next(kids, None):
            to = end + len(kid.edge)
            below = tuple(e for e in on if e.startswith(kid.edge, end))
            steps.append((kid, to, below, kid.own or Sums(), iter(kid.kids)))
            continue
        steps.pop()
        begin = end - len(node.edge)
        for depth in range(end // WIDTH, begin // WIDTH - (node is root), -1):
            words = node.words[depth - 1] if depth else 0
            if on:
                key = on[0][: depth * WIDTH]
                name = _name(key)
                for r in sums.rows:
                    rows[r][8] = name
                known = [sums.first, depth, None, sums.n_convs, sums.children, sums.leaves, sums.saved, sums.digest]
                shared.append((on[0] is not ends[0], depth, [*known, None, name, None, key[-WIDTH:], words]))
                sums = Sums()
                continue
            for r in sums.rows:
                rows[r][2] = sums.first
            leaves = sums.leaves if sums.children else 1
            saved = sums.saved + (sums.n_convs - 1) * words
            known = [sums.first, depth, None, sums.n_convs, sums.children, leaves, saved, sums.digest or _NO_MEMBERS]
            rows.append([*known, None, sums.name, None, None, None])
            sums = Sums(sums.n_convs, sums.first, 1, leaves, saved, rows=[len(rows) - 1])
        if steps:
            steps[-1][3].add(sums)
    for place, (_, _, row) in enumerate(sorted(shared, key=lambda s: s[:2])):
        row[10] = place
        rows.append(row)
    return rows


_NAMES = [c.split()[0] for c in PARTS.split(", ")]
_TYPES = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in PARTS.split(", ")]


def _batches(rows: list[list]) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), _ROWS):
        columns = zip(*rows[i : i + _ROWS])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's chains, which come in order; the members of a chain may come in pieces."""
    root, first, last, sums, digest = Node(b"", []), None, None, None, None
    for batch in batches:
        for r in batch.to_pylist():
            if r["chain"] != last:
                if sums:
                    sums.digest = digest.hexdigest()
                last, sums, digest = r["chain"], Sums(), hashlib.sha256()
                first = last if first is None else first
                root.insert(last, r["words"], sums)
            else:
                digest.update(b",")
            digest.update(r["members"].encode())
            sums.add(Sums(r["n_convs"], r["first"]))
    if sums:
        sums.digest = digest.hexdigest()
        yield from _batches(trie_nodes(root, (first, last)))


def _join_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The finished shared nodes, from the paths of all tasks, each path from the root down."""
    root, key, words = Node(b"", []), b"", []
    for batch in batches:
        for r in batch.to_pylist():
            before = r["depth"] - 1
            key = key[: before * WIDTH] + r["turn"]
            words = words[: max(before, 0)] + [r["words"]] * (before >= 0)
            known = (r[c] for c in ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "name"))
            root.insert(key, words, Sums(*known))
    if root.own:
        yield from _batches(trie_nodes(root))


def _turn_id(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.md5(F.concat_ws(":", F.length(role), role, text))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id and ``turns``, an array of (role, text), of rows with conv_id, turn, role and text.

    Null roles and texts are empty. Turns are in ascending order, null first; equal ones are
    ordered by role and text, and repeated rows stay. Rows without a conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    gathered = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    turns = F.transform(gathered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def build_prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each different opening of the conversations, from the empty one on.

    ``conversations`` has a unique conv_id and ``turns``, an array of (role, text); other columns
    are ignored. Null roles and texts are empty; null turns are no turns. The columns of a node:
    conv_id, its smallest member; depth in turns; parent_conv_id, null for the root; n_convs, its
    members; n_children; n_leaves below it, itself if it has no children; saved_tokens, the words
    that caching the openings saves in its subtree; and ends_sha256, of the comma-joined ids of
    the members that end there. An empty table has no nodes.

    A conversation is one row and has to fit in a task; any number of them may be equal.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    chain = F.unhex(F.array_join(F.transform(turns, _turn_id), ""))
    words = F.transform(turns, lambda t: F.size(spaced_words(t["text"])).cast("long"))
    chains = conversations.select("conv_id", chain.alias("chain"), words.alias("words"))
    # The members of a common chain are listed by stretches of conv_id, so that no list holds them all.
    stretch = F.spark_partition_id().alias("stretch")
    dealt = written(chains, "conversation-chains").repartitionByRange("conv_id").select("*", stretch)
    members = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    grouped = dealt.groupBy("chain", "stretch").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), F.first("words").alias("words"), members.alias("members")
    )
    ordered = written(grouped, "chain-members").repartitionByRange("chain").sortWithinPartitions("chain", "stretch")
    parts = ordered.mapInArrow(_build, PARTS).withColumn("task", F.spark_partition_id())
    parts = written(parts, "trie-parts")
    # Each task has two paths here, however many conversations there are.
    paths = parts.where("turn is not null").repartition(1).sortWithinPartitions("task", "place")
    top = written(paths.mapInArrow(_join_shared, PARTS), "trie-top")
    columns = [c.split()[0] for c in NODES.split(", ")]
    own = parts.where("turn is null and above is null").select(columns)
    parents = top.select(F.col("name").alias("above"), F.col("conv_id").alias("parent"))
    below = parts.where("turn is null and above is not null").join(parents, "above").withColumn("parent_conv_id", F.col("parent"))
    return own.unionByName(below.select(columns)).unionByName(top.select(columns))
