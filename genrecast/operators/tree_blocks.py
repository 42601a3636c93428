"""What the tasks that grow boosted trees do with their rows: bins, sums of gradients, best splits.

Apart from ``boosting`` because every Python worker imports this module when it starts, and MLlib,
which only the program that starts the tasks needs, takes longer to import than all else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UNIT = 2.0**-20
_BLOCK_ROWS = 50_000


@dataclass
class Bins:
    """The bins of all slots side by side, those of a slot in ascending order."""

    slot: np.ndarray
    low: np.ndarray  # the smallest weight in the bin
    threshold: np.ndarray  # halfway to the largest weight below the bin, or to 0
    end: np.ndarray  # where the bins of the next slot begin

    def place(self, slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The bin of each weight, by halving steps inside the bins of its slot."""
        at = np.searchsorted(self.slot, slots)
        end = self.end[at]
        for step in (16, 8, 4, 2, 1):
            to = np.minimum(at + step, end - 1)
            at = np.where((at + step < end) & (self.low[to] <= weights), to, at)
        return at


@dataclass
class Split:
    """A tree node: the sums of its rows and, unless it is a leaf, the first bin of its right side."""

    weight: float
    gradient: float
    bin: int = -1
    gain: float = 0.0

    @property
    def value(self) -> float:
        return self.gradient / self.weight


#: Node 1 is the root; the sides of node n are 2n and 2n + 1.
Tree = dict[int, Split]


@dataclass
class Block:
    """Some rows: the rows of each bin and the bins of each row, and the margin of each class so far.

    After the bins of the slots comes one that every row is in, for the sums of whole nodes.
    """

    label: np.ndarray
    weight: np.ndarray
    first: np.ndarray  # where the rows of each bin begin
    rows: np.ndarray
    start: np.ndarray  # where the bins of each row begin
    bins: np.ndarray
    margins: np.ndarray

    def nodes(self, tree: Tree, bins: Bins) -> np.ndarray:
        """The node that each row has reached."""
        at = np.ones(len(self.label), np.int64)
        for node in sorted(n for n, s in tree.items() if s.bin >= 0):
            inside, b = at == node, tree[node].bin
            at[inside] = 2 * node
            having = self.rows[self.first[b] : self.first[bins.end[b]]]
            at[having[inside[having]]] = 2 * node + 1
        return at

    def gradients(self, label: int, started: bool) -> np.ndarray:
        """What the next tree of a class is fitted to, times the rows' weights."""
        sign = np.where(self.label == label, 1.0, -1.0)
        pull = 2 * sign * (1 - np.tanh(sign * self.margins[label])) if started else sign
        return np.rint(pull * self.weight / _UNIT) * _UNIT


def _pack(batches: Iterator[pa.RecordBatch], bins: Bins, classes: int) -> Iterator[Block]:
    """Blocks of up to about _BLOCK_ROWS rows."""
    held: list[pa.RecordBatch] = []

    def block() -> Block:
        table = pa.Table.from_batches(held).combine_chunks()
        label, weight = table["label"].to_numpy().astype(np.int32), table["weight"].to_numpy()
        slots, values = (table[c].combine_chunks() for c in ("slots", "values"))
        row, value = pc.list_parent_indices(slots).to_numpy(), values.flatten().to_numpy()
        kept = value > 0
        at = bins.place(slots.flatten().to_numpy()[kept], value[kept])
        at, row = np.r_[at, np.full(len(label), len(bins.slot))], np.r_[row[kept], np.arange(len(label))]
        first, start = (np.r_[0, np.cumsum(np.bincount(x, minlength=n))] for x, n in ((at, len(bins.slot) + 1), (row, len(label))))
        rows, own = row[np.argsort(at, kind="stable")].astype(np.int32), at[np.argsort(row, kind="stable")].astype(np.int32)
        return Block(label, np.rint(weight / _UNIT) * _UNIT, first, rows, start, own, np.zeros((classes, len(label))))

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _BLOCK_ROWS:
            yield block()
            held = []
    if sum(b.num_rows for b in held):
        yield block()


def _sums(block: Block, trees: list[Tree], counted: list[list[int]], started: bool, bins: Bins) -> Iterator[tuple]:
    """(class, sums of this block) for the ``counted`` nodes of every class that has some."""
    width = len(bins.slot) + 1
    if [1] in counted:  # all rows, which lie bin by bin already and weigh the same for every class
        filled = np.flatnonzero(np.diff(block.first))
        whole = lambda x: np.add.reduceat(x[block.rows], block.first[filled])
        weights = whole(block.weight)
    for label, nodes in enumerate(counted):
        if not nodes:
            continue
        pull = block.gradients(label, started)
        if nodes == [1]:
            yield label, (filled.astype(np.int32), weights, whole(pull))
            continue
        column = np.full(max(trees[label]) + 1, -1)
        column[nodes] = np.arange(len(nodes))
        at = column[block.nodes(trees[label], bins)]
        rows = np.flatnonzero(at >= 0)
        begin, length = block.start[rows], block.start[rows + 1] - block.start[rows]
        places = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
        cell = np.repeat(at[rows] * width, length) + block.bins[places]
        weight, gradient = (np.bincount(cell, np.repeat(x[rows], length), len(nodes) * width) for x in (block.weight, pull))
        hit = np.flatnonzero(weight)
        yield label, (hit.astype(np.int32), weight[hit], gradient[hit])


def _complete(parts: Iterator[tuple], counted: list[list[int]], bins: Bins) -> Iterator[tuple[int, dict[int, np.ndarray]]]:
    """(class, sums of each new node) from the sums of the blocks and those of the nodes above."""
    width, above, found = len(bins.slot) + 1, {}, {}
    for label, part in parts:
        if isinstance(part, dict):
            above[label] = part
            continue
        cells = found.setdefault(label, np.zeros((2, len(counted[label]) * width)))
        hit, *sums = part
        for row, x in zip(cells, sums):
            row[hit] += x
    for label, cells in found.items():
        nodes = dict(zip(counted[label], cells.reshape(2, -1, width).swapaxes(0, 1)))
        rest = {n ^ 1: above[label][n // 2] - x for n, x in nodes.items() if n > 1}
        yield label, nodes | rest


def _best_splits(
    label: int, nodes: dict[int, np.ndarray], bins: Bins, slots: list[np.ndarray] | None
) -> Iterator[tuple[int, int, Split, Split | None]]:
    """(class, node, the node, its right side) for the nodes of a class; leaves have no right side."""
    size = len(bins.slot)
    seen = np.isin(bins.slot, slots[label]) if slots else np.ones(size, bool)
    for node, cells in nodes.items():
        w, g = cells[:, -1]
        # From each bin to the last one of its slot.
        rest = np.c_[np.cumsum(cells[:, -2::-1], axis=1)[:, ::-1], np.zeros(2)]
        right_w, right_g = rest[:, :-1] - rest[:, bins.end]
        able = seen & (right_w > 0) & (right_w < w)
        right_w = np.where(able, right_w, w / 2)
        gain = np.where(able, right_g**2 / right_w + (g - right_g) ** 2 / (w - right_w) - g**2 / w, 0.0) / w
        b = int(gain.argmax()) if size else 0
        if size and gain[b] > 1e-12:
            yield label, node, Split(w, g, b, float(gain[b])), Split(right_w[b], right_g[b])
        else:
            yield label, node, Split(w, g), None


def _step(block: Block, trees: list[Tree], size: float, bins: Bins) -> Block:
    """The block with the margins that the new ``trees`` give."""
    margins = block.margins.copy()
    for label, tree in enumerate(trees):
        values = np.zeros(max(tree) + 1)
        values[list(tree)] = [s.value for s in tree.values()]
        margins[label] += size * values[block.nodes(tree, bins)]
    return replace(block, margins=margins)
