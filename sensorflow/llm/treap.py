"""A K2-treap: a compressed quadtree over a sparse grid of weights that finds the heaviest columns first.

Each cell of the tree stores which of its four quarters hold weights, as bits, and how far the greatest
weight in each lies below its own (Brisaboa et al., "Aggregated 2D range queries on clustered points",
2016).  Weights are whole numbers above zero and below 2 ** 31.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

GROUP = 256


@dataclass
class PackedTreap:
    """Per level, from the root down: the quarters in use, and the drop of the greatest weight."""

    top: int
    quarters: list[bytes]
    drops: list[bytes]


def pack_treap(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, height: int) -> PackedTreap:
    """The tree over a grid of ``2 ** height`` rows and columns; each place has one weight at most."""
    cells = _spread(rows) << 1 | _spread(columns)
    order = np.argsort(cells)
    cells, greatest = cells[order], weights[order]
    quarters, drops = [], []
    for _ in range(height):
        first = np.flatnonzero(np.diff(cells >> 2, prepend=-1))
        parent = np.cumsum(np.diff(cells >> 2, prepend=-1) != 0) - 1
        above = np.maximum.reduceat(greatest, first)
        used = np.zeros(4 * len(first), np.uint8)
        used[4 * parent + (cells & 3)] = 1
        drop = above[parent] - greatest
        quarters.append(np.packbits(used).tobytes())
        drops.append(drop.astype(np.min_scalar_type(int(drop.max()))).tobytes())
        cells, greatest = cells[first] >> 2, above
    return PackedTreap(int(greatest[0]), quarters[::-1], drops[::-1])


def _spread(numbers: np.ndarray) -> np.ndarray:
    """Put a zero between any two bits of numbers below 2 ** 31."""
    x = numbers.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class Treap:
    """An unpacked tree.  Cell 1 is the root; cell 0 stands for all empty ones."""

    def __init__(self, packed: PackedTreap):
        self.height = len(packed.quarters)
        greatest, children, before, cells = [np.array([0, packed.top], np.int32)], [np.zeros(4, np.int32)], 2, 1
        for bits, drop in zip(packed.quarters, packed.drops):
            used = np.unpackbits(np.frombuffer(bits, np.uint8))[:4 * cells]
            at = np.flatnonzero(used)
            size = len(drop) // len(at)
            greatest.append(greatest[-1][-cells:][at // 4] - np.frombuffer(drop, f"u{size}").astype(np.int32))
            # A quarter's place among those in use is its rank in the bits.
            children.append(np.where(used, before - 1 + np.cumsum(used, dtype=np.int32), 0).astype(np.int32))
            before, cells = before + len(at), len(at)
        self.greatest, self.children = np.concatenate(greatest), np.concatenate(children)

    def heaviest(self, rows: np.ndarray, factors: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns and their sums of ``factor * weight`` over the rows: all that may be among the ``k`` greatest.

        The rows' paths descend together through ranges of columns, those with the greatest possible sum
        first; ranges that can't reach ``least`` or the ``k`` best sums found are left out.  Ties with the
        last of the ``k`` are included.
        """
        queue = [(0, 0, 0, np.zeros(1, np.int64), np.ones((1, len(rows)), np.int32))]
        columns, sums, turn = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while queue and (queue[0][0] == 0 or -queue[0][0] >= least):
            _, _, level, ranges, cells = heapq.heappop(queue)
            half = 2 * (rows >> (self.height - 1 - level) & 1)
            cells = np.concatenate([self.children[4 * cells + half], self.children[4 * cells + half + 1]])
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
            most = self.greatest[cells] @ factors
            kept = np.flatnonzero(most >= max(least, 1))
            if level + 1 == self.height:
                columns, sums = np.concatenate([columns, ranges[kept]]), np.concatenate([sums, most[kept]])
                if len(sums) >= k:
                    least = max(least, int(np.partition(sums, -k)[-k]))
                    columns, sums = columns[sums >= least], sums[sums >= least]
                continue
            kept = kept[np.argsort(-most[kept])]
            for at in range(0, len(kept), GROUP):
                group, turn = kept[at:at + GROUP], turn + 1
                heapq.heappush(queue, (-int(most[group[0]]), turn, level + 1, ranges[group], cells[group]))
        return columns, sums
