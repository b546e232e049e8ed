"""The leaf that each row of a batch reaches in every tree of a model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _in_order(left: np.ndarray, right: np.ndarray) -> tuple[list[int], list[tuple[int, int, int, int]]]:
    """Leaves from left to right, and the inner nodes, parents first: (node, leaves on its left side, left and right child if not leaves)."""
    leaves, inner = [], []

    def walk(node: int) -> None:
        if left[node] < 0:
            leaves.append(node)
            return
        at, before = len(inner), len(leaves)
        inner.append(None)
        children = int(left[node]), int(right[node])
        walk(children[0])
        on_left = len(leaves) - before
        walk(children[1])
        inner[at] = (node, on_left, *(c if left[c] >= 0 else -1 for c in children))

    walk(0)
    return leaves, inner


class LeafFinder:
    """Finds leaves for all rows at once: each inner node is one comparison of a whole column, on small integers.

    Inputs are replaced by their rank among the cuts of all trees. A leaf's number counts the leaves to its left, so it is the
    sum of what is skipped at each node where the row goes right. A row goes left if its input is below the cut.
    Whether a row reaches a node takes one byte. Eight rows are handled as one integer, and so are their leaf numbers in
    trees of at most 256 leaves, as these fit into a byte as well.
    """

    def __init__(self, trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], inputs: int):
        """``trees``: left child (negative for a leaf), right child, input and cut by node; the root is node 0."""
        used = [(feature[left >= 0], cut[left >= 0]) for left, _, feature, cut in trees]
        feature, cut = (np.concatenate(c) for c in zip(*used))
        self.edges = [np.unique(cut[feature == i]) for i in range(inputs)]
        #: Nodes of each tree's leaves, by number.
        self.leaves, self.steps = [], []
        for left, right, feature, cut in trees:
            leaves, inner = _in_order(left, right)
            kind = np.uint64 if len(leaves) <= 256 else np.uint32
            self.leaves.append(np.array(leaves))
            self.steps.append((kind, [(node, int(feature[node]), int(np.searchsorted(self.edges[int(feature[node])], cut[node])), kind(on_left), *children)
                                      for node, on_left, *children in inner]))

    def find(self, columns: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each tree, the number of the leaf that each row reaches."""
        rows = len(columns[0])
        words = -(-rows // 8)
        ranks = np.zeros((len(columns), 8 * words), dtype=np.min_scalar_type(max(map(len, self.edges))))
        for rank, edges, column in zip(ranks, self.edges, columns):
            rank[:rows] = np.searchsorted(edges, column, side="right")
        ranks = list(ranks)
        everywhere = np.ones(8 * words, dtype=bool).view(np.uint64)
        for kind, steps in self.steps:
            number, reached = np.zeros(words if kind is np.uint64 else 8 * words, dtype=kind), {0: everywhere}
            for node, feature, rank, on_left, left, right in steps:
                here = reached.pop(node)
                goes_right = (ranks[feature] > rank).view(np.uint64)
                goes_right &= here
                number += (goes_right if kind is np.uint64 else goes_right.view(np.uint8)) * on_left
                if left >= 0:
                    reached[left] = here ^ goes_right
                if right >= 0:
                    reached[right] = goes_right
            yield (number.view(np.uint8) if kind is np.uint64 else number)[:rows]
