"""An isolation forest: rows that few random splits set apart are anomalous."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def mean_path(rows: np.ndarray | float) -> np.ndarray:
    """Mean depth at which an unsuccessful search ends in a random tree of so many rows."""
    rows = np.asarray(rows, float)
    safe = np.maximum(rows, 2)
    return np.where(rows > 1, 2 * (np.log(np.maximum(safe - 1, 1)) + np.euler_gamma) - 2 * (safe - 1) / safe, 0)


@dataclass
class IsolationForest:
    """Trees as arrays (tree, node), with the children of node k at 2k + 1 and 2k + 2.

    A leaf has feature -1 and its path length in ``split``. The splits don't depend on the rows, only the path lengths
    do, by the number of rows at each node. So numbers counted over the parts of a table add up to those of the table.
    """

    feature: np.ndarray
    split: np.ndarray
    rows: int = 0  # that the path lengths were made from

    @classmethod
    def grow(cls, low: np.ndarray, high: np.ndarray, trees: int = 100, depth: int = 8, seed: int = 0) -> IsolationForest:
        """Random splits of random columns, drawn from the box between ``low`` and ``high`` and what earlier splits left of it.

        As they aren't drawn from the range of the rows, what lies where no row does is set apart at once.
        """
        rng = np.random.default_rng(seed)
        size = 2 ** (depth + 1) - 1
        feature, split = np.full((trees, size), -1), np.zeros((trees, size))
        for t in range(trees):
            boxes = {0: (low, high)}
            for node in range(size // 2):
                a, b = boxes.pop(node, (low, low))
                free = np.flatnonzero(b > a)
                if not len(free):
                    continue
                column = rng.choice(free)
                at = rng.uniform(a[column], b[column])
                feature[t, node], split[t, node] = column, at
                below, above = b.copy(), a.copy()
                below[column] = above[column] = at
                boxes[2 * node + 1], boxes[2 * node + 2] = (a, below), (above, b)
        return cls(feature, split)

    def _leaves(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf of each row."""
        every = np.arange(len(values))
        for feature, split in zip(self.feature, self.split):
            node = np.zeros(len(values), int)
            while (inner := feature[node] >= 0).any():
                right = values[every, feature[node]] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            yield node

    def counts(self, values: np.ndarray) -> np.ndarray:
        """Number of rows at each (tree, leaf)."""
        return np.stack([np.bincount(leaf, minlength=self.feature.shape[1]) for leaf in self._leaves(values)])

    def settled(self, counts: np.ndarray) -> IsolationForest:
        """The forest with path lengths by ``counts`` of rows; nodes with fewer than two rows become leaves."""
        counts, feature = counts.copy(), self.feature.copy()
        for node in reversed(range(1, counts.shape[1])):
            counts[:, (node - 1) // 2] += counts[:, node]
        feature[counts < 2] = -1
        level = np.floor(np.log2(np.arange(1, counts.shape[1] + 1)))
        return IsolationForest(feature, np.where(feature < 0, level + mean_path(counts), self.split), int(counts[0, 0]))

    @classmethod
    def fit(cls, values: np.ndarray, low: np.ndarray, high: np.ndarray, **options) -> IsolationForest:
        """A forest (``options`` as for ``grow``) with path lengths by all rows of ``values``."""
        grown = cls.grow(low, high, **options)
        return grown.settled(grown.counts(values))

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Anomaly of each row from 0 to 1: 2 to the power of -(mean path length / expected one)."""
        total = np.zeros(len(values))
        for split, leaf in zip(self.split, self._leaves(values)):
            total += split[leaf]
        return 2.0 ** (-total / len(self.feature) / max(float(mean_path(self.rows)), 1.0))
