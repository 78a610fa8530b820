"""Isolation forest: rare rows are cut off after few random splits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def expected_depth(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Trees as arrays; node ``k`` of a tree has the children ``2k+1`` and ``2k+2``.

    A node without a split has the column -1; ``depth`` is then the path length
    of rows that end there.
    """

    column: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    rows: int

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 0) -> IsolationForest:
        """Grow each tree on ``rows`` random rows of the sample."""
        rng = np.random.default_rng(seed)
        rows = max(2, min(rows, len(sample)))
        levels = int(np.ceil(np.log2(rows)))
        column = np.full((trees, 2 ** (levels + 1) - 1), -1)
        value, depth = np.zeros(column.shape), np.zeros(column.shape)
        for t in range(trees):
            todo = [(0, 0, sample[rng.choice(len(sample), rows, replace=len(sample) < rows)])]
            while todo:
                node, level, part = todo.pop()
                low, high = part.min(axis=0, initial=np.inf), part.max(axis=0, initial=-np.inf)
                open_columns = np.flatnonzero(high > low)
                if level == levels or not len(open_columns):
                    depth[t, node] = level + expected_depth(len(part))
                    continue
                column[t, node] = c = rng.choice(open_columns)
                value[t, node] = v = rng.uniform(low[c], high[c])
                left = part[:, c] < v
                todo += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
        return cls(column, value, depth, rows)

    def score(self, data: np.ndarray) -> np.ndarray:
        """From 0 to 1; the higher, the easier a row is to isolate."""
        total, each = np.zeros(len(data)), np.arange(len(data))
        for column, value, depth in zip(self.column, self.value, self.depth, strict=True):
            node = np.zeros(len(data), int)
            while True:
                split = column[node]
                if (split < 0).all():
                    break
                child = 2 * node + 1 + (data[each, split] >= value[node])
                node = np.where(split < 0, node, child)
            total += depth[node]
        return 2.0 ** (-total / len(self.column) / expected_depth(self.rows))
