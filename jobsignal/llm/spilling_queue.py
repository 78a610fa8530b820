"""A priority queue of integer tuples that keeps most of its entries on disk."""

from __future__ import annotations

import heapq
import os
import tempfile
from collections.abc import Iterator

import numpy as np


class SpillingQueue:
    """Gives back the least tuple first; at most ``limit`` entries wait in memory.

    When the heap is full it is sorted into a run of an unnamed file, which the
    system removes when the task ends, however it ends.  The file lies in the
    folder for Spark's own spills where the worker names one.
    """

    def __init__(self, width: int, limit: int = 200_000):
        self.width, self.limit = width, limit
        self.heap: list[tuple[int, ...]] = []
        self.runs: list[Iterator[tuple[int, ...]]] = []
        # The next entry of each run, with the run's number.
        self.heads: list[tuple[tuple[int, ...], int]] = []

    def push(self, entry: tuple[int, ...]) -> None:
        if len(self.heap) >= self.limit:
            self._spill()
        heapq.heappush(self.heap, entry)

    def _spill(self) -> None:
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        file = tempfile.TemporaryFile(dir=folder if os.path.isdir(folder) else None)
        self.heap.sort()
        np.array(self.heap, np.int64).tofile(file)
        self.heap = []
        file.seek(0)
        self.runs.append(self._read(file))
        self._advance(len(self.runs) - 1)

    def _read(self, file) -> Iterator[tuple[int, ...]]:
        with file:
            while len(rows := np.fromfile(file, np.int64, 1024 * self.width)):
                yield from map(tuple, rows.reshape(-1, self.width).tolist())

    def _advance(self, run: int) -> None:
        entry = next(self.runs[run], None)
        if entry is not None:
            heapq.heappush(self.heads, (entry, run))

    def least(self) -> tuple[int, ...] | None:
        """The least entry, which stays in the queue."""
        first = [*self.heap[:1], *[entry for entry, _ in self.heads[:1]]]
        return min(first, default=None)

    def pop(self) -> tuple[int, ...]:
        if self.heads and (not self.heap or self.heads[0][0] <= self.heap[0]):
            entry, run = heapq.heappop(self.heads)
            self._advance(run)
            return entry
        return heapq.heappop(self.heap)
