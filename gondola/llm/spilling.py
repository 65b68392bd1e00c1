"""Task-local arrays and a priority queue that spill to disk when they grow large.

Like Spark's own sort spills, the files live in the executor's scratch space and are private to the task. They are
anonymous temporary files, so they are deleted with the task, and a failed task simply restarts from its shuffle input.
"""

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# Keys in ascending order and their corresponding values.
SortedRun = tuple[np.ndarray, np.ndarray]

_FRONT_ITEMS = 1 << 13
_FRONT_STEPS = 32
_MAX_RUNS = 32


@dataclass(frozen=True)
class Workspace:
    """Per-task memory limits: arrays over ``resident`` items spill to disk, and work runs ``block`` items at a time."""

    block: int = 1 << 16
    resident: int = 6 << 20

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds ``resident`` items."""
        if length <= self.resident:
            return np.zeros(length, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> list[slice]:
        """Split ``length`` items into consecutive slices of at most ``block`` items."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class SpillBuffer:
    """An append-only array of unknown final length that spills to disk above ``spill_threshold`` items."""

    def __init__(self, spill_threshold: int, dtype: DTypeLike) -> None:
        self._dtype = np.dtype(dtype)
        self._limit = spill_threshold * self._dtype.itemsize
        self._file = tempfile.SpooledTemporaryFile(self._limit, dir=_get_spill_dir())

    def append(self, items: np.ndarray) -> None:
        """Append items to the buffer."""
        self._file.write(items.astype(self._dtype, copy=False).tobytes())

    def finish(self) -> np.ndarray:
        """Close the buffer and return its contents as a read-only array."""
        with self._file as file:
            is_on_disk = file.tell() > self._limit
            file.seek(0)
            if is_on_disk:
                return np.asarray(np.memmap(file, self._dtype, "r"))
            return np.frombuffer(file.read(), self._dtype)


class SpillQueue:
    """A priority queue of distinct 64-bit keys with 64-bit values, pushed and popped in batches.

    The smallest items are kept in a small sorted front buffer. The rest are stored in sorted runs, and long runs spill
    to disk. The shortest runs are merged when there are too many (Sanders, "Fast Priority Queues for Cached Memory",
    2000).
    """

    def __init__(self, space: Workspace) -> None:
        self._space = space
        self._front_items = min(_FRONT_ITEMS, space.block)
        self._front: SortedRun = (np.empty(0, np.int64), np.empty(0, np.int64))
        self._arrivals: list[SortedRun] = []
        self._n_arrivals = 0
        self._runs: list[SortedRun] = []

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add items, which must be sorted by key."""
        n_front = keys.searchsorted(self._front[0][-1]) if len(self._front[0]) else 0
        if n_front:
            self._front = _merged([self._front, (keys[:n_front], values[:n_front])])
        if n_front < len(keys):
            self._arrivals.append((keys[n_front:], values[n_front:]))
            self._n_arrivals += len(keys) - n_front
            if self._n_arrivals >= self._space.block:
                self._file_arrivals()

    def peek(self, count: int) -> SortedRun:
        """Return up to ``count`` of the smallest items. The result is empty only if the queue is empty."""
        if not len(self._front[0]):
            self._file_arrivals()
            if self._runs:
                self._front, self._runs = self._split(self._runs)
        return self._front[0][:count], self._front[1][:count]

    def pop(self, count: int) -> None:
        """Remove the first ``count`` items returned by the last ``peek``."""
        self._front = self._front[0][count:], self._front[1][count:]

    def _file_arrivals(self) -> None:
        if self._arrivals:
            self._runs.append(_merged(self._arrivals))
            self._arrivals, self._n_arrivals = [], 0
        if len(self._runs) > _MAX_RUNS:
            self._runs.sort(key=lambda run: len(run[0]))
            keys = SpillBuffer(self._space.block, np.int64)
            values = SpillBuffer(self._space.block, np.int64)
            for chunk_keys, chunk_values in self._in_order(
                self._runs[: _MAX_RUNS // 2]
            ):
                keys.append(chunk_keys)
                values.append(chunk_values)
            self._runs[: _MAX_RUNS // 2] = [(keys.finish(), values.finish())]

    def _in_order(self, runs: list[SortedRun]) -> Iterator[SortedRun]:
        while runs:
            smallest, runs = self._split(runs)
            yield smallest

    def _split(self, runs: list[SortedRun]) -> tuple[SortedRun, list[SortedRun]]:
        """Split the runs at a sampled pivot into about one front buffer of the smallest items and the remainder."""
        step = max(self._front_items // _FRONT_STEPS, 1)
        pivot_rank = self._front_items // step
        samples = np.concatenate(
            [keys[step - 1 : self._front_items : step] for keys, _ in runs]
        )
        if len(samples) < pivot_rank:
            return _merged(runs), []
        pivot = np.partition(samples, pivot_rank - 1)[pivot_rank - 1]
        splits = [
            (keys, values, keys.searchsorted(pivot, "right")) for keys, values in runs
        ]
        smallest = _merged(
            [(keys[:pos], values[:pos]) for keys, values, pos in splits if pos]
        )
        return smallest, [
            (keys[pos:], values[pos:])
            for keys, values, pos in splits
            if pos < len(keys)
        ]


def _merged(runs: list[SortedRun]) -> SortedRun:
    if len(runs) == 1:
        return runs[0]
    keys, values = map(np.concatenate, zip(*runs))
    order = keys.argsort(kind="stable")
    return keys[order], values[order]


def _get_spill_dir() -> str | None:
    return os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None


def _create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(dir=_get_spill_dir())
