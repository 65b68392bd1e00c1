"""Array helpers for operators that process Arrow batches on executors."""

import pickle
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Lookup table for bytes.translate. A token is a run of bytes of the same class; class 0 marks delimiters.
WORD_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Lists(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(rows: list[np.ndarray]) -> "Lists":
        """Build a ragged array by concatenating one or more rows."""
        return Lists(np.concatenate(rows), np.cumsum([0, *map(len, rows)]))

    @staticmethod
    def of_rows(matrix: np.ndarray) -> "Lists":
        """Build a ragged array from the rows of a matrix."""
        return Lists(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row."""
        sums = np.zeros(len(self.offsets) - 1, dtype)
        is_nonempty = self.sizes() > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object together with its code, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield row slices with about ``target_bytes`` of text each. Individual texts are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(
        np.diff(cumulative_bytes // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``, so that per-byte arrays fit in the CPU cache."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], target_bytes)
    )


def utf8_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def token_hashes(texts: pa.Array, class_table: bytes = WORD_CLASSES) -> Lists:
    """Return a 64-bit hash of each ASCII-lowercased token in each text. Splits on whitespace by default."""
    data, offsets = utf8_buffers(texts)
    byte_classes = np.frombuffer(data.translate(class_table) + b"\0", np.uint8)
    is_boundary = is_run_start(byte_classes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[token_runs]
    lengths = boundaries[token_runs + 1] - starts

    chunks = sliding_uint64(data.lower())
    hashes = mix64(
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64)
    )
    long_tokens = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, n_tail_chunks)
    tail_offsets = 8 * (concat_ranges(n_tail_chunks) + 1)
    tails = (
        chunks[starts[token_idx] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - tail_offsets, 8)]
    )
    np.add.at(
        hashes,
        token_idx,
        mix64(mix64(tails) + tail_offsets.view(np.uint64) * ODD_MULTIPLIER),
    )
    return Lists(hashes, np.searchsorted(starts, offsets))


def intersection_sizes(left: Lists, right: Lists, cells: int = 1 << 19) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying indicator matrices in blocks of ``cells`` entries."""
    counts = np.zeros((len(left.offsets) - 1, len(right.offsets) - 1), np.int64)
    shared_values = np.intersect1d(
        distinct(left.values), distinct(right.values), assume_unique=True
    )
    block_width = max(cells // max(counts.shape), 1)

    def build_indicator_matrix(sets: Lists, values: np.ndarray) -> np.ndarray:
        in_range = sets.where((sets.values >= values[0]) & (sets.values <= values[-1]))
        columns = np.searchsorted(values, in_range.values)
        is_shared = values[columns] == in_range.values
        matrix = np.zeros((len(sets.offsets) - 1, len(values)), np.float32)
        matrix[in_range.owners()[is_shared], columns[is_shared]] = 1
        return matrix

    for start in range(0, len(shared_values), block_width):
        values = shared_values[start : start + block_width]
        counts += (
            build_indicator_matrix(left, values)
            @ build_indicator_matrix(right, values).T
        ).astype(np.int64)
    return counts
