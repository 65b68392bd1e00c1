"""Count keys across a corpus and sum per-key values for each text, at any key cardinality.

A key is an integer that identifies a word or an n-gram. A bounded number of hot keys are broadcast, so most occurrences
are resolved map-side. The remaining keys are resolved with a join. This split does not affect the sums, and it avoids
skew by keeping hot keys out of the join.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    struct,
    zeroifnull,
)

from gondola.llm.arrays import (
    ODD_MULTIPLIER,
    Lists,
    is_run_start,
    broadcast_with_code,
    split_batches,
)
from gondola.llm.frames import join_annotations, save, with_row_ids

# Returns the keys of each text in order, as 64-bit integers in the range [0, 2**62).
KeyExtractor = Callable[[pa.Array], Lists]

MAX_BROADCAST_KEYS = 1 << 19
_BATCH_BYTES = 1 << 18
_TALLY_ENTRIES, _TALLY_STRIPES = 1 << 21, 64


@dataclass(frozen=True)
class KeyLookup:
    """A key extractor and a materialized table of every ``key`` with its ``count``, ``frequency`` and ``value``."""

    keys_of: KeyExtractor
    table: DataFrame


class _KeyCounter:
    """Per-task key counts, stored as sorted runs of ``(2 * key + is_training, count)``.

    Runs are merged one key range at a time, which keeps every array small enough for the CPU cache.
    """

    def __init__(self) -> None:
        self._parts: list[np.ndarray] = []

    def add(self, tagged_keys: np.ndarray) -> bool:
        """Count keys tagged with the training bit, and return whether the buffer is full."""
        tagged_keys.sort()
        starts = np.flatnonzero(is_run_start(tagged_keys))
        self._parts.append(
            np.stack((tagged_keys[starts], np.diff(starts, append=len(tagged_keys))))
        )
        if self._entries() <= _TALLY_ENTRIES:
            return False
        self._parts = list(self._merged())
        return self._entries() > _TALLY_ENTRIES // 2

    def drain(self) -> Iterator[dict[str, np.ndarray]]:
        """Flush the buffered counts as ``key``, ``count`` and ``frequency`` columns."""
        for tagged_keys, counts in self._merged():
            starts = np.flatnonzero(is_run_start(tagged_keys >> 1))
            train_counts, total_counts = (
                np.add.reduceat(values, starts)
                for values in (counts * (tagged_keys & 1), counts)
            )
            yield {
                "key": tagged_keys[starts] >> 1,
                "count": train_counts,
                "frequency": total_counts,
            }
        self._parts = []

    def _entries(self) -> int:
        return sum(run.shape[1] for run in self._parts)

    def _merged(self) -> Iterator[np.ndarray]:
        if not self._parts:
            return
        sampled_keys = np.sort(
            np.concatenate([run[0, ::_TALLY_STRIPES] for run in self._parts])
        )
        boundaries = sampled_keys[:: len(sampled_keys) // _TALLY_STRIPES + 1]
        run_slices = [
            pairwise([0, *run[0].searchsorted(boundaries).tolist(), None])
            for run in self._parts
        ]
        for stripe in zip(*run_slices):
            tagged_keys, counts = np.hstack(
                [run[:, start:stop] for run, (start, stop) in zip(self._parts, stripe)]
            )
            order = tagged_keys.argsort()
            starts = np.flatnonzero(is_run_start(tagged_keys[order]))
            yield np.stack(
                (tagged_keys[order[starts]], np.add.reduceat(counts[order], starts))
            )


class _HotKeyTable:
    """A hash table of hot keys with two candidate slots per key, filled in descending order of frequency.

    If both slots are occupied, the key falls back to the join, like any other key missing from the table.
    """

    def __init__(
        self, keys: np.ndarray, values: np.ndarray, is_known: np.ndarray
    ) -> None:
        self._keys = np.append(keys, -1)
        self._values = np.append(values, 0.0)
        self._is_known = np.append(is_known, False)
        self._bits = len(keys).bit_length() + 2
        self._places = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        for attempt in (0, 1):
            slots, first_indices = np.unique(
                self._slots(keys[pending], attempt), return_index=True
            )
            is_free = self._places[slots] < 0
            self._places[slots[is_free]] = pending[first_indices[is_free]]
            pending = np.delete(pending, first_indices[is_free])

    def sums(self, keys: Lists) -> pa.StructArray:
        """Return each row's key count, the known-key count and value total of its hits, and the keys that missed."""
        indices = self._places.take(self._slots(keys.values, 0)).astype(np.intp)
        misses = np.flatnonzero(self._keys.take(indices) != keys.values)
        indices[misses] = self._places.take(self._slots(keys.values[misses], 1))
        misses = misses[self._keys[indices[misses]] != keys.values[misses]]
        indices[misses] = -1
        n_known = Lists(self._is_known.take(indices), keys.offsets).sums()
        total = Lists(self._values.take(indices), keys.offsets).sums(np.float64)
        columns = (
            keys.sizes(),
            n_known,
            total,
            Lists(keys.values[misses], misses.searchsorted(keys.offsets)).to_arrow(),
        )
        return pa.StructArray.from_arrays(
            columns, names=("n_keys", "n_known", "total", "rest")
        )

    def _slots(self, keys: np.ndarray, attempt: int) -> np.ndarray:
        slots = keys.view(np.uint64) * (
            ODD_MULTIPLIER << np.uint64(attempt * self._bits)
        )
        slots >>= np.uint64(64 - self._bits)
        return slots.view(np.int64)


def count_keys(
    docs: DataFrame, is_training: Column, extractors: Sequence[KeyExtractor]
) -> list[DataFrame]:
    """Return one DataFrame per extractor with each ``key``, its training ``count`` and its overall ``frequency``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(kind: int) -> Iterator[pa.RecordBatch]:
            for columns in counters[kind].drain():
                yield pa.record_batch(
                    {**columns, "kind": np.full(len(columns["key"]), kind)}
                )

        counters = [_KeyCounter() for _ in extractors]
        for batch in split_batches(batches, _BATCH_BYTES):
            for kind, extract_keys in enumerate(extractors):
                keys = extract_keys(batch["text"])
                if counters[kind].add(
                    keys.values << 1
                    | np.repeat(np.asarray(batch["trains"]), keys.sizes())
                ):
                    yield from flush(kind)
        for kind in range(len(extractors)):
            yield from flush(kind)

    texts = docs.select("text", coalesce(is_training, lit(False)).alias("trains"))
    # Counts are already aggregated per task, so repartition first to skip Spark's map-side partial aggregation.
    partial_counts = texts.mapInArrow(
        count_partition, "key long, count long, frequency long, kind long"
    ).repartition("key")
    totals = (F.sum(name).alias(name) for name in ("count", "frequency"))
    counts = save(partial_counts.groupBy("key", "kind").agg(*totals), "counts")
    return [
        counts.where(col("kind") == kind).drop("kind")
        for kind in range(len(extractors))
    ]


def sum_values(
    docs: DataFrame,
    lookups: Mapping[str, KeyLookup],
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace ``text`` with one struct per lookup: ``n_keys``, ``n_known`` (seen in training) and ``total`` value."""
    spark = docs.sparkSession
    hot_lookups = {
        name: (
            lookup.keys_of,
            broadcast_with_code(
                spark, _build_hot_key_table(lookup.table, broadcast_keys)
            ),
        )
        for name, lookup in lookups.items()
    }

    def sum_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                chunk["text"] for chunk in split_batches([batch], _BATCH_BYTES // 2)
            ]
            for name, (extract_keys, hot_table) in hot_lookups.items():
                batch = batch.append_column(
                    name,
                    pa.concat_arrays(
                        [hot_table.value.sums(extract_keys(chunk)) for chunk in chunks]
                    ),
                )
            yield batch.drop_columns("text")

    sum_fields = (
        f"{name} struct<n_keys: long, n_known: long, total: double, rest: array<long>>"
        for name in lookups
    )
    partial_sums, row_id = with_row_ids(
        docs.mapInArrow(
            sum_hot_keys, ", ".join([docs.drop("text").schema.toDDL(), *sum_fields])
        ),
        "partial-sums",
    )
    result = partial_sums
    for name, lookup in lookups.items():
        cold_keys = partial_sums.select(
            row_id, explode(col(name)["rest"]).alias("key")
        ).join(lookup.table, "key")
        cold_sums = cold_keys.groupBy(row_id).agg(
            count_if(col("count") > 0).alias("n_known"), F.sum("value").alias("total")
        )
        result = join_annotations(
            result,
            col(row_id),
            cold_sums.withColumnRenamed(row_id, "key"),
            partial(_merge_partial_sums, name),
        )
    return result.drop(row_id)


def _build_hot_key_table(table: DataFrame, limit: int) -> _HotKeyTable:
    """Build a table of at most ``limit`` of the most frequent keys, using a histogram to avoid a global sort."""
    frequency_bin = floor(8 * log2("frequency"))
    selected_bins, cumulative_size = [], 0
    for bin_id, size in sorted(
        table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_size += size
        if cumulative_size <= limit:
            selected_bins.append(bin_id)
    hot_keys = (
        table.where(frequency_bin.isin(selected_bins))
        .toArrow()
        .sort_by([("frequency", "descending"), ("key", "ascending")])
    )
    return _HotKeyTable(
        hot_keys["key"].to_numpy(),
        hot_keys["value"].to_numpy(),
        hot_keys["count"].to_numpy() > 0,
    )


def _merge_partial_sums(name: str, rest: Column) -> dict[str, Column]:
    sums = (
        (col(name)[field] + zeroifnull(rest[field])).alias(field)
        for field in ("n_known", "total")
    )
    return {name: struct(col(name)["n_keys"].alias("n_keys"), *sums)}
