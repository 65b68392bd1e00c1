"""Suffix and LCP array construction for one shard, by external induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* if it is smaller than the next one and *L-type* otherwise; an S-type suffix that follows an L-type
one is *leftmost S-type* (LMS, also called a valley). Given the sorted LMS suffixes, an ascending pass places every
L-type suffix, enqueuing each when its successor is dequeued, and a descending pass does the same for the S-type ones.
The LMS suffixes are sorted by recursing on the names (ranks) of the LMS substrings between them. Queue entries hold a
suffix's position and its longest common prefix (LCP) length with the previous entry, so the LCP array is induced along
with the order.

Queues and arrays are allocated in a ``Workspace``, so memory usage depends on its settings and not on the shard size.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from gondola.llm.spilling import SpillQueue, SpillBuffer, Workspace

# Suffix positions in some order, and the LCP of each suffix with the previous one.
Suffixes = tuple[np.ndarray, np.ndarray]

_LCP_BITS = 16
MAX_LCP = (1 << _LCP_BITS) - 1
# Limits both the batch size eligible for run expansion and how far back runs of equal symbols are scanned at once.
_RUN_SCAN_LENGTH = 128


def suffix_array(symbols: np.ndarray, max_lcp: int, space: Workspace) -> Suffixes:
    """Build the suffix array and the LCP array, capped at ``max_lcp``. ``symbols`` must end with a unique zero sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64), np.zeros(1, np.uint16)
    codes = _encode_suffix_types(symbols, space)
    lms_positions = _find_lms_positions(codes, space)
    names, order, are_distinct = _induce_names(codes, lms_positions, space)
    if are_distinct:
        name_lcp = space.zeros(len(order), np.uint16)
    else:
        # Each name represents at least two symbols.
        order, name_lcp = suffix_array(names, (max_lcp + 1) // 2, space)

    def iter_sorted_lms() -> Iterator[Suffixes]:
        for block in space.blocks(len(order)):
            lms_indices = order[block]
            positions = lms_positions[lms_indices]
            known_lcp = np.minimum(
                lms_positions[lms_indices + name_lcp[block]] - positions, max_lcp
            )
            limits = np.where(np.arange(block.start, block.stop) > 0, max_lcp, 0)
            yield positions, _extend_lcp(
                symbols,
                positions,
                lms_positions[_predecessors(order, block)],
                known_lcp,
                limits,
            )

    return _induced_sort(symbols, codes, iter_sorted_lms(), max_lcp, space)


def _position_dtype(text: np.ndarray) -> type:
    return np.int32 if len(text) < np.iinfo(np.int32).max else np.int64


def _predecessors(items: np.ndarray, block: slice) -> np.ndarray:
    """Return the predecessor of each item in ``block``, wrapping around at the start of the array."""
    return np.append(items[block.start - 1], items[block.start : block.stop - 1])


def _encode_suffix_types(symbols: np.ndarray, space: Workspace) -> np.ndarray:
    """Encode each position as twice its symbol, plus one if it is S-type. This code is a suffix's primary sort key."""
    codes = space.zeros(len(symbols), np.min_scalar_type(2 * int(symbols.max()) + 1))
    codes[-1] = 1
    for block in reversed(space.blocks(len(symbols) - 1)):
        current = symbols[block]
        following = symbols[block.start + 1 : block.stop + 1]
        is_s_type = np.append(current < following, bool(codes[block.stop] & 1))
        changes = np.where(current != following, np.arange(len(current)), len(current))
        codes[block] = (
            2 * current.astype(codes.dtype)
            + is_s_type[np.minimum.accumulate(changes[::-1])[::-1]]
        )
    return codes


def _find_lms_positions(codes: np.ndarray, space: Workspace) -> np.ndarray:
    lms_positions = SpillBuffer(space.resident, _position_dtype(codes))
    for block in space.blocks(len(codes)):
        lms_positions.append(
            block.start
            + np.flatnonzero(codes[block] & ~_predecessors(codes, block) & 1)
        )
    return lms_positions.finish()


def _extend_lcp(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    lcp: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Extend ``lcp`` in place by direct comparison, up to ``limits``. The unique sentinel terminates every match."""
    pending = np.flatnonzero(lcp < limits)
    while len(pending):
        pending = pending[
            text[left_starts[pending] + lcp[pending]]
            == text[right_starts[pending] + lcp[pending]]
        ]
        lcp[pending] += 1
        pending = pending[lcp[pending] < limits[pending]]
    return lcp


def _induce_names(
    codes: np.ndarray, valleys: np.ndarray, space: Workspace
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the ranks of the LMS substrings, their sorted order, and whether they are all distinct.

    ``valleys`` holds the LMS positions. Inducing from them, sorted by first symbol only, sorts the LMS substrings.
    """
    lms_lookup = space.zeros(len(codes), np.min_scalar_type(len(valleys)))
    for block in space.blocks(len(valleys)):
        lms_lookup[valleys[block]] = np.arange(block.start, block.stop) + 1
    unsorted_lms = (
        (valleys[block], np.zeros_like(valleys[block]))
        for block in space.blocks(len(valleys))
    )
    approx_order, _ = _induced_sort(codes, codes, unsorted_lms, 0, space)
    order_buffer = SpillBuffer(space.resident, valleys.dtype)
    for block in space.blocks(len(approx_order)):
        lms_indices = lms_lookup[approx_order[block]]
        order_buffer.append(lms_indices[lms_indices > 0] - 1)
    order = order_buffer.finish()

    names = space.zeros(len(order), lms_lookup.dtype)
    last_name = 0
    for block in space.blocks(len(order)):
        lms_indices = order[block]
        positions = valleys[lms_indices]
        # The sentinel sorts first and is given length zero, so that it gets the name zero.
        lengths = (valleys.take(lms_indices + 1, mode="clip") - positions + 1) * (
            positions < len(codes) - 1
        )
        lcp = _extend_lcp(
            codes,
            positions,
            valleys[_predecessors(order, block)],
            np.zeros_like(lengths),
            lengths,
        )
        names[lms_indices] = ranks = last_name + np.cumsum(lcp < lengths)
        last_name = ranks[-1]
    return names, order, last_name == len(order) - 1


def _induced_sort(
    symbols: np.ndarray,
    codes: np.ndarray,
    valleys: Iterable[Suffixes],
    max_lcp: int,
    space: Workspace,
) -> Suffixes:
    """Induce the L-type suffixes from the LMS suffixes in ``valleys``, then the S-type suffixes from the L-type ones."""
    buffers = SpillBuffer(space.resident, _position_dtype(codes)), SpillBuffer(
        space.resident, np.uint16
    )
    for positions, lcp, was_induced in _induction_pass(
        symbols, codes, valleys, max_lcp, space, downward=False
    ):
        buffers[0].append(positions[was_induced])
        buffers[1].append(lcp[was_induced])
    buffers[1].append(np.zeros(1))
    l_positions = buffers[0].finish()[::-1]
    successor_lcp = buffers[1].finish()[:0:-1]
    seeds = (
        (l_positions[block], successor_lcp[block])
        for block in space.blocks(len(l_positions))
    )

    stop = len(codes)
    order = space.zeros(stop, l_positions.dtype)
    lcp_array = space.zeros(stop + 1, np.uint16)
    for positions, lcp, _ in _induction_pass(
        symbols, codes, seeds, max_lcp, space, downward=True
    ):
        start = stop - len(positions)
        order[start:stop], lcp_array[start + 1 : stop + 1] = positions[::-1], lcp[::-1]
        stop = start
    return order, lcp_array[:-1]


def _induction_pass(
    symbols: np.ndarray,
    codes: np.ndarray,
    seeds: Iterable[Suffixes],
    max_lcp: int,
    space: Workspace,
    *,
    downward: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the seeds and all suffixes induced from them in scan order, as (positions, LCPs, was_induced) batches.

    Queue entries are keyed by bucket and then by insertion time. Seeds have odd buckets and induced suffixes even
    ones. Each batch dequeues as many entries as sort before everything they induce.
    """
    time_bits = len(codes).bit_length()
    max_bucket = int(codes.max()) | 1
    if time_bits + max_bucket.bit_length() > 63:
        raise OverflowError("The shard is too long for 64-bit queue keys.")
    time_mask = (1 << time_bits) - 1

    def get_buckets(positions: np.ndarray) -> np.ndarray:
        suffix_codes = codes[positions].astype(np.int64)
        return max_bucket - suffix_codes if downward else suffix_codes

    def get_target_buckets(positions: np.ndarray) -> np.ndarray:
        """Return the bucket into which each suffix induces its predecessor, or ``max_bucket`` if it does not."""
        prev_buckets = get_buckets(positions - 1)
        return np.where(prev_buckets & 1, max_bucket, prev_buckets)

    queue, n_seeds = SpillQueue(space), 0
    for positions, lcp in seeds:
        keys = np.sort(get_buckets(positions) << time_bits | np.arange(len(positions)))
        queue.push(
            keys + n_seeds,
            (positions.astype(np.int64) << _LCP_BITS | lcp)[keys & time_mask],
        )
        n_seeds += len(positions)

    lcp_tracker = _LcpTracker(symbols, max_bucket, max_lcp, space)
    timestamp, count = 1, 1
    while len((entries := queue.peek(2 * count + 64))[0]):
        buckets, positions = entries[0] >> time_bits, entries[1] >> _LCP_BITS
        targets = get_target_buckets(positions)
        count = 1 + np.count_nonzero(buckets[1:] <= np.minimum.accumulate(targets[:-1]))
        queue.pop(count)
        drains_bucket = (
            count < min(len(buckets), _RUN_SCAN_LENGTH)
            and buckets[0] == buckets[count - 1] < buckets[count]
        )
        buckets, positions, targets = (
            buckets[:count],
            positions[:count],
            targets[:count],
        )
        lcp = entries[1][:count] & MAX_LCP
        if drains_bucket and buckets[0] in targets:
            positions, lcp = _expand_runs(symbols, positions, lcp, max_lcp)
            buckets = get_buckets(positions)
            targets = get_target_buckets(positions)

        sources = np.flatnonzero(targets != max_bucket)
        keys = np.sort(targets[sources] << time_bits | sources)
        sources = keys & time_mask
        values = (positions[sources] - 1) % len(codes) << _LCP_BITS
        if max_lcp:
            lcp_tracker.mend_seams(buckets, positions, lcp)
            values |= lcp_tracker.induce(timestamp, lcp, sources, keys >> time_bits)
        # Skip the suffixes added by run expansion: they sort first and were already processed in this batch.
        queue.push(
            keys[len(positions) - count :] + timestamp, values[len(positions) - count :]
        )
        timestamp += len(positions)
        yield positions, lcp, buckets & 1 == 0


def _expand_runs(
    symbols: np.ndarray, positions: np.ndarray, lcp: np.ndarray, max_lcp: int
) -> Suffixes:
    """Extend the last entries of a bucket with the suffixes they successively induce into that same bucket.

    Going through the queue would take one iteration per symbol in a run of equal symbols.
    """
    candidates = positions - np.arange(_RUN_SCAN_LENGTH)[:, None]
    in_run = np.logical_and.accumulate(
        symbols[np.maximum(candidates, -1)] == symbols[positions[0]]
    )
    extended = candidates[in_run]
    known_lcp = np.minimum(np.nonzero(in_run)[0][len(positions) :], max_lcp)
    new_positions = extended[len(positions) :]
    prev_positions = extended[len(positions) - 1 : -1]
    new_lcp = _extend_lcp(
        symbols,
        new_positions,
        prev_positions,
        known_lcp,
        np.full_like(known_lcp, max_lcp),
    )
    return extended, np.concatenate((lcp, new_lcp))


class _LcpTracker:
    """The state needed to induce LCP values during a pass.

    Two suffixes induced consecutively into a bucket share their first symbol, so their LCP is one plus the minimum
    LCP scanned between their source suffixes.
    """

    def __init__(
        self, symbols: np.ndarray, max_bucket: int, max_lcp: int, space: Workspace
    ) -> None:
        self._symbols, self._cap = symbols, max_lcp
        self._last_source = space.zeros(max_bucket + 1 if max_lcp else 0, np.int64)
        self._last_at_most = np.zeros(max_lcp + 1, np.int64)
        self._last_bucket, self._last_position = -1, 0

    def mend_seams(
        self, buckets: np.ndarray, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Recompute ``lcp`` in place where a symbol's seeds follow its induced suffixes, as queue entries lack it."""
        boundaries = np.flatnonzero(
            buckets ^ np.concatenate(([self._last_bucket], buckets[:-1])) == 1
        )
        if len(boundaries):
            prev_positions = np.concatenate(([self._last_position], positions))[
                boundaries
            ]
            ones = np.ones_like(boundaries)
            lcp[boundaries] = _extend_lcp(
                self._symbols,
                positions[boundaries],
                prev_positions,
                ones,
                self._cap * ones,
            )
        self._last_bucket, self._last_position = buckets[-1], positions[-1]

    def induce(
        self, timestamp: int, lcp: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the LCP values for the suffixes induced by a batch, which must be ordered by target bucket."""
        prev_times = self._last_source[targets]
        min_lcp = np.minimum(
            np.minimum.accumulate(lcp)[sources],
            self._last_at_most.searchsorted(prev_times, "right"),
        )
        min_lcp[prev_times == 0] = -1
        if len(sources) > 1:
            range_minima = np.minimum.reduceat(np.concatenate((lcp, [0])), sources + 1)[
                :-1
            ]
            np.copyto(min_lcp[1:], range_minima, where=targets[1:] == targets[:-1])
        np.maximum.at(self._last_source, targets, timestamp + sources)
        np.maximum.at(
            self._last_at_most, lcp, np.arange(timestamp, timestamp + len(lcp))
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        return np.minimum(min_lcp + 1, self._cap)
