import hashlib
import heapq
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, transform

from gondola.llm import induced_sorting, queries
from gondola.llm.induced_sorting import suffix_array
from gondola.llm.repeated_passages import remove_repeated_passages
from gondola.llm.spilling import SpillQueue, Workspace
from tests.llm.corpus import (
    passthrough_columns_unchanged,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)
from tests.support import sample_data_dir, sort_rows, rows_of, read_snapshot_rows


def brute_force_removals(texts, window):
    """Yield the removed spans and remaining bytes of each text, computed by counting every byte window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        encoded[start : start + window]
        for encoded in encoded_texts
        for start in range(len(encoded) - window + 1)
    )
    for encoded in encoded_texts:
        removal_mask = bytearray(len(encoded))
        for start in range(len(encoded) - window + 1):
            if window_counts[encoded[start : start + window]] > 1:
                removal_mask[start : start + window] = b"x" * window
        spans = [list(match.span()) for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(encoded, removal_mask) if not is_removed
        )


@given(
    st.lists(
        st.tuples(
            st.integers(1, 3) | st.just(257), st.sampled_from([1, 1, 1, 2, 7, 150])
        ),
        max_size=30,
    ),
    st.integers(1, 4),
    st.sampled_from([1, 5, 400]),
    st.sampled_from([3, 16, 1000]),
)
@settings(deadline=None, database=None, derandomize=True)
def test_suffix_and_lcp_arrays_match_naive_sort(runs, repeats, max_lcp, block_size):
    text = [symbol for symbol, length in runs for _ in range(length)] * repeats + [0]
    suffix_starts, lcp = suffix_array(
        np.array(text, np.uint16), max_lcp, Workspace(block_size, block_size)
    )
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert suffix_starts.tolist() == [len(text) - len(suffix) for suffix in suffixes]
    assert lcp.tolist() == [
        0,
        *(
            min(len(os.path.commonprefix(pair)), max_lcp)
            for pair in zip(suffixes, suffixes[1:])
        ),
    ]


def test_suffix_sort_peak_memory_is_below_int64_position_array_size():
    text = np.append(
        np.random.default_rng(0).integers(1, 5, 300_000, np.uint16), np.uint16(0)
    )
    tracemalloc.start()
    suffix_starts, _ = suffix_array(text, 400, Workspace(1024, 1024))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 8 * len(suffix_starts)
    text_bytes = text.astype(np.uint8).tobytes()
    prefixes = [text_bytes[start : start + 40] for start in suffix_starts]
    assert prefixes == sorted(set(prefixes))


def test_in_memory_recursion_levels_also_use_induced_naming(monkeypatch):
    level_sizes = []
    original_induce_names = induced_sorting._induce_names

    def induce_names_spy(codes, lms_positions, workspace):
        level_sizes.append(len(codes))
        return original_induce_names(codes, lms_positions, workspace)

    monkeypatch.setattr(induced_sorting, "_induce_names", induce_names_spy)
    text = [*b"mississippi" * 20, 0]
    suffix_starts, _ = suffix_array(np.array(text, np.uint16), 400, Workspace())
    assert suffix_starts.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert len(level_sizes) > 1 and level_sizes[0] == len(text)


def test_spill_queue_matches_heapq_across_spills_and_merges():
    rng = random.Random(1)
    queue = SpillQueue(Workspace(8))
    heap = []
    pending_keys = rng.sample(range(10**6), 4000)
    while pending_keys or heap:
        keys = np.array(
            sorted(
                pending_keys.pop()
                for _ in range(min(rng.randrange(25), len(pending_keys)))
            ),
            np.int64,
        )
        queue.push(keys, -keys)
        for key in keys.tolist():
            heapq.heappush(heap, key)
        smallest_keys, values = queue.peek(rng.randint(1, 6))
        queue.pop(len(smallest_keys))
        assert bool(len(smallest_keys)) == bool(heap)
        assert (
            smallest_keys.tolist()
            == (-values).tolist()
            == [heapq.heappop(heap) for _ in smallest_keys]
        )


@pytest.mark.parametrize(
    "window, shard_bytes", [(9, 1 << 20), (50, 1 << 20), (400, 9000)]
)
def test_removes_exactly_the_bytes_in_repeated_windows(spark, window, shard_bytes):
    rng = random.Random(2)
    passage = generate_text(rng, 150)
    long_text = generate_text(rng, 20_000)
    full_window, partial_window = (
        rng.randbytes(window).hex()[:size] for size in (window, window - 1)
    )
    texts = [apply_random_edits(rng, passage, n_edits) for n_edits in (0, 1, 1, 2, 5)]
    texts += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(70)
    ]
    texts += [
        long_text,
        long_text[5000:5700],
        f"({full_window})",
        f"[{full_window}]",
        f"({partial_window})",
        f"[{partial_window}]",
        partial_window,
        partial_window,
    ]
    texts += [
        "q" * window,
        "r" * (window + 1),
        "s" * 30_000,
        "é" * window,
        generate_text(rng, 20) * 9,
        generate_text(rng, 90) * 2,
    ]
    rows = with_edge_case_rows(texts)
    docs = documents(spark, rows, "removed")
    result = remove_repeated_passages(
        docs, window, shard_bytes=shard_bytes, space=Workspace(5000, 5000)
    )
    spans = transform("removed", lambda span: array(span["start"], span["end"]))
    expected = [
        (row[0], *removal, True)
        for row, removal in zip(
            rows, brute_force_removals([row[1] for row in rows], window)
        )
    ]
    assert rows_of(
        result.select("doc_id", spans, "kept_bytes", passthrough_columns_unchanged())
    ) == sort_rows(expected)


def test_removals_match_brute_force_when_near_duplicates_exceed_shard_size(spark):
    rng = random.Random(3)
    original = generate_text(rng, 1500)
    texts = [apply_random_edits(rng, original, 4) for _ in range(24)]
    texts += texts[:5]
    result = remove_repeated_passages(
        documents(spark, enumerate(texts)), shard_bytes=30_000
    )
    spans = transform("removed", lambda span: array(span["start"], span["end"]))
    actual = rows_of(result.select("doc_id", spans, "kept_bytes"))
    expected = sort_rows(
        (n, *removal) for n, removal in enumerate(brute_force_removals(texts, 400))
    )
    assert [
        row[0]
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ] == []


@pytest.mark.parametrize("family", ["common passage", "long near copies"])
def test_cluster_larger_than_shard_does_not_emit_one_row_per_window(
    spark, monkeypatch, family
):
    rng = random.Random(4)
    if family == "common passage":
        passage = generate_text(rng, 50)
        shard_bytes = 20_000
        texts = [
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for _ in range(300)
        ]
        texts += [
            text[start : start + 410] for start, text in zip(range(90, 190, 5), texts)
        ]
    else:
        original = generate_text(rng, 30_000)
        shard_bytes = 100_000
        texts = [apply_random_edits(rng, original, 3) for _ in range(3)]
    docs = documents(spark, enumerate(texts))
    arrow_outputs = []
    original_map_in_arrow = type(docs).mapInArrow

    def map_in_arrow_spy(*args):
        arrow_outputs.append(original_map_in_arrow(*args))
        return arrow_outputs[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    result = remove_repeated_passages(docs, shard_bytes=shard_bytes)
    spans = transform("removed", lambda span: array(span["start"], span["end"]))
    actual = rows_of(result.select("doc_id", spans, "kept_bytes"))
    assert [
        row[0]
        for row, expected in zip(actual, brute_force_removals(texts, 400), strict=True)
        if row[1:] != expected
    ] == []
    assert (
        sum(df.count() for df in arrow_outputs)
        < sum(len(text.encode()) - 399 for text in texts) / 4
    )


def test_query_removal_counts_and_digests_match_brute_force_on_sample(spark):
    data_dir = sample_data_dir("sf0.001")
    docs = read_snapshot_rows(data_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_removals([doc["text"] for doc in docs], 400)
        )
        for size in [len(doc["text"].encode())]
    ]
    assert rows_of(queries.repeated_passages(spark, data_dir)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_passages(documents(spark, []))) == []
