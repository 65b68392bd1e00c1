"""Exact substring deduplication: remove every passage that occurs more than once, using one suffix array per shard.

A suffix array covers only its own shard, so all occurrences of a window must be co-located. Windows are therefore
partitioned by *anchor* (minimizer), the minimum hash of the shorter substrings in the window. Windows with a unique
anchor cannot repeat and are not shuffled. The rest are grouped into *segments* of consecutive windows, and identical
segments are deduplicated. Within a shard, a window repeats if its suffix has a longest common prefix (LCP) of at least
the window length with an adjacent suffix.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    floor,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gondola.llm.arrays import (
    ODD_MULTIPLIER,
    concat_ranges,
    sliding_uint64,
    is_run_start,
    mix64,
    split_batches,
    utf8_buffers,
)
from gondola.llm.frames import (
    join_annotations,
    save,
    split_join,
    text_hash,
    text_or_empty,
)
from gondola.llm.induced_sorting import MAX_LCP, suffix_array
from gondola.llm.spilling import SpillBuffer, Workspace

_BATCH_BYTES = 1 << 16
_MIN_WINDOW_BYTES = 8
# Anchors more frequent than this get their own route, which spreads large duplicate clusters across shards.
_HOT_ANCHOR_THRESHOLD = 64
# A route covers this many bytes of a text, so a few near-duplicates fit in a shard regardless of their length.
_ROUTE_CHUNK_BYTES = 1 << 14
_END, _SEPARATOR, _FIRST_BYTE = range(3)
_SEGMENT_DTYPE = np.dtype(
    [("digest", "V16"), ("length", np.int64), ("copies", np.int64), ("is_split", bool)]
)
_MATCH_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "anchor": pa.int64(),
    }
)
_WINDOW_SCHEMA = pa.schema(
    {"digest": pa.binary(), "start": pa.int64(), "name": pa.binary()}
)
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 400,
    *,
    shard_bytes: int = 2 << 20,
    space: Workspace = Workspace(),
) -> DataFrame:
    """Add ``removed``, the maximal byte spans covered by repeated windows, and ``kept_bytes``, the remaining bytes.

    A window is ``window`` consecutive UTF-8 bytes of a text. It repeats if the same bytes occur at any other offset in
    any text, including overlapping occurrences, so duplicate texts and duplicate rows are emptied entirely. Null text
    is treated as empty. ``kept_bytes`` is binary because a span may end inside a multi-byte character.

    Shards hold about ``shard_bytes``, which may far exceed the per-task memory limit set by ``space``.
    """
    if not _MIN_WINDOW_BYTES <= window <= MAX_LCP:
        raise ValueError(f"window must be between {_MIN_WINDOW_BYTES} and {MAX_LCP}.")
    texts = docs.where(octet_length("text") >= window).select(
        text_hash().alias("key"), "text"
    )
    segments = _extract_segments(
        texts, _assign_routes(_split_by_anchor(texts, window)), window
    )
    matches = _find_repeats(segments, window, shard_bytes, space).join(
        segments.select("digest", "key", "first"), "digest"
    )
    doc_ranges = matches.select(
        "key", *((col("first") + col(name)).alias(name) for name in ("start", "end"))
    )
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    return join_annotations(
        docs,
        text_hash(),
        _merge_ranges(doc_ranges, ["key"]).groupBy("key").agg(spans),
        _remove_spans,
    )


def _split_by_anchor(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into ``[start, end)`` window ranges that share an ``anchor``, flagging if it ``recurs`` in the range."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [
                    _split_batch_by_anchor(chunk, window)
                    for chunk in split_batches([batch], _BATCH_BYTES)
                ]
            )

    return save(
        texts.mapInArrow(
            split_partition,
            "key binary, anchor long, start long, end long, recurs boolean",
        ),
        "pieces",
    )


def _split_batch_by_anchor(texts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = utf8_buffers(texts["text"])
    hashes, anchors = _compute_anchors(data, window, 1 << (window.bit_length() - 2))
    is_boundary = np.append(is_run_start(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
    # Periodic text has a single anchor throughout. Fixed-length chunks of it are identical and can be deduplicated.
    run_bounds = np.flatnonzero(is_boundary)
    n_chunks = -(-np.diff(run_bounds) // window)
    bounds = np.append(
        np.repeat(run_bounds[:-1], n_chunks) + window * concat_ranges(n_chunks),
        run_bounds[-1],
    )

    recurrences = np.flatnonzero((hashes[:-1] == anchors[:-1]) & ~is_boundary[1:-1])
    rows = offsets.searchsorted(bounds[:-1], "right") - 1
    columns = {
        "key": texts["key"].take(rows),
        "anchor": anchors[bounds[:-1]].view(np.int64),
        "start": bounds[:-1] - offsets[rows],
        "end": bounds[1:] - offsets[rows],
        "recurs": np.diff(recurrences.searchsorted(bounds)) > 0,
    }
    return pa.record_batch(columns).filter(bounds[:-1] + window <= offsets[rows + 1])


def _compute_anchors(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first and minimum hash over its substrings of length ``anchor_bytes`` (at least 8)."""
    hashes = mix64(sliding_uint64(data) + ODD_MULTIPLIER)
    length = _MIN_WINDOW_BYTES
    while length < anchor_bytes:
        step = min(length, anchor_bytes - length)
        combined = hashes[:-step] * ODD_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, length = combined, length + step
    anchors = hashes
    width, target_width = 1, window - length + 1
    while width < target_width:
        step = min(width, target_width - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width += step
    return hashes[: len(data) - window + 1], anchors[: len(data) - window + 1]


def _assign_routes(anchor_ranges: DataFrame) -> DataFrame:
    """Return the window ranges that may repeat, each with a ``route`` to use as its partition key.

    An anchor's route is derived from one of the texts that contain it. Adjacent ranges of near-duplicates therefore
    tend to share a route and merge, instead of each carrying a window's length of overlap.
    """
    occurrences = F.sum(1 + col("recurs").cast("int"))
    chunk_key = xxhash64("key").bitwiseXOR(floor(col("start") / _ROUTE_CHUNK_BYTES))
    route = when(occurrences > _HOT_ANCHOR_THRESHOLD, col("anchor")).when(
        occurrences > 1, F.min(chunk_key)
    )
    routes = (
        anchor_ranges.groupBy("anchor")
        .agg(route.alias("route"))
        .where(col("route").isNotNull())
    )
    routed = split_join(anchor_ranges, routes, "anchor")
    no_merge_key = when(col("route") == col("anchor"), col("start")).alias("apart")
    ranges = routed.select("key", "route", no_merge_key, "start", "end").distinct()
    return _merge_ranges(ranges.repartition("key"), ["key", "route", "apart"])


def _merge_ranges(ranges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge adjacent, overlapping and nested ranges within each group."""
    window_spec = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_run = coalesce(col("start") > prev_max_end, lit(True))
    numbered = ranges.withColumn("opens", starts_run).withColumn(
        "run", count_if("opens").over(window_spec)
    )
    return numbered.groupBy(*group_cols, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _extract_segments(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Extract the bytes of each routed range as ``text``, with their ``digest`` and document offset ``first``."""

    def extract_segment(span: Column) -> Column:
        content = substring(
            "bytes", span["start"] + 1, span["end"] - span["start"] + window - 1
        )
        return struct(
            span["route"].alias("route"),
            span["start"].alias("first"),
            content.alias("text"),
        )

    unique_texts = texts.groupBy("key").agg(
        count("*").alias("copies"), first("text").cast("binary").alias("bytes")
    )
    ranges_by_key = routes.groupBy("key").agg(
        collect_list(struct("route", "start", "end")).alias("parts")
    )
    segments = unique_texts.join(ranges_by_key, "key").select(
        "key", "copies", inline(transform("parts", extract_segment))
    )
    digest = unhex(substring(sha2("text", 256), 1, 32))
    return save(
        segments.withColumns({"digest": digest, "length": F.length("text")}),
        "stretches",
    )


def _find_repeats(
    segments: DataFrame, window: int, shard_bytes: int, space: Workspace
) -> DataFrame:
    """Find the byte ranges covered by repeated windows in each distinct segment.

    A route larger than ``shard_bytes`` is split across shards. Windows found in two of them also count as repeats.
    """
    unique_segments = segments.groupBy("route", "digest").agg(
        F.sum("copies").alias("copies"),
        F.max("length").alias("length"),
        first("text").alias("text"),
    )
    route_sizes = save(
        unique_segments.groupBy("route").agg(F.sum("length").alias("size")),
        "route-sizes",
    )
    total_bytes, max_route_bytes = route_sizes.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    oversized_routes = route_sizes.where(col("size") > shard_bytes)
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        segments.sparkSession.sparkContext.defaultParallelism,
    )
    matches = save(
        unique_segments.join(oversized_routes, "route", "left")
        .withColumn("part", pmod(xxhash64("digest"), ceil(col("size") / shard_bytes)))
        .repartition(n_shards, "route", "part")
        .select("digest", "copies", col("part").isNotNull().alias("is_split"), "text")
        .mapInArrow(
            lambda batches: _find_shard_matches(batches, window, space),
            from_arrow_schema(_MATCH_SCHEMA),
        ),
        "repeats",
    )
    local_repeats = matches.where(col("anchor").isNull()).drop("anchor")
    if max_route_bytes <= shard_bytes:
        return local_repeats
    # Safe to broadcast: there are fewer oversized routes than shards.
    texts = (
        segments.join(broadcast(oversized_routes), "route", "semi")
        .select("digest", "text")
        .dropDuplicates(["digest"])
    )
    return local_repeats.unionByName(
        _find_cross_shard_repeats(matches.dropna(), texts, window, space)
    )


def _find_cross_shard_repeats(
    ranges: DataFrame, texts: DataFrame, window: int, space: Workspace
) -> DataFrame:
    """Find windows that occur more than once in ``ranges``, which lists the distinct windows of each shard.

    Each range has an ``anchor`` nearly as long as a window. When a common passage appears in many different contexts,
    most of these anchors are unique, so few windows need to be compared individually.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (
            row
            for batch in split_batches(batches, space.block)
            for row in batch.to_pylist()
        ):
            for pos in (
                pos
                for span in row["parts"]
                for pos in range(span["start"], span["end"])
            ):
                yield row["digest"], pos, hashlib.blake2b(
                    row["text"][pos : pos + window], digest_size=16
                ).digest()

    shared = split_join(
        ranges, ranges.groupBy("anchor").count().where(col("count") > 1), "anchor"
    )
    candidates = texts.join(
        shared.groupBy("digest").agg(
            collect_list(struct("start", "end")).alias("parts")
        ),
        "digest",
    )
    hashed = candidates.mapInArrow(
        lambda batches: _to_record_batches(
            hash_windows(batches), _WINDOW_SCHEMA, space
        ),
        from_arrow_schema(_WINDOW_SCHEMA),
    )
    repeated = hashed.withColumn(
        "namers", count("*").over(Window.partitionBy("name"))
    ).where(col("namers") > 1)
    return repeated.select("digest", "start", (col("start") + window).alias("end"))


def _find_shard_matches(
    batches: Iterator[pa.RecordBatch], window: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    """Emit each segment's runs of repeated windows and, for split routes, the distinct windows by ``anchor``."""
    symbols, segments = _load_shard(batches, space)
    suffixes, lcp = suffix_array(symbols, window, space)
    is_repeated = space.zeros(len(symbols), bool)
    matches_previous = space.zeros(len(symbols), bool)
    for block in space.blocks(len(symbols)):
        ranks = block.start + np.flatnonzero(lcp[block] == window)
        matches_previous[suffixes[ranks]] = is_repeated[suffixes[ranks]] = is_repeated[
            suffixes[ranks - 1]
        ] = True

    def iter_matches() -> Iterator[tuple]:
        offset = 0
        for digest, length, copies, is_split in map(np.void.item, segments):
            starts = slice(offset, offset + length - window + 1)
            bounds = np.flatnonzero(
                np.diff(is_repeated[starts] | (copies > 1), prepend=False, append=False)
            ).tolist()
            for start, stop in batched(bounds, 2):
                yield digest, start, stop + window - 1, None
            if is_split:
                data = (
                    (symbols[offset : offset + length] - _FIRST_BYTE)
                    .astype(np.uint8)
                    .tobytes()
                )
                yield from (
                    (digest, *span)
                    for span in _split_by_long_anchor(
                        data, ~matches_previous[starts], window
                    )
                )
            offset += length + 1

    return _to_record_batches(iter_matches(), _MATCH_SCHEMA, space)


def _split_by_long_anchor(
    data: bytes, mask: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Group the windows selected by ``mask`` into (start, end, anchor) ranges, using nearly window-length anchors."""
    anchors = _compute_anchors(data, window, window - math.isqrt(window) + 1)[1].view(
        np.int64
    )
    bounds = np.flatnonzero(np.append(is_run_start(anchors) | is_run_start(mask), True))
    selected = np.flatnonzero(mask[bounds[:-1]])
    return zip(
        bounds[selected].tolist(),
        bounds[selected + 1].tolist(),
        anchors[bounds[selected]].tolist(),
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, space: Workspace
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), schema=schema)
        for chunk in batched(rows, space.block)
    )


def _load_shard(
    batches: Iterator[pa.RecordBatch], space: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return all segments as one symbol array, each followed by a separator, and a metadata record per segment."""
    symbols = SpillBuffer(space.resident, np.uint16)
    segments = SpillBuffer(space.block, _SEGMENT_DTYPE)
    for batch in split_batches(batches, space.block):
        data, offsets = utf8_buffers(batch["text"])
        symbols.append(
            np.insert(
                np.frombuffer(data, np.uint8) + np.uint16(_FIRST_BYTE),
                offsets[1:],
                _SEPARATOR,
            )
        )
        digests = np.frombuffer(
            utf8_buffers(batch["digest"])[0], _SEGMENT_DTYPE["digest"]
        )
        columns = (
            digests,
            np.diff(offsets),
            np.asarray(batch["copies"]),
            np.asarray(batch["is_split"]),
        )
        segments.append(np.rec.fromarrays(columns, _SEGMENT_DTYPE))
    symbols.append(np.array([_END]))
    return symbols.finish(), segments.finish()


def _remove_spans(found: Column) -> dict[str, Column]:
    spans = found["spans"]
    content = text_or_empty().cast("binary")

    def extract_gap_after(span: Column, index: Column) -> Column:
        stop = coalesce(get(spans, index + 1)["start"], octet_length("text"))
        return substring(content, span["end"] + 1, stop - span["end"]).cast("string")

    gaps = array_join(transform(spans, extract_gap_after), "").cast("binary")
    kept_bytes = when(found.isNull(), content).otherwise(
        concat(substring(content, 1, spans[0]["start"]), gaps)
    )
    return {
        "removed": coalesce(spans, array().cast(_SPANS_TYPE)),
        "kept_bytes": kept_bytes,
    }
