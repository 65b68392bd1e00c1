"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are ordered by ascending document frequency. If a set of size ``n`` needs an overlap of ``o`` to match, its
first ``n - o + m`` shingles share at least ``m`` with the corresponding prefix of any matching set. A longer prefix
probes more posting lists but yields fewer candidates, so each text uses the ``m`` with the lowest estimated cost.

Candidate pairs are never materialized. Each text is assigned to a *home* group keyed by the most frequent shingle in
its prefix, which co-locates near-duplicates, and probes the other groups with which it shares ``m`` prefix shingles.
Within a group, prefix filtering and verification run tile by tile. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    col,
    count_if,
    first,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from gondola.llm.arrays import (
    ODD_MULTIPLIER,
    Lists,
    distinct,
    intersection_sizes,
    split_batches,
    token_hashes,
)
from gondola.llm.frames import join_annotations, save, temp_column_name, text_hash
from gondola.llm.links import compare_in_tiles, assign_components

# Shingles are counted in buckets keyed by their leading bits. The resulting order affects performance, not results.
_BUCKET_BITS = 20
_LOW_BITS = np.uint64(64 - _BUCKET_BITS)
_STRIPES = 256
_BATCH_BYTES = 1 << 19
_BLOCK_SHINGLES, _BLOCK_TEXTS = 1 << 18, 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match at ``percent`` Jaccard similarity of their ``width``-word shingles. ``max_matches`` caps ``m``."""

    width: int = 5
    percent: int = 80
    max_matches: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or self.max_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and max_matches must be positive, and percent between 1 and 100."
            )

    def slack(self, size: int) -> int:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return size * (100 - self.percent) // 100


def find_near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (minimum id in the connected component) and ``n_links`` (matching rows).

    Word comparison is ASCII case-insensitive. A text shorter than the shingle width forms a single shingle, and null
    texts or texts without words match nothing. Duplicate rows match each other, and null ids sort last.
    """

    def component_columns(component: Column) -> dict[str, Column]:
        has_words = component["n_shingles"] > 0
        return {
            "n_shingles": component["n_shingles"],
            "component_id": when(has_words, component["component_id"]).otherwise(
                col("doc_id")
            ),
            "n_links": when(has_words, component["n_links"]).otherwise(0),
        }

    return join_annotations(
        docs, text_hash(), _find_components(docs, config), component_columns
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component. Rows without words are only deduplicated by id and text."""
    key_col = temp_column_name()
    keep_col = temp_column_name()

    def keep_flag(component: Column) -> dict[str, Column]:
        return {
            keep_col: (component["n_shingles"] == 0)
            | component["leads"] & col("doc_id").eqNullSafe(component["component_id"])
        }

    keyed = docs.withColumn(key_col, struct("doc_id", text_hash().alias("text")))
    retained_keys = (
        join_annotations(
            keyed, col(key_col)["text"], _find_components(docs, config), keep_flag
        )
        .where(keep_col)
        .select(key_col)
    )
    return (
        keyed.dropDuplicates([key_col])
        .join(retained_keys.distinct(), key_col)
        .drop(key_col)
    )


def _find_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``assign_components`` result for the distinct texts, including their ``n_shingles``."""
    rows = docs.select(text_hash().alias("key"), "doc_id", "text")
    order = docs.sparkSession.sparkContext.broadcast(
        _document_frequency_order(rows, config.width)
    )
    sets = _build_prefixes(rows, config, order)
    set_metadata = sets.select(
        xxhash64("key").alias("set"), "key", "copies", "n_shingles"
    )
    assignments = save(
        _assign_groups(_shared_postings(sets, config), config)
        .join(set_metadata, "set")
        .drop("set"),
        "seats",
    )
    members = save(
        assignments.join(rows.select("key", "text").dropDuplicates(["key"]), "key"),
        "candidates",
    )

    def compare(
        left: pa.Table, right: pa.Table, candidate_mask: np.ndarray
    ) -> np.ndarray:
        return _find_similar_pairs(left, right, candidate_mask, config, order.value)

    weight = greatest("n_shingles", lit(_BLOCK_SHINGLES // _BLOCK_TEXTS))
    tile_summaries = compare_in_tiles(members, weight, _BLOCK_SHINGLES, compare)
    return assign_components(sets.drop("prefix"), tile_summaries)


def _shingle_sets(
    texts: pa.Array, width: int, order: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's sorted shingle hashes. ``order`` remaps their buckets so that rare shingles sort first."""

    def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
        count = max(len(word_hashes) - width + 1, 0)
        hashes = word_hashes[:count]
        for shift in range(1, width):
            hashes = hashes * ODD_MULTIPLIER + word_hashes[shift : shift + count]
        return (
            hashes
            if order is None
            else hashes ^ (order[hashes >> _LOW_BITS].astype(np.uint64) << _LOW_BITS)
        )

    word_hashes, offsets = token_hashes(texts)
    hashes = hash_shingles(word_hashes, width)
    return [
        (
            distinct(hashes[start : end - width + 1])
            if end - start >= width
            else hash_shingles(word_hashes[start:end], end - start)
        )
        for start, end in pairwise(offsets.tolist())
    ]


def _document_frequency_order(rows: DataFrame, width: int) -> np.ndarray:
    """Return the XOR masks that map each bucket index to its document frequency rank (4 MB in total)."""

    def to_stripe_batch(counts: np.ndarray) -> pa.RecordBatch:
        stripes = np.flatnonzero(counts.any(axis=1))
        return pa.record_batch(
            {"stripe": stripes, "counts": Lists.of_rows(counts[stripes]).to_arrow()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((_STRIPES, (1 << _BUCKET_BITS) // _STRIPES), np.int64)
        for batch in batches:
            for stripe, stripe_counts in zip(
                batch["stripe"].to_numpy(), batch["counts"]
            ):
                counts[stripe] += stripe_counts.values.to_numpy()
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in split_batches(batches, _BATCH_BYTES):
            np.add.at(
                counts,
                (np.concatenate(_shingle_sets(batch["text"], width)) >> _LOW_BITS).view(
                    np.int64
                ),
                1,
            )
        yield to_stripe_batch(counts.reshape(_STRIPES, -1))

    schema = "stripe long, counts array<long>"
    partial_counts = (
        rows.select("text").mapInArrow(count_partition, schema).repartition("stripe")
    )
    totals = partial_counts.mapInArrow(
        lambda batches: iter([to_stripe_batch(merge_counts(batches))]), schema
    )
    sorted_buckets = np.argsort(
        merge_counts(totals.toArrow().to_batches()).ravel(), kind="stable"
    )
    xor_masks = np.empty(len(sorted_buckets), np.uint32)
    xor_masks[sorted_buckets] = sorted_buckets ^ np.arange(len(sorted_buckets))
    return xor_masks


def _build_prefixes(
    rows: DataFrame, config: SimilarityConfig, order: Broadcast
) -> DataFrame:
    """Return one row per distinct text with ``copies``, ``first_id``, ``n_shingles`` and its longest ``prefix``."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sets = _shingle_sets(batch["text"], config.width, order.value)
            values, offsets = _truncate_to_prefixes(
                sets, [config.max_matches] * len(sets), config
            )
            with_sizes = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, sets), pa.int64())
            )
            yield with_sizes.append_column(
                "prefix", Lists(values.view(np.int64), offsets).to_arrow()
            )

    signatures = rows.mapInArrow(
        compute_signatures,
        f"{rows.drop('text').schema.toDDL()}, n_shingles long, prefix array<long>",
    )
    return save(
        signatures.groupBy("key").agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            *(first(name).alias(name) for name in ("n_shingles", "prefix")),
        ),
        "prefixes",
    )


def _truncate_to_prefixes(
    sets: list[np.ndarray], matches: list[int], config: SimilarityConfig
) -> Lists:
    return Lists.of(
        [
            shingles[: config.slack(len(shingles)) + m]
            for shingles, m in zip(sets, matches)
        ]
    )


def _shared_postings(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return prefix shingles shared with ``others``. ``level`` is the minimum ``m`` whose prefix has the shingle."""
    slack = call_function("div", col("n_shingles") * (100 - config.percent), lit(100))
    postings = sets.select(
        xxhash64("key").alias("set"),
        slack.alias("slack"),
        least(col("n_shingles") - slack, lit(config.max_matches)).alias("most_matches"),
        "prefix",
    ).select(
        "set", "slack", "most_matches", posexplode("prefix").alias("place", "shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg((F.count("*") - 1).alias("others"))
        .where(col("others") > 0)
    )
    level = greatest(col("place") + 1 - col("slack"), lit(1))
    with_levels = postings.select(
        "set", "most_matches", "shingle", level.alias("level")
    )
    return save(
        with_levels.join(save(shared_shingles, "list-lengths"), "shingle"), "postings"
    )


def _assign_groups(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per set and candidate ``group``, with the required ``matches`` and a home flag, ``lives``.

    Groups are ranked by the frequency of their shingle, and a set only probes groups ranked above its home. Each pair
    is therefore compared in at most one group, and a large cluster is not replicated to the groups of its outliers.
    """
    plans = save(_plan_probes(postings, config), "probe-plans")
    planned_postings = postings.join(plans, "set")
    inverted_index = planned_postings.select(
        "shingle", col("home").alias("host")
    ).distinct()
    probes = (
        planned_postings.where(col("level") <= col("matches"))
        .join(inverted_index, "shingle")
        .where(col("host") > col("home"))
        .groupBy("set", "matches", "host")
        .count()
        .where(col("count") >= col("matches"))
    )

    def to_assignments(sets: DataFrame, group_col: str) -> DataFrame:
        group = col(group_col)["shingle"]
        is_home = lit(group_col == "home")
        return sets.select(
            "set", "matches", group.alias("group"), is_home.alias("lives")
        )

    return to_assignments(plans, "home").unionByName(to_assignments(probes, "host"))


def _plan_probes(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Choose the ``home`` group and lowest-cost number of ``matches`` for each set that could match another.

    The cost of a prefix is the number of entries in its posting lists plus one verification per ``m`` entries, an upper
    bound on the candidate count. A set with fewer than ``m`` shared prefix shingles for any allowed ``m`` is pruned.
    """
    verification_cost = F.count("*") * 100 / max(100 - config.percent, 1)
    options, is_prunable = [], lit(False)
    for m in range(1, config.max_matches + 1):
        is_allowed = F.min("most_matches") >= m
        in_prefix = col("level") <= m
        cost = F.sum(when(in_prefix, col("others"))) * (1 + verification_cost / m)
        options.append(
            when(is_allowed, struct(cost.alias("cost"), lit(m).alias("matches")))
        )
        is_prunable |= is_allowed & (count_if(in_prefix) < m)
    plans = postings.groupBy("set").agg(
        array_min(array(*options))["matches"].alias("matches"),
        F.max(when(col("level") == 1, struct("others", "shingle"))).alias("home"),
        is_prunable.alias("is_hopeless"),
    )
    return plans.where(~col("is_hopeless")).drop("is_hopeless")


def _find_similar_pairs(
    left: pa.Table,
    right: pa.Table,
    candidate_mask: np.ndarray,
    config: SimilarityConfig,
    order: np.ndarray,
) -> np.ndarray:
    """Match the planned prefixes on the left against the longest prefixes on the right, then verify the candidates.

    The size ratio bounds Jaccard similarity, so a length filter removes most false positives before any text is read.
    """
    sizes = left["n_shingles"].to_numpy()[:, None], right["n_shingles"].to_numpy()
    is_match = candidate_mask & (
        left["lives"].to_numpy()[:, None] | right["lives"].to_numpy()
    )
    is_match &= 100 * np.minimum(*sizes) >= config.percent * np.maximum(*sizes)
    if not is_match.any():
        return is_match
    probe_sets, index_sets = _shingle_candidates(
        left, right, is_match, config.width, order
    )
    matches = left["matches"].to_numpy()
    max_matches = [config.max_matches] * len(right)
    prefixes = _truncate_to_prefixes(
        probe_sets, matches.tolist(), config
    ), _truncate_to_prefixes(index_sets, max_matches, config)
    is_match &= intersection_sizes(*prefixes) >= matches[:, None]
    rows = np.flatnonzero(is_match.any(axis=1))
    columns = np.flatnonzero(is_match.any(axis=0))
    if len(rows):
        left_sets = Lists.of([probe_sets[row] for row in rows])
        right_sets = Lists.of([index_sets[column] for column in columns])
        intersection = intersection_sizes(left_sets, right_sets)
        union = left_sets.sizes()[:, None] + right_sets.sizes() - intersection
        is_match[np.ix_(rows, columns)] &= 100 * intersection >= config.percent * union
    return is_match


def _shingle_candidates(
    left: pa.Table,
    right: pa.Table,
    candidate_mask: np.ndarray,
    width: int,
    order: np.ndarray,
) -> Iterator[list[np.ndarray]]:
    """Yield each side's shingle sets, skipping texts in no candidate pair. A text on both sides is shingled once."""
    cache, empty_set = {}, np.empty(0, np.uint64)
    for side, is_candidate in (
        (left, candidate_mask.any(axis=1)),
        (right, candidate_mask.any(axis=0)),
    ):
        keys = side["key"].to_pylist()
        if uncached_rows := [
            row for row in np.flatnonzero(is_candidate) if keys[row] not in cache
        ]:
            texts = side["text"].take(uncached_rows).combine_chunks()
            cache.update(
                zip(
                    (keys[row] for row in uncached_rows),
                    _shingle_sets(texts, width, order),
                )
            )
        yield [cache.get(key, empty_set) for key in keys]
