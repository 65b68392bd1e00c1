"""Find near-duplicate embeddings with a pivot-permutation index (Tellez, Chávez and Navarro, 2011).

A vector's signature is the ordered list of its nearest reference points, the pivots. The vector is added to the posting
lists of the first few. Two vectors on the same list are candidates if their signatures share enough pivots, and are
linked only after their cosine similarity is verified. There are therefore no false positives, and the index is tuned
on a sample for high recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    md5,
    pmod,
    size,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from gondola.llm.arrays import (
    Lists,
    concat_ranges,
    intersection_sizes,
    broadcast_with_code,
)
from gondola.llm.frames import join_annotations, save
from gondola.llm.links import compare_in_tiles, assign_components

_SIGNATURE_PIVOTS = 16
_BLOCK_VECTORS = 512
_MATRIX_CELLS = 1 << 18
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class PivotIndex:
    """Pivot vectors and candidate generation settings.

    Each vector is indexed under its ``posted`` nearest pivots. A candidate pair must share ``min_shared`` pivots.
    """

    pivots: np.ndarray
    posted: int = _SIGNATURE_PIVOTS
    min_shared: int = 1

    def describe(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's signature: the indices of its nearest pivots, nearest first."""
        signature_length = min(_SIGNATURE_PIVOTS, len(self.pivots))
        batch_size = max(_MATRIX_CELLS // len(self.pivots), 1)
        signatures = np.empty((len(vectors), signature_length), np.int32)
        for start in range(0, len(vectors), batch_size):
            distances = -(vectors[start : start + batch_size] @ self.pivots.T)
            nearest = np.argpartition(distances, signature_length - 1, axis=1)[
                :, :signature_length
            ]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            signatures[start : start + batch_size] = np.take_along_axis(
                nearest, order, axis=1
            )
        return signatures


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.95,
    recall: float = 0.99,
    max_pivots: int = 8192,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the lowest connected ``vec_id``) and ``kept`` (whether the row has that id).

    The index is fitted on at most twice ``max_pivots`` vectors, targeting ``recall`` for pairs exactly at
    ``min_cosine``, and then applied to every row. An ``embedding`` that is null, empty or zero, or has a null or
    non-finite component, is never linked, nor are vectors of different dimensions. Identical vectors, including
    duplicate rows, are always linked. Null ids sort last.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    valid_vectors = vectors.select(
        _vector_key().alias("key"), "vec_id", "embedding"
    ).where(col("key").isNotNull())
    aggregations = (
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
        first("embedding").alias("embedding"),
    )
    distinct_vectors = save(valid_vectors.groupBy("key").agg(*aggregations), "vectors")
    index = _fit_index(distinct_vectors, min_cosine, recall, max_pivots)
    n_postings = index.posted
    min_shared = index.min_shared

    def compare(left: pa.Table, right: pa.Table, pair_mask: np.ndarray) -> np.ndarray:
        return _verify_candidates(
            left,
            right,
            pair_mask & _candidate_mask(left, right, n_postings, min_shared),
            min_cosine,
        )

    def component_columns(annotation: Column) -> dict[str, Column]:
        component_id = coalesce(annotation["component_id"], col("vec_id"))
        is_representative = col("vec_id").eqNullSafe(component_id)
        return {
            "n_links": zeroifnull(annotation["n_links"]),
            "component_id": component_id,
            "kept": is_representative,
        }

    tile_results = compare_in_tiles(
        _build_postings(distinct_vectors, index), lit(1), _BLOCK_VECTORS, compare
    )
    return join_annotations(
        vectors,
        _vector_key(),
        assign_components(distinct_vectors.drop("embedding"), tile_results),
        component_columns,
    )


def _vector_key() -> Column:
    """Hash the embedding. Return null if it is null, empty or zero, or has a null or non-finite component."""
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    digest = concat(
        *(xxhash64(lit(seed), "embedding").cast("string") for seed in (0, 1))
    )
    return when(
        is_finite & exists("embedding", lambda component: component != 0),
        unhex(md5(digest)),
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length. Scaling by the largest component first keeps the squares from overflowing."""
    scaled = rows / np.maximum(
        np.abs(rows).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _to_unit_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix of unit vectors, truncated or zero-padded to ``dim`` dimensions."""
    lengths = embeddings.value_lengths().to_numpy()
    components = embeddings.flatten().to_numpy()
    rows = np.zeros((len(lengths), dim))
    rows[np.arange(dim) < lengths[:, None]] = components[concat_ranges(lengths) < dim]
    return _l2_normalize(rows)


def _fit_index(
    vectors: DataFrame, min_cosine: float, recall: float, max_pivots: int
) -> PivotIndex:
    """Choose pivots from a sample. Pivot count and posting list length grow with the square root of the row count."""
    n_vectors = vectors.count()
    if not n_vectors:
        return PivotIndex(np.ones((1, 1)))
    target_pivots = min(math.ceil(4 * math.sqrt(n_vectors)), max_pivots)
    downsampled = vectors.where(
        pmod(xxhash64("key"), lit(max(n_vectors // (4 * target_pivots + 64), 1))) == 0
    )
    embeddings = (
        downsampled.orderBy("key")
        .limit(2 * target_pivots)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = _to_unit_matrix(
        embeddings, np.bincount(embeddings.value_lengths().to_numpy()).argmax()
    )

    # Keep pivots at least twice the threshold angle apart: members of a near-duplicate cluster would rank
    # multiple pivots inside that cluster in an effectively random order.
    pivots = np.empty((target_pivots, sample.shape[1]))
    n_pivots = 0
    for vector in sample:
        if (
            n_pivots < target_pivots
            and (pivots[:n_pivots] @ vector < 2 * min_cosine**2 - 1).all()
        ):
            pivots[n_pivots] = vector
            n_pivots += 1
    return _tune_index(PivotIndex(pivots[:n_pivots]), sample, min_cosine, recall)


def _tune_index(
    index: PivotIndex, sample: np.ndarray, min_cosine: float, recall: float
) -> PivotIndex:
    """Choose the strictest settings that reach ``recall`` on synthetic pairs.

    Each pair is a sample vector and a copy rotated by the threshold angle.
    """
    rng = np.random.default_rng(0)
    vectors, directions = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    directions = directions + 1e-3 * _l2_normalize(rng.normal(size=directions.shape))
    orthogonal = _l2_normalize(
        directions - vectors * (vectors * directions).sum(axis=1, keepdims=True)
    )
    rotated = min_cosine * vectors + math.sqrt(1 - min_cosine**2) * orthogonal
    is_shared = (
        index.describe(vectors)[:, :, None] == index.describe(rotated)[:, None, :]
    )

    max_miss_rate = (1 - recall) / 2
    signature_length = is_shared.shape[1]
    viable_posting_counts = (
        n
        for n in range(1, signature_length)
        if is_shared[:, :n, :n].any(axis=(1, 2)).mean() >= 1 - max_miss_rate
    )
    min_shared = np.quantile(is_shared.sum(axis=(1, 2)), max_miss_rate, method="lower")
    return replace(
        index,
        posted=next(viable_posting_counts, signature_length),
        min_shared=int(min_shared),
    )


def _build_postings(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Return one row per vector and posting list. ``group`` identifies the list by pivot and vector dimension."""
    broadcast_index = broadcast_with_code(vectors.sparkSession, index)

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = broadcast_index.value.describe(
                _to_unit_matrix(
                    batch["embedding"], broadcast_index.value.pivots.shape[1]
                )
            )
            yield batch.append_column("nearest", Lists.of_rows(signatures).to_arrow())

    rows = vectors.drop("first_id")
    with_signatures = save(
        rows.mapInArrow(add_signatures, f"{rows.schema.toDDL()}, nearest array<int>"),
        "permutations",
    )
    postings = with_signatures.withColumn(
        "pivot", explode(F.slice("nearest", 1, index.posted))
    )
    return postings.withColumn(
        "group", size("embedding").cast("long") * len(index.pivots) + col("pivot")
    )


def _candidate_mask(
    left: pa.Table, right: pa.Table, n_postings: int, min_shared: int
) -> np.ndarray:
    """Return a mask of the pairs that share at least ``min_shared`` pivots.

    A pair that appears on several posting lists is a candidate only on the one with the lowest pivot index.
    """
    signatures = [
        side["nearest"].combine_chunks().flatten().to_numpy().reshape(len(side), -1)
        for side in (left, right)
    ]
    indexed_pivots = [Lists.of_rows(side[:, :n_postings]) for side in signatures]
    shares_earlier_list = (
        intersection_sizes(
            *(
                side.where(side.values < left["pivot"][0].as_py())
                for side in indexed_pivots
            )
        )
        > 0
    )
    return ~shares_earlier_list & (
        intersection_sizes(*map(Lists.of_rows, signatures)) >= min_shared
    )


def _verify_candidates(
    left: pa.Table, right: pa.Table, is_candidate: np.ndarray, min_cosine: float
) -> np.ndarray:
    dim = len(left["embedding"][0])
    left_vectors, right_vectors = (
        _to_unit_matrix(side["embedding"].combine_chunks(), dim)
        for side in (left, right)
    )
    pairs = np.argwhere(is_candidate)
    batch_size = max(_MATRIX_CELLS // dim, 1)
    is_linked = np.zeros_like(is_candidate)
    for start in range(0, len(pairs), batch_size):
        rows, columns = pairs[start : start + batch_size].T
        is_linked[rows, columns] = (
            np.einsum("ij,ij->i", left_vectors[rows], right_vectors[columns])
            >= min_cosine
        )
    return is_linked
