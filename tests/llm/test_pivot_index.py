import math

import numpy as np
import pytest

from gondola.llm import queries
from gondola.llm.pivot_index import find_near_duplicate_vectors
from tests.llm.corpus import passthrough_columns_unchanged, documents
from tests.support import sort_rows, rows_of, read_snapshot_rows

COLUMNS = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_link_counts(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95).sum(axis=1) - 1


@pytest.mark.parametrize("lean", [0, 1.5], ids=["all directions", "one cone"])
def test_high_recall_and_no_false_positives_near_threshold(spark, lean):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(1200, 64)) + lean)
    noise = rng.normal(size=(1200, 64))
    orthogonal = l2_normalize(
        noise - originals * (originals * noise).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.945, 0.96, size=(1200, 1))
    vectors = np.vstack(
        (originals, cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)
    )
    result = find_near_duplicate_vectors(
        documents(spark, enumerate(vectors.tolist()), columns=COLUMNS)
    )
    link_counts = np.array(rows_of(result.select("vec_id", "n_links")))[:, 1]
    assert (link_counts <= brute_force_link_counts(vectors)).all()
    assert link_counts.sum() >= 0.95 * brute_force_link_counts(vectors).sum()


def test_finds_all_links_in_dense_cluster_with_one_third_of_rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3600, 32))
    vectors[:1200] = vectors[0] + 0.05 * vectors[:1200]
    result = find_near_duplicate_vectors(
        documents(spark, enumerate(vectors.tolist()), columns=COLUMNS), max_pivots=100
    )
    expected = [(n, 1199, 0) if n < 1200 else (n, 0, n) for n in range(3600)]
    assert rows_of(result.select("vec_id", "n_links", "component_id")) == expected


def test_links_duplicates_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    similar_rows = [
        (23, [1.0, 2.0]),
        (23, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (None, [1.0, 2.1]),
    ]
    singleton_rows = [
        *enumerate(invalid_vectors),
        (30, [-1.0, -2.0]),
        (31, [1.0, 2.0, 0.0]),
    ]
    higher_dim_rows = [(40, [0.0, 0.0, 5.0]), (41, [0.0, 0.0, 6.0])]
    result = find_near_duplicate_vectors(
        documents(
            spark,
            similar_rows + singleton_rows + higher_dim_rows,
            "kept",
            columns=COLUMNS,
        )
    )
    expected = (
        [(n, 4, 21) for n, _ in similar_rows]
        + [(n, 0, n) for n, _ in singleton_rows]
        + [(40, 1, 40), (41, 1, 40)]
    )
    assert rows_of(
        result.select(
            "vec_id", "n_links", "component_id", "kept", passthrough_columns_unchanged()
        )
    ) == sort_rows((*row, row[0] == row[2], True) for row in expected)


def test_query_link_counts_match_brute_force_on_sample(spark, sample):
    rows = sorted(
        read_snapshot_rows(sample, "embeddings"), key=lambda row: row["vec_id"]
    )
    link_counts = brute_force_link_counts(np.array([row["embedding"] for row in rows]))
    expected = [(row["vec_id"], count) for row, count in zip(rows, link_counts)]
    assert (
        rows_of(queries.embedding_classes(spark, sample).select("vec_id", "n_links"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(find_near_duplicate_vectors(documents(spark, [], columns=COLUMNS)))
        == []
    )
