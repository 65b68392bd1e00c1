import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from gondola.llm import jaccard_join, queries, sql
from gondola.llm.arrays import Lists, intersection_sizes, token_hashes
from gondola.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from gondola.llm.links import compare_in_tiles, assign_components
from tests.llm.corpus import (
    passthrough_columns_unchanged,
    brute_force_components,
    documents,
    apply_random_edits,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_matches_sql, make_dataframe, sort_rows, rows_of


def reference_shingles(text, width):
    words = words_of(ascii_lower(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def make_near_duplicate_rows():
    rng = random.Random(1)
    originals = [
        generate_text(rng, size)
        for size in (4, 7, 12, 20, 30, 50, 80, 120, 200, 30_000)
    ]
    texts = [
        apply_random_edits(rng, text, n_edits)
        for text in originals
        for n_edits in (0, 0, 1, 1, 2, 3, 6)
    ]
    edit_chain = [generate_text(rng, 100)]
    while len(edit_chain) < 40:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    # Prefixes of one text, which include pairs exactly at and just below the similarity threshold.
    prefixes = [" ".join(f"w{i}" for i in range(size)) for size in range(1, 26)]
    with_footer = [f"{generate_text(rng, size)} {originals[6]}" for size in range(20)]
    return with_edge_case_rows(
        [
            *texts,
            *edit_chain,
            *prefixes,
            *with_footer,
            originals[5].upper(),
            "a b " * 500,
            "b a " * 9,
        ]
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(2, 50, 3)],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(spark, similarity):
    rows = make_near_duplicate_rows()
    shingle_sets = [reference_shingles(text, similarity.width) for _, text, _ in rows]

    def are_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    components = brute_force_components([row[0] for row in rows], are_similar)
    expected = [
        (row[0], len(shingles), *assignment, True)
        for row, shingles, assignment in zip(rows, shingle_sets, components)
    ]
    result = find_near_duplicate_components(
        documents(spark, rows, "n_links"), similarity
    )
    assert rows_of(
        result.select(
            "doc_id",
            "n_shingles",
            "component_id",
            "n_links",
            passthrough_columns_unchanged(),
        )
    ) == sort_rows(expected)


def test_large_near_duplicate_cluster_forms_one_fully_connected_component(spark):
    text = generate_text(random.Random(2), 60)
    docs = spark.range(1500).select(
        col("id").alias("doc_id"), concat(lit(f"{text} n"), "id").alias("text")
    )
    assert rows_of(
        find_near_duplicate_components(docs).groupBy("component_id", "n_links").count()
    ) == [(0, 1499, 1500)]


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.jaccard_classes(spark, sample), sample, sql.SHINGLE_CLASSES
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text, other_text = (generate_text(random.Random(seed), 50) for seed in (3, 4))
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (None, other_text),
        (8, None),
        (9, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df.select("doc_id", "text")) == [
        (None, other_text),
        (2, f"{text} more"),
        (8, None),
        (9, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(documents(spark, [])).count() == 0


def test_prefix_extension_stops_before_long_posting_list(spark):
    rare_entries = [(level, 1) for level in (1, 1, 2, 3)]
    entries_by_set = {
        1: [*rare_entries, (4, 1)],
        2: [*rare_entries, (4, 1_000_000)],
        3: [(1, 1), (4, 1)],
    }
    rows = [
        (set_id, 4, shingle, *entry)
        for set_id, entries in entries_by_set.items()
        for shingle, entry in enumerate(entries)
    ]
    postings = make_dataframe(
        spark,
        rows,
        "set long, most_matches long, shingle long, level long, others long",
    )
    plans = jaccard_join._plan_probes(postings, SimilarityConfig(max_matches=4))
    assert rows_of(plans.select("set", "matches")) == [(1, 4), (2, 3)]


def test_tile_shingles_each_text_once_and_only_if_it_passes_size_filter(monkeypatch):
    sizes = [8, 10, 13, 40]
    texts = [" ".join(f"w{i}" for i in range(size)) for size in sizes]
    keys = [bytes([size]) for size in sizes]
    tile = pa.table(
        {
            "key": keys,
            "text": texts,
            "n_shingles": sizes,
            "matches": [1] * 4,
            "lives": [True] * 4,
        }
    )
    shingled_texts = []
    original_shingle_sets = jaccard_join._shingle_sets

    def shingle_sets_spy(batch, *args):
        shingled_texts.extend(batch.to_pylist())
        return original_shingle_sets(batch, *args)

    monkeypatch.setattr(jaccard_join, "_shingle_sets", shingle_sets_spy)
    is_linked = jaccard_join._find_similar_pairs(
        tile, tile, ~np.tri(4, dtype=bool), SimilarityConfig(1, 80), None
    )
    assert np.argwhere(is_linked).tolist() == [[0, 1]]
    assert shingled_texts == texts[:2]


def test_tiles_are_bounded_cover_each_pair_once_and_connect_long_chain(spark):
    def are_adjacent(left, right, is_candidate):
        assert len(left) < 100 and len(right) < 100
        return is_candidate & (
            abs(left["first_id"].to_numpy()[:, None] - right["first_id"].to_numpy())
            == 1
        )

    items = spark.range(300).selectExpr(
        "unhex(md5(string(id))) key", "id first_id", "1L copies", "0L group"
    )
    components = assign_components(
        items, compare_in_tiles(items, lit(1), 50, are_adjacent)
    )
    assert rows_of(components.groupBy("component_id", "n_links").count()) == [
        (0, 1, 2),
        (0, 2, 298),
    ]


@given(st.lists(st.none() | st.text("aAbé \n\0", max_size=40), min_size=1, max_size=6))
@settings(deadline=None, database=None, derandomize=True)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes = token_hashes(pa.array(["cut off", *texts], pa.string())[1:])
    words = [words_of(ascii_lower(text)) for text in texts]
    assert hashes.sizes().tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_intersection_sizes_are_independent_of_matrix_size():
    rng = random.Random(5)
    sets = [rng.sample(range(60), rng.randrange(30)) for _ in range(12)]
    lists = Lists.of([np.array(values, np.int64) for values in sets])
    expected = [[len(set(left) & set(right)) for right in sets] for left in sets]
    assert (
        intersection_sizes(lists, lists, cells=30).tolist()
        == intersection_sizes(lists, lists).tolist()
        == expected
    )
