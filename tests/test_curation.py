import re

import pytest

from gondola.curation import known_terms, labels, queries, sql, variants
from gondola.sources import snapshot
from gondola.sources.lakehouse import CLASSIFIED, SILVER
from tests import plain
from tests.support import (
    assert_matches_sql,
    make_dataframe,
    sort_rows,
    get_physical_plan,
    rows_of,
    read_snapshot_rows,
    write_snapshot,
)


def test_consensus_labels_shuffles_once_before_explode(spark, sample):
    consensus_df = queries.consensus_labels(spark, sample)
    consensus_df.collect()
    final_plan = get_physical_plan(consensus_df).partition("Initial Plan")[0]
    assert re.findall(r"\b(Exchange|Generate|Sort|HashAggregate)\b", final_plan) == [
        "Sort",
        "Generate",
        "Exchange",
    ]


def test_majority_vote_counts_duplicates_and_breaks_ties_by_smallest_non_null_value(
    spark,
):
    rows = [
        ("a", "z", "é", None),
        ("a", "z", "é", None),
        ("a", "b", "Z", None),
        ("a", None, "Z", "1kg"),
    ]
    rows += [
        (None, ""),
        (None, "x"),
        ("", None),
        ("agreed", "x"),
        ("agreed", "x"),
        ("agreed", None),
    ]
    assert rows_of(labels.majority_labels(make_dataframe(spark, rows, CLASSIFIED))) == [
        (None, "", None, None, None, None, None, 2, True),
        ("", None, None, None, None, None, None, 1, False),
        ("a", "z", "Z", "1kg", None, None, None, 4, True),
        ("agreed", "x", None, None, None, None, None, 3, False),
    ]
    assert rows_of(labels.majority_labels(make_dataframe(spark, [], CLASSIFIED))) == []


@pytest.mark.parametrize("hot_item", ["hot", None])
def test_skewed_item_votes_are_partitioned_by_value(spark, tmp_path, hot_item):
    rows = [
        ("hot" if n % 2 else f"item {n % 500}", f"nome {n % 9001}", f"marca {n % 7}")
        for n in range(40_000)
    ]
    sf_dir = write_snapshot(tmp_path, products_classified=rows)
    consensus_df = labels.majority_labels(
        snapshot.read(spark, sf_dir, CLASSIFIED).replace("hot", hot_item, "item")
    )
    assert re.search(
        r"Exchange hashpartitioning\(item#\d+, attribute#\d+, value#",
        get_physical_plan(consensus_df),
    )
    assert_matches_sql(consensus_df.fillna("hot", "item"), sf_dir, sql.MAJORITY_LABELS)


def test_nearest_items_match_brute_force_search(spark, sf_dir):
    classified = read_snapshot_rows(sf_dir, CLASSIFIED)
    tokens_by_item = {
        row["item"]: set(plain.normalize_text(row["item"]).split())
        for row in classified
    }
    expected = []
    for product in plain.pending_products(
        read_snapshot_rows(sf_dir, SILVER), classified
    ):
        tokens = set(plain.normalize_text(product).split())
        neg_similarity, item = min(
            (-plain.jaccard(tokens, other), item)
            for item, other in tokens_by_item.items()
        )
        if -neg_similarity >= 0.7:
            expected.append((product, item, -neg_similarity))
    assert (
        rows_of(queries.nearest_classified_item(spark, sf_dir))
        == sort_rows(expected)
        != []
    )


def test_variant_groups_are_transitive_across_both_edge_types(spark):
    rows = [
        (spelling, f"nome {(i + offset) % 1000}", "marca", "1kg")
        for i in range(40)
        for offset, spelling in enumerate((f"item {i}", f"ITEM {i}!"))
    ]
    singletons = [
        ("?", "nome 3", "marca", "-"),
        ("!", "nome 3", "marca", None),
        ("apart", "nome", "3 marca", "1kg"),
    ]
    expected = [(row[0], "ITEM 0!", 80) for row in rows] + [
        (row[0], row[0], 1) for row in singletons
    ]
    assert rows_of(
        variants.variant_groups(make_dataframe(spark, rows + singletons, CLASSIFIED))
    ) == sort_rows(expected)


def test_known_terms_match_whole_words_anywhere_in_a_long_text(spark):
    base_by_brand = {"Sol": "Leite de Coco", "Lua": "LEITE", "Vale Sol": "Coco"}
    classified = [
        {"marca": brand, "produto_base": base} for brand, base in base_by_brand.items()
    ]
    expected = [
        ("Leite de Coco Lua ou Sol", "lua", "leite"),
        ("Solar Leiteira", None, None),
        ("coco " + "x " * 5000 + "Lua vale-SÓL leite", "vale sol", "coco"),
    ]
    terms_df = known_terms.known_terms(make_dataframe(spark, classified, CLASSIFIED))
    products_df = make_dataframe(spark, [row[:1] for row in expected], SILVER)
    assert rows_of(known_terms.match_known_terms(products_df, terms_df)) == expected


def test_long_terms_match_in_long_texts_without_generating_all_ngrams(spark):
    def make_phrase(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    # Generating the n-grams for all these lengths would produce about 100 GB.
    near_misses = [
        make_phrase(5, stop).replace(" w20 ", " x ") for stop in range(4000, 8000, 100)
    ]
    classified = [
        {"marca": brand, "produto_base": make_phrase(9, 18)}
        for brand in [make_phrase(70, 3000), *near_misses]
    ]
    terms_df = known_terms.known_terms(make_dataframe(spark, classified, CLASSIFIED))
    matched_df = known_terms.match_known_terms(
        make_dataframe(spark, [(make_phrase(0, 80_000),)], SILVER), terms_df
    )
    assert rows_of(matched_df.drop("product")) == [
        (make_phrase(70, 3000), make_phrase(9, 18))
    ]
