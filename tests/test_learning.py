import random
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col

from gondola.learning import ballots, queries
from gondola.learning.brands import BrandTagger, brand_examples
from gondola.learning.examples import select_unanimous_labels
from gondola.learning.naive_bayes import CategoryModel, EdibilityModel
from gondola.learning.substitutes import cluster_substitutes
from gondola.learning.suspects import suspect_labels
from gondola.learning.term_votes import TermVotes
from gondola.sources import snapshot
from gondola.sources.lakehouse import CLASSIFIED, SILVER
from gondola.sources.schemas import CATEGORIES, EDIBILITY
from tests import plain
from tests.support import (
    make_dataframe,
    sort_rows,
    get_physical_plan,
    rows_of,
    read_snapshot_rows,
)

LEARNING_TARGETS = {
    queries.learn_category: ("categoria", CATEGORIES),
    queries.learn_edible_score: ("comestivel", EDIBILITY),
    queries.learn_base_product: ("produto_base", None),
    queries.learn_brand_extraction: ("marca", None),
}


def get_reference_examples(sf_dir, column, allowed_labels=None):
    labels_by_item = defaultdict(set)
    for row in read_snapshot_rows(sf_dir, CLASSIFIED):
        label = row[column]
        if (
            label is not None
            and label in (allowed_labels or [label])
            and (column, label) != ("marca", "")
        ):
            labels_by_item[row["item"]].add(label)
    examples = {
        item: labels.pop()
        for item, labels in labels_by_item.items()
        if len(labels) == 1
    }
    return {
        item: label
        for item, label in examples.items()
        if column != "marca" or label in item
    }


def held_out(predictions_df):
    return [
        (label, predicted)
        for _, split, label, predicted in rows_of(predictions_df)
        if split == "test"
    ]


@pytest.mark.parametrize("query", LEARNING_TARGETS, ids=lambda query: query.__name__)
def test_every_held_out_and_pending_text_gets_a_well_formed_prediction(
    spark, sf_dir, query
):
    column, allowed_labels = LEARNING_TARGETS[query]
    examples = get_reference_examples(sf_dir, column, allowed_labels)
    test_items = {
        item
        for item, label in examples.items()
        if plain.md5(label.lower() if column == "marca" else item) < "3"
    }
    pending = plain.pending_products(
        read_snapshot_rows(sf_dir, SILVER), read_snapshot_rows(sf_dir, CLASSIFIED)
    )
    rows = rows_of(query(spark, sf_dir))
    expected = [(item, "test", examples[item]) for item in test_items] + [
        (product, "pending", None) for product in pending
    ]
    assert [row[:3] for row in rows] == sort_rows(expected)
    train_labels = {label for item, label in examples.items() if item not in test_items}
    is_well_formed = {
        "categoria": lambda item, predicted: predicted in CATEGORIES,
        "comestivel": lambda item, predicted: 0 <= predicted <= 1,
        "produto_base": lambda item, predicted: predicted in (train_labels or [None]),
        "marca": lambda item, predicted: predicted is None
        or (predicted and predicted in item),
    }[column]
    assert all(is_well_formed(item, predicted) for item, _, _, predicted in rows)


@pytest.mark.parametrize(
    "query, accuracy",
    [
        (queries.learn_category, 0.95),
        (queries.learn_base_product, 0.9),
        (queries.learn_brand_extraction, 0.9),
    ],
    ids=["category", "base product", "brand"],
)
def test_held_out_accuracy(spark, sample, query, accuracy):
    assert (
        mean(label == predicted for label, predicted in held_out(query(spark, sample)))
        >= accuracy
    )


def test_edible_scores_have_high_auc_and_are_calibrated(spark, sample):
    predictions = held_out(queries.learn_edible_score(spark, sample))
    positive_scores, negative_scores = (
        [score for label, score in predictions if label == target]
        for target in EDIBILITY
    )
    assert mean(pos > neg for pos in positive_scores for neg in negative_scores) >= 0.95
    assert mean(score for _, score in predictions) == pytest.approx(
        len(positive_scores) / len(predictions), abs=0.03
    )
    assert mean(((label == "SIM") - score) ** 2 for label, score in predictions) < 0.04


@pytest.mark.parametrize(
    "model, column",
    [
        (CategoryModel, "categoria"),
        (EdibilityModel, "comestivel"),
        (TermVotes, "produto_base"),
        (BrandTagger, "marca"),
    ],
)
def test_saved_model_matches_model_retrained_with_different_partitioning(
    spark, sample, tmp_path, model, column
):
    has_valid_labels = col("categoria").isin(*CATEGORIES) & col("comestivel").isin(
        *EDIBILITY
    )
    classified_df = snapshot.read(spark, sample, CLASSIFIED).where(has_valid_labels)
    examples_df = (
        brand_examples(classified_df)
        if model is BrandTagger
        else select_unanimous_labels(classified_df, col(column))
    )
    texts_df = snapshot.read(spark, sample, SILVER).toDF("item").dropna()
    model.train(examples_df.repartition(3), str(tmp_path / "saved"))
    retrained = model.train(examples_df.repartition(5), str(tmp_path / "other"))
    assert rows_of(
        model.load(spark, str(tmp_path / "saved")).predict(texts_df)
    ) == rows_of(retrained.predict(texts_df))


def test_flags_injected_label_errors_with_few_false_positives(spark, sample):
    category_by_item = get_reference_examples(sample, "categoria", CATEGORIES)
    mislabelled = set(random.Random(10).sample(sorted(category_by_item), 60))
    rows = [
        {
            "item": item,
            "categoria": CATEGORIES[CATEGORIES.index(category) - (item in mislabelled)],
        }
        for item, category in category_by_item.items()
    ]
    flagged = rows_of(suspect_labels(make_dataframe(spark, rows, CLASSIFIED)))
    assert [row[0] for row in flagged] == list(range(1, len(flagged) + 1))
    assert [row[-1] for row in flagged] == sorted(
        (row[-1] for row in flagged), reverse=True
    )
    corrected = {
        item
        for _, item, _, _, suggested, _ in flagged
        if suggested == category_by_item[item]
    }
    assert len(corrected & mislabelled) >= 0.8 * len(mislabelled)
    assert len(flagged) - len(corrected) < 0.03 * len(rows)


def test_suspect_label_ranking_handles_edge_cases(spark, awkward):
    items = {row["item"] for row in read_snapshot_rows(awkward, CLASSIFIED)}
    for _, item, _, label, suggested, score in rows_of(
        queries.flag_suspect_labels(spark, awkward)
    ):
        assert item in items and label != suggested and 0.5 <= score <= 1


def test_every_product_is_in_one_cluster_of_the_reported_size(spark, sf_dir):
    rows = rows_of(queries.cluster_substitute_products(spark, sf_dir))
    assert [row[0] for row in rows] == sorted(
        {row["product"] for row in read_snapshot_rows(sf_dir, SILVER)} - {None}
    )
    cluster_sizes = Counter(cluster for _, cluster, _ in rows)
    assert all(
        size == (cluster_sizes[cluster] if cluster else 1) for _, cluster, size in rows
    )


def test_clusters_have_high_pairwise_precision_and_recall_against_base_products(
    spark, sample
):
    def count_pairs(counts):
        return sum(count * (count - 1) for count in counts.values())

    base_by_product = get_reference_examples(sample, "produto_base")
    assignments = [
        (cluster or product, plain.normalize_text(base_by_product[product]))
        for product, cluster, _ in rows_of(
            queries.cluster_substitute_products(spark, sample)
        )
        if product in base_by_product
    ]
    true_positives = count_pairs(Counter(assignments))
    assert (
        true_positives / count_pairs(Counter(cluster for cluster, _ in assignments))
        >= 0.85
    )
    assert (
        true_positives / count_pairs(Counter(base for _, base in assignments)) >= 0.65
    )


def test_clusters_span_brands_and_flavours(spark):
    brands = ["Sol", "Lua", "Mar", "Rio", "Ceu", "Luz"]
    cluster_by_name = {
        "Suco": "suco",
        "Iogurte": "iogurte",
        "Água Mineral": "agua mineral",
        "Água Sanitária": "agua sanitaria",
    }
    expected = {
        f"{name} {brand} {flavour}": cluster
        for name, cluster in cluster_by_name.items()
        for brand in brands
        for flavour in ("Uva", "Coco")
    }
    expected |= {f"Sol {name} 1L": cluster for name, cluster in cluster_by_name.items()}
    expected |= {
        "Iogu. Lua Uva": "iogurte",
        "Iogrte Mar": "iogurte",
        "Vassoura": None,
        "": None,
    }
    clusters_df = cluster_substitutes(make_dataframe(spark, zip(expected), SILVER))
    assert dict(rows_of(clusters_df.drop("cluster_size"))) == expected


def test_label_ranked_fourth_for_each_term_still_accumulates_votes(spark, tmp_path):
    words = ["alfa", "beta", "gama", "zeta"]
    examples = [
        (word, f"{word} {rank}")
        for word in words
        for rank in range(3)
        for _ in range(5)
    ]
    examples += [(word, "everywhere") for word in words for _ in range(4)]
    model = TermVotes.train(
        make_dataframe(spark, examples, "item string, label string"),
        str(tmp_path / "model"),
    )
    texts_df = make_dataframe(
        spark, [(f"new {' '.join(words)}",), ("unknown",)], "item string"
    )
    assert rows_of(model.predict(texts_df).select("predicted")) == [("everywhere",)] * 2


def test_predict_scales_partitions_with_input_and_aggregates_votes_locally(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(ballots, "_MENTIONS_PER_TASK", 40)
    examples_df = make_dataframe(
        spark, [("suco", "Suco"), ("sabão", "Sabão")], "item string, label string"
    )
    model = TermVotes.train(examples_df, str(tmp_path / "model"))
    predictions_df = model.predict(
        make_dataframe(spark, [("suco",), ("novo",)] * 65 + [(None,)], "item string")
    )
    assert re.search(
        r"Exchange hashpartitioning\(text_id#\d+L, 13\)",
        get_physical_plan(predictions_df),
    )
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*label", get_physical_plan(predictions_df)
    )
    assert Counter(rows_of(predictions_df)) == {
        ("suco", "Suco"): 65,
        ("novo", "Sabão"): 65,
        (None, None): 1,
    }


def test_long_product_type_matches_with_one_character_missing(spark):
    product_type = "".join(random.Random(1).choices("abcdefgh", k=80))
    products = [f"{product_type} {brand}" for brand in ("sol", "lua", "mar")] + [
        f"{product_type[:40]}{product_type[41:]} rio"
    ]
    assert (
        rows_of(
            cluster_substitutes(make_dataframe(spark, zip(products), SILVER)).select(
                "cluster"
            )
        )
        == [(product_type,)] * 4
    )
