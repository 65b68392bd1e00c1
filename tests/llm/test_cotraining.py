"""The spam and toxic text in these tests is synthetic."""

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from gondola.llm import queries
from gondola.llm.cotraining import TrainingConfig, train_quality_model
from tests.llm.corpus import (
    passthrough_columns_unchanged,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import make_dataframe, sort_rows, rows_of

LABEL_COLUMNS = "doc_id long, quality int, toxic int"


def test_predicts_held_out_labels(spark, sample):
    docs, labels = (
        queries.read(spark, sample, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.where("doc_id % 3 != 0"))
    scored_df = model.score(docs).join(labels.where("doc_id % 3 = 0"), "doc_id")
    accuracy_exprs = (
        avg((F.round(f"{name}_score") == col(name)).cast("int"))
        for name in ("quality", "toxic")
    )
    assert min(scored_df.agg(*accuracy_exprs).first()) > 0.92
    assert min(model.pseudo_labels.values()) > 0


def test_detects_held_out_toxicity_in_every_language_despite_rare_word_forms(spark):
    rng = random.Random(3)
    stems = {"de": "dummkopf", "es": "tontaco", "fr": "crétin"}

    def make_row(doc_id):
        lang = [*stems, "en", "en"][doc_id % 5]
        is_toxic = doc_id // 5 % 6 == 0
        insult = (
            stems[lang] + "".join(rng.choices("aeinrst", k=4))
            if lang in stems
            else "idiot"
        )
        return (
            doc_id,
            f"{generate_text(rng, 40)} {insult if is_toxic else generate_text(rng, 1)}",
            "forum",
            lang,
            int(is_toxic),
        )

    docs = make_dataframe(
        spark,
        map(make_row, range(900)),
        "doc_id long, text string, source string, lang string, toxic int",
    )
    labels = docs.where("doc_id < 450").select(
        "doc_id", lit(1).alias("quality"), "toxic"
    )
    held_out_df = train_quality_model(docs, labels).score(docs).where("doc_id >= 450")
    positive_rates = rows_of(
        held_out_df.groupBy("toxic", "lang").agg(
            avg((col("toxic_score") > 0.5).cast("int"))
        )
    )
    recall = {lang: rate for toxic, lang, rate in positive_rates if toxic}
    assert len(recall) == 4 and min(recall.values()) > 0.9, recall
    assert max(rate for toxic, _, rate in positive_rates if not toxic) < 0.02


def test_metadata_view_learns_unlabelled_sources_from_content_view_pseudo_labels(spark):
    rng = random.Random(1)

    def make_text(is_spam):
        return f"{generate_text(rng, 40)} {'casino jackpot' if is_spam else 'garden kitchen'}"

    rows = [(n, make_text(n % 2), "labelled") for n in range(200)]
    rows += [
        (n, make_text(n % 2), "farm" if n % 2 else "press") for n in range(200, 800)
    ]
    labels = make_dataframe(
        spark, [(n, 1 - n % 2, 0) for n in range(200)], LABEL_COLUMNS
    )
    text = generate_text(rng, 42)
    neutral_docs = documents(spark, [(1, text, "farm"), (2, text, "press")])

    def compute_score_gap(exchanges):
        model = train_quality_model(
            documents(spark, rows), labels, TrainingConfig(exchanges=exchanges)
        )
        (_, farm_score), (_, press_score) = rows_of(
            model.score(neutral_docs).select("doc_id", "quality_score")
        )
        return press_score - farm_score

    assert compute_score_gap(0) == pytest.approx(0, abs=1e-6)
    assert compute_score_gap(2) > 0.3


def test_handles_edge_case_rows_and_labels_with_capped_training_sample(spark):
    rng = random.Random(2)
    suffixes = ["", "", "", " you idiot", " $$$ !!!" * 20]
    rows = with_edge_case_rows(
        [
            *(generate_text(rng, 40) + suffixes[n // 5 % 5] for n in range(600)),
            generate_text(rng, 100_000),
        ]
    )
    labels = [
        (doc_id, int("$" not in text), int("idiot" in text))
        for doc_id, text, _ in rows[:500]
    ]
    labels += [
        labels[0],
        (rows[1][0], 0, None),
        (rows[550][0], None, None),
        (None, 0, 1),
        (10**9, 0, 1),
    ]
    docs = documents(spark, rows, "kept", "quality", "categories")
    model = train_quality_model(
        docs,
        make_dataframe(spark, labels, LABEL_COLUMNS),
        TrainingConfig(max_labelled=200, exchanges=1),
    )
    scored_rows = rows_of(
        model.score(docs).select(
            "doc_id",
            "text",
            passthrough_columns_unchanged(),
            "kept",
            "quality_score",
            "toxic_score",
        )
    )
    assert [row[:3] for row in scored_rows] == sort_rows(
        (doc_id, text, True) for doc_id, text, _ in rows
    )
    assert all(0 <= score <= 1 for row in scored_rows for score in row[4:])
    kept_by_text = {text: kept for _, text, _, kept, _, _ in scored_rows}
    assert all(
        kept_by_text[text] == ("$" not in text and "idiot" not in text)
        for _, text, _ in rows[:601]
    )


def test_peak_driver_memory_during_training_is_below_labelled_text_size(spark):
    rng = random.Random(4)
    filler = generate_text(rng, 6000)
    rows = [(n, f"{filler} {n} {'casino' if n % 2 else 'garden'}") for n in range(300)]
    docs = documents(spark, rows)
    labels = make_dataframe(
        spark, [(n, 1 - n % 2, 0) for n in range(250)], LABEL_COLUMNS
    )
    tracemalloc.start()
    model = train_quality_model(docs, labels, TrainingConfig(exchanges=1))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 250 * len(filler)
    assert rows_of(model.score(docs).select("doc_id", "kept")) == [
        (n, n % 2 == 0) for n in range(300)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["no rows", "no labels"]
)
def test_keeps_all_documents_when_there_are_no_labels(spark, rows):
    docs = documents(spark, rows)
    model = train_quality_model(docs, make_dataframe(spark, [], LABEL_COLUMNS))
    assert rows_of(model.score(docs).select("kept")) == [(True,)] * len(rows)
