"""The spam, toxic text and addresses in these tests are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from gondola.llm import queries
from gondola.llm.frames import save
from tests.llm.corpus import COLUMNS, EDGE_CASE_TEXTS, generate_text
from tests.support import make_arrow_table, sample_data_dir, get_physical_plan, rows_of


def write_corpus(data_dir, docs, labels):
    pq.write_table(
        make_arrow_table(docs, f"{COLUMNS}, size string, kept string"),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int, toxic int"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    suffixes = ["", "", " write to ann@example.org", " you idiot", " $$$ !!!" * 20]
    texts = [generate_text(rng, 60) + suffixes[doc_id % 5] for doc_id in range(300)]
    labels = [
        (doc_id, int(doc_id % 5 != 4), int(doc_id % 5 == 3)) for doc_id in range(200)
    ]
    texts += [
        texts[0],
        f"{texts[1]} again",
        generate_text(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, ["a", "b", None][n % 3], None, len(text or ""), "x", "x")
        for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, [*rows, rows[5], (None, None)], labels)

    docs = queries.read(spark, data_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = save(stage(spark, docs, data_dir), name)
        stage_outputs.append(docs)
    assert all(
        tuple(df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        for df in stage_outputs[:-1]
    )
    filtered, deduplicated, masked, mixed = (
        rows_of(df.where("doc_id < 303").select("doc_id", "text"))
        for df in stage_outputs[:-1]
    )

    assert filtered == sorted(
        [
            (5, texts[5]),
            *((n, text) for n, text in enumerate(texts[:303]) if n >= 300 or n % 5 < 3),
        ]
    )
    assert deduplicated == sorted({row for row in filtered if row[0] not in (300, 301)})
    assert masked == [
        (n, text.replace("ann@example.org", "[EMAIL]")) for n, text in deduplicated
    ]
    assert stage_outputs[2].where("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(masked) and max(Counter(mixed).values()) == 3
    assert rows_of(stage_outputs[4].select("doc_id")) == rows_of(
        stage_outputs[3].select("doc_id")
    )
    assert (
        stage_outputs[4].where("n_tokens != size(token_ids) OR n_tokens = 0").isEmpty()
    )


def test_tokenized_output_preserves_mix_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    rng = random.Random(2)
    target_shares = {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}
    data_dir = write_corpus(
        tmp_path, [(n, generate_text(rng, 2048), "abc"[n // 32]) for n in range(96)], []
    )
    source_counts = Counter()
    for row in corpus_pipeline.run(spark, data_dir).select("source").collect():
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[name] - share * source_counts.total()) < 2.5
            for name, share in target_shares.items()
        )
    assert source_counts == {"a": 60, "b": 24, "c": 12}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []


@pytest.mark.parametrize(
    "query",
    [queries.personal_data_spans, queries.line_frequency_rules, queries.source_mix],
)
def test_expression_only_operators_use_no_python_udfs_or_cross_joins(
    spark, monkeypatch, query
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(get_physical_plan(query(spark, sample_data_dir("sf0.001"))))
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", "\n".join(plans)
    )
