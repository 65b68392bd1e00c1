import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from gondola.llm import keyed_sums, queries
from gondola.llm.lm_scoring import score_texts
from tests.llm.corpus import (
    documents,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows, rows_of, read_snapshot_rows

BOUNDARY_SYMBOL = 255


def context_symbol_pairs(text, order):
    symbols = (*[BOUNDARY_SYMBOL] * order, *(text or "").encode(), BOUNDARY_SYMBOL)
    return [(symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))]


def train_reference_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for context, symbol in context_symbol_pairs(text, order):
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += 1
    return trie


def reference_probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        counts = {
            candidate: n
            for candidate, n in trie.get(context[backoff:], {}).items()
            if candidate not in excluded
        }
        denominator = sum(counts.values()) + len(counts)
        if symbol in counts:
            return escape_prob * counts[symbol] / denominator
        if counts:
            escape_prob *= len(counts) / denominator
            excluded |= set(counts)
    return escape_prob / (BOUNDARY_SYMBOL + 1 - len(excluded))


def reference_baseline_scores(texts, train_texts):
    def tokenize(text):
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, texts):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


def test_reference_probabilities_sum_to_one():
    trie = train_reference_trie(["abracadabra", "cadabra"], 2)
    for context in (
        tuple(b"ab"),
        tuple(b"za"),
        tuple(b"zz"),
        (BOUNDARY_SYMBOL, BOUNDARY_SYMBOL),
    ):
        assert sum(
            reference_probability(trie, context, symbol)
            for symbol in range(BOUNDARY_SYMBOL + 1)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_keys", [(1, 0), (5, 300)])
def test_scores_match_reference_model_regardless_of_broadcast_size(
    spark, monkeypatch, order, broadcast_keys
):
    monkeypatch.setattr(keyed_sums, "_TALLY_ENTRIES", 500)
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [
            generate_text(rng, 15_000),
            *(generate_text(rng, 30) for _ in range(40)),
            "QUITE unseen",
            "Bade BADE",
        ]
    )
    held_out_mask = [doc_id is None or doc_id % 4 == 0 for doc_id, _, _ in rows]
    train_texts = [
        row[1] for row, is_held_out in zip(rows, held_out_mask) if not is_held_out
    ]
    trie = train_reference_trie(train_texts, order)
    expected = [
        (
            row[0],
            is_held_out,
            *baseline,
            sum(
                math.log10(reference_probability(trie, *pair))
                for pair in context_symbol_pairs(row[1], order)
            ),
        )
        for row, is_held_out, baseline in zip(
            rows,
            held_out_mask,
            reference_baseline_scores([row[1] for row in rows], train_texts),
        )
    ]
    docs = documents(spark, rows, "score", "held_out")
    scores = score_texts(
        docs, col("doc_id") % 4 != 0, order=order, broadcast_keys=broadcast_keys
    )
    assert_same_rows(rows_of(scores.drop("bits_per_symbol")), expected)


def test_model_outperforms_zlib_on_held_out_sample_texts(spark, sample):
    docs = sorted(
        read_snapshot_rows(sample, "documents"), key=lambda doc: doc["doc_id"]
    )
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in docs]
    texts = [doc["text"] for doc in docs]
    baselines = reference_baseline_scores(
        texts,
        [text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out],
    )
    rows = rows_of(queries.partial_match_scores(spark, sample))
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (doc["doc_id"], is_held_out, *baseline)
            for doc, is_held_out, baseline in zip(docs, held_out_mask, baselines)
        ],
    )
    corpus_bytes = "".join(texts).encode()
    zlib_bits_per_byte = 8 * len(zlib.compress(corpus_bytes)) / len(corpus_bytes)
    assert (
        statistics.median(row[-1] for row in rows if row[1]) < 0.85 * zlib_bits_per_byte
    )


@pytest.mark.parametrize("rows", [[], [(1, "ab")]], ids=["no rows", "no training rows"])
def test_symbol_distribution_is_uniform_without_training_data(spark, rows):
    scores = score_texts(documents(spark, rows), lit(False))
    assert_same_rows(
        rows_of(scores.select("train_tokens", "score")),
        [(0, -3 * math.log10(BOUNDARY_SYMBOL + 1))] * len(rows),
    )
