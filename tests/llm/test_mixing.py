import random
from collections import Counter
from itertools import cycle, groupby

import pytest
from pyspark.sql import functions as F

from gondola.llm import queries
from gondola.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import passthrough_columns_unchanged, documents, words_of
from tests.support import make_dataframe, sort_rows, rows_of, read_snapshot_rows

COLUMNS = "doc_id long, source string, size long"
WEIGHT_COLUMNS = "source string, weight double"


def reference_targets(source_sizes):
    """Allocate all tokens by cyclic weights 5, 2, 1, capping each source at three epochs and redistributing the excess."""
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped
            if rate * uncapped[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: rate * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_usage_matches_targets(usage_df, rows):
    source_sizes = Counter()
    sampled_tokens = Counter()
    for _, source, size in rows:
        source_sizes[source] += size or 0
    targets = reference_targets(source_sizes)
    usage_rows = rows_of(
        usage_df.select("doc_id", "source", "size", "source_size", "target", "taken")
    )
    assert [row[:3] for row in usage_rows] == sort_rows(rows)
    for _, source, size, source_size, target, n_tokens in usage_rows:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= n_tokens <= 3 * (size or 0)
        sampled_tokens[source] += n_tokens
    assert sampled_tokens == pytest.approx(targets, abs=0.5)


def test_sources_meet_targets_and_excess_is_redistributed(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + [None, None, "", "Z", "a", "￿", "🔥"]
    rows = [
        (n, rng.choice(sources), rng.choice([None, 0, 1, 50, 50, 700]))
        for n in range(400)
    ]
    rows += [rows[0], rows[0], (None, "hot", 100_000), (7, "wordless", 0)]
    docs = documents(spark, rows, "target", "taken", "weight", columns=COLUMNS)
    usage_df = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), block_tokens=64
    ).usage()
    assert_usage_matches_targets(usage_df.where(passthrough_columns_unchanged()), rows)


def test_query_meets_targets_on_sample(spark, sample):
    rows = [
        (doc["doc_id"], doc["source"], len(words_of(doc["text"])))
        for doc in read_snapshot_rows(sample, "documents")
    ]
    assert_usage_matches_targets(queries.source_mix(spark, sample), rows)


def test_every_schedule_prefix_has_full_blocks_in_target_proportions(spark):
    target_shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    docs = make_dataframe(
        spark, [(n, "abcd"[n % 4], 10 + n % 90) for n in range(2000)], COLUMNS
    )

    def build_mix(n_partitions):
        weights = make_dataframe(spark, target_shares.items(), WEIGHT_COLUMNS)
        return plan_mix(
            docs.repartition(n_partitions), weights, budget=100_000, block_tokens=100
        )

    mix = build_mix(1)
    columns = (
        "slot",
        "source",
        "block",
        "offset",
        "n_tokens",
        "doc_id",
        "epoch",
        "first_token",
    )
    schedule_rows = rows_of(mix.schedule.select(*columns))
    assert schedule_rows == rows_of(build_mix(5).schedule.select(*columns))
    block_counts = Counter()
    for (_, source, block), segments in groupby(schedule_rows, lambda row: row[:3]):
        assert [
            offset
            for segment in segments
            for offset in range(segment[3], segment[3] + segment[4])
        ] == list(range(100))
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * block_counts.total()) < 4
            for name, share in target_shares.items()
        )
    assert block_counts == {"a": 600, "b": 300, "c": 100}

    tokens_by_source = dict(
        rows_of(mix.documents().groupBy("source").agg(F.sum("size")))
    )
    assert tokens_by_source == pytest.approx(
        {source: 100_000 * share for source, share in target_shares.items()}, abs=50
    )


def test_schedule_determines_document_order_and_first_slots(spark):
    docs = make_dataframe(
        spark, [(n, "abcd"[n % 4], 10 + n % 90) for n in range(200)], COLUMNS
    )
    mix = plan_mix(
        docs,
        make_dataframe(spark, [("a", 0.6), ("b", 0.3), ("c", 0.1)], WEIGHT_COLUMNS),
        block_tokens=100,
    )
    schedule_df = mix.schedule.select(
        "slot", "source", "block", "offset", "doc_id", "epoch", "size", "n_tokens"
    )
    sampled_tokens, first_slots = Counter(), {}
    for slot, _, _, _, doc_id, epoch, size, n_tokens in rows_of(schedule_df):
        sampled_tokens[doc_id, epoch, size] += n_tokens
        first_slots.setdefault(doc_id, slot)
    expected = [
        doc_id
        for (doc_id, _, size), count in sampled_tokens.items()
        if 2 * count >= size
    ]
    assert [row.doc_id for row in mix.documents().collect()] == expected
    assert rows_of(mix.usage().select("doc_id", "first_slot")) == [
        (n, first_slots.get(n)) for n in range(200)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]], ids=["no rows", "no tokens"])
def test_input_without_tokens_has_zero_targets_and_usage(spark, rows):
    docs = documents(spark, rows, columns=COLUMNS)
    usage_df = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).usage()
    assert rows_of(usage_df.select("target", "taken")) == [(0.0, 0)] * len(rows)
