import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col

from gondola.llm import queries
from gondola.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    passthrough_columns_unchanged,
    documents,
    with_edge_case_rows,
)
from tests.support import make_dataframe, sort_rows, rows_of, read_snapshot_rows


def assert_balanced_and_contiguous(assignments, n_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(n_shards)) <= 1


def shards_by_group(pairs):
    group_shards = defaultdict(set)
    for group, shard in pairs:
        group_shards[group].add(shard)
    return group_shards


def test_groups_are_colocated_and_hot_key_spans_few_shards(spark, tmp_path):
    texts = (
        ["hot"] * 150
        + [f"pair {n // 2}" for n in range(60)]
        + [f"single {n}" for n in range(230)]
    )
    rows = with_edge_case_rows(texts)
    sharded_df = assign_shards(documents(spark, rows, "shard"), array("text"), 7)
    assignments = rows_of(
        sharded_df.select(
            "doc_id", "text", passthrough_columns_unchanged(), "shard", "slot"
        )
    )
    assert [row[:3] for row in assignments] == sort_rows(
        (doc_id, text, True) for doc_id, text, _ in rows
    )
    assert_balanced_and_contiguous([row[3:] for row in assignments], 7)
    shards_by_text = shards_by_group(
        (text, shard) for _, text, _, shard, _ in assignments if text is not None
    )
    assert len(shards_by_text.pop("hot")) == 3
    assert all(len(shards) == 1 for shards in shards_by_text.values())

    write_shards(sharded_df.select("shard", "slot"), str(tmp_path / "shards"))
    slots = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in sorted(tmp_path.glob("*/shard=3/*.parquet"))
    ]
    assert sum(slots, []) == list(range(sum(row[3] == 3 for row in assignments)))


def test_full_shards_swap_nodes_to_reduce_edge_cut(spark):
    rng = random.Random(1)
    edges = {
        tuple(sorted(rng.sample(range(50 * community, 50 * community + 50), 2)))
        for community in range(4)
        for _ in range(400)
    }
    nodes = [
        (node, [f"{a}-{b}" for a, b in edges if node in (a, b)]) for node in range(200)
    ]
    sharded_df = assign_shards(
        make_dataframe(spark, nodes, "doc_id long, edges array<string>"),
        col("edges"),
        4,
    )
    assignments = rows_of(sharded_df.select("doc_id", "shard", "slot"))
    assert_balanced_and_contiguous([row[1:] for row in assignments], 4)
    # Random assignment would cut about 75% of the edges.
    assert (
        sum(assignments[a][1] != assignments[b][1] for a, b in edges) < len(edges) / 4
    )


def test_query_colocates_duplicate_texts_on_sample(spark, sample):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_snapshot_rows(sample, "documents")
    }
    rows = rows_of(queries.balanced_shards(spark, sample))
    assert [row[:4] for row in rows] == sort_rows(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    )
    assert_balanced_and_contiguous([row[4:6] for row in rows], 40)
    assert all(
        len(shards) == 1
        for shards in shards_by_group((texts[row[0]], row[4]) for row in rows).values()
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = assign_shards(
        documents(spark, [(1, "same")] * count), array("text"), 5
    )
    assert rows_of(sharded_df.select("shard", "slot")) == [
        (shard, 0) for shard in range(count)
    ]
