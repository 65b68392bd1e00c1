import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    format_string,
    input_file_name,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from gondola.operators import joins, similarity
from gondola.operators.components import connected_components
from gondola.operators.dedup import first_per_key, deduplicate_within_partitions
from gondola.operators.ordering import (
    compute_exact_medians,
    add_row_numbers,
    add_running_totals,
    iter_batches,
)
from gondola.operators.similarity import find_most_similar
from gondola.operators.sketches import BloomFilter, find_heavy_hitters
from tests import plain
from tests.support import (
    assert_same_rows,
    make_dataframe,
    sort_rows,
    get_physical_plan,
    rows_of,
    settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["small", "large"])
def either_join(spark, request):
    """Run the test with and without broadcast joins to simulate small and large lookup tables."""
    with settings(spark, request.param):
        yield


@pytest.fixture
def skewed(spark):
    """Return 120,000 rows, a third of them with key 7 and a sixth with a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 5000)
    return spark.range(120_000, numPartitions=8).select(key.alias("key"))


def get_largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, skewed, either_join, how):
    lookup_df = spark.range(1, 5000, 2).select(
        col("id").alias("key"), col("id").cast("string").alias("value")
    )
    assert rows_of(joins.lookup_join(skewed, lookup_df, "key", how)) == rows_of(
        skewed.join(lookup_df, "key", how)
    )


def test_large_lookup_join_spreads_hot_keys_across_tasks(spark, skewed):
    lookup_df = spark.range(5000).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    with settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "32"}):
        assert len(joins.find_hot_key_hashes(skewed, ["key"])) == 2
        assert get_largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
        salted_df = joins.lookup_join(skewed, lookup_df, "key", rescan=True)
        assert get_largest_task_share(salted_df) < 1 / 6
        assert (
            get_physical_plan(salted_df).count("Join")
            == get_physical_plan(salted_df).count("Range (0, 120000")
            == 1
        )


def test_find_new_rows_avoids_shuffling_large_table_for_small_input(spark, skewed):
    incoming_df = make_dataframe(
        spark, [(7, "hot"), (None, "null"), (-1, "new")], "key long, tag string"
    )
    new_df = joins.find_new_rows(skewed, incoming_df, ["key"])
    assert rows_of(new_df) == [(-1, "new")]
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(new_df))
    with settings(spark, NO_BROADCAST):
        assert rows_of(joins.find_new_rows(skewed, incoming_df, ["key"])) == [
            (-1, "new")
        ]


def test_hot_key_is_aggregated_before_anti_join(spark, skewed):
    unmatched_df = joins.anti_join(
        skewed.distinct(), spark.range(1, 5000).toDF("key"), ["key"]
    )
    plan = get_physical_plan(unmatched_df)
    assert plan.index("Join") < plan.index("Aggregate")
    assert rows_of(unmatched_df) == [(None,), (0,)]


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    wide_df = spark.range(10).select(repeat(lit("x"), 1000).alias("text"))
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: "5000"}):
        assert joins.fits_broadcast(spark.range(100))
        assert not joins.fits_broadcast(wide_df)


def test_first_per_key_keeps_whole_row_and_sorts_nulls_after_nan(spark):
    nan = float("nan")
    rows = [
        (None, None, "a"),
        (None, nan, "b"),
        ("k", 2.0, "a"),
        ("k", 1.0, None),
        ("k", 1.0, "z"),
        ("k", nan, "a"),
    ]
    deduped_df = first_per_key(
        make_dataframe(spark, rows, "key string, price double, tag string"), ["key"]
    )
    assert_same_rows(rows_of(deduped_df), [(None, nan, "b"), ("k", 1.0, "z")])
    assert "Window" not in get_physical_plan(deduped_df)


def test_partition_dedup_keeps_all_keys_and_reduces_hot_key_duplicates(skewed):
    key_counts = Counter(rows_of(deduplicate_within_partitions(skewed, ["key"])))
    assert set(key_counts) == set(rows_of(skewed))
    assert max(key_counts.values()) < 50


def test_partition_dedup_tracks_keys_across_arrow_batches_up_to_memory_limit(spark):
    df = spark.range(3000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, null, string(id)) key"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        default_counts = Counter(rows_of(deduplicate_within_partitions(df, ["key"])))
        low_memory_counts = Counter(
            rows_of(deduplicate_within_partitions(df, ["key"], held_bytes=2000))
        )
    assert set(default_counts) == set(low_memory_counts) == set(rows_of(df))
    assert 2 == default_counts[(None,)] < low_memory_counts[(None,)] < 20


def test_running_totals_carry_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, None, "hot", "hot", "hot", f"g{n % 40}"]),
            n,
            rng.randrange(5),
        )
        for n in range(900)
    ]
    groups = defaultdict(list)
    for group, position, amount in rows:
        groups[group].append((position, amount))
    expected = [
        (group, position, amount, running_total, sum(amount for _, amount in members))
        for group, members in groups.items()
        for (position, amount), running_total in zip(
            members, accumulate(amount for _, amount in members)
        )
    ]
    unordered_df = make_dataframe(
        spark, rng.sample(rows, len(rows)), "grp string, place int, amount int"
    )
    totals_df = add_running_totals(
        unordered_df,
        ["place"],
        {"so_far": col("amount")},
        group_by=["grp"],
        group_totals={"total": "so_far"},
    )
    assert rows_of(totals_df) == sort_rows(expected)


@pytest.mark.parametrize("count", [0, 1, 10, 25])
def test_iter_batches_yields_all_numbered_rows_in_order(spark, count):
    numbered_df = add_row_numbers(spark.range(count), ["id"], "place")
    batches = [
        [row[0] for row in rows_of(batch_df)]
        for batch_df in iter_batches(numbered_df, "place", 10)
    ]
    assert batches == [
        list(range(start, min(start + 10, count))) for start in range(0, count, 10)
    ]


def test_iter_batches_reads_disjoint_files_per_batch(spark):
    batches = iter_batches(
        add_row_numbers(spark.range(100), ["id"], "place"), "place", 10
    )
    batches_per_file = Counter(
        file for df in batches for file in set(rows_of(df.select(input_file_name())))
    )
    assert set(batches_per_file.values()) == {1}


def test_iter_batches_preserves_gaps_and_duplicates_and_skips_unnumbered_rows(spark):
    size = 1 << 40
    rows = [
        (3 * size, "last"),
        (size, None),
        (None, "unnumbered"),
        (1, "first"),
        (size, None),
        (0, "too low"),
    ]
    batches = iter_batches(
        make_dataframe(spark, rows, "place long, tag string"), "place", size
    )
    assert list(map(rows_of, batches)) == [
        [(1, "first"), (size, None), (size, None)],
        [],
        [(3 * size, "last")],
    ]


def test_exact_medians(spark):
    rng = random.Random(3)
    values = {
        f"k{size}": [float(rng.randrange(6)) for _ in range(size)]
        for size in range(1, 30)
    }
    values |= {"hot": [rng.random() for _ in range(1000)], None: [1.0, 2.0]}
    df = make_dataframe(
        spark,
        [(key, value) for key in values for value in [*values[key], None]],
        "key string, value double",
    )
    expected = [
        (key, len(group), statistics.median(group)) for key, group in values.items()
    ]
    assert rows_of(compute_exact_medians(df, "key", "value")) == sort_rows(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark, either_join):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1400)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    edges += [*edges[:5], (9999, 9999)]
    nodes_by_component = defaultdict(set)
    for node, component in rows_of(
        connected_components(make_dataframe(spark, edges, "a int, b int"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        {500, 501, 502},
        set(range(1000, 1400)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_connected_components_without_edges(spark):
    assert (
        rows_of(connected_components(make_dataframe(spark, [], "a int, b int"))) == []
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_find_most_similar_matches_brute_force(spark, either_join, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(150)]
    originals = [
        rng.sample(vocabulary, size)
        for size in [*range(22), 30, 45, 100]
        for _ in range(3)
    ]

    def make_variants(prefix):
        variants = (
            rng.sample(words, len(words) - rng.randrange(len(words) // 4 + 1))
            + rng.sample(vocabulary, rng.randrange(4))
            for words in originals * 2
        )
        return {f"{prefix}{i}": words for i, words in enumerate(variants)}

    queries = make_variants("q")
    candidates = make_variants("c")
    expected = []
    for text, words in queries.items():
        neg_score, match = min(
            (-plain.jaccard(set(words), set(other)), name)
            for name, other in candidates.items()
        )
        if -neg_score >= threshold:
            expected.append((text, match, -neg_score))
    inputs = (
        make_dataframe(spark, side.items(), "text string, words array<string>")
        for side in (queries, candidates)
    )
    assert expected
    assert rows_of(find_most_similar(*inputs, threshold)) == sort_rows(expected)


def test_find_most_similar_avoids_all_pairs_comparison_of_long_near_duplicates(spark):
    def make_near_duplicates(prefix, ids_df):
        words = array_append(lit([f"w{i}" for i in range(20)]), concat(lit("n"), "id"))
        return ids_df.select(
            format_string(f"{prefix}%05d", "id").alias("text"), words.alias("words")
        )

    # A cross join would produce several hundred million pairs.
    matches_df = find_most_similar(
        make_near_duplicates("q", spark.range(30_000)),
        make_near_duplicates("c", spark.range(0, 30_000, 2)),
        0.7,
    )
    expected = [
        (f"q{n:05}", *((f"c{n:05}", 1.0) if n % 2 == 0 else ("c00000", 20 / 22)))
        for n in range(30_000)
    ]
    assert rows_of(matches_df) == expected


def test_saved_bloom_filter_has_few_false_positives_and_no_false_negatives(
    spark, either_join, tmp_path
):
    def make_text_df(count):
        return spark.range(count).select(
            nullif(col("id"), lit(0)).cast("string").alias("text")
        )

    BloomFilter.build(make_text_df(20_000), "text").save(str(tmp_path / "filter"))
    absent = rows_of(
        BloomFilter.load(spark, str(tmp_path / "filter")).count_absent(
            make_text_df(40_000), "text"
        )
    )
    assert min(int(text) for text, _ in absent) >= 20_000
    assert len(absent) >= 20_000 * 0.995


def test_heavy_hitters_are_exact(spark):
    rng = random.Random(6)
    values = [str(int(rng.paretovariate(0.4))) for _ in range(30_000)]
    df = make_dataframe(
        spark, [(value,) for value in [*sorted(values), *[None] * 9000]], "value string"
    )
    expected = [
        (value, count)
        for value, count in Counter(values).items()
        if count > 0.01 * len(values)
    ]
    assert rows_of(find_heavy_hitters(df, "value", 0.01)) == sort_rows(expected)


def test_heavy_hitters_preserve_scan_parallelism(spark, skewed, monkeypatch):
    monkeypatch.setattr(type(skewed), "coalesce", None)
    assert rows_of(find_heavy_hitters(skewed, "key", 0.3).select("key")) == [(7,)]
    assert rows_of(find_heavy_hitters(skewed.limit(0), "key", 0.3)) == []


def test_large_bucket_is_sharded_on_both_join_sides(spark):
    queries_df, candidates_df = (
        spark.range(count).selectExpr("id set_id", "'w' word") for count in (5000, 1500)
    )
    for sharded_df in similarity._replicate_to_grid(
        queries_df, candidates_df, ["word"]
    ):
        cell_counts = rows_of(
            sharded_df.groupBy("query_shard", "candidate_shard").count()
        )
        assert (
            len(cell_counts) == 5 * 2
            and max(count for _, _, count in cell_counts) < 1200
        )
