import os
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from gondola.silver import products, queries
from gondola.silver.merge import reset_silver_checkpoint, merge_into_silver
from gondola.sources import tables
from gondola.sources.lakehouse import BRONZE, SILVER
from tests.support import fail_on_nth_call, make_dataframe, rows_of, read_snapshot_rows

OFFERS_SCHEMA = "product string, price double, DI_Operation_Type string"


@pytest.fixture
def deliver(spark, lakehouse):
    """Return a function that appends offers to the bronze table as a single file."""
    tables.create(spark, lakehouse.table(BRONZE), OFFERS_SCHEMA)
    return lambda *offers: tables.append(
        make_dataframe(spark, offers, OFFERS_SCHEMA).coalesce(1),
        lakehouse.table(BRONZE),
    )


def read_silver_rows(spark, lakehouse):
    return rows_of(tables.read(spark, lakehouse.table(SILVER)))


def test_resume_and_replay_insert_each_product_once(spark, lakehouse, deliver):
    deliver(("a",), (None,), ("",))
    deliver(("a",), ("A", 1.0, "D"))
    merge_into_silver(spark, lakehouse, stamp={"run": lit(1)}, max_bytes_per_batch=1)
    deliver(("a",), ("b",), (None,))
    merge_into_silver(spark, lakehouse, stamp={"run": lit(2)})
    reset_silver_checkpoint(spark, lakehouse)
    merge_into_silver(spark, lakehouse, stamp={"run": lit(3)})
    assert read_silver_rows(spark, lakehouse) == [
        (None, 1),
        ("", 1),
        ("A", 1),
        ("a", 1),
        ("b", 2),
    ]


def test_resume_is_incremental_and_reset_runs_full_refresh(spark, lakehouse, deliver):
    deliver(("old",))
    merge_into_silver(spark, lakehouse)
    tables.replace(make_dataframe(spark, [("stray",)], SILVER), lakehouse.table(SILVER))
    deliver(("new",))
    merge_into_silver(spark, lakehouse)
    assert read_silver_rows(spark, lakehouse) == [("new",), ("stray",)]
    merge_into_silver(spark, lakehouse, reset=True)
    assert read_silver_rows(spark, lakehouse) == [("new",), ("old",)]


def test_restored_bronze_files_with_old_mtime_are_not_skipped(
    spark, lakehouse, deliver
):
    deliver(("recent",))
    merge_into_silver(spark, lakehouse)
    existing_files = set(lakehouse.read(spark, BRONZE).inputFiles())
    deliver(("restored",))
    (restored_file,) = set(lakehouse.read(spark, BRONZE).inputFiles()) - existing_files
    os.utime(urlparse(restored_file).path, (1_000_000_000, 1_000_000_000))
    merge_into_silver(spark, lakehouse)
    assert read_silver_rows(spark, lakehouse) == [("recent",), ("restored",)]


def test_recreated_silver_table_is_backfilled(spark, lakehouse, deliver):
    deliver(("a",))
    merge_into_silver(spark, lakehouse)
    spark.sql(f"DROP TABLE {lakehouse.table(SILVER)}")
    merge_into_silver(spark, lakehouse)
    assert read_silver_rows(spark, lakehouse) == [("a",)]


def test_truncating_bronze_does_not_fail_stream_or_delete_silver_rows(
    spark, lakehouse, deliver, monkeypatch
):
    deliver(("read",))
    merge_into_silver(spark, lakehouse)
    deliver(("purged while its batch was open",))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "append", fail_on_nth_call(tables.append, 1))
        merge_into_silver(spark, lakehouse)
    spark.sql(f"TRUNCATE TABLE {lakehouse.table(BRONZE)}")
    deliver(("later",))
    merge_into_silver(spark, lakehouse)
    assert read_silver_rows(spark, lakehouse) == [("later",), ("read",)]


def test_carried_fields_come_from_first_batch_containing_product(
    spark, lakehouse, deliver
):
    for offers in ([("a", 5.0), ("a", 3.0), ("a", None)], [("a", 1.0)]):
        deliver(*offers)
        merge_into_silver(spark, lakehouse, carried_fields=["price"])
    assert read_silver_rows(spark, lakehouse) == [("a", 3.0)]


def test_control_columns_are_case_insensitive_and_optional(spark):
    assert products.without_control_columns(
        make_dataframe(spark, [], OFFERS_SCHEMA)
    ).columns == ["product", "price"]


def test_distinct_product_estimates_are_within_tolerance(spark, sf_dir):
    groups = defaultdict(list)
    for offer in read_snapshot_rows(sf_dir, BRONZE):
        if None not in (offer["store"], offer["product"], offer["scraped_at"]):
            for store in (offer["store"], None):
                for month in (offer["scraped_at"].date().replace(day=1), None):
                    groups[store, month].append(offer["product"])
    estimates = rows_of(queries.approx_distinct_products(spark, sf_dir))
    assert len(estimates) == len(groups)
    for store, month, offer_count, estimate in estimates:
        assert offer_count == len(groups[store, month])
        assert estimate == pytest.approx(
            len(set(groups[store, month])), rel=0.05, abs=3
        )


def test_high_cardinality_estimates_are_independent_of_duplicates_and_partitioning(
    spark,
):
    offers_df = spark.range(300_000).selectExpr(
        "string(id % 2) store", "string(id) product", "timestamp(0) scraped_at"
    )
    estimates_df = products.distinct_product_estimates(offers_df).drop("offers")
    with_duplicates_df = products.distinct_product_estimates(
        offers_df.union(offers_df).repartition(7)
    ).drop("offers")
    single_partition_df = products.distinct_product_estimates(
        offers_df.coalesce(1)
    ).drop("offers")
    assert (
        rows_of(estimates_df)
        == rows_of(with_duplicates_df)
        == rows_of(single_partition_df)
    )
    assert rows_of(estimates_df)[0] == (None, None, pytest.approx(300_000, rel=0.03))


def test_frequent_products(spark, sf_dir):
    counts = Counter(
        offer["product"]
        for offer in read_snapshot_rows(sf_dir, BRONZE)
        if offer["product"] is not None
    )
    expected = {
        product: count
        for product, count in counts.items()
        if count > 0.0015 * counts.total()
    }
    assert dict(rows_of(queries.frequent_products(spark, sf_dir))) == expected


def test_approx_unseen_products_reports_only_new_products_with_high_recall(
    spark, sf_dir
):
    known_products = {row["product"] for row in read_snapshot_rows(sf_dir, SILVER)} | {
        None
    }
    new_counts = Counter(
        offer["product"]
        for offer in read_snapshot_rows(sf_dir, BRONZE)
        if offer["product"] not in known_products
    )
    reported_counts = dict(rows_of(queries.approx_unseen_products(spark, sf_dir)))
    assert reported_counts.items() <= new_counts.items()
    assert len(reported_counts) >= 0.98 * len(new_counts)


def test_estimates_include_grand_total_row_for_empty_input(spark):
    assert rows_of(
        products.distinct_product_estimates(make_dataframe(spark, [], BRONZE))
    ) == [(None, None, 0, 0)]
