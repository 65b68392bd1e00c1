"""Queries that run a bronze stream over a snapshot directory and return the newly written table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gondola.sources import snapshot
from gondola.sources.lakehouse import BRONZE, CLASSIFIED, FEATURES
from gondola.streaming import dedup, live_tables
from gondola.streaming.runner import stream_table


def stream_dedup_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One offer per store, product and day."""
    return _run_bronze_stream(
        spark, sf_dir, "daily_offers", dedup.keep_first_daily_offers
    ).drop("offer_week")


def stream_dedup_within_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the offers, deduplicated with bounded state."""
    return _run_bronze_stream(
        spark, sf_dir, "distinct_offers", dedup.keep_distinct_offers
    )


def stream_distinct_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct products, using the state store instead of a merge."""
    return _run_bronze_stream(
        spark, sf_dir, "distinct_products", dedup.keep_distinct_keys
    )


def stream_latest_offer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current price per store and product."""
    return _run_bronze_stream(
        spark, sf_dir, "current_prices", live_tables.keep_current_prices
    )


def stream_daily_category_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return offer counts per day, store and category."""
    return _run_bronze_stream(
        spark,
        sf_dir,
        "daily_category_offers",
        live_tables.keep_daily_category_counts,
        FEATURES,
    )


def stream_pending_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unclassified products with their offer counts."""
    return _run_bronze_stream(
        spark, sf_dir, "pending_queue", live_tables.keep_pending_queue, CLASSIFIED
    )


def _run_bronze_stream(
    spark: SparkSession,
    sf_dir: str,
    name: str,
    run_job: Callable[..., object],
    *lookup_tables: str
) -> DataFrame:
    """Populate a new table from the bronze stream with ``run_job`` and return it without its metadata columns."""
    lakehouse = snapshot.open_lakehouse(spark, sf_dir, read_only=(BRONZE,))
    lookup_dfs = (snapshot.read(spark, sf_dir, table) for table in lookup_tables)
    run_job(
        stream_table(spark, lakehouse.table(BRONZE)),
        *lookup_dfs,
        lakehouse.table(name),
        lakehouse.checkpoint(name)
    )
    return lakehouse.read(spark, name).drop(live_tables.PART, live_tables.BATCH_ID)
