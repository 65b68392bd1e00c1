"""Deduplication of offers into products, with cardinality and skew estimates for sizing the workload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from gondola.functions.times import utc_month
from gondola.operators.dedup import first_per_key
from gondola.operators.merge import insert_if_absent
from gondola.operators.sketches import BloomFilter, find_heavy_hitters

# Ingestion metadata rather than offer data. The CDC flags are dropped, never applied.
CONTROL_COLUMNS = (
    "DI_SEQUENCE_NUMBER",
    "DI_OPERATION_TYPE",
    "ODQ_CHANGEMODE",
    "ODQ_ENTITYCNTR",
    "_rescued_data",
    "DATASOURCE",
)


def without_control_columns(offers: DataFrame) -> DataFrame:
    """Drop any control columns from the offers, matching names case-insensitively."""
    control_names = {name.lower() for name in CONTROL_COLUMNS}
    return offers.drop(
        *(name for name in offers.columns if name.lower() in control_names)
    )


def select_first_offers(
    offers: DataFrame,
    key_fields: Sequence[str] = ("store", "product"),
    carried_fields: Sequence[str] = ("scraped_at", "price", "department"),
) -> DataFrame:
    """Deduplicate offers by key, keeping the first row ordered by ``carried_fields``."""
    return first_per_key(offers.select(*key_fields, *carried_fields), key_fields)


def append_with_offer_stats(offers: DataFrame, silver_table: str) -> None:
    """Insert new products into silver with their first-seen time and offer count, evolving the schema if needed."""
    stats_df = offers.groupBy("product").agg(
        F.min("scraped_at").alias("first_seen_at"), count("*").alias("offers")
    )
    insert_if_absent(
        stats_df.where(col("product").isNotNull()), silver_table, ["product"]
    )


def distinct_product_estimates(
    offers: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count offers and estimate distinct products per store and month, per store, per month and overall.

    The offers are read once into a theta sketch per store and month, and the sketches are unioned for the totals.
    Counts below ``2 ** precision_bits`` are exact; at the default precision, larger ones have a standard error of 0.8%.
    """
    sketches = (
        offers.where(
            "store IS NOT NULL AND product IS NOT NULL AND scraped_at IS NOT NULL"
        )
        .groupBy("store", utc_month("scraped_at").alias("month_start"))
        .agg(
            count("*").alias("offers"),
            theta_sketch_agg(xxhash64("product"), precision_bits).alias("sketch"),
        )
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", precision_bits))
    agg_exprs = zeroifnull(F.sum("offers")).alias("offers"), zeroifnull(estimate).alias(
        "approx_products"
    )
    grouped = sketches.groupingSets(
        [["store", "month_start"], ["store"], ["month_start"]], "store", "month_start"
    )
    # A cube would omit the grand total row for empty input.
    return grouped.agg(*agg_exprs).unionByName(
        sketches.agg(*agg_exprs), allowMissingColumns=True
    )


def hot_products(offers: DataFrame, share: float = 0.0015) -> DataFrame:
    """Return the heavy hitters: products that account for more than ``share`` of the offers."""
    return find_heavy_hitters(offers, "product", share).withColumnRenamed(
        "count", "approx_offers"
    )


def find_definitely_new_products(
    offers: DataFrame, bloom_filter: BloomFilter
) -> DataFrame:
    """Count offers per product absent from the silver Bloom filter. False positives may hide a few new products."""
    return bloom_filter.count_absent(offers, "product").withColumnRenamed(
        "count", "offers"
    )
