"""Silver jobs and reports, run against a snapshot directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from gondola.functions.keys import register_content_key
from gondola.operators.sketches import BloomFilter
from gondola.session import new_scratch_dir
from gondola.silver import products
from gondola.silver.merge import merge_into_silver, merge_table
from gondola.sources import snapshot, tables
from gondola.sources.lakehouse import BRONZE, MODEL_CALLS, SILVER, Lakehouse

# Maps each silver table to its (source table, key fields, non-key fields).
CONFIGURED_TABLES = {
    "store_products": (BRONZE, ("store", "product"), ()),
    "store_departments": (BRONZE, ("store", "department"), ()),
    "calls": (MODEL_CALLS, ("call_id",), ("called_at", "finish_reason")),
}


def merge_bronze_into_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge bronze into silver and return the result, flagging the rows inserted by this run."""
    lakehouse = snapshot.open_lakehouse(
        spark, sf_dir, read_only=(BRONZE,), writable=(SILVER,)
    )
    merge_into_silver(spark, lakehouse, stamp={"inserted_at": current_timestamp()})
    silver = lakehouse.read(spark, SILVER)
    return silver.select("product", col("inserted_at").isNotNull().alias("inserted"))


def merge_configured_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each configured silver table from its bronze source with the same merge job, and return their union."""
    bronze = snapshot.open_lakehouse(spark, sf_dir, read_only=(BRONZE, MODEL_CALLS))
    silver = Lakehouse.scratch(spark)
    for name, (source, *fields) in CONFIGURED_TABLES.items():
        merge_table(
            spark,
            bronze.table(source),
            silver.table(name),
            silver.checkpoint(name),
            *fields
        )
    merged = (
        silver.read(spark, name).select(lit(name).alias("target_table"), "*")
        for name in CONFIGURED_TABLES
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), merged)


def silver_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an incremental merge into silver, then reset it and fully rebuild it from bronze."""
    lakehouse = snapshot.open_lakehouse(
        spark, sf_dir, read_only=(BRONZE,), writable=(SILVER,)
    )
    merge_into_silver(spark, lakehouse)
    merge_into_silver(spark, lakehouse, reset=True)
    return lakehouse.read(spark, SILVER)


def append_evolving_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new products to silver, adding two columns through schema evolution, and return the full table."""
    silver_table = snapshot.open_lakehouse(spark, sf_dir, writable=(SILVER,)).table(
        SILVER
    )
    products.append_with_offer_stats(snapshot.read(spark, sf_dir, BRONZE), silver_table)
    return tables.read(spark, silver_table)


def drop_control_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bronze offers without control columns, as consumed by downstream layers."""
    return products.without_control_columns(snapshot.read(spark, sf_dir, BRONZE))


def dedup_first_offer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first offer for each store and product."""
    return products.select_first_offers(snapshot.read(spark, sf_dir, BRONZE))


def product_content_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the id of each scraped product with the ``content_key`` SQL function."""
    register_content_key(spark)
    distinct_products = (
        snapshot.read(spark, sf_dir, BRONZE).select("product").distinct()
    )
    return distinct_products.selectExpr("product", "content_key(product) AS id")


def approx_distinct_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct product counts by store and month."""
    return products.distinct_product_estimates(snapshot.read(spark, sf_dir, BRONZE))


def frequent_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent products in bronze."""
    return products.hot_products(snapshot.read(spark, sf_dir, BRONZE))


def approx_unseen_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a Bloom filter of silver products, then load it to find new products in bronze."""
    path = new_scratch_dir(spark, "silver-summary")
    BloomFilter.build(snapshot.read(spark, sf_dir, SILVER), "product").save(path)
    return products.find_definitely_new_products(
        snapshot.read(spark, sf_dir, BRONZE), BloomFilter.load(spark, path)
    )
