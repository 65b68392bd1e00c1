"""Queries that build the price tables and reports from a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from gondola.functions.prices import package_size
from gondola.gold import history, indexes, prices
from gondola.sources import snapshot, tables
from gondola.sources.lakehouse import BRONZE, FEATURES, Lakehouse


def parse_package_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each product's published size into a quantity in kilograms, litres or units."""
    sizes_df = snapshot.read(spark, sf_dir, FEATURES).withColumn(
        "size", package_size("tamanho")
    )
    return sizes_df.select("id", "tamanho", "size.quantity", "size.base_unit")


def cheapest_unit_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three products with the lowest unit price per store, base product and base unit."""
    return prices.cheapest_per_unit(
        snapshot.read(spark, sf_dir, BRONZE), snapshot.read(spark, sf_dir, FEATURES)
    )


def gold_weekly_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the weekly prices table and return it."""
    table = Lakehouse.scratch(spark).table(prices.WEEKLY_PRICES)
    prices.write_weekly_prices(
        snapshot.read(spark, sf_dir, BRONZE),
        snapshot.read(spark, sf_dir, FEATURES),
        table,
    )
    weekly_df = tables.read(spark, table)
    return weekly_df.select("week_start", *weekly_df.drop("week_start").columns)


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate p10, p50 and p90 price per base product."""
    return prices.price_quantiles(
        snapshot.read(spark, sf_dir, BRONZE), snapshot.read(spark, sf_dir, FEATURES)
    )


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scraped prices that are outliers relative to their product's median price."""
    return prices.outlying_prices(snapshot.read(spark, sf_dir, BRONZE))


def price_history_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the price history intervals per store and product."""
    return history.price_intervals(snapshot.read(spark, sf_dir, BRONZE))


def store_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each store's weekly price index relative to other stores selling the same products."""
    return indexes.store_price_levels(snapshot.read(spark, sf_dir, BRONZE))


def category_price_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the week-over-week price trend per category."""
    return indexes.category_price_trends(
        snapshot.read(spark, sf_dir, BRONZE), snapshot.read(spark, sf_dir, FEATURES)
    )
