"""Price comparisons across stores, weeks and base products. Offers are reduced before the feature join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    percentile_approx,
    row_number,
    struct,
)

from gondola.features.table import attach_features
from gondola.functions.prices import is_usable_price, package_size
from gondola.functions.times import utc_week
from gondola.operators.joins import lookup_join
from gondola.operators.ordering import compute_exact_medians
from gondola.session import materialize
from gondola.sources import tables

WEEKLY_PRICES = "weekly_prices"

# A price that differs from the typical price by more than this factor is probably a scraping error.
OUTLIER_FACTOR = 4.0


def price_observations(offers: DataFrame) -> DataFrame:
    """Return the offers with a valid price and a non-null store, product and scrape time."""
    return (
        offers.select("store", "product", "scraped_at", "price")
        .dropna()
        .where(is_usable_price("price"))
    )


def latest_prices(
    observations_df: DataFrame, keys: Sequence[str] = ("store", "product")
) -> DataFrame:
    """Return the latest price observation per key, breaking ties by lowest price."""
    sort_key = struct("scraped_at", (-col("price")).alias("negated_price"))
    return (
        observations_df.groupBy(*keys)
        .agg(F.max(sort_key).alias("latest"))
        .select(
            *keys, "latest.scraped_at", (-col("latest.negated_price")).alias("price")
        )
    )


def store_price_features(observations_df: DataFrame) -> DataFrame:
    """Compute the observation count, min, mean and max price, and latest scrape time per store and product."""
    return observations_df.groupBy("store", "product").agg(
        count("*").alias("offers"),
        F.min("price").alias("min_price"),
        avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
        F.max("scraped_at").alias("last_seen_at"),
    )


def cheapest_per_unit(
    offers: DataFrame, features: DataFrame, top: int = 3
) -> DataFrame:
    """Return the ``top`` cheapest products by latest unit price per store, base product and base unit (kg, l or un)."""
    sizes_df = features.select(
        "id", "produto_base", inline(array(package_size("tamanho")))
    ).dropna()
    latest_prices_df = latest_prices(price_observations(offers))
    partition_columns = ("store", "produto_base", "base_unit")
    # Spark applies the row number limit before the shuffle, so no task has to sort an entire window partition.
    rank = row_number().over(
        Window.partitionBy(*partition_columns).orderBy("unit_price", "product")
    )
    return (
        attach_features(
            latest_prices_df,
            sizes_df,
            ["produto_base", "quantity", "base_unit"],
            "inner",
        )
        .withColumn("unit_price", F.round(col("price") / col("quantity"), 6))
        .select(*partition_columns, rank.alias("price_rank"), "product", "unit_price")
        .where(col("price_rank") <= top)
    )


def weekly_prices(offers: DataFrame, features: DataFrame) -> DataFrame:
    """Compute distinct offer and product counts and min, mean and max price per UTC week, category and base product."""
    product_stats_df = (
        offers.select("store", "product", "scraped_at", "price")
        .where(
            col("product").isNotNull()
            & col("scraped_at").isNotNull()
            & is_usable_price("price")
        )
        .distinct()
        .groupBy(utc_week("scraped_at").alias("week_start"), "product")
        .agg(
            count("*").alias("offers"),
            F.min("price").alias("min_price"),
            F.sum("price").alias("price_sum"),
            F.max("price").alias("max_price"),
        )
    )
    return (
        attach_features(product_stats_df, features, ["categoria", "produto_base"])
        .groupBy("week_start", "categoria", "produto_base")
        .agg(
            F.sum("offers").alias("offers"),
            count("*").alias("products"),
            F.min("min_price").alias("min_price"),
            (F.sum("price_sum") / F.sum("offers")).alias("mean_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def write_weekly_prices(offers: DataFrame, features: DataFrame, table: str) -> None:
    """Overwrite only the week partitions covered by ``offers``, which must contain complete weeks."""
    weekly_df = weekly_prices(offers, features)
    tables.create(
        offers.sparkSession,
        table,
        weekly_df.schema,
        partition_by="week_start",
        comment="Prices per week",
    )
    tables.replace_partitions(weekly_df, table, "week_start")


def price_quantiles(
    offers: DataFrame, features: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p10, p50 and p90 price per base product, with a relative rank error of at most ``1 / accuracy``."""
    valid_offers_df = offers.where(is_usable_price("price")).select("product", "price")
    valid_features_df = features.where(col("produto_base").isNotNull())
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = percentile_approx("price", list(probabilities.values()), accuracy)
    return (
        attach_features(
            valid_offers_df, valid_features_df, ["produto_base"], "inner", rescan=True
        )
        .groupBy("produto_base")
        .agg(
            count("*").alias("offers"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities))
        )
    )


def outlying_prices(
    offers: DataFrame, factor: float = OUTLIER_FACTOR, min_offers: int = 5
) -> DataFrame:
    """Return offers priced more than ``factor`` times above or below their product's exact median.

    Products with fewer than ``min_offers`` valid offers are skipped.
    """
    valid_offers_df = offers.where(
        col("product").isNotNull() & is_usable_price("price")
    )
    valid_offers_df = valid_offers_df.select("product", "store", "scraped_at", "price")
    medians_df = compute_exact_medians(valid_offers_df, "product", "price").where(
        col("count") >= min_offers
    )
    medians_df = materialize(
        medians_df.select("product", col("median").alias("median_price"))
    )
    price = col("price")
    median = col("median_price")
    return lookup_join(
        valid_offers_df, medians_df, "product", "inner", rescan=True
    ).where((price > median * factor) | (price < median / factor))
