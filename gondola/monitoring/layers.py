"""Product reconciliation, coverage and growth reports across the pipeline layers."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from gondola.classification.batches import batch_count
from gondola.classification.pending import classified_products
from gondola.functions.times import utc_day
from gondola.operators.joins import lookup_join


def reconcile(
    bronze: DataFrame, silver: DataFrame, classified: DataFrame, features: DataFrame
) -> DataFrame:
    """Count products and their offers, grouped by the combination of layers each product appears in.

    The four tables are unioned and aggregated once, which takes one shuffle where outer joins would take four.
    """
    layers = {
        "in_bronze": bronze.select("product"),
        "in_silver": silver.select("product"),
        "in_classified": classified.select("item"),
        "in_features": features.select("item"),
    }
    unioned = reduce(
        DataFrame.union,
        (
            df.toDF("text").withColumn("layer", lit(index))
            for index, df in enumerate(layers.values())
        ),
    )
    return (
        unioned.where(col("text").isNotNull())
        .groupBy("text")
        .agg(
            count_if(col("layer") == 0).alias("offers"),
            *(
                bool_or(col("layer") == index).alias(flag)
                for index, flag in enumerate(layers)
            ),
        )
        .groupBy(*layers)
        .agg(count("*").alias("products"), F.sum("offers").alias("offers"))
    )


def coverage(offers: DataFrame, classified: DataFrame) -> DataFrame:
    """Count total and classified offers and distinct products per store and department."""
    offer_counts = (
        offers.where(col("product").isNotNull())
        .groupBy("store", "department", "product")
        .count()
    )
    classified_lookup = classified_products(classified).withColumn(
        "is_classified", lit(True)
    )
    return (
        lookup_join(offer_counts, classified_lookup, "product")
        .groupBy("store", "department")
        .agg(
            F.sum("count").alias("offers"),
            F.sum(when(col("is_classified"), col("count")).otherwise(0)).alias(
                "classified_offers"
            ),
            count("*").alias("products"),
            count("is_classified").alias("classified_products"),
        )
        .withColumn("offer_share", col("classified_offers") / col("offers"))
    )


def catalogue_growth(offers: DataFrame) -> DataFrame:
    """Count observed, new and cumulative products per UTC day, and the model calls needed to classify the new ones."""
    # The days per product and the unpartitioned window both scale with the number of days, not with offer volume.
    product_days = (
        offers.where(col("product").isNotNull() & col("scraped_at").isNotNull())
        .select("product", utc_day("scraped_at").alias("offer_day"))
        .distinct()
        .withColumn("first_day", F.min("offer_day").over(Window.partitionBy("product")))
    )
    return (
        product_days.groupBy("offer_day")
        .agg(
            count("*").alias("products"),
            count_if(col("offer_day") == col("first_day")).alias("new_products"),
        )
        .withColumn(
            "known_products", F.sum("new_products").over(Window.orderBy("offer_day"))
        )
        .withColumn("batches", batch_count(col("new_products")))
    )
