"""Like-for-like price indexes across stores and weeks.

An average price mostly reflects the product mix, so prices are only compared for the same product and the ratios are
combined with a geometric mean (a Jevons index). Each product uses its latest price per store and week.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, exp, lag, log, when

from gondola.features.table import attach_features
from gondola.functions.times import utc_week
from gondola.gold.prices import OUTLIER_FACTOR, latest_prices, price_observations
from gondola.operators.joins import lookup_join
from gondola.session import materialize


def store_price_levels(offers: DataFrame) -> DataFrame:
    """Compute the ``price_index`` per week and store over the ``products`` that other stores also offer.

    An index of 100 means parity with the other stores; 105 means five percent more expensive.
    """
    closing_prices_df = materialize(_closing_prices(offers))
    market_totals_df = (
        closing_prices_df.groupBy("week_start", "product")
        .agg(count("*").alias("stores"), F.sum(log("price")).alias("log_total"))
        .where(col("stores") > 1)
    )
    competitor_mean_log_price = (col("log_total") - log("price")) / (col("stores") - 1)
    return (
        lookup_join(
            closing_prices_df,
            market_totals_df,
            ["week_start", "product"],
            "inner",
            rescan=True,
        )
        .withColumn("log_ratio", log("price") - competitor_mean_log_price)
        .groupBy("week_start", "store")
        .agg(
            count("*").alias("products"),
            (exp(avg("log_ratio")) * 100).alias("price_index"),
        )
    )


def category_price_trends(offers: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the ``weekly_change`` ratio and the chained ``price_index`` (base 100) per category and week.

    ``prices`` counts the store-product pairs also priced in the previous week. Changes beyond the outlier factor are
    excluded as scraping errors, since a chained index would propagate them to all later weeks.
    """
    # Both windows have one row per week in each partition, regardless of the number of offers.
    week_window = Window.partitionBy("store", "product").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    price_changes_df = (
        _closing_prices(offers)
        .withColumn(
            "ratio",
            when(is_consecutive_week, col("price") / lag("price").over(week_window)),
        )
        .where(col("ratio").between(1 / OUTLIER_FACTOR, OUTLIER_FACTOR))
        .groupBy("week_start", "product")
        .agg(count("*").alias("prices"), F.sum(log("ratio")).alias("log_total"))
    )
    cumulative_log_change = F.sum("log_change").over(
        Window.partitionBy("categoria").orderBy("week_start")
    )
    return (
        attach_features(price_changes_df, features, ["categoria"])
        .groupBy("categoria", "week_start")
        .agg(
            F.sum("prices").alias("prices"),
            (F.sum("log_total") / F.sum("prices")).alias("log_change"),
        )
        .withColumns(
            {
                "weekly_change": exp("log_change"),
                "price_index": exp(cumulative_log_change) * 100,
            }
        )
        .drop("log_change")
    )


def _closing_prices(offers: DataFrame) -> DataFrame:
    observations_df = price_observations(offers).withColumn(
        "week_start", utc_week("scraped_at")
    )
    return latest_prices(observations_df, ["store", "product", "week_start"]).drop(
        "scraped_at"
    )
