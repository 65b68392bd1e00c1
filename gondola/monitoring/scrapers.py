"""Gap detection for scraped data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, datediff, lead

from gondola.functions.times import utc_day


def silent_periods(offers: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` UTC days in which a previously active store has no offers.

    A gap ``is_ongoing`` if it extends to the latest scrape date across all stores, which indicates a broken scraper.
    """
    # Deduplicate first so the window has one row per day, regardless of the store's offer count.
    active_days = (
        offers.select("store", utc_day("scraped_at").alias("offer_day"))
        .dropna()
        .distinct()
    )
    next_day = lead("offer_day").over(Window.partitionBy("store").orderBy("offer_day"))
    latest_day = active_days.select(F.max("offer_day")).scalar()
    return (
        active_days.withColumn("next_day", next_day)
        .select(
            "store",
            date_add("offer_day", 1).alias("first_day"),
            coalesce(date_sub("next_day", 1), latest_day).alias("last_day"),
            col("next_day").isNull().alias("is_ongoing"),
        )
        .withColumn("days", datediff("last_day", "first_day") + 1)
        .where(col("days") >= min_days)
    )
