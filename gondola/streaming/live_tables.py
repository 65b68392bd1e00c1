"""Summary tables maintained incrementally from the offer stream.

Each micro-batch is aggregated to one row per key. Tables keyed by time upsert it into the few weekly partitions it
touches. Tables keyed by product append it to a change log, since any batch would touch every partition. The table is
the only state, so late rows are processed like any other and no keys are held in memory between batches.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc

from gondola.classification.pending import classified_products
from gondola.features.table import attach_features
from gondola.functions.times import is_in_utc_weeks, utc_day, utc_week
from gondola.gold.prices import latest_prices, price_observations, write_weekly_prices
from gondola.operators.change_log import ChangeLog
from gondola.operators.joins import anti_join
from gondola.operators.merge import CombineFn, upsert
from gondola.sources import tables
from gondola.sources.schemas import EDIBLE
from gondola.streaming.runner import drain, validate_checkpoint, stream_table

# Metadata columns of the daily counts: the partition key and the ID of the last batch applied to the row.
PART, BATCH_ID = "part", "batch_id"


def keep_current_prices(offers: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain the latest price per store and product, breaking timestamp ties by the lowest price."""
    agg_exprs = {
        "scraped_at": "max(scraped_at)",
        "price": "max_by(price, struct(scraped_at, -price))",
    }
    price_log = ChangeLog(offers.sparkSession, table, ["store", "product"], agg_exprs)
    observations = price_observations(offers)
    price_log.create(observations.schema)
    drain(
        observations,
        lambda batch_df, _: price_log.change(latest_prices(batch_df)),
        "current_prices",
        checkpoint,
    )


def keep_daily_category_counts(
    offers: DataFrame, features: DataFrame, table: str, checkpoint: str
) -> None:
    """Maintain total and edible offer counts per UTC day, store and category, partitioned by week."""
    keys = ["offer_day", "store", "categoria"]
    columns = "offer_day date, store string, categoria string, offers bigint, edible_offers bigint"
    tables.create(
        offers.sparkSession,
        table,
        f"{columns}, {BATCH_ID} bigint, {PART} date",
        partition_by=PART,
    )
    validate_checkpoint(offers.sparkSession, table, checkpoint)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            attach_features(
                batch_df, features, ["categoria", "comestivel"], rescan=True
            )
            .groupBy(*keys)
            .agg(
                count("*").alias("offers"),
                count_if(col("comestivel") == EDIBLE).alias("edible_offers"),
            )
            .withColumns(
                {BATCH_ID: lit(batch_id).cast("long"), PART: trunc("offer_day", "week")}
            )
        )
        combine_counts = _make_idempotent_combiner(
            keys, {"offers": F.sum, "edible_offers": F.sum}, batch_id
        )
        upsert(counts, table, keys, partition_by=PART, combine=combine_counts)

    valid_df = offers.where(col("scraped_at").isNotNull())
    drain(
        valid_df.select(utc_day("scraped_at").alias("offer_day"), "store", "product"),
        merge_batch,
        "daily_counts",
        checkpoint,
    )


def keep_pending_queue(
    offers: DataFrame, classified: DataFrame, table: str, checkpoint: str
) -> None:
    """Maintain the offer count and the first-seen and last-seen timestamps of each unclassified product.

    Products classified since an earlier run are removed from the queue by the next batch.
    """
    agg_exprs = {
        "offers": "sum(offers)",
        "first_seen_at": "min(first_seen_at)",
        "last_seen_at": "max(last_seen_at)",
    }
    queue = ChangeLog(
        offers.sparkSession, table, ["product"], agg_exprs, keep_if="offers > 0"
    )
    queue.create(
        "product string, offers bigint, first_seen_at timestamp, last_seen_at timestamp"
    )
    validate_checkpoint(offers.sparkSession, table, checkpoint)
    classified_keys = classified_products(classified)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        product_stats = batch_df.groupBy("product").agg(
            count("*").alias("offers"),
            F.min("scraped_at").alias("first_seen_at"),
            F.max("scraped_at").alias("last_seen_at"),
        )
        additions = anti_join(
            product_stats, classified_keys, ["product"], null_safe=False
        )
        retractions = (
            queue.read()
            .join(classified_keys, "product")
            .withColumn("offers", -col("offers"))
        )
        queue.change(additions.unionByName(retractions), batch_id)

    observations = offers.where(col("product").isNotNull()).select(
        "product", "scraped_at"
    )
    drain(observations, merge_batch, "pending_queue", checkpoint)


def maintain_weekly_prices(
    bronze: str, features: DataFrame, table: str, checkpoint: str
) -> None:
    """Maintain the gold weekly prices table, recomputing only the weeks with new offers in table ``bronze``.

    Distinct counts are not additive across batches, so the stream is only used to identify stale weeks.
    """

    def recompute_stale_weeks(batch_df: DataFrame, _: int) -> None:
        if weeks := [week for (week,) in batch_df.dropna().distinct().collect()]:
            weekly_offers = tables.read(batch_df.sparkSession, bronze).where(
                is_in_utc_weeks(col("scraped_at"), weeks)
            )
            write_weekly_prices(weekly_offers, features, table)

    offers = stream_table(features.sparkSession, bronze)
    drain(
        offers.select(utc_week("scraped_at").alias("week_start")),
        recompute_stale_weeks,
        "weekly_prices",
        checkpoint,
    )


def _make_idempotent_combiner(
    keys: Sequence[str], agg_fns: Mapping[str, Callable[[str], Column]], batch_id: int
) -> CombineFn:
    """Return a function that merges a batch into the stored aggregates, skipping rows it updated before a crash."""

    def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unapplied_df = anti_join(
            updates_df, existing_df.where(col(BATCH_ID) >= batch_id), keys
        )
        agg_exprs = (
            agg_fn(name).alias(name)
            for name, agg_fn in {**agg_fns, BATCH_ID: F.max}.items()
        )
        return (
            existing_df.unionByName(unapplied_df).groupBy(*keys, PART).agg(*agg_exprs)
        )

    return combine
