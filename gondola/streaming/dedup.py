"""Streaming deduplication of offers, with either unbounded or watermark-bounded state."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
)

from gondola.functions.times import time_in_file_name, utc_day
from gondola.operators.dedup import deduplicate_within_partitions
from gondola.operators.joins import find_new_rows
from gondola.operators.merge import insert_if_absent
from gondola.silver.products import without_control_columns
from gondola.sources import tables
from gondola.streaming.runner import drain, run_stateful_stream, validate_checkpoint

_BATCH_ID = "batch_id"
_BATCH_STATS_COLUMNS = (
    "offers bigint, kept bigint, repeated bigint, late bigint, clock timestamp"
)

_log = logging.getLogger(__name__)


def keep_first_daily_offers(offers: DataFrame, table: str, checkpoint: str) -> None:
    """Append one offer per store, product and UTC day, from the first batch that has one. No row is ever too late.

    Keys that are never forgotten would outgrow any state store, so the table is the memory: each batch is compared
    with just the weeks that it touches.
    """
    keys = ["store", "product", "offer_day"]
    columns = (
        "store string, product string, offer_day date, price double, offer_week date"
    )
    tables.create(offers.sparkSession, table, columns, partition_by="offer_week")

    def append_new_offers(batch_df: DataFrame, _: int) -> None:
        deduped_df = batch_df.groupBy(*keys).agg(first("price").alias("price"))
        deduped_df = deduped_df.withColumn("offer_week", trunc("offer_day", "week"))
        insert_if_absent(deduped_df, table, keys, partition_by="offer_week")

    daily_offers = offers.select(
        "store", "product", utc_day("scraped_at").alias("offer_day"), "price"
    )
    drain(daily_offers, append_new_offers, "first_daily_offers", checkpoint)


def keep_distinct_offers(
    offers: DataFrame,
    table: str,
    checkpoint: str,
    *,
    allowed_lateness: timedelta = timedelta(days=30),
    keys: Sequence[str] = ("store", "product", "scraped_at", "price"),
) -> int:
    """Append deduplicated offers, expiring a batch once the maximum event time is ``allowed_lateness`` past it.

    The maximum event time is the latest ``scraped_at`` that is consistent with its file's timestamp, so an outlier
    cannot advance the watermark. Each batch is compared only with unexpired batches, which bounds the work on an
    unbounded stream. Offers with a null or outlier timestamp expire with their batch.

    Offers older than the watermark cannot be checked for duplicates. Spark's built-in watermark would drop them; here
    they go to ``<table>_late`` and their count is returned. The counts in ``<table>_batches`` account for every row.
    """
    spark = offers.sparkSession
    lateness_us = allowed_lateness // timedelta(microseconds=1)
    late_table = tables.sibling_table_name(table, "late")
    stats_table = tables.sibling_table_name(table, "batches")
    for name, df in ((table, without_control_columns(offers)), (late_table, offers)):
        tables.create(
            spark,
            name,
            df.withColumn(_BATCH_ID, lit(0).cast("long")).schema,
            partition_by=_BATCH_ID,
        )
    tables.create(
        spark,
        stats_table,
        f"{_BATCH_STATS_COLUMNS}, {_BATCH_ID} bigint",
        partition_by=_BATCH_ID,
    )
    validate_checkpoint(spark, table, checkpoint)
    late_counts = []

    def append_new_offers(batch_df: DataFrame, batch_id: int) -> None:
        max_event_us, active_batch_ids = _get_watermark_state(
            tables.read(batch_df.sparkSession, stats_table), batch_id, lateness_us
        )
        is_late = coalesce(
            unix_micros("scraped_at") < lit(max_event_us).cast("long") - lateness_us,
            lit(False),
        )
        deduped_df = without_control_columns(batch_df.where(~is_late)).dropDuplicates(
            list(keys)
        )
        if active_batch_ids:
            recent_df = tables.read(batch_df.sparkSession, table).where(
                col(_BATCH_ID).isin(active_batch_ids)
            )
            deduped_df = find_new_rows(recent_df, deduped_df, keys)
        tables.add_partition(deduped_df, table, _BATCH_ID, str(batch_id))

        max_event_expr = greatest(
            unix_micros(F.max(_validated_event_time(batch_df))), lit(max_event_us)
        )
        total, num_late, max_event_us = batch_df.agg(
            count("*"), count_if(is_late), max_event_expr
        ).first()
        if num_late:
            tables.add_partition(
                batch_df.where(is_late), late_table, _BATCH_ID, str(batch_id)
            )
            _log.warning(
                "%d offers came more than %s late and went to %s.",
                num_late,
                allowed_lateness,
                late_table,
            )
        num_written = (
            tables.read(batch_df.sparkSession, table)
            .where(col(_BATCH_ID) == batch_id)
            .count()
        )
        stats = {
            "offers": total,
            "kept": num_written,
            "repeated": total - num_late - num_written,
            "late": num_late,
        }
        stats["clock"] = timestamp_micros(lit(max_event_us).cast("long"))
        stats_df = spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in stats.items())
        )
        tables.add_partition(stats_df, stats_table, _BATCH_ID, str(batch_id))
        late_counts.append(num_late)

    drain(offers, append_new_offers, "distinct_offers", checkpoint)
    return sum(late_counts)


def keep_distinct_keys(
    offers: DataFrame, table: str, checkpoint: str, keys: Sequence[str] = ("product",)
) -> None:
    """Append each distinct key once, tracking all seen keys in the state store.

    Batches never read the target table, which suits frequent small batches, but state grows with the product catalogue.
    """
    deduped_df = deduplicate_within_partitions(
        offers.select(*keys), keys
    ).dropDuplicates()
    run_stateful_stream(deduped_df, table, "distinct_keys", checkpoint)


def _validated_event_time(offers: DataFrame) -> Column:
    """Return ``scraped_at`` if it is less than a day ahead of both the file time and the current time, else null.

    The file time is ``arrived_at`` if that column exists, otherwise the timestamp in the file name.
    """
    file_time = (
        col("arrived_at")
        if "arrived_at" in offers.columns
        else time_in_file_name(col("datasource"))
    )
    day_before = unix_seconds("scraped_at") - timedelta(days=1).total_seconds()
    return when(
        (day_before < unix_seconds(file_time)) & (day_before < unix_timestamp()),
        col("scraped_at"),
    )


def _get_watermark_state(
    stats_df: DataFrame, batch_id: int, lateness_us: int
) -> tuple[int | None, list[int]]:
    """Return the maximum event time before this batch, in microseconds, and the IDs of unexpired earlier batches."""
    prior_df = stats_df.where(col(_BATCH_ID) < batch_id).select(
        _BATCH_ID, unix_micros("clock").alias("clock")
    )
    initial_event_us, max_event_us = prior_df.agg(
        F.min("clock"), F.max("clock")
    ).first()
    if max_event_us is not None:
        prior_df = prior_df.where(
            coalesce("clock", lit(initial_event_us)) >= max_event_us - lateness_us
        )
    return max_event_us, [row[_BATCH_ID] for row in prior_df.collect()]
