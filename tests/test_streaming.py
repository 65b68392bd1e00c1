"""Streaming jobs must produce the same table regardless of micro-batch boundaries, restarts or replays."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gondola.gold.sql import LATEST_PRICES
from gondola.silver.sql import DISTINCT_PRODUCTS
from gondola.sources import snapshot, tables
from gondola.sources.lakehouse import BRONZE, CLASSIFIED, FEATURES
from gondola.streaming import dedup, live_tables, queries, runner, sql
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    utc_timestamp,
    make_dataframe,
    rows_of,
    run_sql,
    read_snapshot_rows,
)

DAILY_OFFERS_SQL = "SELECT store, product, (scraped_at AT TIME ZONE 'UTC')::DATE AS offer_day, price FROM offers_bronze"
DAILY_KEYS_SQL = f"SELECT DISTINCT store, product, offer_day FROM ({DAILY_OFFERS_SQL})"


class BronzeFileStream:
    """A directory of bronze Parquet files, streamed one file per micro-batch."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def add(self, offers):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(offers, snapshot.TABLE_SCHEMAS[BRONZE]),
            self.folder / f"{file_index}.parquet",
        )

    def stream(self):
        reader = self.spark.readStream.schema(snapshot.TABLE_SCHEMAS[BRONZE]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder))


@pytest.fixture
def feed(spark, tmp_path):
    return BronzeFileStream(spark, tmp_path)


@pytest.fixture
def target(lakehouse):
    return lakehouse.table("target"), lakehouse.checkpoint("target")


@pytest.fixture
def rough_ride(spark, feed, target, awkward, monkeypatch):
    """Run a job over three micro-batches, crash after writing the second, restart, and return the target table."""

    def drain_and_crash(stream_df, write_batch, name, checkpoint):
        def write_and_maybe_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("staged crash")

        runner.drain(stream_df, write_and_maybe_crash, name, checkpoint)

    def run_with_restart(job, *lookup_tables):
        offers = read_snapshot_rows(awkward, BRONZE)
        lookup_dfs = [snapshot.read(spark, awkward, name) for name in lookup_tables]
        feed.add(offers[:400])
        feed.add(offers[400:700])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged crash"
        ):
            patch.setattr(f"{job.__module__}.drain", drain_and_crash)
            job(feed.stream(), *lookup_dfs, *target)
        feed.add(offers[700:])
        job(feed.stream(), *lookup_dfs, *target)
        return tables.read(spark, target[0]).drop(
            live_tables.PART, live_tables.BATCH_ID
        )

    return run_with_restart


def test_current_prices(rough_ride, awkward):
    assert_matches_sql(
        rough_ride(live_tables.keep_current_prices), awkward, LATEST_PRICES
    )


def test_daily_category_counts(rough_ride, awkward):
    assert_matches_sql(
        rough_ride(live_tables.keep_daily_category_counts, FEATURES),
        awkward,
        sql.DAILY_CATEGORY_COUNTS,
    )


def test_pending_queue(rough_ride, awkward):
    assert_matches_sql(
        rough_ride(live_tables.keep_pending_queue, CLASSIFIED),
        awkward,
        sql.PENDING_QUEUE,
    )


def test_first_daily_offers(rough_ride, awkward):
    deduped_df = rough_ride(dedup.keep_first_daily_offers)
    assert_matches_sql(
        deduped_df.select("store", "product", "offer_day"), awkward, DAILY_KEYS_SQL
    )


def test_daily_dedup_takes_price_from_offer_with_same_key(spark, sf_dir):
    deduped_df = queries.stream_dedup_offers(spark, sf_dir)
    assert_matches_sql(deduped_df.drop("price"), sf_dir, DAILY_KEYS_SQL)
    assert set(map(repr, rows_of(deduped_df))) <= set(
        map(repr, rows_of(run_sql(sf_dir, DAILY_OFFERS_SQL)))
    )


def test_pending_queue_raises_on_missing_checkpoint(spark, feed, target, awkward):
    table, checkpoint = target
    classified_df = snapshot.read(spark, awkward, CLASSIFIED)
    feed.add([{"product": "new"}])
    live_tables.keep_pending_queue(feed.stream(), classified_df, table, checkpoint)
    with pytest.raises(runner.MissingCheckpointError):
        live_tables.keep_pending_queue(
            feed.stream(), classified_df, table, f"{checkpoint}-anew"
        )


def test_classified_product_is_removed_from_pending_queue(spark, feed, target):
    for classified_rows in ([], [("a",)]):
        feed.add([("a",), ("b",)])
        live_tables.keep_pending_queue(
            feed.stream(), make_dataframe(spark, classified_rows, CLASSIFIED), *target
        )
    assert rows_of(tables.read(spark, target[0]).select("product", "offers")) == [
        ("b", 2)
    ]


def test_weekly_prices_are_recomputed_only_for_weeks_with_new_offers(
    spark, lakehouse, target
):
    def run_batch(*days_and_prices):
        offers = [
            ("a", price, None, None, day and utc_timestamp(f"2024-05-{day}"))
            for day, price in days_and_prices
        ]
        tables.append(make_dataframe(spark, offers, BRONZE), lakehouse.table(BRONZE))
        live_tables.maintain_weekly_prices(
            lakehouse.table(BRONZE), make_dataframe(spark, [], FEATURES), *target
        )
        weekly_df = tables.read(spark, target[0])
        return rows_of(
            weekly_df.select(
                "week_start", "offers", "mean_price", "_metadata.file_path"
            )
        )

    tables.create(spark, lakehouse.table(BRONZE), snapshot.TABLE_SCHEMAS[BRONZE])
    before = run_batch(
        ("06T00:00", 1.0), ("13T00:00", 2.0), ("26T23:59", 3.0), (None, 9.0)
    )
    after = run_batch(("06T00:00", 1.0), ("12T23:59", 5.0), ("20T00:00", 7.0))
    assert [row[1:3] for row in after] == [(2, 3.0), (1, 2.0), (2, 5.0)]
    assert after[1] == before[1]


@pytest.mark.parametrize(
    "job", [live_tables.keep_current_prices, live_tables.keep_pending_queue]
)
def test_small_batch_does_not_rewrite_existing_files(spark, feed, target, job):
    def run_batch(day, product_ids):
        feed.add(
            (f"p{i}", day, f"s{i}", None, utc_timestamp(f"2024-05-0{day}"))
            for i in product_ids
        )
        job(
            feed.stream(),
            *[make_dataframe(spark, [], CLASSIFIED)]
            * (job is live_tables.keep_pending_queue),
            *target,
        )
        return set(tables.read(spark, target[0]).inputFiles())

    assert run_batch(1, range(1000)) < run_batch(2, range(0, 1000, 50))
    assert (
        tables.read(spark, tables.sibling_table_name(target[0], "log")).count() == 1020
    )
    assert tables.read(spark, target[0]).count() == 1000


def test_dedup_state_persists_across_runs(spark, feed, target, awkward):
    offers = read_snapshot_rows(awkward, BRONZE)
    for batch in (offers[:60], offers[60:]):
        feed.add(batch)
        dedup.keep_distinct_keys(feed.stream(), *target)
    assert_matches_sql(tables.read(spark, target[0]), awkward, DISTINCT_PRODUCTS)


def test_watermark_dedup_keeps_each_distinct_offer(spark, sf_dir):
    deduped_df = queries.stream_dedup_within_watermark(spark, sf_dir).drop("department")
    assert_matches_sql(
        deduped_df,
        sf_dir,
        "SELECT DISTINCT product, price, store, scraped_at FROM offers_bronze",
    )


def test_watermark_dedup_quarantines_late_offers_and_reconciles_row_counts(
    spark, feed, target
):
    def run_batch(*day_offsets):
        timestamps = (
            offset and utc_timestamp("2024-04-30") + timedelta(days=offset)
            for offset in day_offsets
        )
        feed.add(
            {"product": "a", "scraped_at": ts, "datasource": "a1-20240521-000000.json"}
            for ts in timestamps
        )
        return dedup.keep_distinct_offers(
            feed.stream(), *target, allowed_lateness=timedelta(days=5)
        )

    def read_day_offsets(table):
        timestamps = rows_of(tables.read(spark, table).select("scraped_at"))
        return [ts and (ts - utc_timestamp("2024-04-30")).days for (ts,) in timestamps]

    future_day = 365
    assert [
        run_batch(1, 1, 4, None, future_day),
        run_batch(1, 2, 20, None, future_day),
        run_batch(20, 17, 3, None),
    ] == [0, 0, 1]
    # The first batch's state has expired by the third run, so the offer with a null timestamp is written again.
    assert read_day_offsets(target[0]) == [None, None, 1, 2, 4, 17, 20, future_day]
    assert read_day_offsets(tables.sibling_table_name(target[0], "late")) == [3]
    batch_metrics_df = tables.read(
        spark, tables.sibling_table_name(target[0], "batches")
    )
    assert rows_of(
        batch_metrics_df.select("batch_id", "offers", "kept", "repeated", "late")
    ) == [
        (0, 5, 4, 1, 0),
        (1, 5, 2, 3, 0),
        (2, 4, 2, 1, 1),
    ]
