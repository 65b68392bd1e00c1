import bisect
import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from gondola.gold import history, indexes, prices, queries, sql
from gondola.sources import snapshot, tables
from gondola.sources.lakehouse import BRONZE, FEATURES
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    make_dataframe,
    get_physical_plan,
    rows_of,
    settings,
    read_snapshot_rows,
    write_snapshot,
)


def test_rerun_overwrites_only_affected_weeks(spark, lakehouse):
    table = lakehouse.table(prices.WEEKLY_PRICES)
    for prices_by_day in ({5: 1.0, 6: 2.0}, {7: 3.0, 13: 4.0}):
        offers = [
            ("a", price, None, None, utc_timestamp(f"2024-05-{day:02}"))
            for day, price in prices_by_day.items()
        ]
        prices.write_weekly_prices(
            make_dataframe(spark, offers, BRONZE),
            make_dataframe(spark, [], FEATURES),
            table,
        )
    assert rows_of(
        tables.read(spark, table).select("week_start", "offers", "mean_price")
    ) == [
        (date(2024, 4, 29), 1, 1.0),
        (date(2024, 5, 6), 1, 3.0),
        (date(2024, 5, 13), 1, 4.0),
    ]


@pytest.mark.parametrize("slices", [1, 4, 40, 150])
def test_price_intervals_do_not_depend_on_partition_count(spark, tmp_path, slices):
    rng = random.Random(9)
    start = utc_timestamp("2024-05-01")
    offers = [
        (
            product,
            rng.choice(price_choices),
            "store",
            None,
            start + timedelta(minutes=minute),
        )
        for product, price_choices in (
            ("steady", [1.0]),
            ("calm", [1.0] * 9 + [2.0]),
            ("wild", [1.0, 2.0, 3.0]),
        )
        for minute in rng.choices(range(400), k=300)
    ]
    sf_dir = write_snapshot(tmp_path, offers_bronze=offers)
    with settings(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        intervals_df = history.build_intervals_by_slice(
            prices.price_observations(snapshot.read(spark, sf_dir, BRONZE))
        )
        assert_matches_sql(intervals_df, sf_dir, sql.PRICE_INTERVALS)


def test_price_history_unions_skewed_and_non_skewed_keys(spark, tmp_path):
    rng = random.Random(12)
    offers = [
        (
            rng.choice(["hot", f"p{i % 500}"]),
            rng.choice([1.0, 1.0, 2.0]),
            "store",
            None,
            timestamp,
        )
        for i in range(40_000)
        for timestamp in [utc_timestamp("2024-05-01") + timedelta(seconds=i)]
    ]
    sf_dir = write_snapshot(tmp_path, offers_bronze=offers)
    intervals_df = queries.price_history_intervals(spark, sf_dir)
    assert "Union" in get_physical_plan(intervals_df)
    assert_matches_sql(intervals_df, sf_dir, sql.PRICE_INTERVALS)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, sf_dir):
    base_by_id = {
        row["id"]: row["produto_base"] for row in read_snapshot_rows(sf_dir, FEATURES)
    }
    prices_by_base = defaultdict(list)
    for offer in read_snapshot_rows(sf_dir, BRONZE):
        if offer["product"] is not None and 0 < (offer["price"] or 0) < math.inf:
            bisect.insort(
                prices_by_base[base_by_id.get(plain.md5(offer["product"]))],
                offer["price"],
            )
    prices_by_base.pop(None, None)
    estimates = rows_of(queries.approx_price_quantiles(spark, sf_dir))
    assert {base: count for base, count, *_ in estimates} == {
        base: len(group) for base, group in prices_by_base.items()
    }
    for base, count, *quantiles in estimates:
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(
                bisect.bisect_left(prices_by_base[base], price) + 1,
                bisect.bisect_right(prices_by_base[base], price) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 1 + count / 100
            )


def test_store_price_levels_compare_only_shared_products(spark):
    monday = utc_timestamp("2024-05-06")
    prices_by_store = {
        "cheap": {"rice": 4.0, "milk": 1.0, "caviar": 900.0},
        "dear": {"rice": 8.0, "milk": 2.0},
    }
    offers = [
        (product, price, store, None, monday)
        for store in prices_by_store
        for product, price in prices_by_store[store].items()
    ]
    levels_df = indexes.store_price_levels(make_dataframe(spark, offers * 2, BRONZE))
    assert_same_rows(
        rows_of(levels_df),
        [(monday.date(), "cheap", 2, 50.0), (monday.date(), "dear", 2, 200.0)],
    )


def test_price_trend_chains_consecutive_weeks_and_ignores_outliers(spark):
    weekly_prices = {
        "rice": [10.0, 11.0, 22.0],
        "typo": [5.0, 500.0, 5.0],
        "rare": [1.0, None, 3.0],
    }
    offers = [
        (
            product,
            price,
            "store",
            None,
            utc_timestamp("2024-05-06") + timedelta(weeks=week),
        )
        for product, series in weekly_prices.items()
        for week, price in enumerate(series)
    ]
    trend_df = indexes.category_price_trends(
        make_dataframe(spark, offers, BRONZE), make_dataframe(spark, [], FEATURES)
    )
    expected = [
        (None, date(2024, 5, 13), 1, 1.1, 110.0),
        (None, date(2024, 5, 20), 1, 2.0, 220.0),
    ]
    assert_same_rows(rows_of(trend_df), expected)
