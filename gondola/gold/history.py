"""Price history as validity intervals (SCD Type 2) per store and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, max_by, when

from gondola.gold.prices import price_observations
from gondola.operators.joins import has_hot_key
from gondola.operators.ordering import partition_by_range

_KEY = ("store", "product")
_COLUMNS = (*_KEY, "valid_from", "valid_to", "price", "sightings")


def price_intervals(offers: DataFrame) -> DataFrame:
    """Return one row per run of equal prices, valid from its first observation until the next run starts.

    Most keys need a single shuffle. Hot keys have too many rows for one task, so they are range-partitioned into slices.
    """
    observations_df = price_observations(offers)
    is_hot_key = has_hot_key(observations_df, _KEY)
    unskewed_df = _build_open_intervals(
        observations_df.where(~is_hot_key).repartition(*_KEY)
    ).withColumn("slice", lit(0))
    return (
        _merge_adjacent_intervals(unskewed_df)
        .select(*_COLUMNS)
        .union(build_intervals_by_slice(observations_df.where(is_hot_key)))
    )


def build_intervals_by_slice(observations_df: DataFrame) -> DataFrame:
    """Build intervals within equal-sized slices, then merge only the boundary intervals across slices."""
    intervals_df = _merge_adjacent_intervals(
        partition_by_range(
            _build_open_intervals(observations_df), [*_KEY, "valid_from"], "slice"
        )
    )
    is_interior = (col("run_no") > 1) & col("valid_to").isNotNull()
    return _merge_adjacent_intervals(
        intervals_df.withColumn("slice", when(is_interior, col("slice")))
    ).select(*_COLUMNS)


def _build_open_intervals(observations_df: DataFrame) -> DataFrame:
    """Build one open-ended interval per store, product and scrape time, using the lowest price at that time."""
    return (
        observations_df.groupBy(*_KEY, col("scraped_at").alias("valid_from"))
        .agg(F.min("price").alias("price"))
        .withColumns({"sightings": lit(1), "valid_to": lit(None).cast("timestamp")})
    )


def _merge_adjacent_intervals(intervals_df: DataFrame) -> DataFrame:
    """Within each slice, close every open interval at the start of the next, or merge the two if their prices match."""
    window = Window.partitionBy(*_KEY, "slice").orderBy("valid_from")
    continues_run = (
        lag("price").over(window).eqNullSafe(col("price"))
        & lag("valid_to").over(window).isNull()
    )
    valid_to = coalesce("valid_to", lead("valid_from").over(window))
    return (
        intervals_df.withColumns({"starts_run": ~continues_run, "valid_to": valid_to})
        .withColumn(
            "run_no",
            count_if("starts_run").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*_KEY, "slice", "run_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.min("price").alias("price"),
            F.sum("sightings").alias("sightings"),
        )
    )
