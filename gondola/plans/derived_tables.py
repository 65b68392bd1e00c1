"""Derived tables built from the lakehouse layers. Each is refreshed by a job of the same name."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gondola.bronze import audit
from gondola.classification import pending
from gondola.curation import known_terms, labels, variants
from gondola.features import table as features
from gondola.gold import history, indexes, prices
from gondola.learning import predictions, substitutes, suspects
from gondola.monitoring import layers, model, scrapers
from gondola.silver import products
from gondola.sources import tables
from gondola.sources.lakehouse import (
    BRONZE,
    CLASSIFIED,
    FEATURES,
    MODEL_CALLS,
    SILVER,
    Lakehouse,
)
from gondola.streaming import dedup, live_tables
from gondola.streaming.runner import stream_table

# Refreshes the named table in the given lakehouse.
RefreshFn = Callable[[SparkSession, Lakehouse, str], None]


def _make_full_refresh(
    transform: Callable[..., DataFrame], *input_tables: str
) -> RefreshFn:
    """Build a refresh function that fully recomputes a table from its input tables."""

    def refresh(spark: SparkSession, lakehouse: Lakehouse, name: str) -> None:
        _overwrite_table(
            transform(*(lakehouse.read(spark, table) for table in input_tables)),
            lakehouse.table(name),
        )

    return refresh


def _make_streaming_refresh(
    run_stream: Callable[..., object], *lookup_tables: str
) -> RefreshFn:
    """Build a refresh function that streams from bronze, reading only the offers added since the last run."""

    def refresh(spark: SparkSession, lakehouse: Lakehouse, name: str) -> None:
        offers = stream_table(spark, lakehouse.table(BRONZE))
        lookup_dfs = (lakehouse.read(spark, table) for table in lookup_tables)
        run_stream(
            offers, *lookup_dfs, lakehouse.table(name), lakehouse.checkpoint(name)
        )

    return refresh


def _refresh_weekly_prices(
    spark: SparkSession, lakehouse: Lakehouse, name: str
) -> None:
    bronze_table = lakehouse.table(BRONZE)
    features_df = lakehouse.read(spark, FEATURES)
    live_tables.maintain_weekly_prices(
        bronze_table, features_df, lakehouse.table(name), lakehouse.checkpoint(name)
    )


def _refresh_predicted_labels(
    spark: SparkSession, lakehouse: Lakehouse, name: str
) -> None:
    """Predict labels for unclassified products and record the model directory in the ``models`` table property."""
    classified = lakehouse.read(spark, CLASSIFIED)
    model_dir = lakehouse.folder("models", uuid.uuid4().hex)
    unclassified = pending.find_unclassified_products(
        lakehouse.read(spark, SILVER), classified
    )
    _overwrite_table(
        predictions.predicted_labels(unclassified, classified, model_dir),
        lakehouse.table(name),
    )
    tables.set_properties(spark, lakehouse.table(name), {"models": model_dir})


def _compute_nearest_items(silver: DataFrame, classified: DataFrame) -> DataFrame:
    return variants.find_nearest_items(
        pending.find_unclassified_products(silver, classified), classified
    )


def _compute_known_term_matches(silver: DataFrame, classified: DataFrame) -> DataFrame:
    return known_terms.match_known_terms(
        pending.find_unclassified_products(silver, classified),
        known_terms.known_terms(classified),
    )


def _overwrite_table(df: DataFrame, table: str) -> None:
    tables.create(df.sparkSession, table, df.schema)
    tables.replace(df, table)


DERIVED_TABLES: dict[str, RefreshFn] = {
    "daily_offers": _make_streaming_refresh(dedup.keep_first_daily_offers),
    "distinct_offers": _make_streaming_refresh(dedup.keep_distinct_offers),
    "current_prices": _make_streaming_refresh(live_tables.keep_current_prices),
    "daily_category_offers": _make_streaming_refresh(
        live_tables.keep_daily_category_counts, FEATURES
    ),
    "pending_queue": _make_streaming_refresh(
        live_tables.keep_pending_queue, CLASSIFIED
    ),
    "weekly_prices": _refresh_weekly_prices,
    "cheapest_unit_prices": _make_full_refresh(
        prices.cheapest_per_unit, BRONZE, FEATURES
    ),
    "price_quantiles": _make_full_refresh(prices.price_quantiles, BRONZE, FEATURES),
    "price_outliers": _make_full_refresh(prices.outlying_prices, BRONZE),
    "price_history": _make_full_refresh(history.price_intervals, BRONZE),
    "store_price_index": _make_full_refresh(indexes.store_price_levels, BRONZE),
    "category_price_trend": _make_full_refresh(
        indexes.category_price_trends, BRONZE, FEATURES
    ),
    "file_quality": _make_full_refresh(audit.quality_by_file, BRONZE),
    "schema_drift": _make_full_refresh(audit.schema_drift, BRONZE),
    "rescued_prices": _make_full_refresh(audit.rescued_prices, BRONZE),
    "scrape_gaps": _make_full_refresh(scrapers.silent_periods, BRONZE),
    "hot_products": _make_full_refresh(products.hot_products, BRONZE),
    "product_estimates": _make_full_refresh(
        products.distinct_product_estimates, BRONZE
    ),
    "catalogue_growth": _make_full_refresh(layers.catalogue_growth, BRONZE),
    "layer_reconciliation": _make_full_refresh(
        layers.reconcile, BRONZE, SILVER, CLASSIFIED, FEATURES
    ),
    "classification_coverage": _make_full_refresh(layers.coverage, BRONZE, CLASSIFIED),
    "pending_workload": _make_full_refresh(pending.workload, SILVER, CLASSIFIED),
    "model_usage": _make_full_refresh(model.usage_by_day, MODEL_CALLS),
    "label_agreement": _make_full_refresh(
        model.category_agreement, MODEL_CALLS, FEATURES
    ),
    "key_violations": _make_full_refresh(features.key_violations, CLASSIFIED),
    "publish_preview": _make_full_refresh(
        features.publish_preview, CLASSIFIED, FEATURES
    ),
    "consensus_labels": _make_full_refresh(labels.majority_labels, CLASSIFIED),
    "repaired_labels": _make_full_refresh(labels.repair_labels, CLASSIFIED),
    "altered_items": _make_full_refresh(variants.altered_items, SILVER, CLASSIFIED),
    "variant_groups": _make_full_refresh(variants.variant_groups, CLASSIFIED),
    "nearest_items": _make_full_refresh(_compute_nearest_items, SILVER, CLASSIFIED),
    "known_term_matches": _make_full_refresh(
        _compute_known_term_matches, SILVER, CLASSIFIED
    ),
    "predicted_labels": _refresh_predicted_labels,
    "suspect_labels": _make_full_refresh(suspects.suspect_labels, CLASSIFIED),
    "substitutes": _make_full_refresh(substitutes.cluster_substitutes, SILVER),
}
