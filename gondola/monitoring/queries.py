"""Entry points for running the monitoring reports on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from gondola.monitoring import layers, model, scrapers
from gondola.sources import snapshot
from gondola.sources.lakehouse import BRONZE, CLASSIFIED, FEATURES, MODEL_CALLS, SILVER


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the layers to find unprocessed or orphaned products."""
    return layers.reconcile(
        *(
            snapshot.read(spark, sf_dir, name)
            for name in (BRONZE, SILVER, CLASSIFIED, FEATURES)
        )
    )


def classification_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report classification coverage by store and department."""
    return layers.coverage(
        snapshot.read(spark, sf_dir, BRONZE), snapshot.read(spark, sf_dir, CLASSIFIED)
    )


def new_products_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily catalogue growth."""
    return layers.catalogue_growth(snapshot.read(spark, sf_dir, BRONZE))


def model_usage_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily model calls and token usage."""
    return model.usage_by_day(snapshot.read(spark, sf_dir, MODEL_CALLS))


def label_agreement_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often predicted categories match or differ from the published category."""
    return model.category_agreement(
        snapshot.read(spark, sf_dir, MODEL_CALLS),
        snapshot.read(spark, sf_dir, FEATURES),
    )


def scrape_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the periods in which no offers were scraped for a store."""
    return scrapers.silent_periods(snapshot.read(spark, sf_dir, BRONZE))
