"""Feature jobs and reports that run against a snapshot directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gondola.features import table
from gondola.gold.prices import price_observations, store_price_features
from gondola.sources import snapshot
from gondola.sources.lakehouse import BRONZE, CLASSIFIED, FEATURES, Lakehouse

NEWER_PERIOD_START = datetime(2024, 3, 1, tzinfo=UTC)

_LOOKUP_COLUMNS = (
    "has_features",
    "marca",
    "tamanho",
    "produto_base",
    "categoria",
    "comestivel",
)


def register_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register a new feature table from the classified table and return it."""
    lakehouse = snapshot.open_lakehouse(spark, sf_dir, read_only=(CLASSIFIED,))
    table.register_features(spark, lakehouse)
    return lakehouse.read(spark, FEATURES)


def publish_features_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the classified table into the published features and return the result."""
    lakehouse = snapshot.open_lakehouse(spark, sf_dir, read_only=(CLASSIFIED, FEATURES))
    table.publish_features(spark, lakehouse)
    return lakehouse.read(spark, FEATURES)


def publish_store_price_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register price features by store and product from the older offers, then upsert those from the newer offers."""
    table_name = Lakehouse.scratch(spark).table("store_price_features")
    observations = price_observations(snapshot.read(spark, sf_dir, BRONZE))
    is_newer = col("scraped_at") >= NEWER_PERIOD_START
    older, newer = (
        store_price_features(observations.where(in_period))
        for in_period in (~is_newer, is_newer)
    )
    table.register_table(
        table_name, ["store", "product"], older, "What each store asks for each product"
    )
    table.upsert_rows(table_name, newer)
    return spark.table(table_name)


def feature_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids in the classified table that would violate the feature table's primary key."""
    return table.key_violations(snapshot.read(spark, sf_dir, CLASSIFIED))


def feature_publish_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the changes that publishing would make to the feature table."""
    return table.publish_preview(
        snapshot.read(spark, sf_dir, CLASSIFIED), snapshot.read(spark, sf_dir, FEATURES)
    )


def feature_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every offer with the published features of its product."""
    offers = snapshot.read(spark, sf_dir, BRONZE).select(
        "product", "store", "scraped_at", "price"
    )
    features = snapshot.read(spark, sf_dir, FEATURES).withColumn(
        "has_features", lit(True)
    )
    enriched = table.attach_features(offers, features, _LOOKUP_COLUMNS, rescan=True)
    return enriched.select(*offers.columns, "id", *_LOOKUP_COLUMNS).fillna(
        False, "has_features"
    )
