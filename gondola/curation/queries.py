"""Curation reports that run against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from gondola.classification.queries import pending_products
from gondola.curation import known_terms, labels, variants
from gondola.sources import snapshot
from gondola.sources.lakehouse import CLASSIFIED, SILVER


def consensus_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one classification per item, chosen by majority vote."""
    return labels.majority_labels(snapshot.read(spark, sf_dir, CLASSIFIED))


def normalize_label_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the category and edibility of each classified row to the allowed values."""
    return labels.repair_labels(snapshot.read(spark, sf_dir, CLASSIFIED))


def relink_altered_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match items whose text the model altered to the original products, which are still pending."""
    return variants.altered_items(
        snapshot.read(spark, sf_dir, SILVER), snapshot.read(spark, sf_dir, CLASSIFIED)
    )


def product_variant_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the spelling variants of each product under one canonical item."""
    return variants.variant_groups(snapshot.read(spark, sf_dir, CLASSIFIED))


def nearest_classified_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each pending product to a near-duplicate item whose answer could be reused."""
    return variants.find_nearest_items(
        pending_products(spark, sf_dir), snapshot.read(spark, sf_dir, CLASSIFIED)
    )


def classify_by_known_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a brand and a base product to each pending product without calling the model."""
    terms = known_terms.known_terms(snapshot.read(spark, sf_dir, CLASSIFIED))
    return known_terms.match_known_terms(pending_products(spark, sf_dir), terms)
