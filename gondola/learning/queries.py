"""The learned jobs, run on a snapshot folder. Each model is saved, and predicts held-out and pending products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from gondola.classification.queries import pending_products
from gondola.learning.brands import BrandTagger, brand_examples
from gondola.learning.examples import (
    Split,
    train_test_split,
    valid_label_or_null,
    select_unanimous_labels,
)
from gondola.learning.naive_bayes import CategoryModel, EdibilityModel
from gondola.learning.substitutes import cluster_substitutes
from gondola.learning.suspects import suspect_labels
from gondola.learning.term_votes import TermVotes
from gondola.session import new_scratch_dir
from gondola.sources import snapshot
from gondola.sources.lakehouse import CLASSIFIED, SILVER
from gondola.sources.schemas import CATEGORIES, EDIBILITY


def learn_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the category model and return its predictions."""
    split = _split(spark, sf_dir, valid_label_or_null("categoria", CATEGORIES))
    return CategoryModel.train(
        split.training, new_scratch_dir(spark, "category-model")
    ).predict(split.targets)


def learn_edible_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the edibility model and return its predicted probabilities."""
    split = _split(spark, sf_dir, valid_label_or_null("comestivel", EDIBILITY))
    return EdibilityModel.train(
        split.training, new_scratch_dir(spark, "edibility-model")
    ).predict(split.targets)


def learn_base_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the base product model and return its predictions."""
    split = _split(spark, sf_dir, col("produto_base"))
    return TermVotes.train(
        split.training, new_scratch_dir(spark, "base-product-model")
    ).predict(split.targets)


def learn_brand_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the brand tagger and return its predictions. The split is grouped by brand to test on unseen brands."""
    examples = brand_examples(snapshot.read(spark, sf_dir, CLASSIFIED))
    split = train_test_split(
        examples, pending_products(spark, sf_dir), by=lower("label")
    )
    return BrandTagger.train(
        split.training, new_scratch_dir(spark, "brand-model")
    ).predict(split.targets)


def flag_suspect_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return labels that disagree with those of similar products, ranked by descending suspicion score."""
    return suspect_labels(snapshot.read(spark, sf_dir, CLASSIFIED))


def cluster_substitute_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each product in the silver table to a cluster of substitutes."""
    return cluster_substitutes(snapshot.read(spark, sf_dir, SILVER))


def _split(spark: SparkSession, sf_dir: str, label: Column) -> Split:
    return train_test_split(
        select_unanimous_labels(snapshot.read(spark, sf_dir, CLASSIFIED), label),
        pending_products(spark, sf_dir),
    )
