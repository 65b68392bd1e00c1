"""Naive Bayes over hashed terms for the low-cardinality labels: category and edibility.

Training is a single pass that only sums integers, so the model is independent of how the examples are partitioned.
Model size is fixed by the number of hash buckets.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
)

from gondola.functions.keys import hash_bucket
from gondola.learning.examples import terms
from gondola.sources import files
from gondola.sources.schemas import CATEGORIES, EDIBILITY, EDIBLE

TERM_BUCKETS = 1 << 17

_SMOOTHING = 0.1
_CALIBRATION_FOLDS = 8
_MAX_MARGIN = 100


@dataclass(frozen=True)
class CategoryModel:
    """Predicts one of the three categories."""

    bayes: NaiveBayesModel

    @classmethod
    def train(
        cls, examples: DataFrame, model_dir: str, term_buckets: int = TERM_BUCKETS
    ) -> "CategoryModel":
        """Train on ``item`` and ``label`` and save the model to a new directory."""
        model = _fit(examples, CATEGORIES, term_buckets)
        model.save(model_dir)
        return cls(model)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CategoryModel":
        """Load the model from ``model_dir``."""
        return cls(NaiveBayesModel.read().session(spark).load(model_dir))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the category of each ``item``."""
        category = lit(list(CATEGORIES))[col("prediction").cast("int")]
        return _predict(self.bayes, df).select(*df.columns, category.alias("predicted"))


@dataclass(frozen=True)
class EdibilityModel:
    """Estimates the probability that a product is edible.

    Naive Bayes ranks well but is overconfident, so its log-odds are calibrated with Platt scaling on a held-out eighth
    of the examples. A score near 0.5 then reflects real uncertainty and should be deferred to the language model.
    """

    bayes: NaiveBayesModel
    slope: float
    intercept: float

    @classmethod
    def train(
        cls, examples: DataFrame, model_dir: str, term_buckets: int = TERM_BUCKETS
    ) -> "EdibilityModel":
        """Train on ``item`` and ``label`` and save the model to a new directory."""
        is_calibration = hash_bucket(_CALIBRATION_FOLDS, "item") == 0
        model = _fit(examples.where(~is_calibration), EDIBILITY, term_buckets)
        histogram = (
            _with_margin(model, examples.where(is_calibration))
            .groupBy(F.round("margin"))
            .agg(count_if(col("label") == EDIBLE), count("*"))
        )
        platt_params = _fit_logistic(
            np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 3)
        )
        model.save(f"{model_dir}/bayes")
        files.write_text(
            examples.sparkSession, f"{model_dir}/scale.json", json.dumps(platt_params)
        )
        return cls(model, *platt_params)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "EdibilityModel":
        """Load the model from ``model_dir``."""
        model = NaiveBayesModel.read().session(spark).load(f"{model_dir}/bayes")
        return cls(
            model, *json.loads(files.read_text(spark, f"{model_dir}/scale.json"))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an ``edible_score`` column with the probability (0 to 1) that each ``item`` is edible."""
        score = 1 / (1 + exp(-(col("margin") * self.slope + self.intercept)))
        return _with_margin(self.bayes, df).select(
            *df.columns, score.alias("edible_score")
        )


def _fit(
    examples: DataFrame, labels: Sequence[str], term_buckets: int
) -> NaiveBayesModel:
    # Add one empty example per label so every class keeps its index, even if it is absent from the training data.
    placeholders = examples.sparkSession.range(1, numPartitions=1).select(
        lit(""), explode(lit(list(labels)))
    )
    indexed = examples.select("item", "label").union(placeholders)
    indexed = indexed.withColumn(
        "label", array_position(lit(list(labels)), col("label")) - 1
    )
    return NaiveBayes(smoothing=_SMOOTHING).fit(_hash_terms(indexed, term_buckets))


def _hash_terms(df: DataFrame, term_buckets: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=term_buckets, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms("item")))


def _predict(model: NaiveBayesModel, df: DataFrame) -> DataFrame:
    return model.transform(_hash_terms(df, model.numFeatures))


def _with_margin(model: NaiveBayesModel, df: DataFrame) -> DataFrame:
    """Add ``margin``, the log-odds of being edible, clipped to bound the size of the calibration histogram."""
    margin = col("scores")[0] - col("scores")[1]
    scored = _predict(model, df).withColumn(
        "scores", vector_to_array(col("rawPrediction"))
    )
    return scored.withColumn(
        "margin", greatest(least(margin, lit(_MAX_MARGIN)), lit(-_MAX_MARGIN))
    )


def _fit_logistic(histogram: np.ndarray, n_iterations: int = 50) -> list[float]:
    """Fit slope and intercept to (margin, edible count, total count) rows by Newton's method with a mild L2 penalty."""
    margins, positives, totals = histogram.T
    design = np.column_stack([margins, np.ones_like(margins)])
    weights = np.zeros(2)
    for _ in range(n_iterations):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (positives - totals * probs) - weights
        hessian = (design.T * (totals * probs * (1 - probs))) @ design + np.eye(2)
        weights += np.linalg.solve(hessian, gradient)
    return weights.tolist()
