"""A weighted-voting text classifier for high-cardinality labels, stored as a table.

Each term votes for the labels it most often co-occurs with, weighted by how specific it is to each. There is no dense
term-by-label matrix, so neither the vocabulary nor the label set has to fit on one machine. Weights are integers,
which makes predictions independent of partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
)

from gondola.learning.ballots import join_term_votes
from gondola.learning.examples import terms
from gondola.session import materialize

MAX_VOTE_WEIGHT = 1_000_000

# Appended to every text so that texts with no known terms fall back to the most frequent label.
_BIAS_TERM = 0


def term_counts(occurrences: DataFrame) -> DataFrame:
    """Count the occurrences of each ``term`` per ``label`` (``count``) and across all labels (``total``).

    Pairs whose weight rounds down to zero, even with one occurrence of another label left out, are pruned. This does
    not change any vote total and, given the ``vote_weight`` formula, leaves at most 31 labels per term.
    """
    counts = materialize(occurrences.groupBy("term", "label").count())
    with_totals = counts.join(
        counts.groupBy("term").agg(F.sum("count").alias("total")), "term"
    )
    return with_totals.where(vote_weight(col("count"), col("total") - 1) > 0)


def vote_weight(count: Column, total: Column) -> Column:
    """Return a weight near ``MAX_VOTE_WEIGHT`` for frequent single-label terms, and low for rare or ambiguous ones."""
    return floor(F.pow(count / (total + 1), 4) * MAX_VOTE_WEIGHT)


@dataclass(frozen=True)
class TermVotes:
    """Classifier backed by a table of ``term``, ``label`` and ``weight``."""

    votes: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, model_dir: str) -> "TermVotes":
        """Train on ``item`` and ``label`` and save the model to a new directory."""
        weight = vote_weight(col("count"), col("total"))
        counts = term_counts(
            examples.select("label", explode(terms("item")).alias("term"))
        )
        most_frequent_label = (
            examples.groupBy("label").count().sort(desc("count"), "label").limit(1)
        )
        fallback = most_frequent_label.select(lit(_BIAS_TERM), "label", lit(1))
        counts.select("term", "label", weight.alias("weight")).union(
            fallback
        ).write.parquet(model_dir)
        return cls.load(examples.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TermVotes":
        """Load the model from ``model_dir``."""
        return cls(
            spark.read.schema("term long, label string, weight long").parquet(model_dir)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the highest-scoring label for each ``item``."""
        all_terms = array_append(terms("item"), lit(_BIAS_TERM).cast("long"))
        with_ids = materialize(
            df.withColumns(
                {"text_id": monotonically_increasing_id(), "_terms": all_terms}
            )
        )
        predictions = (
            join_term_votes(
                with_ids.select("text_id", col("_terms").alias("terms")),
                self.votes,
                "text_id",
            )
            .groupBy("text_id", "label")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("text_id")
            .agg(F.min(struct(-col("votes"), "label"))["label"].alias("predicted"))
        )
        return with_ids.join(predictions, "text_id", "left").drop("text_id", "_terms")
