"""Build training, test and inference datasets from the classified table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    flatten,
    get,
    lit,
    transform,
    when,
    xxhash64,
)

from gondola.functions.evaluation import let
from gondola.functions.keys import content_key
from gondola.functions.text import words
from gondola.session import materialize, repartition_small_scan

# Retailers abbreviate words to this many letters.
STEM_LENGTH = 4


@dataclass(frozen=True)
class Split:
    """``training`` has ``item`` and ``label``. ``targets`` also has ``data_split``: test or pending (unlabelled)."""

    training: DataFrame
    targets: DataFrame


def valid_label_or_null(column: str, labels: Sequence[str]) -> Column:
    """Return the column value if it is in ``labels``, otherwise null."""
    return when(col(column).isin(*labels), col(column))


def select_unanimous_labels(classified: DataFrame, label: Column) -> DataFrame:
    """Return the items with exactly one distinct non-null ``label``, along with that label."""
    return (
        classified.groupBy("item")
        .agg(F.min(label).alias("label"), F.max(label).alias("last_label"))
        .where(col("label") == col("last_label"))
        .drop("last_label")
    )


def train_test_split(
    examples: DataFrame, pending: DataFrame, by: Column | str = "item"
) -> Split:
    """Hold out 3/16 of the examples by hashing ``by``, so split assignments stay stable as examples are added."""
    examples = materialize(
        examples.withColumn(
            "is_held_out", content_key(by).substr(1, 1).isin("0", "1", "2")
        )
    )
    test_examples = examples.where("is_held_out").select(
        "item", lit("test").alias("data_split"), "label"
    )
    targets = test_examples.union(pending.select("product", lit("pending"), lit(None)))
    return Split(
        repartition_small_scan(
            examples.where(~col("is_held_out")).select("item", "label")
        ),
        targets,
    )


def terms(text: Column | str) -> Column:
    """Return the distinct unigram, stem and bigram features of a text as 64-bit hashes.

    Bigrams distinguish "leite condensado" from "leite hidratante", and a leading "uva" (the fruit) from the flavour.
    """

    def extract_features(tokens: Column) -> Column:
        def hash_word_features(word: Column, i: Column) -> Column:
            stem = word.substr(1, STEM_LENGTH)
            prev = get(tokens, i - 1)
            return array(
                xxhash64(word),
                xxhash64(lit("stem"), stem),
                xxhash64(lit("pair"), prev, word),
            )

        return array_distinct(flatten(transform(tokens, hash_word_features)))

    return let(words(text), extract_features)
