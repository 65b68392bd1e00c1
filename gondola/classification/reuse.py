"""Reuse existing answers for spelling variants of classified items to avoid the cost of a model call."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, struct

from gondola.classification.answers import is_valid
from gondola.functions.keys import content_key
from gondola.functions.text import fold
from gondola.operators.dedup import first_per_key
from gondola.operators.joins import lookup_join
from gondola.session import materialize
from gondola.sources.schemas import ANSWER_FIELDS, ATTRIBUTES


def reuse_answers_by_normalized_text(
    pending: DataFrame, classified: DataFrame
) -> DataFrame:
    """Return a classified row for each pending product that matches an item, ignoring case, accents and punctuation.

    All attributes come from the most frequent valid answer among the matches. Ties go to the answer that sorts first.
    """
    normalized_products = materialize(
        pending.select("product", nullif(fold("product"), lit("")).alias("folded"))
    )
    valid_answers = classified.where(is_valid(struct(*ANSWER_FIELDS)))
    answer_counts = valid_answers.groupBy(
        fold("item").alias("folded"), *ATTRIBUTES
    ).count()
    most_frequent_answers = materialize(
        first_per_key(answer_counts, ["folded"], [-col("count")])
    )
    return lookup_join(
        normalized_products, most_frequent_answers, "folded", "inner", rescan=True
    ).select(
        col("product").alias("item"), *ATTRIBUTES, content_key("product").alias("id")
    )
