"""Detect likely label errors by comparing each label with those of similar products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    struct,
    transform,
    when,
    xxhash64,
)

from gondola.curation.labels import normalize_category, normalize_edibility
from gondola.functions.text import fold
from gondola.learning.ballots import join_term_votes
from gondola.learning.examples import terms
from gondola.learning.term_votes import MAX_VOTE_WEIGHT, term_counts, vote_weight
from gondola.operators.ordering import add_row_numbers
from gondola.session import materialize, repartition_small_scan


def suspect_labels(classified: DataFrame, min_suspicion: float = 0.5) -> DataFrame:
    """Return the category, edibility and base product labels to reclassify, ranked by descending suspicion score.

    Each label is scored by leave-one-out term voting, so a product never supports its own label. ``suspicion``
    (0 to 1) is the margin of the ``suggested`` label over the assigned one as a fraction of all votes. Category and
    edibility spellings are corrected, and base products normalized, before comparison.
    """
    item_labels = materialize(
        _distinct_item_labels(repartition_small_scan(classified))
        .withColumn(
            "terms", transform(terms("item"), lambda term: xxhash64("field_name", term))
        )
        .withColumn("claim_id", monotonically_increasing_id())
    )
    flagged = materialize(
        item_labels.drop("terms").join(
            _score_suspect_labels(item_labels, min_suspicion), "claim_id"
        )
    )
    sort_keys = ["credit", "item", "field_name", "label"]
    ranked = add_row_numbers(
        flagged.withColumn("credit", -col("suspicion")), sort_keys, "suspect_no"
    )
    return ranked.select(
        "suspect_no", "item", "field_name", "label", "suggested", "suspicion"
    )


def _distinct_item_labels(classified: DataFrame) -> DataFrame:
    """Unpivot the normalized labels into distinct, non-null (``item``, ``field_name``, ``label``) rows."""
    normalized = {
        "categoria": normalize_category(),
        "comestivel": normalize_edibility(),
        "produto_base": nullif(fold("produto_base"), lit("")),
    }
    labels = map_from_arrays(lit(list(normalized)), array(*normalized.values()))
    return (
        classified.select("item", explode(labels).alias("field_name", "label"))
        .dropna()
        .distinct()
    )


def _score_suspect_labels(item_labels: DataFrame, min_suspicion: float) -> DataFrame:
    """Return the ``suggested`` label and ``suspicion`` score for each label scoring at least ``min_suspicion``."""
    occurrences = item_labels.select("label", explode("terms").alias("term"))
    term_stats = materialize(
        term_counts(occurrences)
        .where(col("total") > 1)
        .withColumnRenamed("label", "suggested")
    )
    is_own_label = col("suggested") == col("label")
    return (
        join_term_votes(
            item_labels.select("claim_id", "label", "terms"), term_stats, "claim_id"
        )
        .groupBy("claim_id", "suggested", is_own_label.alias("is_own"))
        .agg(
            F.sum(
                vote_weight(col("count") - is_own_label.cast("int"), col("total") - 1)
            ).alias("votes")
        )
        .groupBy("claim_id")
        .agg(
            F.min(struct(-col("votes"), "suggested"))["suggested"].alias("suggested"),
            (
                F.max("votes") - F.sum(when(col("is_own"), col("votes")).otherwise(0))
            ).alias("lead"),
            F.sum("votes").alias("votes"),
        )
        # Smooth the denominator with one full-weight vote so that a few weak votes cannot flag a label.
        .select(
            "claim_id",
            "suggested",
            (col("lead") / (col("votes") + MAX_VOTE_WEIGHT)).alias("suspicion"),
        )
        .where(col("suspicion") >= min_suspicion)
    )
