"""Resolve conflicting answers and normalize misspelled labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    struct,
    when,
)

from gondola.functions.text import fold
from gondola.operators.joins import has_hot_key
from gondola.sources.schemas import (
    ATTRIBUTES,
    DRINK,
    EDIBLE,
    FOOD,
    NON_FOOD,
    NOT_EDIBLE,
)

# Map each accepted normalized spelling to its canonical label.
_CATEGORY_SPELLINGS = {
    "alimento": FOOD,
    "alimentos": FOOD,
    "bebida": DRINK,
    "bebidas": DRINK,
    "nao alimento": NON_FOOD,
    "nao alimentos": NON_FOOD,
}
_EDIBILITY_SPELLINGS = {
    "sim": EDIBLE,
    "true": EDIBLE,
    "nao": NOT_EDIBLE,
    "false": NOT_EDIBLE,
}


def majority_labels(classified: DataFrame) -> DataFrame:
    """Return one row per item with the most frequent value of each attribute, breaking ties by the smallest value.

    Answers for non-skewed items are shuffled once, as whole rows, and counted within each partition. A hot key has too
    many answers for one task, so its votes are pre-aggregated by value before they are compared.
    """
    is_hot = has_hot_key(classified, ["item"])
    # Without an explicit count, AQE would coalesce partitions by their size before the unpivot multiplies the rows.
    num_partitions = int(
        classified.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    non_hot_counts = _count_votes_by_sorting(
        _unpivot_attributes(
            classified.where(~is_hot).repartition(num_partitions, "item")
        )
    )
    hot_counts = (
        _unpivot_attributes(classified.where(is_hot))
        .groupBy("item", "attribute", "value")
        .count()
    )
    return _select_majority_values(non_hot_counts).union(
        _select_majority_values(hot_counts)
    )


def normalize_category(category: Column | str = "categoria") -> Column:
    """Map a category to its canonical label, or null if unrecognized."""
    return _normalize_label(category, _CATEGORY_SPELLINGS)


def normalize_edibility(edibility: Column | str = "comestivel") -> Column:
    """Map an edibility value to its canonical label, or null if unrecognized."""
    return _normalize_label(edibility, _EDIBILITY_SPELLINGS)


def repair_labels(classified: DataFrame) -> DataFrame:
    """Normalize the category and edibility labels, flagging rows where they changed or contradict each other."""
    category = col("category")
    edibility = col("edibility")
    is_unchanged = category.eqNullSafe(col("categoria")) & edibility.eqNullSafe(
        col("comestivel")
    )
    is_contradictory = ((category == FOOD) & (edibility == NOT_EDIBLE)) | (
        (category == NON_FOOD) & (edibility == EDIBLE)
    )
    return classified.withColumns(
        {"category": normalize_category(), "edibility": normalize_edibility()}
    ).select(
        "item",
        category.alias("categoria"),
        edibility.alias("comestivel"),
        (~is_unchanged).alias("is_changed"),
        is_contradictory.eqNullSafe(True).alias("is_contradictory"),
    )


def _unpivot_attributes(classified: DataFrame) -> DataFrame:
    """Unpivot to one row per answer and ``attribute``, where ``attribute`` is an index into ``ATTRIBUTES``."""
    return classified.select(
        "item", posexplode(array(*ATTRIBUTES)).alias("attribute", "value")
    )


def _count_votes_by_sorting(votes: DataFrame) -> DataFrame:
    """Count each distinct vote. Selecting the majority requires a sort anyway, so a window avoids a hash aggregate."""
    window = Window.partitionBy("item", "attribute", "value").orderBy("value")
    counted = votes.withColumns(
        {"count": count("*").over(window), "copy_no": row_number().over(window)}
    )
    return counted.where(col("copy_no") == 1).drop("copy_no")


def _select_majority_values(vote_counts: DataFrame) -> DataFrame:
    sort_key = when(col("value").isNotNull(), struct(-col("count"), "value"))
    attr_filters = [col("attribute") == index for index in range(len(ATTRIBUTES))]
    return vote_counts.groupBy("item").agg(
        *(
            F.min(when(cond, sort_key))["value"].alias(name)
            for name, cond in zip(ATTRIBUTES, attr_filters)
        ),
        F.sum(when(attr_filters[0], col("count"))).alias("answers"),
        (
            greatest(*(count(when(cond, col("value"))) for cond in attr_filters)) > 1
        ).alias("is_disputed"),
    )


def _normalize_label(label: Column | str, mapping: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[fold(label)]
