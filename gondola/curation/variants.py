"""Find spelling variants of the same product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, nullif

from gondola.classification.pending import (
    classified_products,
    distinct_products,
    find_unclassified_products,
)
from gondola.functions.text import fold, words
from gondola.operators.components import connected_components
from gondola.operators.joins import lookup_join, anti_join
from gondola.operators.similarity import find_most_similar
from gondola.session import materialize, repartition_small_scan


def altered_items(silver: DataFrame, classified: DataFrame) -> DataFrame:
    """The classified items that are no silver product, with the pending products that differ only in spelling."""
    items = classified.groupBy("item").agg(count("*").alias("answers"))
    orphans = anti_join(
        items, distinct_products(silver).toDF("item"), ["item"], null_safe=False
    )
    candidates = materialize(
        find_unclassified_products(silver, classified)
        .groupBy(nullif(fold("product"), lit("")).alias("folded"))
        .agg(count("*").alias("candidates"), F.min("product").alias("product"))
    )
    joined = lookup_join(
        orphans.withColumn("folded", fold("item")), candidates, "folded"
    )
    return joined.drop("folded").fillna(0, "candidates")


def variant_groups(classified: DataFrame) -> DataFrame:
    """Return each distinct item with the canonical (smallest) item and the size of its variant group.

    Groups are connected components of items that share the same normalized text or the same name, brand and size.
    Items with the same answer link to a single hub instead of pairwise, which keeps the edge count linear.
    """
    normalized = {
        name: nullif(fold(name), lit(""))
        for name in ("item", "nome", "marca", "tamanho")
    }
    # Items without letters or digits use their raw text as the key. The "=" prefix never occurs in normalized text.
    node_key = coalesce(normalized["item"], concat(lit("="), "item"))
    answer_key = concat(
        normalized["nome"],
        lit("|"),
        normalized["marca"],
        lit("|"),
        normalized["tamanho"],
    )
    keyed = materialize(
        repartition_small_scan(classified).select(
            "item", node_key.alias("node"), answer_key.alias("answer")
        )
    )

    answered = keyed.where(col("answer").isNotNull()).drop("item")
    hubs = (
        answered.groupBy("answer")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .where("hub != last")
    )
    edges = lookup_join(
        answered, hubs.drop("last"), "answer", "inner", rescan=True
    ).select("node", "hub")

    members = lookup_join(
        keyed.select("item", "node").distinct(), connected_components(edges), "node"
    )
    members = materialize(
        members.select("item", coalesce("component", "node").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("item").alias("canonical_item"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, "component", "inner", rescan=True).drop(
        "component"
    )


def find_nearest_items(
    pending: DataFrame, classified: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Match each pending product to the closest classified item by normalized tokens, subject to ``min_similarity``."""
    queries, candidates = (
        products.select(col("product").alias("text"), words("product").alias("words"))
        for products in (pending, classified_products(classified))
    )
    return find_most_similar(queries, candidates, min_similarity).toDF(
        "product", "item", "similarity"
    )
