"""Cluster substitute products by the product kind named in their descriptions.

Distance between full descriptions works poorly here: it groups grape juice with grapes and grape yoghurt, and a
brand's rice with its soap. However, retailers put the product kind first or right after the brand, so it can be
learned from the descriptions without labels:

1. Words that usually start a description are product kinds. So are other frequent leading words, unless they tend to
   be followed by a word from the first group, which indicates a brand.
2. Each product is assigned the first kind in its description, even if it is abbreviated or missing a letter.
3. A kind is split into subkinds by a following word that rarely occurs elsewhere ("agua mineral", "agua sanitaria").
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from gondola.classification.pending import distinct_products
from gondola.functions.text import fold
from gondola.learning.examples import STEM_LENGTH
from gondola.operators.joins import lookup_join
from gondola.session import materialize

# Prepositions mark the next word as a modifier: "molho de tomate" must not match the kind "tomate".
_PREPOSITION_PATTERN = r"\b(de|da|do|em|para|com) "
_WORD_JOINER = "_"
# A word is treated as a misspelling of a kind only if the kind starts this many times more descriptions.
_TYPO_FREQUENCY_RATIO = 5


def cluster_substitutes(silver: DataFrame, min_products: int = 3) -> DataFrame:
    """Return each distinct product with its ``cluster`` (the normalized product kind) and ``cluster_size``.

    A kind must start at least ``min_products`` descriptions. Products matching no kind get a null cluster of size 1.
    """
    products = materialize(_tokenize_products(distinct_products(silver)))
    tokens = _explode_words(products)
    vocabulary = materialize(
        tokens.groupBy("word").agg(
            count("*").alias("uses"), count_if(col("place") == 0).alias("opens")
        )
    )
    spellings = materialize(
        _map_spellings_to_kinds(_find_product_kinds(tokens, vocabulary, min_products))
    )
    matched = materialize(
        lookup_join(
            tokens.withColumn("spelling", xxhash64("word")),
            spellings,
            "spelling",
            "inner",
            rescan=True,
        )
        .groupBy("text_id")
        .agg(F.min(struct("place", "kind", "next_word")).alias("first"))
        .select("text_id", "first.kind", "first.next_word")
    )
    with_subkinds = lookup_join(
        matched,
        _find_product_subkinds(matched, vocabulary, min_products),
        ["kind", "next_word"],
        rescan=True,
    )
    cluster = translate(concat_ws(" ", "kind", "subkind"), _WORD_JOINER, " ")
    assignments = materialize(with_subkinds.select("text_id", cluster.alias("cluster")))
    cluster_sizes = assignments.groupBy("cluster").agg(count("*").alias("cluster_size"))
    with_sizes = lookup_join(assignments, cluster_sizes, "cluster", rescan=True)
    return (
        products.join(with_sizes, "text_id", "left")
        .select("product", "cluster", "cluster_size")
        .fillna(1, "cluster_size")
    )


def _tokenize_products(products: DataFrame) -> DataFrame:
    """Return each product with a ``text_id`` and normalized ``words``, merging prepositions with the next word."""
    normalized = regexp_replace(
        fold("product"), _PREPOSITION_PATTERN, f"$1{_WORD_JOINER}"
    )
    words = array_remove(split(normalized, " "), "")
    return products.select(
        "product", words.alias("words"), monotonically_increasing_id().alias("text_id")
    )


def _explode_words(products: DataFrame) -> DataFrame:
    """Return one row per ``word`` with its position (``place``), the leading word (``opener``) and ``next_word``."""
    return products.select(
        "text_id", "words", posexplode("words").alias("place", "word")
    ).select(
        "text_id",
        "place",
        "word",
        col("words")[0].alias("opener"),
        get("words", col("place") + 1).alias("next_word"),
    )


def _find_product_kinds(
    tokens: DataFrame, vocabulary: DataFrame, min_products: int
) -> DataFrame:
    """Return each product ``kind`` with the number of descriptions that start with it (``opens``)."""
    candidates = vocabulary.where(
        (col("opens") >= min_products) & col("word").rlike("^[a-z]{2,}$")
    )
    likely_kinds = candidates.where(col("opens") * 2 > col("uses")).select("word")
    followed_by_kind = (
        lookup_join(
            tokens.where(col("place").between(1, 2)),
            likely_kinds,
            "word",
            "semi",
            rescan=True,
        )
        .groupBy(col("opener").alias("word"))
        .agg(count("*").alias("followed"))
    )
    kinds = candidates.join(followed_by_kind, "word", "left").where(
        zeroifnull("followed") * 3 < col("opens")
    )
    return kinds.select(col("word").alias("kind"), "opens")


def _map_spellings_to_kinds(kinds: DataFrame) -> DataFrame:
    """Map each ``spelling`` variant (exact, abbreviated or missing one letter) to its most likely ``kind``.

    Spellings are hashed, so the variants of a very long word take no more space than those of many short words.
    """
    kind, length = col("kind"), F.length("kind")
    deletions = transform(
        sequence(lit(1), length), lambda pos: xxhash64(overlay(kind, lit(""), pos, 1))
    )
    stem_hash = xxhash64(kind.substr(1, STEM_LENGTH))
    kind_hash = xxhash64(kind)
    variants = when(length > STEM_LENGTH, array_append(deletions, stem_hash)).otherwise(
        array()
    )
    likelihood = col("opens") * when(
        col("spelling") == col("whole"), _TYPO_FREQUENCY_RATIO
    ).otherwise(1)
    return (
        kinds.select(
            "opens",
            kind_hash.alias("whole"),
            array_append(variants, kind_hash).alias("forms"),
        )
        .withColumn("spelling", explode("forms"))
        .groupBy("spelling")
        .agg(F.max(struct(likelihood, "whole"))["whole"].alias("whole"))
        .join(kinds.select("kind", kind_hash.alias("whole")), "whole")
        .drop("whole")
    )


def _find_product_subkinds(
    matched: DataFrame, vocabulary: DataFrame, min_products: int
) -> DataFrame:
    """Return the (``kind``, ``next_word``) pairs that define a ``subkind``."""
    bigram_counts = (
        matched.groupBy("kind", "next_word").count().where(col("count") >= min_products)
    )
    is_collocation = col("next_word").contains(_WORD_JOINER) | (
        col("count") * 2 > col("uses")
    )
    return (
        bigram_counts.join(
            vocabulary.withColumnRenamed("word", "next_word"), "next_word"
        )
        .where(is_collocation)
        .select("kind", "next_word", col("next_word").alias("subkind"))
    )
