"""Label products with brands and base products from previous model answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from gondola.functions.text import fold, words
from gondola.operators.joins import lookup_join
from gondola.session import materialize

_SHORT_PHRASE_WORDS = 8


def known_terms(classified: DataFrame) -> DataFrame:
    """Return one row per normalized ``term``, flagged as ``is_brand``, ``is_base`` or both."""
    return (
        classified.select(
            posexplode(array("marca", "produto_base")).alias("role", "spelling")
        )
        .distinct()
        .groupBy(fold("spelling").alias("term"))
        .agg(
            bool_or(col("role") == 0).alias("is_brand"),
            bool_or(col("role") == 1).alias("is_base"),
        )
    )


def match_known_terms(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Label each product with its longest brand and leftmost base product, matching whole words in normalized text.

    The vocabulary grows with the catalog, so it is joined to the product n-grams rather than sent to every task.
    N-grams are only generated for lengths that occur in the vocabulary.
    """
    terms = materialize(terms).where(col("term") != "")
    lengths = terms.agg(collect_set(size(split("term", " ")))).first()[0]
    tokenized = materialize(
        products.select(
            "product",
            words("product").alias("words"),
            monotonically_increasing_id().alias("text_id"),
        )
    )
    spans = _places(
        tokenized, [length for length in lengths if length <= _SHORT_PHRASE_WORDS]
    )
    if long_lengths := [length for length in lengths if length > _SHORT_PHRASE_WORDS]:
        spans = spans.unionByName(
            _find_long_term_candidates(tokenized, terms, long_lengths)
        )
    ngrams = spans.select(
        "text_id",
        "start",
        array_join(F.slice("words", "start", "length"), " ").alias("term"),
    )
    brand_sort_key = when(col("is_brand"), struct(-F.length("term"), "start", "term"))
    base_sort_key = when(col("is_base"), struct("start", F.length("term"), "term"))
    matches = (
        lookup_join(ngrams, terms, "term", "inner", rescan=True)
        .groupBy("text_id")
        .agg(
            F.min(brand_sort_key)["term"].alias("marca"),
            F.min(base_sort_key)["term"].alias("produto_base"),
        )
    )
    return tokenized.join(matches, "text_id", "left").select(
        "product", "marca", "produto_base"
    )


def _places(tokenized: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the 1-based ``start`` and the ``length`` of every word n-gram with one of the given lengths."""
    return (
        tokenized.select(
            "text_id", "words", explode(lit(lengths).cast("array<int>")).alias("length")
        )
        .where(col("length") <= size("words"))
        .withColumn(
            "start", explode(sequence(lit(1), size("words") - col("length") + 1))
        )
    )


def _find_long_term_candidates(
    tokenized: DataFrame, terms: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the spans from ``_places`` whose length, first word and last word match those of a known term.

    This prefilter avoids building every long n-gram, which would cost O(text length * n-gram length).
    """

    def boundary_hash(tokens: Column, start: Column, length: Column) -> Column:
        return xxhash64(length, tokens[start - 1], tokens[start + length - 2]).alias(
            "outline"
        )

    term_tokens = split("term", " ")
    term_hashes = (
        terms.where(size(term_tokens) >= min(lengths))
        .select(boundary_hash(term_tokens, lit(1), size(term_tokens)))
        .distinct()
    )
    spans = (
        _places(tokenized, lengths)
        .select("*", boundary_hash(col("words"), col("start"), col("length")))
        .drop("words")
    )
    candidates = lookup_join(spans, term_hashes, "outline", "semi", rescan=True)
    return candidates.join(tokenized, "text_id").select(
        "text_id", "words", "length", "start"
    )
