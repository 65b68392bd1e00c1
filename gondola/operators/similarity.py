"""Top-1 similarity join between two tables of word sets, using exact Jaccard similarity.

Identical sets are deduplicated first. Matching is then split between two exact algorithms by overlap size.

Overlaps of up to about ten words, which covers nearly all product names, use subset enumeration and generate no
candidate pairs. Each set emits the subsets it could share with a match. Only the smallest candidate per subset is
kept, since a larger one cannot score higher on it. The cost is linear regardless of how many sets are similar.

Larger overlaps would produce too many subsets, so they use prefix filtering (Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection", 2008): sets can only match if they share one of their rarest words.
Candidates with the same suffix from that word onward are represented by the smallest one, so many near-duplicates
cost no more than a single candidate.
"""

import math
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    bit_count,
    bit_xor,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from gondola.operators.dedup import first_per_key
from gondola.operators.joins import lookup_join
from gondola.session import materialize, repartition_small_scan

_MAX_SUBSETS_OF_ONE_SIZE = 1024
_MAX_WORDS_FOR_SUBSETS = 16
# Large overlaps are rounded down to powers of this ratio, and sets are compared only within the same overlap class.
_OVERLAP_CLASS_RATIO = 1.05
_SETS_PER_SHARD = 1000
_ROUNDING_TOLERANCE = 1e-9
# Enough bits for the row IDs of 33 million partitions.
_ID_BITS = 58


def find_most_similar(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the best ``match`` and its ``similarity`` for each query ``text``, omitting those below ``threshold``.

    Both inputs need a unique ``text`` column and a ``words`` array whose elements contain no spaces.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    set_key = array_join(sort_array(array_distinct("words")), " ").alias("spelled")
    combined = queries.withColumn("is_query", lit(True)).unionByName(
        candidates.withColumn("is_query", lit(False))
    )
    texts = materialize(combined.select("text", "is_query", set_key))
    sets = materialize(
        texts.where(col("spelled") != "")
        .groupBy("spelled", "is_query")
        .agg(F.min("text").alias("text"))
        # Assign IDs in text order, so breaking ties by ID is equivalent to breaking them by text.
        .sort("text")
        .withColumns(
            {"set_id": monotonically_increasing_id(), "size": F.size(_words("spelled"))}
        )
    )
    limit = _max_enumerable_overlap(threshold)
    matches = _match_by_subsets(sets, threshold, limit).unionByName(
        _match_by_prefixes(sets, threshold, limit + 1)
    )
    best_matches = materialize(
        first_per_key(
            matches.where(col("similarity") >= threshold),
            ["set_id"],
            [-col("similarity")],
        )
        .join(sets.where("is_query"), "set_id")
        .select("spelled", "match_id", "similarity")
    )
    matched = lookup_join(
        texts.where("is_query"), best_matches, "spelled", "inner", rescan=True
    )
    match_texts = (
        sets.where(~col("is_query")).select("set_id", "text").toDF("match_id", "match")
    )
    return lookup_join(matched, match_texts, "match_id", "inner").select(
        "text", "match", "similarity"
    )


def _max_enumerable_overlap(threshold: float) -> int:
    def is_within_limits(overlap: int) -> bool:
        size = math.floor(overlap / threshold + _ROUNDING_TOLERANCE)
        return (
            size <= _MAX_WORDS_FOR_SUBSETS
            and math.comb(size, overlap) <= _MAX_SUBSETS_OF_ONE_SIZE
        )

    return max(takewhile(is_within_limits, range(_MAX_WORDS_FOR_SUBSETS + 1)))


def _match_by_subsets(sets: DataFrame, threshold: float, max_overlap: int) -> DataFrame:
    """Score each shared subset as the pair's full intersection. This is a lower bound, and exact for the best match."""
    max_size = math.floor(max_overlap / threshold + _ROUNDING_TOLERANCE)
    # Enumerate word subsets as bitmasks. There are at most 2 ** 17, regardless of the data.
    subset_masks = (
        sets.sparkSession.range(1, max_size + 1, numPartitions=1)
        .select(col("id").cast("int").alias("size"))
        .withColumn("mask", explode(sequence(lit(1), F.pow(2, "size").cast("int") - 1)))
        .withColumn("overlap", bit_count("mask"))
        .where(col("overlap").between(_min_required_overlap(threshold), max_overlap))
    )
    # Identify each subset by an order-independent 128-bit fingerprint, built from two hashes per word.
    seeds = {"high": 1, "low": 2}
    hashed = repartition_small_scan(sets.drop("text")).withColumns(
        {name: _word_hashes(seed) for name, seed in seeds.items()}
    )
    subsets = hashed.join(broadcast(subset_masks), "size").withColumns(
        {name: _combined_hash(name, max_size) for name in seeds}
    )
    # Pack size and ID into one long so Spark can compute the minimum without sorting.
    packed = shiftleft(col("size").cast("long"), _ID_BITS) + col("set_id")
    smallest = materialize(
        subsets.where(~col("is_query"))
        .groupBy(*seeds)
        .agg(F.min(packed).alias("smallest"))
    )
    query_subsets = subsets.where("is_query").select(
        "set_id", "size", "overlap", *seeds
    )
    return (
        lookup_join(query_subsets, smallest, seeds, "inner", rescan=True)
        .withColumn("match_size", shiftright("smallest", _ID_BITS))
        .select(
            "set_id",
            (col("smallest") % (1 << _ID_BITS)).alias("match_id"),
            _jaccard_similarity(col("overlap")),
        )
    )


def _word_hashes(seed: int) -> Column:
    return transform(_words("spelled"), lambda word: xxhash64(lit(seed), word))


def _combined_hash(hashes_col: str, max_size: int) -> Column:
    masked_hashes = (
        zeroifnull(get(hashes_col, i)) * getbit("mask", lit(i)) for i in range(max_size)
    )
    return reduce(lambda acc, x: acc.bitwiseXOR(x), masked_hashes)


def _match_by_prefixes(
    sets: DataFrame, threshold: float, min_overlap: int
) -> DataFrame:
    large_sets = sets.where(col("size") >= min_overlap)
    prefixes = materialize(_build_prefixes(large_sets, threshold, min_overlap))
    bucket_keys = ["overlap_class", "word"]
    representatives = materialize(
        prefixes.where(~col("is_query"))
        .groupBy(*bucket_keys, "words_left", "words_left_hash")
        .agg(F.min(struct("size", "set_id")).alias("smallest"))
        .select(*bucket_keys, "words_left", "smallest.size", "smallest.set_id")
    )

    query_grid, candidate_grid = _replicate_to_grid(
        prefixes.where("is_query"), representatives, bucket_keys
    )
    cell_keys = [*bucket_keys, "query_shard", "candidate_shard"]
    set_cols = ("set_id", "size", "words_left")
    pairs = (
        query_grid.select(*cell_keys, *set_cols)
        .join(
            candidate_grid.select(
                *cell_keys, *(col(c).alias(f"match_{c}") for c in set_cols)
            ),
            cell_keys,
        )
        .where(
            _jaccard_similarity(least("words_left", "match_words_left")) >= threshold
        )
        .select("set_id", "match_set_id")
        .distinct()
    )
    queries = large_sets.where("is_query").select("set_id", "size", "spelled")
    candidates = large_sets.where(~col("is_query")).select(
        *(col(c).alias(f"match_{c}") for c in queries.columns)
    )
    overlap = F.size(array_intersect(_words("spelled"), _words("match_spelled")))
    return (
        lookup_join(pairs, candidates, "match_set_id", "inner")
        .join(queries, "set_id")
        .select(
            "set_id",
            col("match_set_id").alias("match_id"),
            _jaccard_similarity(overlap),
        )
    )


def _replicate_to_grid(
    queries: DataFrame, candidates: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Shard both sides of each bucket and replicate each row once per shard of the other side.

    Each grid cell pairs one shard from each side, so a bucket that is skewed on either side is spread across tasks.
    """

    def count_shards(sets: DataFrame, side: str) -> DataFrame:
        return sets.groupBy(*keys).agg(
            ceil(count("*") / _SETS_PER_SHARD).alias(f"{side}_shards")
        )

    def assign_cells(sets: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(sets, shard_counts, keys, "inner", rescan=True)
            .withColumn(f"{side}_shard", pmod(xxhash64("set_id"), f"{side}_shards"))
            .withColumn(
                f"{other_side}_shard",
                explode(sequence(lit(0), col(f"{other_side}_shards") - 1)),
            )
        )

    shard_counts = materialize(
        count_shards(queries, "query").join(count_shards(candidates, "candidate"), keys)
    )
    return assign_cells(queries, "query", "candidate"), assign_cells(
        candidates, "candidate", "query"
    )


def _build_prefixes(sets: DataFrame, threshold: float, min_overlap: int) -> DataFrame:
    """Return each set's prefix per overlap class: the words that could be the rarest one shared with a match.

    ``words_left`` counts that word and all more frequent words in the set, giving an upper bound on the overlap.
    """
    set_words = sets.select(
        "set_id", "is_query", "size", explode(_words("spelled")).alias("word")
    )
    frequencies = set_words.groupBy("word").count()
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "word")
    min_words = greatest(_min_required_overlap(threshold), lit(min_overlap))
    return (
        lookup_join(set_words, frequencies, "word", "inner", rescan=True)
        .withColumn("words_left", row_number().over(frequency_window))
        .withColumn("words_left_hash", bit_xor(xxhash64("word")).over(frequency_window))
        .where(col("words_left") >= min_words)
        .withColumn(
            "overlap_class",
            explode(
                sequence(_overlap_class(min_words), _overlap_class(col("words_left")))
            ),
        )
        .drop("count")
    )


def _min_required_overlap(threshold: float) -> Column:
    return ceil(col("size") * threshold - _ROUNDING_TOLERANCE)


def _overlap_class(overlap: Column) -> Column:
    return floor(log(_OVERLAP_CLASS_RATIO, overlap))


def _jaccard_similarity(overlap: Column) -> Column:
    return (overlap / (col("size") + col("match_size") - overlap)).alias("similarity")


def _words(column: str) -> Column:
    return split(column, " ")
