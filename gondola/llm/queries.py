"""Queries that run each corpus operator with its production settings on a full table in a snapshot directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from gondola.llm.bpe import Codec, round_trip
from gondola.llm.cotraining import train_quality_model
from gondola.llm.frames import text_hash, text_or_empty, word_count
from gondola.llm.jaccard_join import SimilarityConfig, find_near_duplicate_components
from gondola.llm.line_rules import apply_rules
from gondola.llm.lm_scoring import score_texts
from gondola.llm.mixing import assign_cyclic_weights, plan_mix
from gondola.llm.personal_data import DISCOVERED_KIND, SEED_KINDS, find_personal_data
from gondola.llm.pivot_index import find_near_duplicate_vectors
from gondola.llm.repeated_passages import remove_repeated_passages
from gondola.llm.sharding import assign_shards

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
FOLDS, HELD_OUT_FOLD = 5, 1
TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the snapshot."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def load_corpus_codec(tokenizer_dir: str | None = None) -> Codec:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Codec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count (three-word shingles, Jaccard >= 0.9)."""
    components = find_near_duplicate_components(
        read(spark, sf_dir, "documents"), SimilarityConfig(width=3, percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the rest."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(read(spark, sf_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII span counts by kind, a digest of its seed spans, and all its spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, co-locating identical texts where they fit."""
    docs = read(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        when(col("text").isNotNull(), text_hash()).alias("text_key"),
    )
    return assign_shards(docs, array("text_key"), SHARDS).select(
        *("doc_id", "size", "text_crc32"),
        lit("rows").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def partial_match_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a byte model and a word baseline, both trained on four of five folds."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return score_texts(
        read(spark, sf_dir, "documents"), ~fold.eqNullSafe(HELD_OUT_FOLD)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality and toxicity scores, and whether it is kept."""
    docs = read(spark, sf_dir, "documents")
    model = train_quality_model(docs, read(spark, sf_dir, "labels"))
    return model.score(docs).select("doc_id", "quality_score", "toxic_score", "kept")


def line_frequency_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and counts after per-source boilerplate removal."""
    return apply_rules(read(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_removed_lines", "n_kept_words"),
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return round_trip(docs, load_corpus_codec(), keep_ids=False)


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and component (cosine >= 0.95), and whether it represents that component."""
    return find_near_duplicate_vectors(read(spark, sf_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word usage and first slot in a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = read(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    mix = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )
