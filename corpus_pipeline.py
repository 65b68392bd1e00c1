"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII masking, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage. Intermediate results are
written to the shared directory to avoid recomputation. The exception is the source mix, which is passed directly to
the order-preserving tokenizer because Spark does not guarantee row order when reading files back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from gondola.llm.bpe import round_trip
from gondola.llm.cotraining import train_quality_model
from gondola.llm.frames import save, text_or_empty, word_count
from gondola.llm.jaccard_join import drop_near_duplicates
from gondola.llm.mixing import assign_cyclic_weights, plan_mix
from gondola.llm.personal_data import mask_personal_data
from gondola.llm.queries import SOURCE_WEIGHT_CYCLE, load_corpus_codec, read

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality or toxic documents with a classifier co-trained on ``docs`` and the ``sf_dir`` labels."""
    model = train_quality_model(docs, read(spark, sf_dir, "labels"))
    return model.score(docs).where("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for documents whose text changed."""
    masked = mask_personal_data(
        docs.select(*DOCUMENT_COLUMNS).withColumn("before", xxhash64("text"))
    )
    n_chars = when(xxhash64("text") == col("before"), col("n_chars")).otherwise(
        length("text")
    )
    return masked.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in mix order using source weights 5, 2, 1. Each document appears zero to three times."""
    docs_with_size = docs.select(
        *DOCUMENT_COLUMNS, word_count(text_or_empty()).alias("size")
    )
    return (
        plan_mix(docs_with_size, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
        .documents()
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ids, the token count, and digests of the ids and the decoded text."""
    return round_trip(
        docs.select("doc_id", "lang", "source", "text"), load_corpus_codec()
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_identifiers),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (_, mix_stage), (_, tokenize_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = save(stage(spark, docs, sf_dir), name)
    return tokenize_stage(spark, mix_stage(spark, docs, sf_dir), sf_dir)
