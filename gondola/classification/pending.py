"""Find products that still need classification. Text matching is exact, so items altered by the model do not match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from gondola.classification.answers import is_valid
from gondola.classification.batches import BATCH_SIZE, MAX_TOKENS, batch_count
from gondola.operators.joins import anti_join


def distinct_products(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``product`` values."""
    return df.where(col("product").isNotNull()).select("product").distinct()


def classified_products(classified: DataFrame) -> DataFrame:
    """Return the distinct classified items as ``product``."""
    return classified.select(col("item").alias("product")).distinct()


def find_unclassified_products(silver: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the distinct products that have no classified row."""
    return anti_join(
        distinct_products(silver),
        classified_products(classified),
        ["product"],
        null_safe=False,
    )


def find_products_without_valid_answer(
    silver: DataFrame, classified: DataFrame
) -> DataFrame:
    """Return the distinct products that have classified rows but no valid one, with the row count as ``answers``."""
    answer_counts = classified.groupBy(col("item").alias("product")).agg(
        count("*").alias("answers"),
        count_if(is_valid(struct(*classified.columns))).alias("valid"),
    )
    return (
        answer_counts.where(col("valid") == 0)
        .drop("valid")
        .join(distinct_products(silver), "product")
    )


def classification_status(silver: DataFrame, classified: DataFrame) -> DataFrame:
    """Return each distinct product with its answer count, and its category if the answers agree on one."""
    answer_summary = classified.groupBy(col("item").alias("product")).agg(
        count("*").alias("answers"),
        when(F.min("categoria") == F.max("categoria"), F.min("categoria")).alias(
            "categoria"
        ),
    )
    return (
        distinct_products(silver)
        .join(answer_summary, "product", "left")
        .select(
            "product",
            col("answers").isNotNull().alias("is_classified"),
            "answers",
            "categoria",
        )
        .fillna(0, "answers")
    )


def workload(
    silver: DataFrame,
    classified: DataFrame,
    batch_size: int = BATCH_SIZE,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """One row that sizes the next run: products, pending products, model calls and the most they can answer."""
    num_pending = col("pending")
    num_batches = batch_count(num_pending, batch_size)
    return (
        classification_status(silver, classified)
        .agg(
            count("*").alias("products"),
            count_if(~col("is_classified")).alias("pending"),
        )
        .select(
            "products",
            "pending",
            num_batches.alias("batches"),
            when(num_pending > 0, (num_pending - 1) % batch_size + 1)
            .otherwise(0)
            .alias("last_batch_size"),
            (num_batches * max_tokens).alias("max_output_tokens"),
        )
    )
