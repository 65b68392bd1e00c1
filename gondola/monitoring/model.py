"""Model usage and consistency reports. Both accept the stored model calls, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, min_by, size, zeroifnull

from gondola.classification.answers import (
    requested_products,
    checked_records,
    deduplicate_calls,
)
from gondola.features.table import attach_features
from gondola.functions.times import utc_day
from gondola.operators.joins import lookup_join
from gondola.session import materialize


def usage_by_day(calls: DataFrame) -> DataFrame:
    """Count calls (total, truncated and failed), product requests (total and repeated) and tokens per UTC day.

    Repeats are computed as total requests minus first requests, which avoids sorting each product's calls.
    """
    calls = calls.withColumns(
        {"call_day": utc_day("called_at"), "products": requested_products()}
    )
    metrics = {
        "calls": lit(1),
        "cut_off_calls": col("finish_reason").eqNullSafe("length").cast("int"),
        "failed_calls": col("response").isNull().cast("int"),
        "products_asked": size("products"),
        "prompt_tokens": zeroifnull("prompt_tokens"),
        "completion_tokens": zeroifnull("completion_tokens"),
    }
    totals = (
        calls.select(
            "call_id",
            "call_day",
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .distinct()
        .groupBy("call_day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    first_requests = (
        calls.select("call_id", "call_day", explode("products").alias("product"))
        .groupBy("product")
        .agg(min_by("call_day", "call_id").alias("call_day"))
        .groupBy("call_day")
        .agg(count("*").alias("first_asks"))
    )
    return totals.join(first_requests, "call_day", "left").select(
        "call_day",
        "calls",
        "cut_off_calls",
        "failed_calls",
        "products_asked",
        (col("products_asked") - zeroifnull("first_asks")).alias("repeat_asks"),
        "prompt_tokens",
        "completion_tokens",
    )


def category_agreement(calls: DataFrame, features: DataFrame) -> DataFrame:
    """Return the count and share of each predicted category within each published category."""
    predicted = (
        checked_records(deduplicate_calls(calls))
        .select(
            col("item").alias("product"), col("categoria").alias("answered_categoria")
        )
        .dropna()
    )
    published = features.select(
        "id", col("categoria").alias("published_categoria")
    ).dropna()
    pair_counts = materialize(
        attach_features(predicted, published, ["published_categoria"], "inner")
        .groupBy("published_categoria", "answered_categoria")
        .agg(count("*").alias("answers"))
    )
    totals = pair_counts.groupBy("published_categoria").agg(
        F.sum("answers").alias("total")
    )
    with_totals = lookup_join(
        pair_counts, totals, "published_categoria", "inner", rescan=True
    )
    return with_totals.select(
        *pair_counts.columns, (col("answers") / col("total")).alias("answer_share")
    )
