"""Retry failed product classifications up to a maximum number of attempts."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when

from gondola.classification.answers import call_results
from gondola.session import materialize

MAX_ATTEMPTS = 3
GAVE_UP = "gave_up"

# Takes the remaining products and a 1-based attempt number; returns at most one ``call_results`` row per product.
AttemptFn = Callable[[DataFrame, int], DataFrame]


def ask_until_settled(
    products: DataFrame, attempt_fn: AttemptFn, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Classify with retries; return each product's ``outcome``, response count (``attempts``) and successful ``call_id``.

    The outcome is classified on the first valid answer, gave_up after ``max_attempts`` failures, or waiting if
    ``attempt_fn`` returned no response for the product. Only products that failed every previous attempt are retried.
    """
    remaining_products, final_outcomes = products, []
    for attempt in range(1, max_attempts + 1):
        results = materialize(
            remaining_products.join(
                attempt_fn(remaining_products, attempt).drop("response"),
                "product",
                "left",
            )
        )
        has_response = col("call_id").isNotNull()
        is_success = has_response & col("reason").isNull()
        is_last_attempt = lit(attempt == max_attempts)
        outcomes = results.select(
            "product",
            when(is_success, "classified")
            .when(~has_response, "waiting")
            .when(is_last_attempt, GAVE_UP)
            .alias("outcome"),
            when(has_response, attempt).otherwise(attempt - 1).alias("attempts"),
            when(is_success, col("call_id")).alias("call_id"),
        )
        final_outcomes.append(outcomes.where(col("outcome").isNotNull()))
        remaining_products = outcomes.where(col("outcome").isNull()).select("product")
        if attempt < max_attempts and remaining_products.isEmpty():
            break
    return reduce(DataFrame.unionByName, final_outcomes)


def replay_calls(calls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> AttemptFn:
    """Return an attempt function that replays stored calls: attempt k uses the kth call that requested the product.

    Use it to evaluate a retry policy without paying for model calls.
    """
    # Spark applies the row number limit before the shuffle, so products with very many calls do not cause skew.
    attempt_no = row_number().over(Window.partitionBy("product").orderBy("call_id"))
    history = (
        call_results(calls)
        .drop("response")
        .withColumn("turn", attempt_no)
        .where(col("turn") <= max_attempts)
    )
    history = materialize(history)
    return lambda products, attempt: history.where(col("turn") == attempt).join(
        products, "product", "semi"
    )
