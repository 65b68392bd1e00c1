"""Parse and validate stored model responses, and determine which products they classify.

A JSON array yields one record per element, a single object yields one record, and anything else yields none.
A call may be stored twice. Functions that return one row per record keep such duplicates; see ``deduplicate_calls``.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    map_contains_key,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)

from gondola.functions import strict_json
from gondola.functions.evaluation import evaluate_once
from gondola.functions.keys import content_key
from gondola.sources.schemas import ANSWER_FIELDS, ATTRIBUTES, CATEGORIES, EDIBILITY

OK = "ok"

_ALLOWED_LABELS = {"categoria": CATEGORIES, "comestivel": EDIBILITY}


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls by ``call_id``. A call can be stored twice, in which case its rows are identical."""
    return calls.dropDuplicates(["call_id"])


def requested_products(products: Column | str = "products") -> Column:
    """Return the distinct non-null products requested in a call."""
    return array_distinct(array_compact(products))


def is_valid(record: Column) -> Column:
    """Check that a map or struct of strings has all seven fields set and only allowed labels."""
    not_null_checks = (record[name].isNotNull() for name in ANSWER_FIELDS)
    label_checks = (
        record[name].isin(*labels) for name, labels in _ALLOWED_LABELS.items()
    )
    return reduce(and_, (*not_null_checks, *label_checks))


def parse_records(calls: DataFrame) -> DataFrame:
    """Return one row per record with its seven fields as strings, without validating them.

    A call without records yields one row with ``record_no`` 0. Numbers and booleans keep their original text; nulls,
    arrays and objects become null.
    """
    is_json = strict_json.parse(calls.sparkSession, col("response")).isNotNull()
    parsed_response = when(
        is_json, try_parse_json(strict_json.quote_scalars(col("response")))
    )
    return (
        calls.withColumn("parsed", parsed_response)
        .select(
            "call_id",
            posexplode_outer(_extract_records(col("parsed"))).alias(
                "position", "record"
            ),
        )
        .select(
            "call_id",
            coalesce(col("position") + 1, lit(0)).alias("record_no"),
            *(col("record")[name].alias(name) for name in ANSWER_FIELDS),
        )
    )


def checked_records(calls: DataFrame) -> DataFrame:
    """Validate each record and return its string fields, ``verdict``, failing ``field_name`` and ``was_asked`` flag.

    The verdict is the first match among not_object, missing_field, not_string, bad_categoria, bad_comestivel and ok.
    """
    record = col("record")
    validation_rules = [
        (record.isNull(), "not_object", None),
        *(
            (~map_contains_key(record, name), "missing_field", name)
            for name in ANSWER_FIELDS
        ),
        *((record[name].isNull(), "not_string", name) for name in ANSWER_FIELDS),
        *(
            (~record[name].isin(*labels), f"bad_{name}", name)
            for name, labels in _ALLOWED_LABELS.items()
        ),
    ]
    verdict = coalesce(
        *(when(condition, error_code) for condition, error_code, _ in validation_rules)
    )
    field_name = coalesce(
        *(when(condition, name) for condition, _, name in validation_rules if name)
    )
    return (
        _explode_records(calls)
        .withColumn("is_valid", is_valid(record))
        .select(
            "call_id",
            "record_no",
            *(record[name].alias(name) for name in ANSWER_FIELDS),
            when(col("is_valid"), OK).otherwise(verdict).alias("verdict"),
            when(~col("is_valid") & record.isNotNull(), field_name).alias("field_name"),
            "was_asked",
        )
    )


def accepted_answers(calls: DataFrame) -> DataFrame:
    """Return one valid answer per requested product, with its ``id`` and ``call_id``.

    Keeps the first valid record from the latest call that has one. The item must match the product exactly, so an
    incomplete, reordered or hallucinated response cannot attach attributes to the wrong product.
    """
    record = col("record")
    answer = struct(
        "call_id", -col("record_no"), *(record[name].alias(name) for name in ATTRIBUTES)
    )
    return (
        _explode_records(calls)
        .where(is_valid(record) & col("was_asked"))
        .groupBy(record["item"].alias("item"))
        .agg(F.max(answer).alias("answer"))
        .select(
            "item",
            *(f"answer.{name}" for name in ATTRIBUTES),
            content_key("item").alias("id"),
            "answer.call_id",
        )
    )


def call_results(calls: DataFrame) -> DataFrame:
    """Return one row per call and requested product, with the raw ``response`` and the failure ``reason``, if any."""
    return _explode_product_results(_with_response_items(calls), requested_products())


def rejected_products(calls: DataFrame) -> DataFrame:
    """Return the failed rows of ``call_results``, deduplicated. Only calls with a failure are shuffled."""
    unanswered = array_except(requested_products(), coalesce("answered", array()))
    return _explode_product_results(
        deduplicate_calls(_with_response_items(calls).where(size(unanswered) > 0)),
        unanswered,
    )


def with_records(calls: DataFrame) -> DataFrame:
    """Add the parsed ``records`` of each response. Downstream functions skip parsing if the column already exists."""
    if "records" in calls.columns:
        return calls
    parsed_calls = calls.withColumn(
        "parsed", strict_json.parse(calls.sparkSession, col("response"))
    )
    return parsed_calls.withColumn(
        "records", evaluate_once(_extract_records(col("parsed")))
    ).drop("parsed")


def _extract_records(parsed: Column) -> Column:
    """Return an array of each record's string fields (null for non-objects), or null for an unparseable response."""
    single_record = strict_json.string_fields(parsed)
    return coalesce(
        strict_json.string_fields_of_elements(parsed),
        when(single_record.isNotNull(), array(single_record)),
    )


def _explode_records(calls: DataFrame) -> DataFrame:
    """Return one row per ``record``, with a 1-based ``record_no`` and a ``was_asked`` flag for requested items."""
    return (
        with_records(calls)
        .select(
            "call_id", "products", posexplode("records").alias("position", "record")
        )
        .select(
            "call_id",
            (col("position") + 1).alias("record_no"),
            "record",
            array_contains("products", col("record.item"))
            .eqNullSafe(True)
            .alias("was_asked"),
        )
    )


def _with_response_items(calls: DataFrame) -> DataFrame:
    """Add the items of all records (``echoed``) and of valid records (``answered``); both are null if parsing fails."""

    def extract_items(predicate: Callable[[Column], Column]) -> Column:
        return transform(
            "records", lambda record: when(predicate(record), record["item"])
        )

    response_items = struct(
        extract_items(isnotnull).alias("echoed"),
        extract_items(is_valid).alias("answered"),
    )
    return (
        with_records(calls)
        .withColumn("echoes", evaluate_once(response_items))
        .select("call_id", "products", "response", "echoes.*")
    )


def _explode_product_results(calls: DataFrame, products: Column) -> DataFrame:
    reason = (
        when(col("response").isNull(), "no_response")
        .when(col("echoed").isNull(), "unreadable")
        .when(array_contains("answered", col("product")), lit(None))
        .when(array_contains("echoed", col("product")), "invalid")
        .otherwise("not_echoed")
    )
    return calls.withColumn("product", explode(products)).select(
        "call_id", "product", reason.alias("reason"), "response"
    )
