"""Recover complete records from responses that are truncated or wrapped in code fences or other text."""

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, pandas_udf, when

from gondola.functions import strict_json

_OBJECT_START = re.compile(r'\{[ \t\r\n]*"')


def find_records(text: str) -> Iterator[str]:
    """Yield the non-overlapping strict JSON objects in the text that have a string ``item``, from left to right."""
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    position = 0
    while match := _OBJECT_START.search(text, position):
        position = match.start() + 1
        try:
            record, end = decoder.raw_decode(text, match.start())
        except (ValueError, RecursionError):
            continue
        if isinstance(record.get("item"), str):
            yield text[match.start() : end]
            position = end


def salvage_calls(calls: DataFrame) -> DataFrame:
    """Return the calls whose response is not a JSON array, replacing it with an array of the recovered records."""
    return calls.where(_is_malformed(calls)).withColumn(
        "response", _rebuild_response(col("response"))
    )


def with_salvage(calls: DataFrame) -> DataFrame:
    """Return all calls, rebuilding malformed responses where possible. Only malformed responses are sent to the UDF."""
    return calls.withColumn(
        "response",
        coalesce(
            _rebuild_response(when(_is_malformed(calls), col("response"))), "response"
        ),
    )


def _is_malformed(calls: DataFrame) -> Column:
    return strict_json.parse_array(calls.sparkSession, col("response")).isNull()


def _rebuild_response(response: Column) -> Column:
    """Return the records recovered from the response as a JSON array, or null if there are none."""

    @pandas_udf("string")
    def rebuild(responses: pd.Series) -> pd.Series:
        records = responses.map(lambda text: ",".join(find_records(text or "")))
        return ("[" + records + "]").where(records != "", None)

    return rebuild(response)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
