"""Helpers that stop Spark from evaluating an expensive expression, such as text parsing, multiple times per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of in every branch and lambda that references it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that predicate pushdown cannot duplicate the expression into a downstream filter."""
    return explode(array(value))
