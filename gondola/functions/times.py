"""Timestamp parsing and UTC date helpers, all independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    replace,
    substring_index,
    timestamp_seconds,
    translate,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400
# ISO 8601 timestamps with a zone: the common format, which Spark can cast, and the basic and reduced-precision formats.
_COMMON_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)(\d{4})(-?)(\d\d)\2(\d\d)"
    r"T(\d\d)(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset. Return null for other formats and invalid dates."""
    with_separators = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$3-$4T$5:$7:$8.$9\\0$10"
    )
    normalized = replace(with_separators, lit(":."), lit(":00."))
    return (
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def time_in_file_name(file_name: Column) -> Column:
    """The scrape time that a name such as ``store-20240501-093000.json`` carries in its last two pieces, or null."""
    stem = regexp_replace(file_name, r"\.json\z", "")
    digits = translate(substring_index(stem, "-", -2), "-", "")
    timestamp = iso_instant(
        concat(digits.substr(1, 8), lit("T"), digits.substr(9, 6), lit("Z"))
    )
    return when(stem.contains("-") & digits.rlike(r"^\d{14}"), timestamp)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def is_in_utc_weeks(timestamp: Column, week_starts: Collection[date]) -> Column:
    """Check if the timestamp is in a UTC week starting on one of these Mondays. The range filter enables file skipping."""
    epoch_days = [(week_start - date(1970, 1, 1)).days for week_start in week_starts]
    start, end = (
        timestamp_seconds(lit(day * _SECONDS_PER_DAY))
        for day in (min(epoch_days), max(epoch_days) + 7)
    )
    return (
        (timestamp >= start)
        & (timestamp < end)
        & utc_week(timestamp).isin(*week_starts)
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
