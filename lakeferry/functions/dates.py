"""Strict parsing of date and timestamp strings.

Spark's casts also accept ``2024-1-5``, padding and trailing text, so a regex validates the format
first and the cast then validates the calendar date. All results are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    hour,
    lit,
    make_dt_interval,
    to_date,
    when,
)

_YEAR = r"(?!0000)[0-9]{4}"
_YEAR_FIRST = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_DAY_FIRST = r"[0-9]{2}-[0-9]{2}-" + _YEAR
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def iso_date(text: Column) -> Column:
    """Parse ``text`` as a date, or return null unless the whole string is valid ``yyyy-MM-dd``."""
    return when(text.rlike(rf"\A{_YEAR_FIRST}\z"), text.try_cast("date"))


def iso_timestamp(text: Column, separator: str = " ") -> Column:
    """Parse a timestamp from ``yyyy-MM-dd`` with an optional ``separator`` and ``HH:mm:ss``."""
    is_well_formed = text.rlike(rf"\A{_YEAR_FIRST}(?:{separator}{_TIME_OF_DAY})?\z")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def _to_year_first(text: Column) -> Column:
    """Return the first ten characters, reordering ``dd-MM-yyyy`` to ``yyyy-MM-dd`` if needed."""
    reordered = concat(text.substr(7, 4), text.substr(3, 4), text.substr(1, 2))
    return when(text.substr(3, 1) == "-", reordered).otherwise(text.substr(1, 10))


def has_date_prefix(text: Column) -> Column:
    """Check whether ``text`` has a date-like prefix in any format, valid or not."""
    return text.rlike(r"\A *[0-9]{1,4}[-/.][0-9]{1,2}[-/.][0-9]")


def parse_date_prefix(text: Column) -> Column:
    """Parse the first ten characters as ``dd-MM-yyyy`` or ``yyyy-MM-dd``; null if invalid."""
    is_well_formed = text.rlike(rf"\A(?:{_DAY_FIRST}|{_YEAR_FIRST})")
    return when(is_well_formed, _to_year_first(text).try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp from ``dd-MM-yyyy`` or ``yyyy-MM-dd`` with an optional `` HH:mm:ss``."""
    is_well_formed = text.rlike(
        rf"\A(?:{_DAY_FIRST}|{_YEAR_FIRST})(?: {_TIME_OF_DAY})?\z"
    )
    normalized = concat(_to_year_first(text), text.substr(11, 9))
    return when(is_well_formed, normalized.try_cast("timestamp_ntz"))


def month_label(text: Column) -> Column:
    """Format the date prefix as ``yyyy-MM``, or return ``none`` if there is no valid date."""
    return coalesce(
        parse_date_prefix(text).cast("string").substr(1, len("yyyy-MM")), lit("none")
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which would convert to the session time zone."""
    day, zero = to_date(timestamp), lit(0)
    return day.cast("timestamp_ntz") + make_dt_interval(zero, hour(timestamp))
