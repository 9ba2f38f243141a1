"""Date parsers that return null on invalid input, and two ways to compute month differences.

Strings are validated against a format pattern and then cast, so results do not depend on the
session time zone or time parser policy.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, months_between, regexp_replace, trim, when

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_SLASH_DATE_PATTERN = r"^(\d{2})/(\d{2})/(?!0000)(\d{4})\z"
_DAY_FIRST, _MONTH_FIRST = "$3-$2-$1", "$3-$1-$2"


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; return null for other formats and invalid dates."""
    return when(text.rlike(rf"{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def _parse_slash_date(text: Column, replacement: Column | str) -> Column:
    return when(
        text.rlike(_SLASH_DATE_PATTERN),
        regexp_replace(text, _SLASH_DATE_PATTERN, replacement).try_cast("date"),
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a ``dd/MM/yyyy`` date; return null for other formats and invalid dates."""
    return _parse_slash_date(text, _DAY_FIRST)


@cache
def document_time(column: str) -> Column:
    """Parse an invoice timestamp as ISO with an optional time, falling back to month-first, then day-first dates."""
    text = trim(column)
    # A failed cast incurs an exception, so choose the format from the leading number instead of trying both.
    slash_date = _parse_slash_date(
        text, when(text < "13", _MONTH_FIRST).otherwise(_DAY_FIRST)
    )
    is_iso = text.rlike(_ISO_DATE_PATTERN + r"(T\d{2}:\d{2}:\d{2})?\z")
    return when(is_iso, text.try_cast("timestamp_ntz")).otherwise(
        slash_date.cast("timestamp_ntz")
    )


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year.cast("bigint") * 12 + month


def month_index_from_date(date_col: Column) -> Column:
    """Return the :func:`month_index` of a date or timestamp."""
    return month_index(F.year(date_col), F.month(date_col))


def calendar_months(start: Column, end: Column) -> Column:
    """Count the month boundaries between ``start`` and ``end``: 31 January to 1 February is 1."""
    return (month_index_from_date(end) - month_index_from_date(start)).cast("int")


def completed_months(start: Column, end: Column) -> Column:
    """Count the full months between ``start`` and ``end``, ignoring time of day: 31 January to 1 February is 0."""
    return floor(months_between(end.cast("date"), start.cast("date"))).cast("int")
