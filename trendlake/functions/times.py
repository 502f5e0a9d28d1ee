"""Date and timestamp expressions that are independent of the session time zone and ANSI mode."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    length,
    lit,
    overlay,
    pmod,
    rlike,
    substring,
    substring_index,
    try_to_timestamp,
    unix_seconds,
    when,
)

_TRENDING_DATE_PATTERN = r"\A[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}\z"
_CENTURY_PIVOT_YEAR = "69"

_ISO_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?"
    r"(?:Z|[+-][0-9]{2}:[0-5][0-9])?)?\z"
)
_TIMEZONE_PATTERN = r"Z\z|\A[+-]..:"

# The full years that fit in a 64-bit nanosecond timestamp, so pandas can load any result.
_FIRST_YEAR, _LAST_YEAR = "1678", "2261"


class DateTimeFormat(NamedTuple):
    """A fallback date or timestamp format, parsed as UTC.

    ``pattern`` is a Spark datetime pattern. Spark is lenient about case and digits, so the input
    must also fully match the ``shape`` regex and have a year from ``first_year`` to ``last_year``.
    """

    pattern: str
    shape: str = ".*"
    first_year: int = int(_FIRST_YEAR)
    last_year: int = int(_LAST_YEAR)

    def parse(self, text: Column | str) -> Column:
        utc_text = when(
            rlike(text, lit(rf"\A(?:{self.shape})\z")), concat(text, lit(" Z"))
        )
        parsed = try_to_timestamp(utc_text, lit(f"{self.pattern} X"))
        return when(
            F.year(utc_date(parsed)).between(self.first_year, self.last_year), parsed
        )


# Example: 2024-05-09. Limited to the range of a trending date's two-digit year.
ISO_DATE_FORMAT = DateTimeFormat("yyyy-MM-dd", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 1969, 2068)
# Example: May 9 2024.
ENGLISH_DATE_FORMAT = DateTimeFormat("MMM d yyyy", "[A-Z][a-z]{2} [0-9]{1,2} [0-9]{4}")


def parse_trending_date(
    text: Column | str, other_formats: Sequence[DateTimeFormat | str] = ()
) -> Column:
    """Parse a year.day.month date such as ``24.14.05``. Years 69 to 99 map to 1969 to 1999.

    ``other_formats`` are fallbacks tried in order, as :class:`DateTimeFormat` or pattern strings.
    """
    year = substring(text, 1, 2)
    month = substring_index(text, ".", -1)
    day = substring_index(substring(text, 4, 2), ".", 1)
    century = when(year >= _CENTURY_PIVOT_YEAR, "19").otherwise("20")
    iso_date = concat_ws("-", concat(century, year), month, day)
    parsed = when(rlike(text, lit(_TRENDING_DATE_PATTERN)), iso_date).try_cast("date")
    return coalesce(parsed, *map(utc_date, _parse_with_formats(text, other_formats)))


def parse_iso_timestamp(
    text: Column | str, other_formats: Sequence[DateTimeFormat | str] = ()
) -> Column:
    """Parse an ISO 8601 date with an optional time and time zone, defaulting to UTC.

    ``other_formats`` are fallbacks tried in order, as :class:`DateTimeFormat` or pattern strings.
    """
    text = col(text) if isinstance(text, str) else text
    # Validate the input and fill in missing parts first: Spark's cast accepts other formats too,
    # requires seconds before a time zone, and defaults to the session time zone.
    in_range = substring(text, 1, 4).between(_FIRST_YEAR, _LAST_YEAR)
    with_seconds = (
        when(length(text) == 10, concat(text, lit("T00:00:00")))
        .when(substring(text, 17, 1) != ":", overlay(text, lit(":00"), 17, 0))
        .otherwise(text)
    )
    tz_suffix = when(substring(text, -6, 6).rlike(_TIMEZONE_PATTERN), "").otherwise("Z")
    is_iso = text.rlike(_ISO_TIMESTAMP_PATTERN) & in_range
    parsed = when(is_iso, concat(with_seconds, tz_suffix)).try_cast("timestamp")
    return coalesce(parsed, *_parse_with_formats(text, other_formats))


def utc_date(time: Column | str) -> Column:
    """Return the date of ``time`` in UTC."""
    return date_from_unix_date(floor(unix_seconds(time) / 86_400).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the hour of ``time`` in UTC, from 0 to 23."""
    return pmod(floor(unix_seconds(time) / 3600), 24).cast("int")


def _parse_with_formats(
    text: Column | str, formats: Sequence[DateTimeFormat | str]
) -> list[Column]:
    return [
        (DateTimeFormat(fmt) if isinstance(fmt, str) else fmt).parse(text)
        for fmt in formats
    ]
