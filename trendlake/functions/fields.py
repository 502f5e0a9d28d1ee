"""Parse raw string fields into typed values. Invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, regexp_extract

# Strings that represent a missing value in a feed. Matched exactly, without trimming.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The 29 characters that Python treats as whitespace. Spark's trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0)? *\z"
_FEED_COUNTRY_PATTERN = r"\A([A-Z]{2})videos"


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning null if it is unmatched or empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse ``12``, `` 12``, ``012`` or ``12.0`` as 12; ``3.4K`` and overflows become null."""
    return regexp_extract_or_null(text, _INTEGER_PATTERN).try_cast(data_type)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def extract_feed_country(file_name: Column | str) -> Column:
    """Extract the country code from a file name like ``USvideos...``, or null if none matches."""
    return regexp_extract_or_null(file_name, _FEED_COUNTRY_PATTERN)
