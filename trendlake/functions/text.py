"""Tokenise the free-text fields of a chart row into tags and words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

NO_TAGS = "[none]"

# Matches one pipe-delimited value, excluding leading and trailing spaces and quotes.
_TAG_PATTERN = r'[^| "](?:[^|]*[^| "])?'
_URL_PATTERN = r"https?://\S+"
_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"


def parse_tags(tags: Column | str) -> Column:
    """Parse a ``|``-delimited list into distinct lowercase tags, trimming spaces and quotes."""
    matches = regexp_extract_all(lower(tags), lit(_TAG_PATTERN), 0)
    return array_remove(array_distinct(matches), NO_TAGS)


def extract_words(text: Column | str) -> Column:
    """Extract lowercase words from text in any script, ignoring URLs."""
    return regexp_extract_all(
        regexp_replace(lower(text), _URL_PATTERN, " "), lit(_WORD_PATTERN), 0
    )
