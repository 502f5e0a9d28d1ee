"""Convert raw, string-typed chart records into typed staging rows.

The order of the steps affects the result. Deduplication runs after numbers are parsed but before
text is trimmed and times are parsed: ``12`` and ``12.0`` are duplicates, while titles that differ
in surrounding whitespace are not. Rows are deduplicated only within their ``source_file``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, transform, when

from trendlake.functions.fields import (
    NULL_TOKENS,
    extract_feed_country,
    strip_whitespace,
    parse_integer,
)
from trendlake.functions.times import (
    DateTimeFormat,
    parse_trending_date,
    parse_iso_timestamp,
)
from trendlake.operators.relational import filter_without_pushdown, aliased_exprs
from trendlake.schema import (
    EXTRA_FIELDS,
    FIELD_TYPES,
    FIELDS,
    NUMBER_FIELDS,
    REQUIRED_FIELDS,
    STAGED_COLUMNS,
)


@dataclass(frozen=True)
class CleaningRules:
    """Feed-specific cleaning options.

    Attributes:
        null_tokens: strings that represent a missing value.
        time_formats: formats, or Spark datetime patterns, for publish times besides ISO 8601.
        date_formats: formats, or Spark datetime patterns, for chart dates besides year.day.month.
    """

    null_tokens: tuple[str, ...] = NULL_TOKENS
    time_formats: tuple[DateTimeFormat | str, ...] = ()
    date_formats: tuple[DateTimeFormat | str, ...] = ()


DEFAULT_RULES = CleaningRules()
_LONG_TEXT_COLUMNS = ("tags", "description")


def clean_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean and deduplicate records from any number of files with a single shuffle.

    The shuffle key is the whole row, so a large file is distributed across all tasks, and
    duplicates are combined map-side before the shuffle.
    """
    return to_staged(normalise(raw, rules).distinct(), rules)


def clean_without_long_text(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`clean_records`, but omit tags and descriptions, which dominate shuffle size."""
    return to_staged(_hash_long_text(normalise(raw, rules)).distinct(), rules).drop(
        *_LONG_TEXT_COLUMNS
    )


def clean_without_dedup(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean without a shuffle, keeping duplicates, for jobs that deduplicate by key downstream."""
    return to_staged(normalise(raw, rules), rules)


def normalise(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Replace null tokens with null and parse numbers. Rows that are then equal are duplicates.

    Missing optional fields are null, ``landed_at`` is dropped, and other columns pass through.
    """
    dtypes = dict(raw.dtypes)
    missing_cols = [
        name for name in ("source_file", *REQUIRED_FIELDS) if name not in dtypes
    ]
    if missing_cols:
        raise ValueError(f"The raw records lack the columns {', '.join(missing_cols)}.")
    null_tokens = [lit(token) for token in rules.null_tokens]

    def replace_null_tokens(text: Column) -> Column:
        return when(~text.isin(null_tokens), text)

    def normalise_column(name: str) -> Column:
        if name in NUMBER_FIELDS:
            return parse_integer(name if name in dtypes else lit(""), FIELD_TYPES[name])
        if name not in dtypes:
            return lit(None).cast("string")
        if name == EXTRA_FIELDS:
            return transform(
                name,
                lambda pair: pair.withField(
                    "value", replace_null_tokens(pair["value"])
                ),
            )
        return (
            replace_null_tokens(col(f"`{name}`"))
            if dtypes[name] == "string"
            else col(f"`{name}`")
        )

    passthrough_cols = [
        name for name in dtypes if name not in (*STAGED_COLUMNS, "landed_at")
    ]
    return raw.select(
        *[normalise_column(name).alias(name) for name in FIELDS],
        "source_file",
        *[normalise_column(name).alias(name) for name in passthrough_cols],
    )


def to_staged(normalised: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse times, drop rows with a missing key or invalid time, trim text and add the country."""
    required_not_null = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
    return filter_without_pushdown(
        _parse_time_columns(normalised, rules), required_not_null
    ).withColumns(
        {
            "title": strip_whitespace("title"),
            "description": strip_whitespace(coalesce("description", lit(""))),
            "country": extract_feed_country("source_file"),
        }
    )


def row_counts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count input rows, rows dropped by each cleaning step, and output rows per file."""
    normalised = _hash_long_text(normalise(raw, rules))
    deduplicated = normalised.groupBy(
        *[f"`{name}`" for name in normalised.columns]
    ).agg(*aliased_exprs(copies="count(*)"))
    flagged = _parse_time_columns(deduplicated, rules).selectExpr(
        "source_file",
        "copies",
        "video_id IS NOT NULL AND title IS NOT NULL AS has_key",
        "trending_date IS NOT NULL AND publish_time IS NOT NULL AS has_times",
    )
    return flagged.groupBy("source_file").agg(
        *aliased_exprs(
            rows_in="sum(copies)",
            repeats="sum(copies - 1)",
            missing_key="count_if(NOT has_key)",
            bad_time="count_if(has_key AND NOT has_times)",
            rows_out="count_if(has_key AND has_times)",
        )
    )


def rejected_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, each with its first ``reason``."""
    null_tokens = [lit(token) for token in rules.null_tokens]

    def is_missing(name: str) -> Column:
        return isnull(name) | col(name).isin(null_tokens)

    reason = (
        when(is_missing("video_id"), "missing_video_id")
        .when(is_missing("title"), "missing_title")
        .when(
            isnull(parse_trending_date("trending_date", rules.date_formats)),
            "bad_trending_date",
        )
        .when(
            isnull(parse_iso_timestamp("publish_time", rules.time_formats)),
            "bad_publish_time",
        )
    )
    return raw.withColumn("reason", reason).where("reason IS NOT NULL")


def _hash_long_text(df: DataFrame) -> DataFrame:
    """Hash long text used only for comparison. Unhashed values are too short to match a digest."""
    digest_sql = "if(octet_length({0}) < 64, {0}, sha2({0}, 256))"
    return df.withColumns(
        {name: expr(digest_sql.format(name)) for name in _LONG_TEXT_COLUMNS}
    )


def _parse_time_columns(df: DataFrame, rules: CleaningRules) -> DataFrame:
    return df.withColumns(
        {
            "trending_date": parse_trending_date("trending_date", rules.date_formats),
            "publish_time": parse_iso_timestamp("publish_time", rules.time_formats),
        }
    )
