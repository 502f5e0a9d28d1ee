"""Profile raw string data to preview how a feed will be cleaned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, octet_length, when

from trendlake.functions.fields import parse_integer
from trendlake.functions.times import parse_trending_date, parse_iso_timestamp
from trendlake.operators.cleaning import DEFAULT_RULES, CleaningRules
from trendlake.operators.relational import aliased_exprs
from trendlake.schema import FIELDS, NUMBER_FIELDS

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"


def null_token_profile(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows and files containing each null token, or an actual null, per field."""
    is_missing = isnull("text") | col("text").isin(*rules.null_tokens)
    missing_cells = (
        _unpivot_fields(raw, FIELDS)
        .where(is_missing)
        .withColumnRenamed("text", "token")
    )
    return missing_cells.groupBy("column_name", "token").agg(
        *aliased_exprs(row_count="count(*)", file_count="count(DISTINCT source_file)")
    )


def number_profile(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Report valid, missing and invalid counts and the value range per file and numeric field."""
    cells = _unpivot_fields(raw, NUMBER_FIELDS).withColumns(
        {
            "number": when(
                expr("column_name = 'category_id'"), parse_integer("text", "int")
            ).otherwise(parse_integer("text")),
            "missing": isnull("text") | col("text").isin(*rules.null_tokens),
        }
    )
    return cells.groupBy("source_file", "column_name").agg(
        *aliased_exprs(
            valid_count="count(number) FILTER (WHERE NOT missing)",
            missing_count="count_if(missing)",
            invalid_count="count_if(number IS NULL AND NOT missing)",
            min_value="min(number) FILTER (WHERE NOT missing)",
            max_value="max(number) FILTER (WHERE NOT missing)",
        )
    )


def time_profile(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return each distinct raw chart date or publish time string with its parsed value."""
    cells = _unpivot_fields(raw, ("trending_date", "publish_time")).where(
        "text IS NOT NULL"
    )
    value_counts = cells.groupBy("column_name", "text").agg(
        *aliased_exprs(row_count="count(*)")
    )
    is_date = expr("column_name = 'trending_date'")
    return value_counts.select(
        "column_name",
        expr("text AS raw_text"),
        when(is_date, parse_trending_date("text")).alias("parsed_date"),
        when(~is_date, parse_iso_timestamp("text", rules.time_formats)).alias(
            "parsed_time"
        ),
        "row_count",
    )


def infer_column_types(
    cells: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file.

    ``cells`` comes from :func:`trendlake.sources.raw_csv.read_cells`.
    """
    value = col("value")
    is_bigint = value.rlike(_INTEGER_PATTERN) & isnotnull(value.try_cast("bigint"))
    value_type = (
        when(isnull(value) | value.isin(*rules.null_tokens), None)
        .when(
            value.rlike(_DECIMAL_PATTERN), when(is_bigint, "bigint").otherwise("double")
        )
        .when((octet_length(value) <= 5) & value.rlike(_BOOLEAN_PATTERN), "boolean")
        .otherwise("string")
    )
    group_cols = ("file_name", "position", "column_name")
    type_counts = cells.groupBy(*group_cols, value_type.alias("kind")).count()
    return type_counts.groupBy(*group_cols).agg(
        *aliased_exprs(
            inferred_type="""CASE WHEN count(kind) = 0 THEN 'empty'
                                  WHEN count(kind) = 1 THEN max(kind)
                                  WHEN every(kind IN ('bigint', 'double')) THEN 'double'
                                  ELSE 'string' END""",
            value_count="sum(nvl2(kind, count, 0))",
        )
    )


def _unpivot_fields(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    return raw.unpivot("source_file", list(fields), "column_name", "text")
