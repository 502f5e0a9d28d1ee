"""Validate and parse raw CSV files with Spark SQL expressions.

Spark's CSV source is unsuitable here: it applies one header to all files, silently repairs invalid
UTF-8 and unclosed quotes, and doesn't distinguish too many fields in a record from too few.

These functions operate on *chunks*: rows of ``file_name`` and binary ``content``, where the content
is a header followed by complete records. A small file is a single chunk, and
:mod:`trendlake.sources.csv_pieces` splits a large file into several.

In the feed's dialect, a field that starts with a double quote may contain commas, line breaks and
doubled quotes; any other quote is literal. Records are terminated by LF, and also by CRLF if the
file's first line ends with CRLF. Empty lines are skipped and empty fields are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    concat,
    expr,
    first,
    format_string,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    size,
    sort_array,
    transform,
    when,
)

from trendlake.schema import EXTRA_FIELDS, FIELDS, REQUIRED_FIELDS

# All quantifiers are possessive, so matching runs in linear time and long values can't overflow
# the stack. The patterns behave identically in Java and Python.
_IN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_IN_QUOTES}"?+)?+[^,\n]*+'
_CLOSED_FIELD = rf'(?:"{_IN_QUOTES}"|(?!"))[^,\n]*+'
_RECORD = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)\A"({_IN_QUOTES})"?+(.*)'
CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+"
CLOSED_TEXT = rf"{_CLOSED_FIELD}(?:[,\n]{_CLOSED_FIELD})*+"

ACCEPTED = "accepted"
VERDICTS = ("invalid_utf8", "missing_column", "open_quote", "long_record", ACCEPTED)


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Filter a file set to the CSV files that the cleaning job processes."""
    return files.where("endswith(file_name, '.csv')")


def validate_files(chunks: DataFrame) -> DataFrame:
    """Return one row per file with the first of ``VERDICTS`` that applies to any of its chunks.

    Accepted files also report their record count in ``records`` and any schema drift in
    ``absent_columns`` and ``extra_columns``.
    """
    bounded_record_pattern = format_string(
        rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD}){{0,%d}}+", size("header") - 1
    )
    well_formed_pattern = format_string(r"\A%1$s(?:\n%1$s)*+\z", bounded_record_pattern)
    missing_columns = array_except(_string_array_literal(REQUIRED_FIELDS), "header")
    verdict_rank = VERDICTS.index
    chunk_results = _with_header(chunks).select(
        "file_name",
        "header",
        when(~is_valid_utf8("text"), verdict_rank("invalid_utf8"))
        .when(size(missing_columns) > 0, verdict_rank("missing_column"))
        .when(rlike("text", well_formed_pattern), verdict_rank(ACCEPTED))
        .when(col("text").rlike(rf"\A{CLOSED_TEXT}\z"), verdict_rank("long_record"))
        .otherwise(verdict_rank("open_quote"))
        .alias("grade"),
        (regexp_count("text", lit(_RECORD)) - 1).alias("records"),
    )
    file_results = chunk_results.groupBy("file_name").agg(
        get(_string_array_literal(VERDICTS), F.min("grade")).alias("verdict"),
        F.sum("records").alias("records"),
        first("header").alias("header"),
    )
    is_accepted = col("verdict") == ACCEPTED
    expected_columns = _string_array_literal(FIELDS)

    def format_column_list(names: Column) -> Column:
        return when(is_accepted, array_join(sort_array(names), ","))

    return file_results.select(
        "file_name",
        "verdict",
        when(is_accepted, col("records")).alias("records"),
        format_column_list(array_except(expected_columns, "header")).alias(
            "absent_columns"
        ),
        format_column_list(array_except("header", expected_columns)).alias(
            "extra_columns"
        ),
    )


def get_rejected_files(verdicts: DataFrame) -> DataFrame:
    """Return the name and rejection reason of each file that failed :func:`validate_files`."""
    return verdicts.where(col("verdict") != ACCEPTED).selectExpr(
        "file_name", "verdict AS reason"
    )


def read_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per field: ``file_name``, 1-based ``position``, ``column_name`` and ``value``.

    The header is emitted with null values, so a file without records still reports its columns.
    """
    cells = _parse_records(_with_header(chunks)).selectExpr(
        "file_name",
        "posexplode(arrays_zip(header, if(place > 0, fields, array()))) AS (i, cell)",
    )
    return cells.selectExpr(
        "file_name",
        "i + 1 AS position",
        "cell.header AS column_name",
        "cell.`1` AS value",
    )


def read_records(chunks: DataFrame) -> DataFrame:
    """Parse each data record into string columns matched by header name, plus ``source_file``.

    Duplicate header names resolve to the first occurrence. All other columns go to ``extra_fields``.
    """
    # Resolve column indices once per chunk, before exploding it into rows.
    expected_columns = _string_array_literal(FIELDS)
    indices = transform(
        expected_columns, lambda name: array_position("header", name).cast("int") - 1
    )
    indexed_chunks = (
        _with_header(chunks)
        .withColumn("places", indices)
        .withColumn(
            "others", expr("array_except(sequence(0, size(header) - 1), places)")
        )
    )
    records = _parse_records(indexed_chunks).where("place > 0")
    return records.selectExpr(
        "file_name AS source_file",
        *[
            f"get(fields, places[{index}]) AS {name}"
            for index, name in enumerate(FIELDS)
        ],
        "transform(others, i -> struct(header[i] AS name, get(fields, i) AS value))"
        f" AS {EXTRA_FIELDS}",
    )


def _with_header(chunks: DataFrame) -> DataFrame:
    without_bom_df = chunks.selectExpr(
        "file_name",
        "string(if(startswith(content, X'EFBBBF'), substring(content, 4), content)) AS text",
    )
    normalized_df = without_bom_df.selectExpr(
        "file_name",
        r"if(endswith(substring_index(text, '\n', 1), '\r'), replace(text, '\r\n', '\n'), text)"
        " AS text",
    )
    return normalized_df.withColumn(
        "header", _fields(regexp_extract("text", _RECORD, 0))
    )


def _parse_records(text_df: DataFrame) -> DataFrame:
    """Return one row per record with its ``fields`` and its index ``place`` (0 for the header)."""
    passthrough_columns = [name for name in text_df.columns if name != "text"]
    exploded_records = posexplode(regexp_extract_all("text", lit(_RECORD), 0))
    records = text_df.select(
        *passthrough_columns, exploded_records.alias("place", "record")
    )
    values = transform(_fields(col("record")), lambda field: when(field != "", field))
    return records.select(*passthrough_columns, "place", values.alias("fields"))


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"')
        )
        suffix = regexp_extract(field, _QUOTED_FIELD, 2)
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(fields, unquote)


def _string_array_literal(names: tuple[str, ...]) -> Column:
    return expr(f"array({', '.join(map(repr, names))})")
