"""Read and validate the JSON documents that define each country's video categories."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, when

from trendlake.functions.fields import regexp_extract_or_null
from trendlake.sources.files import (
    Record,
    flat_map_files,
    open_record,
    estimate_file_set_task_count,
)

# Parse items individually so that one malformed item doesn't invalidate the others.
DOCUMENT_SCHEMA = "struct<items: array<string>>"
ITEM_SCHEMA = "struct<id: string, snippet: string>"
SNIPPET_SCHEMA = "struct<title: string, assignable: boolean>"

_COUNTRY_FILE_PATTERN = r"\A([A-Z]{2})_category_id\.json\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def load_documents(files_df: DataFrame) -> DataFrame:
    """Load a file set as ``file_name`` and ``content``, with one row per multi-line document."""
    if "path" in files_df.columns:
        paths_df = files_df.select("file_name", "path").repartition(
            estimate_file_set_task_count(files_df)
        )
        files_df = flat_map_files(
            paths_df, _read_document, "file_name string, content binary"
        )
    return files_df.selectExpr("file_name", "string(content) AS content")


def read_categories(docs_df: DataFrame) -> DataFrame:
    """Explode each valid document into one row per item, with its 1-based position."""
    items_df = _parse_documents(docs_df).selectExpr(
        "file_name", "posexplode(items) AS (place, item)"
    )
    parsed_df = items_df.withColumn("item", from_json("item", ITEM_SCHEMA)).withColumn(
        "snippet", from_json("item.snippet", SNIPPET_SCHEMA)
    )
    return parsed_df.select(
        "file_name",
        expr("place + 1 AS position"),
        regexp_extract_or_null("file_name", _COUNTRY_FILE_PATTERN).alias("country"),
        regexp_extract_or_null("item.id", r"\A([0-9]+)\z")
        .try_cast("int")
        .alias("category_id"),
        expr("snippet.title AS category_title"),
        "snippet.assignable",
    )


def invalid_documents(docs_df: DataFrame) -> DataFrame:
    """Return the documents with invalid JSON or missing or empty items, each with a ``reason``."""
    reason = (
        "CASE WHEN NOT is_json THEN 'invalid_json' WHEN items IS NULL THEN 'no_items' "
        "WHEN size(items) = 0 THEN 'empty_items' END AS reason"
    )
    return (
        _parse_documents(docs_df)
        .selectExpr("file_name", reason)
        .where("reason IS NOT NULL")
    )


def _parse_documents(docs_df: DataFrame) -> DataFrame:
    # from_json ignores trailing content and returns partial results on error. To require exactly
    # one JSON value, check that it parses both before a sentinel key and as a sole array element.
    wrapped = concat(lit('{"document":'), "content", lit(',"complete":true}'))
    parsed = from_json(
        wrapped, f"document {DOCUMENT_SCHEMA}, complete boolean", _STRICT_JSON_OPTIONS
    )
    is_single_value = expr("json_array_length('[' || content || ']') = 1")
    return docs_df.select(
        "file_name", when(is_single_value, parsed).alias("parsed")
    ).selectExpr(
        "file_name",
        "parsed.complete IS NOT NULL AS is_json",
        "if(parsed.complete, parsed.document.items, NULL) AS items",
    )


def _read_document(file: Record) -> Iterator[Record]:
    with open_record(file) as source:
        yield {"file_name": file["file_name"], "content": source.read()}
