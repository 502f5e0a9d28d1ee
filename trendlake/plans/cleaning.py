"""Jobs that clean raw files or raw records and write them to the staging zone."""

from pyspark.sql import DataFrame

from trendlake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_records
from trendlake.operators.relational import aliased_exprs
from trendlake.scratch import materialize
from trendlake.sources import raw_csv
from trendlake.sources.csv_pieces import CsvChunks
from trendlake.sources.staging import read_staging, replace_sources, write_staging
from trendlake.sources.tables import save_and_load


def validate_and_report_files(
    chunks: CsvChunks, reports_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate CSV files and return the results and the chunks of the accepted files.

    Writes the ``file_verdicts`` and ``rejected_files`` tables under ``reports_path``. This gives
    Spark the size of ``rejected_files``, so it broadcasts that table only if it is small.
    """
    validation_results = save_and_load(
        raw_csv.validate_files(chunks.load()), f"{reports_path}/file_verdicts"
    )
    rejected_files = save_and_load(
        raw_csv.get_rejected_files(validation_results), f"{reports_path}/rejected_files"
    )
    return validation_results, chunks.load(but_for=rejected_files)


def clean_files(
    chunks: CsvChunks,
    staging_path: str,
    reports_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the staging zone with the cleaned rows of the accepted files.

    A malformed file doesn't affect the others. Returns each accepted file's row counts before and
    after cleaning, which are saved as ``file_row_counts`` alongside the reports from
    :func:`validate_and_report_files`.
    """
    validation_results, accepted_chunks = validate_and_report_files(
        chunks, reports_path
    )
    write_staging(
        clean_records(raw_csv.read_records(accepted_chunks), rules),
        staging_path,
        file_format,
    )

    input_counts = validation_results.where(
        f"verdict = '{raw_csv.ACCEPTED}'"
    ).selectExpr("file_name AS source_file", "records AS rows_in", "0 AS rows_out")
    staged = read_staging(validation_results.sparkSession, staging_path, file_format)
    counts = input_counts.union(staged.selectExpr("source_file", "0", "1")).groupBy(
        "source_file"
    )
    counts = counts.agg(
        *aliased_exprs(rows_in="sum(rows_in)", rows_out="sum(rows_out)")
    )
    return save_and_load(counts, f"{reports_path}/file_row_counts")


def delivered_sources(raw: DataFrame) -> DataFrame:
    """Return distinct ``source_file`` values, materialized so Spark can broadcast a small result."""
    return materialize(raw.select("source_file").distinct(), "sources")


def restage(
    raw: DataFrame, staging_path: str, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Clean a batch of records and fully overwrite its sources in an existing staging zone.

    A source with no rows left after cleaning ends up empty. The operation is idempotent.
    """
    replace_sources(clean_records(raw, rules), staging_path, delivered_sources(raw))
