"""Queries that clean raw records and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.functions.times import ENGLISH_DATE_FORMAT, ISO_DATE_FORMAT
from trendlake.operators import cleaning, profiling
from trendlake.plans.quarantine import quarantine, repair
from trendlake.queries.inputs import raw_records
from trendlake.scratch import new_folder
from trendlake.sources.staging import read_staging, write_staging


def clean_trending_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records, write them to a staging zone, and return the staged rows."""
    staging_path = new_folder(spark, "staging")
    write_staging(cleaning.clean_records(raw_records(spark, data_dir)), staging_path)
    return read_staging(spark, staging_path)


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, duplicate, rejected and output row counts per file."""
    return cleaning.row_counts(raw_records(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that fail validation, with their rejection reasons."""
    return quarantine(raw_records(spark, data_dir), new_folder(spark, "quarantine"))


def repair_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the quarantined rows that are valid with alternative date formats."""
    raw_df = raw_records(spark, data_dir)
    staging_path = new_folder(spark, "staging")
    quarantine_path = new_folder(spark, "quarantine")
    write_staging(cleaning.clean_records(raw_df), staging_path)
    quarantine(raw_df, quarantine_path)
    rules = cleaning.CleaningRules(
        date_formats=(ISO_DATE_FORMAT,), time_formats=(ENGLISH_DATE_FORMAT,)
    )
    return repair(spark, quarantine_path, staging_path, rules)


def null_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tokens that represent missing values in each raw field."""
    return profiling.null_token_profile(raw_records(spark, data_dir))


def type_raw_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile successful and failed casts per file and numeric field."""
    return profiling.number_profile(raw_records(spark, data_dir))


def parse_feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value of each distinct trending date and publish time string."""
    return profiling.time_profile(raw_records(spark, data_dir))
