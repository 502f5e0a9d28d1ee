"""Queries that write, export and audit the staging data."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import auditing
from trendlake.operators.cleaning import clean_without_long_text
from trendlake.operators.relational import aliased_exprs, union_all
from trendlake.queries.inputs import raw_records, staged_rows
from trendlake.scratch import new_folder
from trendlake.session import map_concurrently
from trendlake.sources.staging import read_staging, replace_sources
from trendlake.sources.tables import COMPRESSION_OPTIONS, load_table, save_table

EXPORT_FORMATS = ("parquet", "orc", "json")


def staged_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging data as CSV per source file and read it back with its original types."""
    staging_dir = new_folder(spark, "staging-csv")
    replace_sources(staged_rows(spark, data_dir), staging_dir, file_format="csv")
    return read_staging(spark, staging_dir, "csv")


def export_staged_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging data twice per format, reload it and return reconciliation metrics."""
    staged_df = staged_rows(spark, data_dir)
    export_dir = new_folder(spark, "exports")

    def export_and_reload(file_format: str) -> DataFrame:
        path = f"{export_dir}/{file_format}"
        for _ in range(2):
            save_table(staged_df, path, file_format, **COMPRESSION_OPTIONS[file_format])
        reloaded_df = load_table(spark, path, file_format, staged_df.schema)
        return reloaded_df.selectExpr(f"'{file_format}' AS file_format", "*")

    exports_df = union_all(map_concurrently(spark, export_and_reload, EXPORT_FORMATS))
    return exports_df.groupBy("file_format", "source_file").agg(
        *aliased_exprs(
            row_count="count(*)",
            null_channels="count_if(channel_title IS NULL)",
            empty_descriptions="count_if(description = '')",
            total_views="sum(views)",
            text_chars="sum(length(title)) + sum(length(description))",
            first_date="min(trending_date)",
            last_publish_time="max(publish_time)",
        )
    )


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate chart entries in staging and report whether their values match."""
    return auditing.find_duplicate_snapshots(staged_rows(spark, data_dir))


def staged_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues that reach the published tables, per source file."""
    return auditing.quality_audit(staged_rows(spark, data_dir))


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with no chart data for each country."""
    return auditing.coverage_gaps(staged_rows(spark, data_dir))


def daily_chart_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily charts whose video count is unusually low or high for their country."""
    return auditing.chart_volume(staged_rows(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the delivery's category and count distributions from staging, by country."""
    delivery_df = clean_without_long_text(raw_records(spark, data_dir))
    return auditing.distribution_drift(staged_rows(spark, data_dir), delivery_df)
