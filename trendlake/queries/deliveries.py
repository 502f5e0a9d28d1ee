"""Queries that land delivered files in the raw zone and read them."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import profiling
from trendlake.plans import landing
from trendlake.plans.cleaning import clean_files, validate_and_report_files
from trendlake.plans.zones import Zones
from trendlake.queries.inputs import category_files, feed_archives, feed_files
from trendlake.scratch import new_folder
from trendlake.sources import categories, raw_csv
from trendlake.sources.csv_pieces import CsvChunks, split_csv_files
from trendlake.sources.staging import read_staging
from trendlake.sources.tables import save_table


def land_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ZIP archives into a raw zone and return a manifest of each member's status."""
    return landing.land_archives(feed_archives(spark, data_dir), new_zones(spark).raw)


def landing_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ZIP archive members found and landed, per raw folder."""
    return landing.summarize_manifest(land_archives(spark, data_dir))


def land_loose_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy individual files into a raw zone and return a manifest of each file's status."""
    zones = new_zones(spark)
    manifest_df = landing.land_files(feed_files(spark, data_dir), zones.raw)
    save_table(
        landing.summarize_manifest(manifest_df), f"{zones.reports}/landing_tally"
    )
    return manifest_df


def copied_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that are byte-for-byte duplicates and would be double-counted."""
    manifest_df = landing.land_files(feed_files(spark, data_dir), new_zones(spark).raw)
    return landing.find_duplicate_files(manifest_df)


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's validation status, rejection reason and header drift."""
    validation_df, _ = validate_and_report_files(
        split_csv_files(feed_files(spark, data_dir)), new_zones(spark).reports
    )
    return validation_df


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each accepted CSV file."""
    _, accepted_chunks = validate_and_report_files(
        split_csv_files(feed_files(spark, data_dir)), new_zones(spark).reports
    )
    return profiling.infer_column_types(raw_csv.read_cells(accepted_chunks))


def read_raw_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted CSV files in a raw folder as strings, aligning columns by header name."""
    zones = new_zones(spark)
    _, accepted_chunks = validate_and_report_files(
        _landed_pieces(spark, data_dir, zones), zones.reports
    )
    return raw_csv.read_records(accepted_chunks).drop("extra_fields")


def clean_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and stage the CSV files in a raw folder, and return the staged rows."""
    zones = new_zones(spark)
    clean_files(_landed_pieces(spark, data_dir, zones), zones.staging, zones.reports)
    return read_staging(spark, zones.staging)


def read_category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read category names from the landed JSON documents, and report any invalid documents."""
    zones = new_zones(spark)
    files_df = category_files(spark, data_dir).selectExpr(
        "file_name", "binary(content) AS content"
    )
    manifest_df = landing.land_files(files_df, zones.raw)
    landed_df = landing.landed_files(spark, zones.raw, "category")
    documents_df = categories.load_documents(landed_df).union(
        categories.load_documents(unlanded_files(files_df, manifest_df, "category"))
    )
    save_table(
        categories.invalid_documents(documents_df),
        f"{zones.reports}/unusable_documents",
    )
    return categories.read_categories(documents_df)


def new_zones(spark: SparkSession) -> Zones:
    """Return empty zones for a single query run."""
    return Zones.of(spark, new_folder(spark, "lake"))


def unlanded_files(
    files_df: DataFrame, manifest_df: DataFrame, folder: str
) -> DataFrame:
    """Return the files in ``files_df`` that weren't landed in the given raw folder.

    A table can hold file names that a filesystem can't, so those files are read from the table.
    """
    unlanded_df = manifest_df.where(f"NOT folder <=> '{folder}'")
    return files_df.join(unlanded_df, "file_name", "left_semi")


def _landed_pieces(spark: SparkSession, data_dir: str, zones: Zones) -> CsvChunks:
    files_df = raw_csv.filter_csv_files(feed_files(spark, data_dir))
    unlanded_df = unlanded_files(
        files_df, landing.land_files(files_df, zones.raw), "video"
    )
    chunks = split_csv_files(landing.landed_files(spark, zones.raw, "video"))
    return (
        chunks if unlanded_df.isEmpty() else chunks.union(split_csv_files(unlanded_df))
    )
