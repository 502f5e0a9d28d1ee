"""Readers for the query input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from trendlake import schema
from trendlake.scratch import runs_locally
from trendlake.sources.database import Database

TABLES = {
    "trending_staged": schema.STAGED_SCHEMA,
    "trending_raw": schema.RAW_SCHEMA,
    "feed_files": schema.FILES_SCHEMA,
    "feed_archives": schema.ARCHIVES_SCHEMA,
    "category_files": schema.DOCUMENTS_SCHEMA,
}


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned chart rows, each describing one video in one country on one day."""
    return _read_table(spark, data_dir, "trending_staged")


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the newly delivered chart records, parsed into fields but not cleaned."""
    return _read_table(spark, data_dir, "trending_raw")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the individually delivered files as raw bytes."""
    return _read_table(spark, data_dir, "feed_files")


def feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered ZIP archives."""
    return _read_table(spark, data_dir, "feed_archives")


def category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON documents of category names, one per country."""
    return _read_table(spark, data_dir, "category_files")


def serving_database(spark: SparkSession, required: bool = False) -> Database | None:
    """Return the database configured in the session, if any.

    Falls back to an in-memory database in local mode or when ``required`` is set.
    """
    database = Database.from_session(spark)
    if database is None and (required or runs_locally(spark)):
        return Database.in_memory(spark)
    return database


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")
