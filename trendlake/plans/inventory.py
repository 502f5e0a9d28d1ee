"""Inventory of the data stored in each zone of an environment."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.analytics import PUBLISHED_TABLES
from trendlake.operators.relational import union_all
from trendlake.plans.landing import FOLDERS
from trendlake.plans.publishing import ProcessedZone
from trendlake.plans.zones import Zones
from trendlake.sources.files import list_files
from trendlake.sources.staging import read_staging


def zone_inventory(
    spark: SparkSession, zones: Zones, staging_format: str = "parquet"
) -> DataFrame:
    """List each raw file, staged source and published table as ``zone``, ``name``, ``amount``.

    ``amount`` is the size in bytes for the raw zone and the row count for the other zones.
    """
    raw_sizes = [
        list_files(spark, f"{zones.raw}/{folder}").selectExpr(
            "'raw'", f"'{folder}/' || file_name", "size_bytes"
        )
        for folder in FOLDERS.values()
    ]
    staging_counts = (
        read_staging(spark, zones.staging, staging_format)
        .groupBy("source_file")
        .count()
    )
    processed_counts = [
        ProcessedZone(zones.processed)
        .read(spark, table)
        .selectExpr("'processed'", f"'{table}'", "count(*)")
        for table in PUBLISHED_TABLES
    ]
    dfs = [
        *raw_sizes,
        staging_counts.selectExpr("'staging'", "source_file", "count"),
        *processed_counts,
    ]
    return union_all(df.toDF("zone", "name", "amount") for df in dfs)
