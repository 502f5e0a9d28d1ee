"""Queries that merge the raw records, as a new delivery, into tables built from staged rows."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.analytics import channel_totals
from trendlake.operators.channels import statistics_diff
from trendlake.operators.cleaning import clean_without_long_text, clean_without_dedup
from trendlake.operators.relational import aliased_exprs, union_all
from trendlake.plans.cleaning import delivered_sources, restage
from trendlake.plans.incremental import LatestVideos, MonthlyHistory, preview_staging
from trendlake.plans.ledgers import ChannelLedger
from trendlake.plans.publishing import ProcessedZone
from trendlake.plans.star_schema import StarSchema
from trendlake.queries.inputs import category_files, raw_records, staged_rows
from trendlake.scratch import new_folder
from trendlake.sources.categories import read_categories
from trendlake.sources.database import Database
from trendlake.sources.staging import read_staging, write_staging


def restage_delivered_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the delivered sources in a populated staging zone, and compare before and after."""
    staged_df = staged_rows(spark, data_dir)
    raw_df = raw_records(spark, data_dir)
    staging_path = new_folder(spark, "staging")
    write_staging(staged_df, staging_path)
    restage(raw_df, staging_path)
    comparison_df = union_all(
        [
            staged_df.selectExpr("source_file", "'before' AS side"),
            raw_df.selectExpr("source_file", "'delivery' AS side"),
            read_staging(spark, staging_path).selectExpr("*", "'after' AS side"),
        ]
    )
    return comparison_df.groupBy("source_file").agg(
        *aliased_exprs(
            action="""CASE WHEN NOT any(side = 'delivery') THEN 'kept'
                           WHEN any(side = 'before') THEN 'replaced' ELSE 'added' END""",
            rows_before="count_if(side = 'before')",
            rows_after="count_if(side = 'after')",
            total_views="sum(views)",
            last_date="max(trending_date)",
        )
    )


def upsert_latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the table of each video's latest state per country."""
    table = LatestVideos(spark, new_folder(spark, "latest-videos"))
    table.start(staged_rows(spark, data_dir))
    table.merge(clean_without_dedup(raw_records(spark, data_dir)))
    return table.read()


def merge_late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert late-arriving rows missing from the monthly history, and count them per month."""
    history = MonthlyHistory(spark, new_folder(spark, "history"))
    history.start(staged_rows(spark, data_dir))
    inserted_df = history.merge(clean_without_dedup(raw_records(spark, data_dir)))
    insert_counts_df = inserted_df.groupBy(
        *aliased_exprs(year="year(trending_date)", month="month(trending_date)")
    ).count()
    monthly_stats = history.read().groupBy("year", "month")
    monthly_stats = monthly_stats.agg(
        *aliased_exprs(trending_count="count(*)", avg_views="avg(views)")
    )
    return monthly_stats.join(insert_counts_df, ["year", "month"], "left").selectExpr(
        "year",
        "month",
        "trending_count - coalesce(count, 0) AS rows_before",
        "coalesce(count, 0) AS rows_added",
        "trending_count",
        "avg_views",
    )


def incremental_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the published channel table without rescanning staging."""
    raw_df = raw_records(spark, data_dir)
    zone = ProcessedZone(new_folder(spark, "processed"))
    ledger = ChannelLedger(
        spark, new_folder(spark, "ledger"), zone, Database.from_session(spark)
    )
    ledger.start(staged_rows(spark, data_dir))
    ledger.apply(clean_without_long_text(raw_df), delivered_sources(raw_df))
    return ledger.read()


def channel_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that the delivery would make to the published channel table."""
    staged_df = staged_rows(spark, data_dir)
    raw_df = raw_records(spark, data_dir)
    refreshed_df = preview_staging(
        staged_df, clean_without_long_text(raw_df), delivered_sources(raw_df)
    )
    return statistics_diff(channel_totals(staged_df), channel_totals(refreshed_df))


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, then the delivery, into a star schema and return the denormalized facts."""
    star_schema = StarSchema(spark, new_folder(spark, "star"))
    categories_df = read_categories(category_files(spark, data_dir))
    star_schema.load(staged_rows(spark, data_dir), categories_df)
    star_schema.load(clean_without_dedup(raw_records(spark, data_dir)), categories_df)
    return star_schema.read()
