"""Channel-level reports."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import channels
from trendlake.queries.inputs import staged_rows


def distinct_video_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel totals over distinct videos alongside totals over all chart appearances."""
    return channels.distinct_video_statistics(staged_rows(spark, data_dir))


def monthly_channel_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels per country and month, with their previous month's rank."""
    return channels.monthly_leaders(staged_rows(spark, data_dir))


def channel_rolling_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling 7-day, rolling 28-day and cumulative views per channel."""
    return channels.rolling_views(staged_rows(spark, data_dir))


def channel_view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each country's views are among its top channels."""
    return channels.view_concentration(staged_rows(spark, data_dir))


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the channels in each monthly cohort that trend again in later months."""
    return channels.cohort_retention(staged_rows(spark, data_dir))


def channel_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the aliases of each channel, linking names through shared videos."""
    return channels.alias_groups(staged_rows(spark, data_dir))


def merged_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel statistics with renamed channels aggregated under their current name."""
    return channels.merged_statistics(staged_rows(spark, data_dir))
