"""Trending chart reports by country, category and video."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import charts, dashboards, sketches, statistics, videos
from trendlake.queries.inputs import category_files, staged_rows
from trendlake.scratch import new_folder
from trendlake.sources.categories import read_categories
from trendlake.sources.tables import save_and_load


def named_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category performance per country, with country-specific category names."""
    categories_df = read_categories(category_files(spark, data_dir))
    return dashboards.named_category_performance(
        staged_rows(spark, data_dir), categories_df
    )


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of the country, category and month filters."""
    return dashboards.dashboard_cube(staged_rows(spark, data_dir))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of the chart per country and month."""
    return dashboards.category_share_by_month(staged_rows(spark, data_dir))


def top_videos_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most viewed distinct videos per country."""
    return charts.top_videos_per_country(staged_rows(spark, data_dir))


def daily_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view growth between successive chart appearances."""
    return charts.daily_view_growth(staged_rows(spark, data_dir))


def daily_chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ranks by views, marked as new, returning, up, down or unchanged."""
    return charts.daily_chart_moves(staged_rows(spark, data_dir))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's streaks of consecutive days on a chart."""
    return charts.trending_streaks(staged_rows(spark, data_dir))


def country_overlap_and_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos shared by each pair of countries, and report where they trend first."""
    return charts.country_overlap(staged_rows(spark, data_dir))


def video_trending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video summarizing its chart history."""
    return videos.trending_summary(staged_rows(spark, data_dir))


def video_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each video's title, channel and category, with dates."""
    return videos.attribute_history(staged_rows(spark, data_dir))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from publication to trending, per country and category."""
    return videos.time_to_trend(staged_rows(spark, data_dir))


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video performance by weekday and hour of publication."""
    return videos.publish_slot_performance(staged_rows(spark, data_dir))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos with unusually high engagement for their category."""
    return videos.engagement_outliers(staged_rows(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video and channel counts by country and month from persisted sketches."""
    monthly_sketches_df = sketches.reach_sketches(staged_rows(spark, data_dir))
    return sketches.estimate_reach(
        save_and_load(monthly_sketches_df, new_folder(spark, "reach-sketches"))
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of views per category."""
    return sketches.view_quantiles(staged_rows(spark, data_dir))


def chart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's survival curve: the probability of trending for more than N days."""
    return statistics.chart_survival(staged_rows(spark, data_dir))


def engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise linear and rank correlations between video metrics, per category."""
    return statistics.count_correlations(staged_rows(spark, data_dir))
