"""Machine learning queries for prediction and clustering."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.models import (
    categories,
    communities,
    segments,
    staying,
    topics,
    views_forecast,
)
from trendlake.queries.inputs import staged_rows


def predict_video_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the categories of new and unlabelled videos from their text."""
    return categories.predict_categories(staged_rows(spark, data_dir))


def forecast_next_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next-day views for each trending video."""
    return views_forecast.forecast_views(staged_rows(spark, data_dir))


def predict_stays_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a video still trends the next day, and the actual outcome."""
    return staying.predict_stays(staged_rows(spark, data_dir))


def segment_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by reach and engagement."""
    return segments.segment_channels(staged_rows(spark, data_dir))


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of channels whose videos share tags."""
    return communities.channel_communities(staged_rows(spark, data_dir))


def trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from titles and descriptions, with their share of each month's charts."""
    return topics.topic_shares(staged_rows(spark, data_dir))
