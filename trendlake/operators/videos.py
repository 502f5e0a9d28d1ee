"""Video-level metrics that count each video once, regardless of its number of chart rows.

The sets collected per video contain only dates or countries, so they stay small even when the
table is heavily skewed toward one video.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lag, lead, row_number, weekday

from trendlake.functions.metrics import engagement_rate
from trendlake.functions.ordering import (
    top_row_by,
    desc_nulls_last_key,
    date_desc_nulls_last_key,
    asc_nulls_last_key,
)
from trendlake.functions.times import utc_date, utc_hour
from trendlake.operators.ranking import number_rows
from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.scratch import materialize

VALID_COUNTS_CONDITION = (
    "views > 0 AND likes >= 0 AND dislikes >= 0 AND comment_count >= 0"
)


def trending_summary(staged: DataFrame) -> DataFrame:
    """Summarize each video's trending dates, countries, peak views and latest title and channel."""
    latest_row = top_row_by(
        ["title", "channel_title"],
        date_desc_nulls_last_key("trending_date"),
        desc_nulls_last_key("views"),
        asc_nulls_last_key("title"),
        asc_nulls_last_key("channel_title"),
    )
    metrics = {
        "first_date": "min(trending_date)",
        "last_date": "max(trending_date)",
        "days_trending": "bigint(size(collect_set(trending_date)))",
        "country_count": "bigint(size(collect_set(country)))",
        "countries": "array_join(sort_array(collect_set(country)), ',')",
        "peak_views": "max(views)",
    }
    videos = staged.groupBy("video_id").agg(*aliased_exprs(**metrics), latest_row)
    return videos.selectExpr(
        "video_id",
        *metrics,
        "best.title AS latest_title",
        "best.channel_title AS latest_channel"
    )


def attribute_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of video title, channel and category. ``valid_to`` is exclusive."""
    attributes = ["title", "channel_title", "category_id"]
    most_viewed = top_row_by(
        attributes, desc_nulls_last_key("views"), *map(asc_nulls_last_key, attributes)
    )
    snapshots = staged.groupBy("video_id", "trending_date").agg(most_viewed)
    window = Window.partitionBy("video_id").orderBy("trending_date")
    changes = snapshots.withColumn("before", lag("best").over(window)).where(
        "NOT best <=> before"
    )
    return changes.select(
        "video_id",
        row_number().over(window).alias("version"),
        "best.*",
        expr("trending_date AS valid_from"),
        lead("trending_date").over(window).alias("valid_to"),
    )


def time_to_trend(staged: DataFrame) -> DataFrame:
    """Summarize the days from publishing to first chart appearance, per country and category.

    Percentiles are exact and come from a histogram with one row per number of days.
    """
    columns = ["trending_date", "publish_time", "category_id"]
    first_appearances = staged.groupBy("country", "video_id").agg(
        top_row_by(columns, *map(asc_nulls_last_key, columns))
    )
    days_to_trend = datediff("best.trending_date", utc_date("best.publish_time")).alias(
        "wait"
    )
    histogram = first_appearances.groupBy(
        "country", "best.category_id", days_to_trend
    ).agg(*aliased_exprs(videos="count(*)"))
    histogram = histogram.selectExpr("*", "if(wait >= 0, videos, 0) AS valid")
    window = Window.partitionBy("country", "category_id")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("valid").over(window.orderBy("wait")),
            "n": F.sum("valid").over(window),
        }
    )
    return cumulative_counts.groupBy("country", "category_id").agg(
        *aliased_exprs(
            videos="sum(videos)",
            negative_waits="sum(videos - valid)",
            avg_days="try_divide(sum(wait * valid), sum(valid))",
            median_days="min(wait) FILTER (WHERE wait >= 0 AND 2 * reached >= n)",
            p90_days="min(wait) FILTER (WHERE wait >= 0 AND 10 * reached >= 9 * n)",
        )
    )


def publish_slot_performance(staged: DataFrame) -> DataFrame:
    """Compute average peak views and days trending by UTC publish weekday (Monday is 1) and hour."""
    videos = staged.groupBy("video_id").agg(
        *aliased_exprs(
            published="min(publish_time)",
            peak="max(views)",
            days="size(collect_set(trending_date))",
        )
    )
    group_keys = [
        (weekday(utc_date("published")) + 1).alias("publish_weekday"),
        utc_hour("published").alias("publish_hour"),
    ]
    return videos.groupBy(*group_keys).agg(
        *aliased_exprs(
            videos="count(*)", avg_peak_views="avg(peak)", avg_days_trending="avg(days)"
        )
    )


def engagement_outliers(staged: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return videos whose latest rate exceeds their category's ``q3 + iqr_multiplier * IQR``."""
    valid_rows = staged.where(VALID_COUNTS_CONDITION).withColumn(
        "engagement_rate", engagement_rate()
    )
    latest_rates = (
        valid_rows.groupBy("category_id", "video_id")
        .agg(*aliased_exprs(last="max(struct(trending_date, views, engagement_rate))"))
        .select("category_id", "video_id", "last.views", "last.engagement_rate")
    )
    ranked = number_rows(latest_rates, ["category_id"], ["engagement_rate", "video_id"])
    quartiles = ranked.groupBy("category_id").agg(
        *aliased_exprs(
            q1="max(engagement_rate) FILTER (WHERE place = (group_rows + 3) div 4)",
            q3="max(engagement_rate) FILTER (WHERE place = (3 * group_rows + 3) div 4)",
        )
    )
    quartiles = materialize(quartiles, "quartiles")
    with_quartiles = null_safe_join(
        ranked.select(*latest_rates.columns), quartiles, ["category_id"]
    )
    return with_quartiles.where(
        expr("engagement_rate - q3") > expr("q3 - q1") * iqr_multiplier
    )
