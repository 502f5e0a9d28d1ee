"""Transformations for the five published tables.

Counts are of chart rows: a video counts once for every day and country in which it trends. Each
table is a single scan of a few columns, followed by a partial aggregation or a per-task top-k,
so a skewed channel or category is reduced before the shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from trendlake.functions.metrics import engagement_rate
from trendlake.operators.relational import aliased_exprs
from trendlake.schema import COUNT_FIELDS

TOP_ROWS = 1000
_VIDEO_COLUMNS = ("video_id", "title", "channel_title")


def top_rows(df: DataFrame, metric_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col``.

    The other columns break ties in column order, so the result doesn't depend on partitioning.
    """
    tiebreakers = [asc_nulls_last(name) for name in df.columns if name != metric_col]
    return df.orderBy(desc_nulls_last(metric_col), *tiebreakers).limit(k)


def top_videos_by_views(staged: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top ``k`` chart rows by views."""
    return top_rows(staged.select(*_VIDEO_COLUMNS, *COUNT_FIELDS), "views", k)


def with_engagement_rate(staged: DataFrame) -> DataFrame:
    """Return the video columns, views and engagement rate for every chart row."""
    return staged.select(
        *_VIDEO_COLUMNS, "views", engagement_rate().alias("engagement_rate")
    )


def high_engagement_videos(staged: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top ``k`` chart rows by engagement rate (reactions per view)."""
    return top_rows(with_engagement_rate(staged), "engagement_rate", k)


def channel_totals(staged: DataFrame) -> DataFrame:
    """Compute :func:`channel_statistics` without sorting, so it also works on a stream."""
    return staged.groupBy("channel_title").agg(
        *aliased_exprs(
            total_videos="count(*)",
            avg_views="avg(views)",
            total_views="sum(views)",
            avg_likes="avg(likes)",
            avg_comments="avg(comment_count)",
        )
    )


def channel_statistics(staged: DataFrame) -> DataFrame:
    """Aggregate appearances, views, likes and comments per channel, most viewed first."""
    return channel_totals(staged).orderBy(desc_nulls_last("total_views"))


def category_totals(staged: DataFrame, *group_cols: str) -> DataFrame:
    """Compute :func:`category_performance` without sorting, also grouping by any ``group_cols``."""
    return staged.groupBy(*group_cols, "category_id").agg(
        *aliased_exprs(
            video_count="count(*)",
            avg_views="avg(views)",
            avg_likes="avg(likes)",
            avg_dislikes="avg(dislikes)",
        )
    )


def category_performance(staged: DataFrame) -> DataFrame:
    """Aggregate appearances and average metrics per category, highest average views first."""
    return category_totals(staged).orderBy(desc_nulls_last("avg_views"))


def trending_patterns(staged: DataFrame) -> DataFrame:
    """Aggregate appearances and average views per calendar month, oldest first."""
    by_month = staged.groupBy(
        *aliased_exprs(year="year(trending_date)", month="month(trending_date)")
    )
    totals = by_month.agg(
        *aliased_exprs(trending_count="count(*)", avg_views="avg(views)")
    )
    return totals.orderBy("year", "month")


# The staged columns required to compute the five published tables.
PUBLISH_INPUT_COLUMNS = (*_VIDEO_COLUMNS, "category_id", "trending_date", *COUNT_FIELDS)


class PublishedTable(NamedTuple):
    compute: Callable[[DataFrame], DataFrame]
    schema: str

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(", ")]


PUBLISHED_TABLES = {
    "top_videos_by_views": PublishedTable(
        top_videos_by_views,
        "video_id string, title string, channel_title string, "
        "views bigint, likes bigint, dislikes bigint, comment_count bigint",
    ),
    "channel_statistics": PublishedTable(
        channel_statistics,
        "channel_title string, total_videos bigint, avg_views double, total_views bigint, "
        "avg_likes double, avg_comments double",
    ),
    "category_performance": PublishedTable(
        category_performance,
        "category_id int, video_count bigint, avg_views double, avg_likes double, "
        "avg_dislikes double",
    ),
    "trending_patterns": PublishedTable(
        trending_patterns,
        "year int, month int, trending_count bigint, avg_views double",
    ),
    "high_engagement_videos": PublishedTable(
        high_engagement_videos,
        "video_id string, title string, channel_title string, views bigint, "
        "engagement_rate double",
    ),
}
