"""Channel-level trends, rankings and comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, desc, lag, unix_date, when

from trendlake.functions.ordering import (
    top_row_by,
    date_desc_nulls_last_key,
    asc_nulls_last_key,
)
from trendlake.operators.analytics import channel_statistics
from trendlake.operators.components import connected_components
from trendlake.operators.dashboards import with_month
from trendlake.operators.ranking import number_rows
from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.scratch import materialize


def distinct_video_statistics(staged: DataFrame) -> DataFrame:
    """Compute channel totals deduplicated by video, alongside totals over all appearances."""
    video_stats = staged.groupBy("channel_title", "video_id").agg(
        *aliased_exprs(rows="count(*)", peak="max(views)", views="sum(views)")
    )
    return video_stats.groupBy("channel_title").agg(
        *aliased_exprs(
            appearances="sum(rows)",
            distinct_videos="count(*)",
            peak_views_sum="sum(peak)",
            total_views="sum(views)",
            overcount="try_divide(sum(views), sum(peak))",
        )
    )


def monthly_leaders(staged: DataFrame, k: int = 10) -> DataFrame:
    """Return the most viewed channels per country and month, with their previous month's rank.

    A top channel may have had any rank a month earlier, so all channels are ranked. Tied totals
    share a rank and are aggregated to one row before sorting.
    """
    chart_keys = ["country", "month_start"]
    valid_rows = with_month(staged.dropna(subset=["country", "channel_title", "views"]))
    totals = valid_rows.groupBy(*chart_keys, "channel_title").agg(
        *aliased_exprs(total_views="sum(views)")
    )
    totals = materialize(totals, "channel-months")
    tie_counts = totals.groupBy(*chart_keys, "total_views").agg(
        *aliased_exprs(channels="count(*)")
    )
    ranks = number_rows(
        tie_counts, chart_keys, [desc("total_views")], total_of="channels"
    ).selectExpr(
        *chart_keys, "total_views", "int(running_total - channels + 1) AS channel_rank"
    )
    history_window = Window.partitionBy("country", "channel_title").orderBy(
        "month_start"
    )
    has_previous_month = lag("month_start").over(history_window) == add_months(
        "month_start", -1
    )
    return (
        totals.join(ranks, [*chart_keys, "total_views"])
        .withColumn(
            "previous_rank",
            when(has_previous_month, lag("channel_rank").over(history_window)),
        )
        .where(f"channel_rank <= {k}")
        .select(*totals.columns, "channel_rank", "previous_rank")
    )


def rolling_views(staged: DataFrame) -> DataFrame:
    """Compute each channel's daily, rolling (7 and 28 calendar days) and cumulative views."""
    daily_totals = staged.groupBy("channel_title", "trending_date").agg(
        *aliased_exprs(day_rows="count(*)", day_views="coalesce(sum(views), 0)")
    )
    date_window = Window.partitionBy("channel_title").orderBy(
        unix_date("trending_date")
    )
    views_sum = F.sum("day_views")
    return daily_totals.withColumns(
        {
            "views_7d": views_sum.over(date_window.rangeBetween(-6, 0)),
            "views_28d": views_sum.over(date_window.rangeBetween(-27, 0)),
            "views_to_date": views_sum.over(date_window),
        }
    )


def view_concentration(staged: DataFrame) -> DataFrame:
    """Measure how concentrated each country's views are among its channels.

    The Gini index sums pairwise differences between channels. In descending order, the channel
    at rank i is the larger in n - i pairs and the smaller in i - 1, so no self-join is needed.
    """
    totals = (
        staged.where("channel_title IS NOT NULL AND views > 0")
        .groupBy("country", "channel_title")
        .agg(*aliased_exprs(views="sum(views)"))
    )
    ranked = number_rows(
        totals, ["country"], [desc("views"), "channel_title"], total_of="views"
    )
    pairwise_diff_sql = (
        "sum(CAST(views AS decimal(38, 0)) * (group_rows + 1 - 2 * place))"
    )
    return ranked.groupBy("country").agg(
        *aliased_exprs(
            channels="count(*)",
            total_views="sum(views)",
            top_ten_share="sum(if(place <= 10, views, 0)) / sum(views)",
            channels_for_half="count_if(running_total < group_total - running_total) + 1",
            gini=f"double({pairwise_diff_sql}) / count(*) / sum(views)",
        )
    )


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Compute monthly channel retention, with cohorts defined by first trending month."""
    by_channel = with_month(staged.where("channel_title IS NOT NULL")).groupBy(
        "channel_title"
    )
    active_months = by_channel.agg(
        *aliased_exprs(months="collect_set(month_start)")
    ).selectExpr("array_min(months) AS cohort_month", "explode(months) AS month_start")
    counts = active_months.groupBy(
        "cohort_month",
        *aliased_exprs(months_later="int(months_between(month_start, cohort_month))"),
    ).agg(*aliased_exprs(active_channels="count(*)"))
    # Every channel is active in its cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_channels").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", cohort_size).selectExpr(
        "*", "active_channels / cohort_size AS retention"
    )


def statistics_diff(old_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Return the channels added, removed or changed between two channel statistics tables."""

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            "channel_title",
            f"total_videos AS {prefix}_videos",
            f"total_views AS {prefix}_views",
        )

    joined = null_safe_join(
        prefix_metrics(old_stats, "old"),
        prefix_metrics(new_stats, "new"),
        ["channel_title"],
        "full",
    )
    return joined.where(
        "NOT (old_videos <=> new_videos AND old_views <=> new_views)"
    ).selectExpr(
        "channel_title",
        """CASE WHEN old_videos IS NULL THEN 'added'
                WHEN new_videos IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type""",
        "old_videos",
        "new_videos",
        "old_views",
        "new_views",
    )


def alias_groups(staged: DataFrame) -> DataFrame:
    """Group channel titles connected by shared videos, and label each group by its latest title."""
    channel_videos = materialize(
        staged.where("channel_title IS NOT NULL")
        .groupBy("video_id", "channel_title")
        .agg(*aliased_exprs(rows="count(*)", last_seen="max(trending_date)")),
        "channel-videos",
    )
    # Linking each title to one representative per video gives the same components as all pairs.
    by_video = channel_videos.groupBy("video_id")
    representatives = by_video.agg(
        *aliased_exprs(parent="min(channel_title)", titles="count(*)")
    ).where("titles > 1")
    edges = null_safe_join(channel_videos, representatives, ["video_id"]).selectExpr(
        "channel_title", "parent"
    )
    components = connected_components(edges).toDF("channel_title", "component")

    titles = (
        channel_videos.groupBy("channel_title")
        .agg(*aliased_exprs(rows="sum(rows)", last_seen="max(last_seen)"))
        .join(components, "channel_title", "left")
        .withColumn("component", coalesce("component", "channel_title"))
    )
    groups = titles.groupBy("component").agg(
        top_row_by(
            ["channel_title"],
            date_desc_nulls_last_key("last_seen"),
            asc_nulls_last_key("channel_title"),
        ),
        *aliased_exprs(group_size="count(*)", group_rows="sum(rows)"),
    )
    return null_safe_join(titles, groups, ["component"]).selectExpr(
        "channel_title",
        "best.channel_title AS current_title",
        "group_size",
        "group_rows",
    )


def merged_statistics(staged: DataFrame) -> DataFrame:
    """Compute channel statistics with each channel's aliases merged under its current title."""
    title_mapping = alias_groups(staged).where("channel_title <> current_title")
    title_mapping = materialize(
        title_mapping.select("channel_title", "current_title"), "renamed-channels"
    )
    canonical_title = coalesce("current_title", "channel_title")
    resolved = staged.join(title_mapping, "channel_title", "left").withColumn(
        "channel_title", canonical_title
    )
    return channel_statistics(resolved)
