"""Video rankings and trends in each country's daily charts.

Staged rows are first deduplicated by video, country and day. A window partitioned by country and
video then holds at most one row per calendar day, regardless of duplicates in the input.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    lag,
    struct,
)

from trendlake.functions.ordering import (
    top_row_by,
    desc_nulls_last_key,
    asc_nulls_last_key,
)
from trendlake.operators.ranking import number_rows, top_per_group
from trendlake.operators.relational import aliased_exprs
from trendlake.scratch import materialize


def chart_entries(staged: DataFrame) -> DataFrame:
    """Deduplicate to one row per country, video and day, keeping the maximum ``views``."""
    return staged.groupBy("country", "video_id", "trending_date").agg(
        *aliased_exprs(views="max(views)")
    )


def chart_history_window() -> WindowSpec:
    """Return a window partitioned by country and video, ordered by trending date."""
    return Window.partitionBy("country", "video_id").orderBy("trending_date")


def top_videos_per_country(staged: DataFrame, k: int = 100) -> DataFrame:
    """Return each country's top ``k`` distinct videos by views, using each video's peak row."""
    peak_row = top_row_by(
        ["title", "channel_title", "views", "trending_date"],
        desc_nulls_last_key("views"),
        asc_nulls_last_key("trending_date"),
        asc_nulls_last_key("title"),
        asc_nulls_last_key("channel_title"),
    )
    peaks = (
        staged.where("views IS NOT NULL").groupBy("country", "video_id").agg(peak_row)
    )
    peaks = peaks.select("country", "video_id", "best.*")
    return top_per_group(peaks, ["country"], [desc("views"), "video_id"], k).selectExpr(
        "country",
        "place",
        "video_id",
        "title",
        "channel_title",
        "views AS peak_views",
        "trending_date AS peak_date",
    )


def daily_view_growth(staged: DataFrame) -> DataFrame:
    """Compute the views each video gained since its previous day on the same country's chart."""
    entries = chart_entries(staged.where("views IS NOT NULL"))
    history_window = chart_history_window()
    deltas = entries.withColumns(
        {
            "days_since": datediff(
                "trending_date", lag("trending_date").over(history_window)
            ),
            "views_gained": col("views") - lag("views").over(history_window),
        }
    )
    return deltas.selectExpr("*", "views_gained / days_since AS gain_per_day")


def daily_chart_moves(staged: DataFrame) -> DataFrame:
    """Rank each daily chart by views and label each video's rank change from the previous day."""
    entries = chart_entries(staged.where("country IS NOT NULL"))
    ranked = number_rows(
        entries, ["country", "trending_date"], [desc_nulls_last("views"), "video_id"]
    )
    with_previous_rank = ranked.withColumn(
        "earlier", lag(struct("trending_date", "place")).over(chart_history_window())
    ).selectExpr(
        "*",
        "if(earlier.trending_date = trending_date - 1, earlier.place, NULL) AS previous_place",
    )
    return with_previous_rank.selectExpr(
        "country",
        "trending_date",
        "video_id",
        "views",
        "int(place) AS place",
        "int(previous_place) AS previous_place",
        """CASE WHEN earlier IS NULL THEN 'new'
                WHEN previous_place IS NULL THEN 'return'
                WHEN place < previous_place THEN 'up'
                WHEN place > previous_place THEN 'down'
                ELSE 'same' END AS movement""",
    )


def trending_streaks(staged: DataFrame) -> DataFrame:
    """Find each video's streaks of consecutive days on a country's chart."""
    history_window = chart_history_window()
    days_since_previous = datediff(
        "trending_date", lag("trending_date").over(history_window)
    )
    entries = chart_entries(staged).withColumn(
        "starts_streak", ~days_since_previous.eqNullSafe(1)
    )
    entries = entries.withColumn(
        "streak_no", count_if("starts_streak").over(history_window).cast("int")
    )
    return entries.groupBy("country", "video_id", "streak_no").agg(
        *aliased_exprs(
            start_date="min(trending_date)",
            end_date="max(trending_date)",
            streak_days="int(count(*))",
            peak_views="max(views)",
        )
    )


def country_overlap(staged: DataFrame) -> DataFrame:
    """Count the videos shared by each pair of countries, and where they trended first."""
    first_appearances = (
        staged.where("country IS NOT NULL")
        .groupBy("video_id", "country")
        .agg(*aliased_exprs(day="min(unix_date(trending_date))"))
    )
    # A route lists a video's countries with each one's delay since it first trended anywhere. Its
    # length is bounded by the number of countries, and each distinct route is expanded only once.
    videos = first_appearances.groupBy("video_id").agg(
        *aliased_exprs(
            stops="sort_array(collect_list(struct(country, day)))", start="min(day)"
        )
    )
    route_counts = videos.groupBy(
        *aliased_exprs(
            route="transform(stops, s -> struct(s.country AS country, s.day - start AS delay))"
        )
    ).agg(*aliased_exprs(videos="count(*)"))
    route_counts = materialize(route_counts, "routes")
    country_pairs = route_counts.selectExpr(
        "*", "posexplode(route) AS (i, a)"
    ).selectExpr("videos", "a", "explode(slice(route, i + 2, size(route))) AS b")
    pair_stats = country_pairs.groupBy(
        *aliased_exprs(country_a="a.country", country_b="b.country")
    ).agg(
        *aliased_exprs(
            shared_videos="sum(videos)",
            a_first="sum(if(a.delay < b.delay, videos, 0))",
            b_first="sum(if(a.delay > b.delay, videos, 0))",
            same_day="sum(if(a.delay = b.delay, videos, 0))",
            avg_lead_days="sum(videos * (b.delay - a.delay)) / sum(videos)",
        )
    )
    country_totals = (
        route_counts.selectExpr("videos", "inline(route)")
        .groupBy("country")
        .sum("videos")
    )
    return (
        pair_stats.join(country_totals.toDF("country_a", "size_a"), "country_a")
        .join(country_totals.toDF("country_b", "size_b"), "country_b")
        .selectExpr(
            "country_a",
            "country_b",
            "shared_videos",
            "shared_videos / (size_a + size_b - shared_videos) AS jaccard",
            "a_first",
            "b_first",
            "same_day",
            "avg_lead_days",
        )
    )
