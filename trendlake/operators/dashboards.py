"""Dashboard aggregates by country, category and month."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    rank,
    trunc,
    when,
)

from trendlake.operators.analytics import category_totals
from trendlake.operators.relational import aliased_exprs


def with_month(staged: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of the chart's month."""
    return staged.withColumn("month_start", trunc("trending_date", "month"))


def category_titles(categories: DataFrame) -> DataFrame:
    """Return the first non-null title per country and ``category_id``, in document order."""
    by_category = categories.where("category_title IS NOT NULL").groupBy(
        "country", "category_id"
    )
    return by_category.agg(
        *aliased_exprs(category_title="min_by(category_title, position)")
    )


def named_category_performance(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute category performance per country, enriched with :func:`category_titles`.

    Titles are joined after aggregation, when both sides have one row per country and category.
    """
    totals = category_totals(staged, "country")
    return totals.join(
        category_titles(categories), ["country", "category_id"], "left"
    ).select("country", "category_id", "category_title", *totals.columns[2:])


def dashboard_cube(staged: DataFrame) -> DataFrame:
    """Build a cube over country, category and month, including subtotals and the grand total.

    A built-in cube with two distinct counts would shuffle each row 24 times. Instead, partial
    aggregates are repartitioned by video or channel, each of which has no more rows than the
    result. Each task expands the grouping sets locally, so only counts reach the final shuffle.
    """
    grouping_flags = {
        "all_countries": "country",
        "all_categories": "category_id",
        "all_months": "month_start",
    }
    dimensions = list(grouping_flags.values())
    sum_exprs = aliased_exprs(
        rows="sum(rows)", counted="sum(counted)", views="sum(views)"
    )
    members = with_month(staged).selectExpr(
        *dimensions,
        """stack(2, true, video_id, 1, int(views IS NOT NULL), views,
                    false, channel_title, NULL, NULL, NULL)
           AS (is_video, member, rows, counted, views)""",
    )
    partials = (
        members.groupBy("member", "is_video", *dimensions)
        .agg(*sum_exprs)
        .repartition("member")
    )
    for flag, dimension in grouping_flags.items():
        partials = partials.withColumn(flag, expr("explode(array(false, true))"))
        partials = partials.withColumn(
            dimension, expr(f"if({flag}, NULL, {dimension})")
        )
    member_totals = partials.groupBy(
        "member", "is_video", *grouping_flags, *dimensions
    ).agg(*sum_exprs)
    return member_totals.groupBy(*grouping_flags, *dimensions).agg(
        *aliased_exprs(
            row_count="sum(rows)",
            distinct_videos="count(member) FILTER (WHERE is_video)",
            distinct_channels="count(member) FILTER (WHERE NOT is_video)",
            total_views="sum(views)",
            avg_views="try_divide(sum(views), sum(counted))",
        )
    )


def category_share_by_month(staged: DataFrame) -> DataFrame:
    """Compute each category's monthly share of a country's rows, and its previous month's share."""
    counts = with_month(staged).groupBy("country", "month_start", "category_id")
    counts = counts.agg(*aliased_exprs(row_count="count(*)")).withColumn(
        "month_no", expr("12 * year(month_start) + month(month_start)")
    )
    month_window = Window.partitionBy("country", "month_no")

    def previous_month_window(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy("month_no").rangeBetween(-1, -1)

    # Each country now has one row per month and category, so all windows can share one shuffle.
    shares = counts.repartition("country").withColumns(
        {
            "share": col("row_count") / F.sum("row_count").over(month_window),
            "share_rank": rank().over(month_window.orderBy(desc("row_count"))),
        }
    )
    has_previous_month = count("*").over(previous_month_window("country")) > 0
    previous_share = coalesce(
        F.max("share").over(previous_month_window("country", "category_id")), lit(0.0)
    )
    return shares.select(
        "country",
        "month_start",
        "category_id",
        "row_count",
        "share",
        when(has_previous_month, previous_share).alias("previous_share"),
        "share_rank",
    )
