"""Forecast a trending video's views for the next day.

Day-over-day growth depends mostly on a video's age and its previous growth. The model predicts the
median growth of training samples in the same bucket, which minimises the absolute log error and is
robust to the feed's frequent view count corrections. Buckets with too few samples fall back to a
coarser grouping. Training uses only aggregations and doesn't depend on partitioning.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, expr, lag, lead, lit

from trendlake.models.holdout import PREDICT_FROM, split_by_day
from trendlake.operators.charts import chart_history_window
from trendlake.operators.relational import aliased_exprs
from trendlake.scratch import materialize

MIN_SAMPLES = 20
_GROWTH_STEP = 0.001


def forecast_views(
    staged: DataFrame, predict_from: datetime.date = PREDICT_FROM
) -> DataFrame:
    """Return predicted and actual next-day views for each chart entry from ``predict_from`` on."""
    train_df, test_df = split_by_day(
        materialize(_build_features(staged), "chart-points"), predict_from
    )
    medians = materialize(_median_growth(train_df), "median-growth")

    # Safe to broadcast: both bucket keys are logarithms of 64-bit values, so cardinality is bounded.
    def select_medians(condition: str, alias: str, *keys: str) -> DataFrame:
        return medians.where(condition).selectExpr(*keys, f"median AS {alias}")

    join_keys = ["age_band", "pace_band"]
    age_pace_medians = select_medians(
        f"depth = 2 AND points >= {MIN_SAMPLES}", "close", *join_keys
    )
    age_medians = select_medians(
        f"depth = 1 AND points >= {MIN_SAMPLES}", "same_age", "age_band"
    )
    global_median = select_medians("depth = 0", "overall").scalar()
    log_growth = coalesce("close", "same_age", global_median, lit(0.0))
    return (
        test_df.join(broadcast(age_pace_medians), join_keys, "left")
        .join(broadcast(age_medians), "age_band", "left")
        .select(
            "country",
            "video_id",
            "trending_date",
            "views",
            "actual_next_views",
            (exp(log_growth) * col("views")).alias("predicted_next_views"),
        )
    )


def _build_features(staged: DataFrame) -> DataFrame:
    """Build one feature row per chart entry. Only the target uses future data."""
    entries = (
        staged.where("country IS NOT NULL AND views > 0")
        .groupBy("country", "video_id", "trending_date")
        .agg(
            *aliased_exprs(
                views="max(views)", published="unix_seconds(min(publish_time)) / 86400"
            )
        )
    )
    entry = expr("struct(trending_date AS day, views)")
    history_window = chart_history_window()
    with_lag_lead = entries.withColumns(
        {
            "last": lag(entry).over(history_window),
            "next": lead(entry).over(history_window),
        }
    )
    daily_growth = "ln(views / last.views) / datediff(trending_date, last.day)"
    return with_lag_lead.selectExpr(
        "country",
        "video_id",
        "trending_date",
        "views",
        "if(next.day = trending_date + 1, next.views, NULL) AS actual_next_views",
        "floor(6 * ln(greatest(unix_date(trending_date) - published + 2, 0.5))) AS age_band",
        f"coalesce(floor(3 * asinh(100 * {daily_growth})), -100) AS pace_band",
    )


def _median_growth(train_df: DataFrame) -> DataFrame:
    """Compute the median log growth by age and pace (depth 2), by age (1) and overall (0)."""
    binned_growth = train_df.where("actual_next_views IS NOT NULL").selectExpr(
        "age_band",
        "pace_band",
        f"rint(ln(actual_next_views / views) / {_GROWTH_STEP}) AS step",
    )
    histogram = binned_growth.groupingSets(
        [["step", "age_band", "pace_band"], ["step", "age_band"], ["step"]],
        *binned_growth.columns,
    ).agg(
        *aliased_exprs(
            depth="2 - grouping(age_band) - grouping(pace_band)", count="count(*)"
        )
    )
    bucket_window = Window.partitionBy("depth", "age_band", "pace_band")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(bucket_window.orderBy("step")),
            "points": F.sum("count").over(bucket_window),
        }
    )
    median_bins = cumulative_counts.where(
        "2 * reached >= points AND 2 * (reached - count) < points"
    )
    return median_bins.selectExpr(
        "depth", "age_band", "pace_band", "points", f"step * {_GROWTH_STEP} AS median"
    )
