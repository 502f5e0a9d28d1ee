"""Data quality checks on staged rows: anomalies that pass cleaning, and missing data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    date_add,
    isnull,
    lag,
    lead,
    percentile,
    when,
    xxhash64,
)

from trendlake.functions.times import utc_date
from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.schema import COUNT_FIELDS
from trendlake.scratch import materialize

_COUNT_FIELDS_SQL = ", ".join(COUNT_FIELDS)

QUALITY_CHECKS = {
    "empty_title": "title = ''",
    "null_channel": "channel_title IS NULL",
    "padded_channel": "channel_title <> trim(channel_title)",
    "null_category": "category_id IS NULL",
    "null_counts": " OR ".join(f"{name} IS NULL" for name in COUNT_FIELDS),
    "negative_counts": f"least({_COUNT_FIELDS_SQL}) < 0",
    "zero_views": "views = 0",
    "likes_over_views": "likes > views",
    "published_after_trending": "publish_date > trending_date",
}

_MAGNITUDE_BIN_SQL = """CASE WHEN {0} < 0 THEN 'negative' WHEN {0} = 0 THEN 'zero'
                     ELSE length(string({0})) || '-digit' END"""
_DRIFT_BINS = {
    "category_id": "string(category_id)",
    **{name: _MAGNITUDE_BIN_SQL.format(name) for name in COUNT_FIELDS},
}


def quality_audit(staged: DataFrame) -> DataFrame:
    """Count the rows flagged by each of the ``QUALITY_CHECKS``, per source file."""
    violation_counts = {
        name: f"count_if({condition})" for name, condition in QUALITY_CHECKS.items()
    }
    with_publish_date = staged.withColumn("publish_date", utc_date("publish_time"))
    return with_publish_date.groupBy("source_file").agg(
        *aliased_exprs(row_count="count(*)", **violation_counts)
    )


def find_duplicate_snapshots(staged: DataFrame) -> DataFrame:
    """Find chart entries staged more than once, and the excess views that the duplicates add.

    Distinct aggregates multiply the shuffled rows, and duplicates are rare, so a cheap count by
    key hash selects the candidates first.
    """
    key_cols = ("country", "video_id", "trending_date")
    hashed = staged.withColumn("entry_hash", xxhash64(*key_cols))
    duplicate_hashes = (
        hashed.groupBy("entry_hash").count().where("count > 1").drop("count")
    )
    candidates = hashed.join(
        materialize(duplicate_hashes, "repeated-entries"), "entry_hash", "left_semi"
    )
    entry_stats = candidates.groupBy(*key_cols).agg(
        *aliased_exprs(
            row_count="count(*)",
            file_count="count(DISTINCT source_file)",
            versions=f"count(DISTINCT struct({_COUNT_FIELDS_SQL}))",
            max_views="max(views)",
            surplus_views="sum(views) - max(views)",
        )
    )
    return entry_stats.where("row_count > 1")


def coverage_gaps(staged: DataFrame) -> DataFrame:
    """Find each country's missing date ranges within the overall date range of the staged data."""
    # One row per country and calendar day, regardless of the number of chart rows.
    chart_days = materialize(
        staged.selectExpr("country", "trending_date AS day").distinct(), "days"
    )
    first_day, last_day = (
        chart_days.selectExpr(f"{agg_func}(day)") for agg_func in ("min", "max")
    )
    country_window = Window.partitionBy("country").orderBy("day")
    with_bounds = chart_days.where("country IS NOT NULL").withColumns(
        {
            "since": coalesce(
                date_add(lag("day").over(country_window), 1), first_day.scalar()
            ),
            "until": when(isnull(lead("day").over(country_window)), last_day.scalar()),
        }
    )
    gaps = with_bounds.selectExpr(
        "country", "stack(2, since, day - 1, day + 1, until) AS (gap_start, gap_end)"
    )
    return gaps.where("gap_start <= gap_end").selectExpr(
        "*", "datediff(gap_end, gap_start) + 1 AS missing_days"
    )


def chart_volume(
    staged: DataFrame, history_days: int = 14, factor: float = 2
) -> DataFrame:
    """Compare each country's daily distinct video count with its median over recent chart days.

    ``volume`` is ``low`` or ``high`` if the two differ by more than ``factor`` times, e.g. after a
    partial or misnamed delivery. Otherwise it is ``usual``, or null on a country's first day.
    """
    daily_counts = staged.groupBy("country", "trending_date").agg(
        *aliased_exprs(videos="count(DISTINCT video_id)")
    )
    trailing_window = (
        Window.partitionBy("country")
        .orderBy("trending_date")
        .rowsBetween(-history_days, -1)
    )
    return daily_counts.withColumn(
        "usual_videos", percentile("videos", 0.5).over(trailing_window)
    ).selectExpr(
        "*",
        f"""CASE WHEN videos * {factor} < usual_videos THEN 'low'
                 WHEN videos > usual_videos * {factor} THEN 'high'
                 WHEN usual_videos IS NOT NULL THEN 'usual' END AS volume""",
    )


def distribution_drift(staged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Measure an incoming batch's drift from the staged data, for each country present in both.

    Categories are binned by id and counts by number of digits, with a bin for missing values.
    ``drift`` is the population stability index (PSI), with additive smoothing of 0.5 per bin: 0
    means equal shares, and 0.25 is the conventional warning threshold. ``most_moved`` is the bin
    whose share changed most, with ties broken by ascending label. Only bin counts are shuffled.
    """
    bins_sql = ", ".join(
        f"'{name}', coalesce({sql}, 'missing')" for name, sql in _DRIFT_BINS.items()
    )
    unpivot_sql = f"stack({len(_DRIFT_BINS)}, {bins_sql}) AS (field, bin)"
    binned = staged.selectExpr("country", "false AS is_new", unpivot_sql).union(
        incoming.selectExpr("country", "true", unpivot_sql)
    )
    count_exprs = aliased_exprs(was="count_if(NOT is_new)", came="count_if(is_new)")
    bin_counts = materialize(
        binned.groupBy("country", "field", "bin").agg(*count_exprs), "bins"
    )
    totals = bin_counts.groupBy("country", "field").agg(
        *aliased_exprs(
            rows_before="sum(was)", rows_delivered="sum(came)", bins="count(*)"
        )
    )
    comparable = totals.where("rows_before > 0 AND rows_delivered > 0")
    shares = null_safe_join(bin_counts, comparable, ["country", "field"]).selectExpr(
        "*",
        "(2 * was + 1) / (2 * rows_before + bins) AS old_share",
        "(2 * came + 1) / (2 * rows_delivered + bins) AS new_share",
        "abs(double(came) * rows_before - double(was) * rows_delivered) AS movement",
    )
    return shares.groupBy("country", "field", "rows_before", "rows_delivered").agg(
        *aliased_exprs(
            drift="sum((new_share - old_share) * ln(new_share / old_share))",
            most_moved="min(struct(-movement, bin)).bin",
        )
    )
