"""Survival analysis of time on the charts, and correlations between count metrics."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product

from trendlake.operators.ranking import number_rows
from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.schema import COUNT_FIELDS
from trendlake.scratch import materialize

_COUNT_FIELDS_SQL = ", ".join(COUNT_FIELDS)


def chart_survival(staged: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve over ``chart_days`` for each country.

    A video is right-censored if its country has no chart on the day after its last appearance,
    because its exit wasn't observed. After the first aggregation, the date range bounds the size
    of every DataFrame.
    """
    chart_rows = staged.where("country IS NOT NULL")
    durations = chart_rows.groupBy("country", "video_id").agg(
        *aliased_exprs(
            chart_days="size(collect_set(trending_date))", day="max(trending_date) + 1"
        )
    )
    observed_days = chart_rows.selectExpr(
        "country", "trending_date AS day", "true AS was_seen"
    ).distinct()
    event_counts = (
        durations.groupBy("country", "chart_days", "day")
        .count()
        .join(observed_days, ["country", "day"], "left")
        .groupBy("country", "chart_days")
        .agg(
            *aliased_exprs(
                ended="sum(if(was_seen, count, 0))",
                censored="sum(if(was_seen, 0, count))",
            )
        )
    )
    window = Window.partitionBy("country")
    at_risk = F.sum(expr("ended + censored")).over(window.orderBy(desc("chart_days")))
    survival = product(expr("(at_risk - ended) / at_risk")).over(
        window.orderBy("chart_days")
    )
    return event_counts.select(
        "country", "chart_days", at_risk.alias("at_risk"), "ended", "censored"
    ).withColumn("survival", survival)


def count_correlations(staged: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of count metrics, per category.

    Each video contributes its latest row in which all counts are non-null and non-negative. Ranks
    are exact. They are computed over ranges of distinct values, so no task sorts a whole category.
    """
    valid_rows = staged.where(" AND ".join(f"{name} >= 0" for name in COUNT_FIELDS))
    latest = valid_rows.groupBy("category_id", "video_id").agg(
        *aliased_exprs(row=f"max(struct(trending_date, {_COUNT_FIELDS_SQL}))")
    )
    videos = materialize(
        latest.select("category_id", "video_id", "row.*"), "latest-counts"
    )
    unpivoted = videos.unpivot(
        ["category_id", "video_id"], list(COUNT_FIELDS), "measure", "value"
    )

    group_keys = ["category_id", "measure"]
    ranks = number_rows(
        unpivoted.groupBy(*group_keys, "value").count(), group_keys, ["value"], "count"
    )
    ranks = ranks.selectExpr(
        *group_keys, "value", "running_total - (count - 1) / 2 AS rank"
    )
    ranked = null_safe_join(unpivoted, ranks, [*group_keys, "value"]).groupBy(
        "category_id", "video_id"
    )
    pivoted = ranked.pivot("measure", list(COUNT_FIELDS))
    pivoted = pivoted.agg(*aliased_exprs(value="max(value)", rank="max(rank)"))

    pairs_sql = ", ".join(
        f"struct('{a}' AS measure_a, '{b}' AS measure_b, count(*) AS videos, "
        f"{_safe_corr_sql(f'{a}_value', f'{b}_value')} AS pearson, "
        f"{_safe_corr_sql(f'{a}_rank', f'{b}_rank')} AS spearman)"
        for a, b in itertools.combinations(COUNT_FIELDS, 2)
    )
    correlations = pivoted.groupBy("category_id").agg(
        *aliased_exprs(pairs=f"array({pairs_sql})")
    )
    return correlations.selectExpr("category_id", "inline(pairs)").withColumns(
        {
            name: expr(f"if(abs({name}) < 1e-9, 0, {name})")
            for name in ("pearson", "spearman")
        }
    )


def _safe_corr_sql(a: str, b: str) -> str:
    """Build correlation SQL that is null for a constant column, where ANSI-mode ``corr`` raises."""
    return f"try_divide(covar_pop({a}, {b}), sqrt(var_pop({a}) * var_pop({b})))"
