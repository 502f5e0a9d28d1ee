"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from trendlake.functions.text import parse_tags
from trendlake.operators.dashboards import with_month
from trendlake.operators.relational import aliased_exprs

_MERGE_GROUPS = 64


def reach_sketches(staged: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Build HyperLogLog sketches of videos and channels per country and month.

    At 15 bits a sketch takes at most 32 KiB and has a standard error of 0.6%.
    """
    grouped = with_month(staged.where("country IS NOT NULL")).groupBy(
        "country", "month_start"
    )
    # HLL sketches ignore empty strings, so prefix every value.
    return grouped.agg(
        *aliased_exprs(
            row_count="count(*)",
            videos=f"hll_sketch_agg('.' || video_id, {precision_bits})",
            channels=f"hll_sketch_agg('.' || channel_title, {precision_bits})",
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels over a country/month cube. Null keys mark totals."""
    return sketches.cube("country", "month_start").agg(
        *aliased_exprs(
            row_count="sum(row_count)",
            approx_videos="hll_sketch_estimate(hll_union_agg(videos))",
            approx_channels="hll_sketch_estimate(hll_union_agg(channels))",
        )
    )


def view_quantiles(
    staged: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate view percentiles per category with KLL sketches. Each is an observed value.

    At the default sketch size, the normalized rank error is within 0.04% with 99% confidence.
    """
    category_sketches = (
        staged.where("views IS NOT NULL")
        .groupBy("category_id")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                sketch=f"kll_sketch_agg_bigint(views, {sketch_size})",
            )
        )
    )
    estimates_sql = ", ".join(
        f"{percentile}, row_count, kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D)"
        for percentile in percentiles
    )
    return category_sketches.selectExpr(
        "category_id",
        f"stack({len(percentiles)}, {estimates_sql}) AS (pct, row_count, approx_views)",
    )


def frequent_tags(
    staged: DataFrame, min_support: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return every tag that accounts for at least ``min_support`` of all tag occurrences.

    No tag below ``min_support - error`` is returned. Tasks aggregate into frequent-items sketches,
    so rare tags are never shuffled. A sketch with capacity m has an error of at most 3.5 / m of
    all occurrences. Sketches are merged in two stages so that no single task receives them all.
    """
    capacity = math.ceil(7 / error)
    max_tags = min(capacity, math.ceil(1 / (min_support - error)))
    tag_occurrences = staged.select(
        expr(f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"),
        explode(parse_tags("tags")).alias("tag"),
    )
    partial_sketches = tag_occurrences.groupBy("merge_group").agg(
        *aliased_exprs(
            sketch=f"approx_top_k_accumulate(tag, {capacity})", uses="count(*)"
        )
    )
    # Group by a constant so that input without tags yields no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        *aliased_exprs(
            sketch=f"approx_top_k_combine(sketch, {capacity})", total_uses="sum(uses)"
        )
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_tags})) AS (tag, approx_rows)",
        "total_uses",
    )
    return estimates.where(
        col("approx_rows") >= col("total_uses") * (min_support - error / 2)
    )
