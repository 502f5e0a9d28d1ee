"""Rank rows within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with the row number as ``place``.

    For a small ``k``, Spark applies a per-group limit in each task before the shuffle. Above the
    threshold for that optimization, this falls back to the range-partitioned :func:`number_rows`.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("place", row_number).where(f"place <= {k}")
    numbered = number_rows(df, keys, order_by).where(f"place <= {k}")
    return numbered.selectExpr(*df.columns, "int(place) AS place")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    total_of: str | None = None,
) -> DataFrame:
    """Add the 1-based row number in each group as ``place`` and the group size as ``group_rows``.

    With ``total_of``, also add that column's ``running_total`` and ``group_total``.

    A window over ``keys`` would sort a whole country or category in one task. Instead, the data is
    range-partitioned evenly, regardless of group skew. Each task numbers its own partition, and
    the offsets are computed from just one row per group and partition. The partitioned data is
    materialized because Spark resamples the range boundaries on every recomputation.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "slices",
    )
    partition_keys = [*keys, "_slice"]
    partition_stats = partitioned.groupBy(*partition_keys).agg(
        *aliased_exprs(
            size="count(*)", first_id="min(_id)", total=f"sum({total_of or 0})"
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("_slice")
    offsets = partition_stats.select(
        *partition_keys,
        (F.sum("size").over(cumulative_window) - expr("size + first_id - 1")).alias(
            "_shift"
        ),
        (F.sum("total").over(cumulative_window) - col("total")).alias("_total_before"),
        F.sum("size").over(group_window).alias("group_rows"),
        F.sum("total").over(group_window).alias("group_total"),
    )
    with_offsets = null_safe_join(
        partitioned, materialize(offsets, "shifts"), partition_keys, "left"
    )
    output_cols = [*df.columns, expr("_id + _shift AS place"), "group_rows"]
    if total_of is None:
        return with_offsets.select(*output_cols)
    local_running_total = F.sum(total_of).over(
        Window.partitionBy(*partition_keys).orderBy("_id")
    )
    running_total = (local_running_total + col("_total_before")).alias("running_total")
    return with_offsets.select(*output_cols, running_total, "group_total")
