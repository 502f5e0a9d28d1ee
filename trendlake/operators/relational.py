"""DataFrame helpers shared by the other operators."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal.

    A null country, channel or category is treated as its own group throughout the chart data.

    Also use this to join rows back to their own aggregate. A plain join would reuse the
    aggregate's partitioning, and Spark splits a skewed key only if both sides come from a shuffle.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(join_condition), how)
    if how in ("full", "right"):
        joined = joined.withColumns({key: coalesce(key, aliases[key]) for key in keys})
    return joined.drop(*aliases.values())


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like ``df.where(condition)``, without recomputing expensive columns.

    Spark pushes a filter below the projections it depends on, re-evaluating them for each
    reference. Generators aren't pushed down, so each row is exploded into zero or one rows instead.
    """
    filtered = df.selectExpr("*", f"explode(if({condition}, array(1), NULL)) AS _kept")
    return filtered.drop("_kept")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    hash_sum_sql = "coalesce(sum(cast(xxhash64(*) AS decimal(28))), 0)"
    return df.selectExpr(f"md5(concat_ws(' ', count(*), {hash_sum_sql}))").first()[0]
