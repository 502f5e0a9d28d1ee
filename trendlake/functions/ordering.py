"""Select the top row per group with an aggregation.

A window function would shuffle all rows of a group to one task. Partial aggregation selects a
candidate in every task first, so a heavily skewed group costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, min_by, struct


def top_row_by(columns: Sequence[str], *sort_keys: Column) -> Column:
    """Aggregate to a struct ``best`` with the ``columns`` of the first row ordered by ``sort_keys``."""
    return min_by(struct(*columns), struct(*sort_keys)).alias("best")


def asc_nulls_last_key(name: str) -> Column:
    """Return an ascending sort key with nulls last."""
    return expr(f"struct({name} IS NULL, {name})")


def desc_nulls_last_key(name: str) -> Column:
    """Return a descending integer sort key with nulls last. Uses bitwise NOT, as negation can overflow."""
    return expr(f"struct({name} IS NULL, ~{name})")


def date_desc_nulls_last_key(name: str) -> Column:
    """Return a descending date sort key with nulls last."""
    return expr(f"struct({name} IS NULL, -unix_date({name}))")
