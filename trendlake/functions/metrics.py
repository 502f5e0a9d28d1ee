"""Metrics derived from the count columns of a chart row."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def engagement_rate() -> Column:
    """Return likes, dislikes and comments per 100 views; null if a count is null or views are 0.

    The counts are summed as doubles, which is exact for realistic values and can't overflow.
    """
    return expr("try_divide(double(likes) + dislikes + comment_count, views) * 100")
