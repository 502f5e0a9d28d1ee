"""Time-based train/test split shared by the models."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

PREDICT_FROM = datetime.date(2024, 2, 1)


def split_by_day(
    df: DataFrame, predict_from: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets for a next-day target.

    The day before ``predict_from`` is dropped to avoid leakage: its target is in the test period.
    """
    day = col("trending_date")
    train_cutoff = predict_from - datetime.timedelta(days=1)
    return df.where(day < train_cutoff), df.where(day >= predict_from)
