"""Predict the probability that a video stays on a country's chart the next day."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, datediff, lag, lead, lit, row_number

from trendlake.models.holdout import PREDICT_FROM, split_by_day
from trendlake.operators.charts import chart_entries, chart_history_window
from trendlake.operators.relational import aliased_exprs
from trendlake.scratch import materialize

# Features are bucketed so the model can fit non-linear effects and treat nulls as another bucket.
_FEATURES = {
    "chart": "country",
    "days_band": "floor(2 * log2(days_on_chart))",
    "absence_band": "least(coalesce(days_since, 0), 3)",
    "spread_band": "floor(2 * log2(countries_today))",
    "views_band": "floor(log10(greatest(views, 1)))",
}


def predict_stays(
    staged: DataFrame, predict_from: datetime.date = PREDICT_FROM
) -> DataFrame:
    """Return ``stay_probability`` and the ``stayed`` label per chart entry from ``predict_from`` on.

    ``stayed`` is null if the country has no chart for the next day. Training rows with identical
    features are pre-aggregated, so the logistic regression iterates over a small weighted table.
    """
    train_df, test_df = split_by_day(
        materialize(_build_features(staged), "chart-points"), predict_from
    )
    weighted_df = train_df.where("stayed IS NOT NULL").groupBy(
        *_FEATURES, *aliased_exprs(label="double(stayed)")
    )
    weighted_df = materialize(
        weighted_df.agg(*aliased_exprs(weight="count(*)")), "stay-cells"
    )
    num_positives, num_samples = weighted_df.selectExpr(
        "sum(label * weight)", "sum(weight)"
    ).first()
    output_cols = ["country", "video_id", "trending_date", "stayed"]
    if not num_positives or num_positives == num_samples:
        laplace_estimate = ((num_positives or 0) + 1) / ((num_samples or 0) + 2)
        return test_df.select(
            *output_cols, lit(laplace_estimate).alias("stay_probability")
        )

    hasher = FeatureHasher(
        numFeatures=2048,
        inputCols=[*_FEATURES],
        categoricalCols=[*_FEATURES],
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=10 / num_samples, tol=1e-4
    )
    predictions = estimator.fit(hasher.transform(weighted_df)).transform(
        hasher.transform(test_df)
    )
    return predictions.select(
        *output_cols, vector_to_array("probability")[1].alias("stay_probability")
    )


def _build_features(staged: DataFrame) -> DataFrame:
    """Build one feature row per chart entry. Only the ``stayed`` label uses future data."""
    valid_rows = staged.where("country IS NOT NULL")
    entries = chart_entries(valid_rows)
    history_window = chart_history_window()
    # A video has at most one entry per country and day, so both windows can share one shuffle.
    enriched = entries.repartition("video_id").withColumns(
        {
            "days_on_chart": row_number().over(history_window),
            "days_since": datediff(
                "trending_date", lag("trending_date").over(history_window)
            ),
            "days_until": datediff(
                lead("trending_date").over(history_window), "trending_date"
            ),
            "countries_today": count("*").over(
                Window.partitionBy("video_id", "trending_date")
            ),
        }
    )
    next_chart_flags = valid_rows.selectExpr(
        "country", "trending_date - 1 AS trending_date", "true AS has_next"
    )
    next_chart_flags = materialize(next_chart_flags.distinct(), "chart-days")
    return enriched.join(next_chart_flags, ["country", "trending_date"], "left").select(
        "country",
        "video_id",
        "trending_date",
        *aliased_exprs(stayed="if(has_next, days_until <=> 1, NULL)", **_FEATURES),
    )
