"""Cluster channels into segments by reach and audience engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit

from trendlake.operators.relational import aliased_exprs
from trendlake.operators.videos import VALID_COUNTS_CONDITION
from trendlake.scratch import materialize
from trendlake.session import map_concurrently

FEATURES = {
    "log_views": "ln(avg(views))",
    "log_like_rate": "ln((1 + sum(likes)) / sum(views))",
    "log_dislike_rate": "ln((1 + sum(dislikes)) / sum(views))",
    "log_comment_rate": "ln((1 + sum(comment_count)) / sum(views))",
}


def segment_channels(
    staged: DataFrame, num_segments: int = 5, num_runs: int = 2, seed: int = 1
) -> DataFrame:
    """Return each channel's ``FEATURES`` and ``segment``, numbered in ascending order of reach.

    Segments come from the lowest-cost of several k-means runs on the standardised features.
    """
    valid_rows = staged.where(f"channel_title IS NOT NULL AND {VALID_COUNTS_CONDITION}")
    channels = materialize(
        valid_rows.groupBy("channel_title").agg(*aliased_exprs(**FEATURES)), "channels"
    )
    num_channels, *feature_stats = channels.selectExpr(
        "count(*)", *[f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES]
    ).first()
    if num_channels < 2:
        return channels.withColumn("segment", lit(0))

    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    features_df = channels.withColumn("features", array_to_vector(array(*z_scores)))
    models = map_concurrently(
        staged.sparkSession,
        lambda run: KMeans(k=num_segments, seed=seed + run, maxIter=100, tol=0.005).fit(
            features_df
        ),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *channels.columns, get(segment_ids, "prediction").alias("segment")
    )
