"""Predict a video's category from its title, tags and description.

The model is naive Bayes over each video's distinct terms. It is stored as a table of term weights,
built by aggregation and applied with a join, so the vocabulary needs no size limit or hashing.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    log1p,
    transform,
)

from trendlake.functions.text import parse_tags, extract_words
from trendlake.models.holdout import PREDICT_FROM
from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.scratch import materialize

# Jelinek-Mercer smoothing: the weight of the global term distribution mixed into each category's.
SMOOTHING = 0.5


def predict_categories(
    staged: DataFrame, predict_from: datetime.date = PREDICT_FROM
) -> DataFrame:
    """Return the actual and predicted category of each unlabelled or new video.

    The model is trained on labelled videos that first trended before ``predict_from``. Videos
    with no known terms fall back to the most frequent category in the training set.
    """
    videos = materialize(_labelled_videos(staged, predict_from), "video-labels")
    terms = materialize(_video_terms(staged).join(videos, "video_id"), "video-terms")

    term_counts = (
        terms.where("is_training")
        .groupBy("term", "label")
        .agg(*aliased_exprs(uses="count(*)"))
    )
    label_totals = (
        terms.where("is_training").groupBy("label").agg(*aliased_exprs(size="count(*)"))
    )
    total_terms = terms.selectExpr("count_if(is_training)").scalar()
    # With this smoothing, unseen (term, category) pairs contribute zero, so only observed pairs
    # need a weight. Integer weights keep sums deterministic regardless of summation order.
    odds = expr("use.rate / uses") * total_terms * ((1 - SMOOTHING) / SMOOTHING)
    weights = (
        null_safe_join(term_counts, label_totals, ["label"])
        .groupBy("term")
        .agg(
            *aliased_exprs(
                uses="sum(uses)",
                labels="collect_list(struct(label, uses / size AS rate))",
            )
        )
        .selectExpr("term", "uses", "explode(labels) AS use")
        .select("term", "use.label", (log1p(odds) * 1e6).cast("bigint").alias("weight"))
    )

    scores = null_safe_join(
        terms.where("NOT is_training").select("video_id", "term"), weights, ["term"]
    )
    scores = scores.groupBy("video_id", "label").agg(
        *aliased_exprs(score="sum(weight)")
    )
    predictions = scores.groupBy("video_id").agg(
        *aliased_exprs(best="max_by(label, struct(score, ~label))")
    )
    label_counts = videos.where("is_training").groupBy("label").count()
    majority_label = label_counts.selectExpr(
        "max_by(label, struct(count, ~label))"
    ).scalar()
    return (
        videos.where("NOT is_training")
        .join(predictions, "video_id", "left")
        .select(
            "video_id",
            expr("label AS actual_category_id"),
            coalesce("best", majority_label).alias("predicted_category_id"),
        )
    )


def _labelled_videos(staged: DataFrame, predict_from: datetime.date) -> DataFrame:
    """Return each video's most frequent category as ``label``, with an ``is_training`` flag."""
    category_counts = staged.groupBy("video_id", "category_id").agg(
        *aliased_exprs(votes="count(category_id)", first_day="min(trending_date)")
    )
    return category_counts.groupBy("video_id").agg(
        *aliased_exprs(label="max_by(category_id, struct(votes, ~category_id))"),
        ((F.max("votes") > 0) & (F.min("first_day") < predict_from)).alias(
            "is_training"
        ),
    )


def _video_terms(staged: DataFrame) -> DataFrame:
    """Return each video's distinct words and tags. Tags are prefixed to distinguish them from words."""
    texts = staged.select("video_id", "title", "tags", "description").distinct()
    words = extract_words(concat_ws(" ", "title", "description", "tags"))
    tags = transform(
        parse_tags(concat_ws("", "tags")), lambda tag: concat(lit("|"), tag)
    )
    return texts.select(
        "video_id", explode(array_union(words, tags)).alias("term")
    ).distinct()
