"""Tests that models beat naive baselines on held-out rows and do not leak future data."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.awkward_data import date_at_offset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
    run_queries_concurrently,
    make_staged_df,
)
from trendlake.models.categories import predict_categories
from trendlake.models.communities import channel_communities
from trendlake.models.dirichlet import Corpus, TopicModel
from trendlake.models.staying import predict_stays
from trendlake.models.topics import topic_shares
from trendlake.models.views_forecast import forecast_views
from trendlake.queries import learning
from trendlake.queries.inputs import staged_rows
from trendlake.queries.statements import statement


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    queries = [
        learning.trending_topics,
        learning.channel_communities,
        learning.segment_channels,
        learning.predict_stays_trending,
        learning.forecast_next_day_views,
        learning.predict_video_category,
    ]
    return run_queries_concurrently(spark, data_dir, queries)


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_category_prediction_beats_majority_baseline(result_of, data_dir, sample_dir):
    result_df = result_of(learning.predict_video_category)
    labels_sql = statement("video_labels")
    expected_sql = (
        f"SELECT video_id, actual_category_id FROM ({labels_sql}) WHERE NOT is_training"
    )
    assert_matches_sql(result_df.drop("predicted_category_id"), expected_sql, data_dir)
    labels = [
        label
        for _, label, is_training in connect_duckdb(data_dir).sql(labels_sql).fetchall()
        if is_training
    ]
    videos = as_pandas(result_df)
    assert videos.predicted_category_id.isin(labels).all()
    if data_dir == sample_dir:
        actual, predicted = videos.dropna().iloc[:, 1:].to_numpy().T
        majority_label = max(set(labels), key=labels.count)
        assert np.mean(actual == predicted) >= np.mean(actual == majority_label) + 0.4


def test_view_forecast_beats_naive_baseline(result_of, data_dir, sample_dir):
    result_df = result_of(learning.forecast_next_day_views)
    assert_matches_sql(
        result_df.drop("predicted_next_views"), statement("next_day_views"), data_dir
    )
    predictions = as_pandas(result_df)
    assert predictions.predicted_next_views.between(
        0, np.inf, inclusive="neither"
    ).all()
    if data_dir == sample_dir:
        baseline, actual, predicted = np.log(
            predictions.dropna().iloc[:, 3:].to_numpy().T
        )
        assert (
            np.abs(predicted - actual).mean() <= 0.4 * np.abs(baseline - actual).mean()
        )


def test_stay_probability_meets_auc_and_calibration_thresholds(
    result_of, data_dir, sample_dir
):
    result_df = result_of(learning.predict_stays_trending)
    assert_matches_sql(
        result_df.drop("stay_probability"), statement("stayed_on_chart"), data_dir
    )
    predictions = as_pandas(result_df)
    assert predictions.stay_probability.between(0, 1).all()
    if data_dir == sample_dir:
        labeled = predictions.dropna()
        stayed = labeled.stayed.astype(bool)
        ranks = labeled.stay_probability.rank()
        roc_auc = (ranks[stayed].mean() - (stayed.sum() + 1) / 2) / (~stayed).sum()
        assert roc_auc >= 0.7
        assert labeled.stay_probability.mean() == pytest.approx(stayed.mean(), abs=0.04)


def test_channel_segments_are_ordered_compact_clusters(result_of, data_dir, sample_dir):
    result_df = result_of(learning.segment_channels)
    assert_matches_sql(
        result_df.drop("segment"), statement("channel_features"), data_dir
    )
    channels = as_pandas(result_df)
    assert channels.segment.isin(range(5)).all()
    if data_dir == sample_dir:
        features = channels.iloc[:, 1:5].to_numpy()
        segments = channels.segment.to_numpy()
        scaled = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array([scaled[segments == i].mean(axis=0) for i in range(5)])
        distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
        assert list(centroids[:, 0]) == sorted(centroids[:, 0])
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
        assert ((scaled - centroids[segments]) ** 2).sum() <= (scaled**2).sum() / 2


@pytest.mark.parametrize("model", [forecast_views, predict_stays])
def test_future_rows_do_not_leak_into_predictions(spark, sample_dir, model):
    staged_df = staged_rows(spark, sample_dir)
    date_filter = "trending_date <= DATE '2024-02-20'"
    with_future_df = model(staged_df).where(date_filter)
    past_only_df = model(staged_df.where(date_filter).repartition(3))
    label_cols = ("actual_next_views", "stayed")
    assert_same_rows(
        collect_tuples(with_future_df.drop(*label_cols)),
        collect_tuples(past_only_df.drop(*label_cols)),
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir):
    staged_df = staged_rows(spark, sample_dir)
    expected_df = predict_categories(staged_df).drop("actual_category_id")
    masked_df = staged_df.join(
        expected_df.selectExpr("video_id", "true AS hide"), "video_id", "left"
    )
    masked_df = masked_df.withColumn("category_id", expr("if(hide, NULL, category_id)"))
    actual_df = predict_categories(masked_df).drop("actual_category_id")
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_models_fall_back_to_defaults_without_training_data(spark):
    staged_df = make_staged_df(
        spark, [{"trending_date": date_at_offset(40), "views": 7, "category_id": 1}]
    )
    assert predict_categories(staged_df).first().predicted_category_id is None
    assert forecast_views(staged_df).first().predicted_next_views == 7
    assert predict_stays(staged_df).first().stay_probability == 0.5


def test_every_channel_is_in_one_community(result_of, data_dir):
    result_df = result_of(learning.channel_communities)
    titles_sql = "SELECT DISTINCT channel_title FROM trending_staged WHERE channel_title IS NOT NULL"
    assert_matches_sql(result_df.select("channel_title"), titles_sql, data_dir)
    channels = as_pandas(result_df)
    sizes = channels.groupby("community").community.transform("size")
    assert (sizes == channels.community_size).all()
    assert channels.affinity.dropna().between(0, 1).all()


def test_detects_synthetic_communities_despite_shared_tag(spark):
    rng = random.Random(4)
    subjects = ["cats", "cars", "cake", "code"]

    def make_video(subject, channel, index):
        ranks = rng.choices(range(8), [1 / (rank + 1) for rank in range(8)], k=3)
        tags = [f"{subject} {rank}" for rank in ranks]
        tags += ["viral"] + (
            [f"{rng.choice(subjects)} 7"] if rng.random() < 0.2 else []
        )
        title = f"{subject} channel {channel}"
        return {
            "video_id": f"{title} {index}",
            "channel_title": title,
            "tags": "|".join(tags),
        }

    rows = [
        make_video(s, channel, n)
        for s in subjects
        for channel in range(25)
        for n in range(4)
    ]
    rows.append({"channel_title": "hermit", "tags": "unheard of"})
    channels = as_pandas(channel_communities(make_staged_df(spark, rows)))
    assert (channels.channel_title.str[:4] == channels.community.str[:4]).all()
    assert sorted(channels.community.value_counts()) == [1, 25, 25, 25, 25]


def test_topic_rows_sum_to_monthly_totals(result_of, data_dir):
    by_month = result_of(learning.trending_topics).groupBy("month_start")
    assert_matches_sql(
        by_month.agg(
            F.sum("chart_rows").alias("chart_rows"), F.sum("share").alias("share")
        ),
        """SELECT date_trunc('month', trending_date)::DATE AS month_start,
                  count(*)::DOUBLE AS chart_rows, 1::DOUBLE AS share
           FROM trending_staged GROUP BY month_start""",
        data_dir,
    )


def test_recovers_synthetic_topics_and_monthly_shares(spark):
    rng = random.Random(5)

    def generate_videos(subject, month, count):
        for i in range(count):
            words = [f"{subject}{rank}" for rank in rng.sample(range(30), 12)]
            yield {
                "video_id": f"{subject} {month} {i}",
                "trending_date": datetime.date(2024, month, 5),
                "category_id": len(subject),
                "title": " ".join(["the", f"filler{rng.randrange(3)}", *words[:3]]),
                "description": " ".join(words[3:]),
            }

    specs = [("ski", 1, 160), ("surf", 1, 40), ("ski", 7, 40), ("surf", 7, 160)]
    staged_df = make_staged_df(
        spark, [row for spec in specs for row in generate_videos(*spec)]
    )
    shares = {}
    for month, _, words, _, share in collect_tuples(topic_shares(staged_df, topics=2)):
        (subject,) = {word.rstrip("0123456789") for word in words.split()}
        shares[subject, month.month] = share
    assert shares == pytest.approx(
        {(s, month): n / 200 for s, month, n in specs}, abs=0.05
    )


def test_large_topic_vocabulary_is_not_truncated(spark):
    def make_video(index):
        words = " ".join(f"subject{index // 2}word{rank}" for rank in range(10))
        return {"video_id": str(index), "category_id": index // 2 % 7, "title": words}

    shares_df = topic_shares(
        make_staged_df(spark, map(make_video, range(5000))), topics=3, iterations=2
    )
    assert sorted(collect_tuples(shares_df.select("topic"))) == [(0,), (1,), (2,)]


def test_words_are_unique_per_block_and_block_size_does_not_affect_topics(spark):
    tokens_df = spark.range(60_000).selectExpr(
        "id div 3 AS document", "concat(id % 3, '-', pmod(hash(id), 10)) AS word"
    )
    coarse_corpus = Corpus.of(tokens_df)
    fine_corpus = Corpus.of(tokens_df, block_uses=60_000 // (coarse_corpus.count + 3))
    assert (
        coarse_corpus.words.count()
        == 30 * coarse_corpus.count
        < fine_corpus.words.count()
    )

    def fit_topic_mixtures(corpus):
        mixtures_df = TopicModel.fit(corpus, topics=3, iterations=1, seed=1).mixtures(
            corpus
        )
        return np.array(
            [
                (document, *mixture)
                for document, mixture in sorted(collect_tuples(mixtures_df))
            ]
        )

    expected = fit_topic_mixtures(coarse_corpus)
    assert expected[:, 0].tolist() == list(range(20_000))
    np.testing.assert_allclose(fit_topic_mixtures(fine_corpus), expected, rtol=1e-9)
