"""Fit a topic model on titles and descriptions, and track topic shares by month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    get,
    lit,
)

from trendlake.functions.text import extract_words
from trendlake.models.dirichlet import Corpus, TopicModel
from trendlake.operators.dashboards import with_month
from trendlake.operators.relational import aliased_exprs
from trendlake.scratch import materialize

NO_TOPIC = -1
_LABEL_WORDS = 8

# A word is a stop word if it appears in more than this fraction of all videos,
_MAX_DOC_FREQUENCY = 0.5
# or if the chance-corrected category agreement (kappa) of its videos is below this threshold.
_MIN_AGREEMENT = 0.3
# The most frequent stop words are broadcast and dropped before any shuffle; a join drops the rest.
_MAX_BROADCAST_STOP_WORDS = 50_000


def topic_shares(
    staged: DataFrame, topics: int = 20, iterations: int = 12, seed: int = 1
) -> DataFrame:
    """Return ``top_words``, ``chart_rows`` and monthly ``share`` for each month and topic.

    The model is latent Dirichlet allocation over all videos, with stop words removed.
    Each video is one document made of all its titles and descriptions, and its chart rows are
    allocated to topics by that document's topic distribution. Videos with no content words are
    assigned to topic -1, so each month's shares sum to 1.
    """
    mixtures, labels = video_topics(staged, topics, iterations, seed)
    monthly_counts = (
        with_month(staged)
        .groupBy("video_id", "month_start")
        .agg(*aliased_exprs(rows="count(*)"))
    )
    topic_totals = (
        monthly_counts.join(mixtures, "video_id", "left")
        .selectExpr("*", "posexplode_outer(mixture) AS (topic, part)")
        .groupBy("month_start", "topic")
        .agg(*aliased_exprs(chart_rows="sum(rows * coalesce(part, 1))"))
    )
    month_total = F.sum("chart_rows").over(Window.partitionBy("month_start"))
    return topic_totals.select(
        "month_start",
        coalesce("topic", lit(NO_TOPIC)).alias("topic"),
        coalesce(get(lit(labels), "topic"), lit("")).alias("top_words"),
        "chart_rows",
        (col("chart_rows") / month_total).alias("share"),
    )


def video_topics(
    staged: DataFrame, topics: int, iterations: int, seed: int
) -> tuple[DataFrame, list[str]]:
    """Return the topic ``mixture`` of each video with content words, and each topic's top words."""
    videos, video_words = _video_words(staged)
    vocabulary = materialize(_build_vocabulary(video_words, videos), "vocabulary")
    stop_words = (
        vocabulary.where("NOT is_subject")
        .orderBy(desc("videos"))
        .limit(_MAX_BROADCAST_STOP_WORDS)
    )
    video_words = video_words.join(broadcast(stop_words), "word", "left_anti")
    video_words = video_words.join(vocabulary.where("is_subject"), "word", "left_semi")
    video_words = materialize(
        video_words.selectExpr("video_id AS document", "word"), "subject-words"
    )

    corpus = Corpus.of(video_words)
    model = TopicModel.fit(corpus, topics, iterations, seed)
    mixtures = model.mixtures(corpus).withColumnRenamed("document", "video_id")
    return mixtures, model.labels(_LABEL_WORDS)


def _video_words(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the videos and the distinct (``video_id``, ``word``) pairs, both with ``category_id``."""
    category_agg = aliased_exprs(category_id="min(category_id)")
    texts = staged.groupBy(
        "video_id", concat_ws(" ", "title", "description").alias("text")
    )
    texts = materialize(texts.agg(*category_agg), "video-texts")
    videos = texts.groupBy("video_id").agg(
        *category_agg, *aliased_exprs(texts="count(*)")
    )
    videos = materialize(videos, "videos")
    word = explode(array_distinct(extract_words("text"))).alias("word")
    texts = texts.drop("category_id").join(videos, "video_id", "left")
    # Only videos with multiple texts need a shuffle to deduplicate their words.
    single_text_words, multi_text_words = (
        texts.where(condition).select("video_id", "category_id", word)
        for condition in ("texts <=> 1", "NOT texts <=> 1")
    )
    return videos, materialize(
        single_text_words.union(multi_text_words.distinct()), "video-words"
    )


def _build_vocabulary(video_words: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each word's document frequency (``videos``) and a content word flag (``is_subject``).

    Stop words occur evenly across categories in any language, so no predefined list is needed.
    Categories are used only for this filter; the topics themselves are learnt from the words.
    """
    agreement_expr = (
        "try_divide(sum(double(count) * (count - 1)), sum(count) * (sum(count) - 1D))"
    )
    chance_agreement = (
        videos.groupBy("category_id").count().selectExpr(agreement_expr).scalar()
    )
    category_counts = (
        video_words.where("video_id IS NOT NULL").groupBy("word", "category_id").count()
    )
    word_stats = category_counts.groupBy("word").agg(
        *aliased_exprs(videos="sum(count)", agreement=agreement_expr)
    )
    meets_min_agreement = (
        col("agreement") - chance_agreement >= (1 - chance_agreement) * _MIN_AGREEMENT
    )
    is_content_word = meets_min_agreement & (
        col("videos") <= _MAX_DOC_FREQUENCY * videos.count()
    )
    return word_stats.select(
        "word", "videos", coalesce(is_content_word, lit(False)).alias("is_subject")
    )
