"""Entry points that run each corpus operator on a full table, given a session and data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trendlake.llm import (
    decontamination,
    inputs,
    licenses,
    mixing,
    neighbours,
    repeats,
    surrogates,
    token_lengths,
    toxicity,
)
from trendlake.llm.jaccard import JaccardJoin
from trendlake.llm.kneser_ney import KneserNey
from trendlake.llm.texts import in_fold

TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

# Exact k-NN reference query in DuckDB SQL. Matches nearest_neighbours at full recall.
EXACT_NEIGHBOURS_SQL = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    ), pairs AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
        FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
           vec_id, score
    FROM pairs
    QUALIFY rank <= 10
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 50-byte substrings seen in earlier documents."""
    return repeats.deduplicate_substrings(
        inputs.read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and classify how restrictive they are."""
    return licenses.scan_licenses(inputs.read_documents(spark, data_dir))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with truncation statistics for each length as a limit."""
    counts = token_lengths.token_counts(inputs.read_documents(spark, data_dir))
    return token_lengths.length_histogram(counts)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates and count the replacements per document."""
    texts = inputs.read_documents(spark, data_dir).select("doc_id", "text")
    return surrogates.replace_entities(
        texts, inputs.get_surrogate_key(spark), count_as="n_replaced"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching items."""
    docs = inputs.read_documents(spark, data_dir)
    benchmark = inputs.read_benchmark(spark, data_dir)
    return decontamination.flag_contamination(docs, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training."""
    docs = inputs.read_documents(spark, data_dir)
    held_out = in_fold(TOXICITY_TEST_FOLD)
    model = toxicity.train_toxicity(
        docs, inputs.labels(spark, data_dir).where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest other vectors for each vector whose ID is divisible by 100."""
    vectors = inputs.read_embeddings(spark, data_dir)
    index = neighbours.build_index(vectors)
    return neighbours.nearest_neighbours(index, vectors.where("vec_id % 100 = 0"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose 5-word shingles have Jaccard similarity >= 0.8."""
    return JaccardJoin().classes(inputs.read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    plan = mixing.build_mixing_plan(inputs.read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a trigram model trained on 80% of the corpus."""
    docs = inputs.read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    scores = KneserNey.train(docs.where(~held_out)).score(docs)
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select("doc_id", held_out.alias("held_out"), *metric_cols)
