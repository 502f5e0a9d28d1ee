"""Read the corpus input tables and the session's secret key for generating PII surrogates."""

import warnings

from pyspark.sql import DataFrame, SparkSession

SURROGATE_KEY_SETTING = "spark.trendlake.surrogates.secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human-annotated ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values."""
    return _read_table(spark, data_dir, "labels")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that must be excluded from training."""
    return _read_table(spark, data_dir, "benchmark")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id`` and ``embedding``."""
    return _read_table(spark, data_dir, "embeddings")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret in ``SURROGATE_KEY_SETTING``, or warn and return a public trial key."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    warnings.warn(
        f"{SURROGATE_KEY_SETTING} is unset, so anyone can recompute the surrogates."
    )
    return "public trial key"


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
