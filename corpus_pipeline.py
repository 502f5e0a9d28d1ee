"""Turn a raw corpus into a training mix: filter, deduplicate, decontaminate, pseudonymize and mix.

Each stage takes a SparkSession, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from trendlake.llm import decontamination, inputs, mixing, surrogates, toxicity
from trendlake.llm.jaccard import JaccardJoin
from trendlake.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus labels and drop toxic documents. Blank texts are kept."""
    model = toxicity.train_toxicity(
        inputs.read_documents(spark, sf_dir), inputs.labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Blank texts never match."""
    return JaccardJoin().drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Blank texts are kept."""
    return decontamination.drop_contaminated(docs, inputs.read_benchmark(spark, sf_dir))


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``, unless the text is null."""
    pseudonymized = surrogates.replace_entities(docs, inputs.get_surrogate_key(spark))
    return pseudonymized.withColumn(
        "n_chars", coalesce(length("text"), "n_chars").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and add a ``copy_number`` column."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize_pii),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = inputs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
