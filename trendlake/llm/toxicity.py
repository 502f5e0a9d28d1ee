"""Score documents for toxicity with a recurrent neural network (see ``window_classifier``).

The model is trained on a bounded sample of the labelled texts. Its weights (a few hundred
kilobytes) are then sent to the tasks, which score every window of every document without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, length, lit, xxhash64

from trendlake.llm.kernels.arrays import combine_hashes, counts_to_offsets
from trendlake.llm.texts import (
    TextBatch,
    drop_null_ids,
    filter_texts,
    map_texts,
    select_text_bytes,
)
from trendlake.llm.window_classifier import ClassifierConfig, WindowClassifier
from trendlake.operators.relational import aliased_exprs, union_all
from trendlake.scratch import materialize


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 6000,
    sample_bytes: int = 12 << 20,
    config: ClassifierConfig = ClassifierConfig(),
) -> WindowClassifier:
    """Train the classifier on ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    The stratified sample is capped at ``sample_docs`` whole texts and ``sample_bytes``, with a
    third of each reserved for toxic texts. Documents are sampled by ID hash, the longest are
    dropped if the byte budget is exceeded, and the rest are deduplicated. Text is the only feature.

    Null labels are ignored, and a document with conflicting labels is treated as toxic. If the
    sample has no toxic examples, the model predicts every text as non-toxic.
    """
    valid_labels = labels.where("toxic IN (0, 1)").join(
        drop_null_ids(docs), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_exprs(label="int(max(toxic))")
    )
    class_fractions = {0: 2 / 3, 1: 1 / 3}
    sampled_labels = union_all(
        doc_labels.where(f"label = {label}")
        .orderBy(xxhash64("doc_id", lit(config.seed)))
        .limit(int(fraction * sample_docs))
        for label, fraction in class_fractions.items()
    )
    sample = materialize(
        select_text_bytes(docs).join(broadcast(sampled_labels), "doc_id"), "labelled"
    )
    train_table = pa.concat_tables(
        _collect_shortest_texts(
            sample.where(f"label = {label} AND length(text) > 0"),
            fraction * sample_bytes,
        )
        for label, fraction in class_fractions.items()
    ).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    train_table = train_table.take(_deduplicate_by_minhash(TextBatch.of(train_table)))
    return WindowClassifier.fit(
        TextBatch.of(train_table), train_table["label"].to_numpy().astype(int), config
    )


def score_toxicity(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in [0, 1]. Null or wordless text scores 0."""

    def score_batch(texts: TextBatch) -> dict:
        return {"doc_id": texts.ids, "score": model.score(texts)}

    return map_texts(docs, score_batch, "doc_id long, score double")


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return filter_texts(docs, lambda texts: model.score(texts) < threshold)


def _collect_shortest_texts(texts: DataFrame, byte_budget: float) -> pa.Table:
    """Collect texts to the driver, choosing the shortest that fit within ``byte_budget``."""
    sizes = texts.groupBy(*aliased_exprs(size="length(text)"), "doc_id").agg(
        F.sum(length("text"))
    )
    cutoff = (0, 0)
    for size, doc_id, total_bytes in sorted(sizes.collect()):
        if (byte_budget := byte_budget - total_bytes) >= 0:
            cutoff = (size, doc_id)
    return texts.where(
        f"(length(text), doc_id) <= ({cutoff[0]}, {cutoff[1]}L)"
    ).toArrow()


def _deduplicate_by_minhash(texts: TextBatch) -> np.ndarray:
    """Return the index of one text per word-trigram MinHash signature.

    Exact duplicates and most near-duplicates share a signature. Without deduplication, the model
    would learn every rare word in a heavily duplicated toxic text as toxic.
    """
    hashes, word_counts = texts.word_hashes()
    offsets = counts_to_offsets(word_counts)
    ngram_hashes = hashes
    for _ in range(2):
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[offsets[:-1][word_counts > 0]] = 0
        ngram_hashes = combine_hashes(prefix_hashes, hashes)
    signatures = np.minimum.reduceat(ngram_hashes, offsets[:-1][word_counts > 0])
    return np.flatnonzero(word_counts)[np.unique(signatures, return_index=True)[1]]
