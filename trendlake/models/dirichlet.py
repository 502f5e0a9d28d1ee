"""Latent Dirichlet allocation (LDA) using variational EM, with the model stored as a DataFrame.

See Blei, Ng and Jordan, "Latent Dirichlet Allocation" (JMLR 2003). Spark's online LDA holds the
whole vocabulary in one process and samples the documents. Here each iteration joins all documents
to a table with one row per word, so neither needs a size limit. Documents are grouped into blocks,
so a word's counts are shuffled once per block that contains it rather than once per occurrence.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from trendlake.operators.ranking import top_per_group
from trendlake.scratch import materialize
from trendlake.shipping import ship_package

# Document-topic prior (alpha), a pseudocount added to each topic. It prevents short documents
# from converging to whichever topic they are closest to at initialisation.
_TOPIC_PRIOR = 0.6
_WORD_PRIOR = 0.05
_ITERATIONS_PER_DOCUMENT = 15
# Small enough for a chunk's arrays to fit in the CPU cache.
_TOKENS_PER_CHUNK = 2048

# Per chunk of documents: (document lengths, word indices, topic probabilities per token).
_Responsibilities = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Corpus:
    """A corpus partitioned by document into ``count`` materialized ``blocks``, one row per block.

    Each row holds its ``documents``, their ``lengths``, its distinct ``words``, and ``places``:
    each token's index into those words, in document order. The ``words`` DataFrame holds the
    same words exploded into (``block``, ``place``, ``word``) rows.
    """

    blocks: DataFrame
    words: DataFrame
    count: int

    @classmethod
    def of(cls, uses: DataFrame, block_uses: int = 1 << 19) -> Self:
        """Build a corpus from a DataFrame of (``document``, ``word``) occurrences."""
        spark = uses.sparkSession
        ship_package(spark)
        num_blocks = max(
            math.ceil(uses.count() / block_uses), spark.sparkContext.defaultParallelism
        )
        schema = (
            f"block int, documents array<{dict(uses.dtypes)['document']}>, lengths array<int>, "
            "words array<string>, places array<int>"
        )
        bucketed = uses.selectExpr(
            "*", f"int(pmod(xxhash64(document), {num_blocks})) AS block"
        )
        by_block = bucketed.repartitionById(num_blocks, "block").groupBy("block")
        blocks = materialize(
            by_block.applyInArrow(_build_block, schema), "topic-blocks"
        )
        words = blocks.selectExpr("block", "posexplode(words) AS (place, word)")
        return cls(blocks, materialize(words, "block-words"), num_blocks)


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: per-topic ``counts`` for each ``word``, and per-topic ``totals``."""

    words: DataFrame
    totals: np.ndarray

    @classmethod
    def fit(cls, corpus: Corpus, topics: int, iterations: int, seed: int) -> Self:
        """Fit the model on the full corpus from a seeded random initialisation."""
        noise = f"10 + pmod(xxhash64(word, topic, {seed}), 1000) / 100D"
        initial_counts = corpus.words.select("word").distinct()
        initial_counts = initial_counts.selectExpr(
            "*", f"transform(sequence(1, {topics}), topic -> {noise}) counts"
        )
        topic_sums = array(
            *(expr(f"coalesce(sum(counts[{topic}]), 0)") for topic in range(topics))
        )

        def materialize_model(words: DataFrame) -> Self:
            words = materialize(words, "topic-words")
            return cls(words, np.array(words.agg(topic_sums).first()[0]))

        model = materialize_model(initial_counts)
        for _ in range(iterations):
            block_counts = model._infer(
                corpus, _word_topic_counts, "word string, counts array<double>"
            )
            model = materialize_model(
                block_counts.groupBy("word").agg(topic_sums.alias("counts"))
            )
        return model

    def mixtures(self, corpus: Corpus) -> DataFrame:
        """Return the topic distribution of each ``document`` as ``mixture``, which sums to 1."""
        document_type = corpus.blocks.schema[
            "documents"
        ].dataType.elementType.simpleString()
        return self._infer(
            corpus,
            _document_topic_mixtures,
            f"document {document_type}, mixture array<double>",
            True,
        )

    def labels(self, words: int) -> list[str]:
        """Return a label for each topic, made of its most frequent words."""
        counts = self.words.selectExpr("word", "posexplode(counts) AS (topic, count)")
        top_words = top_per_group(
            counts, ["topic"], [F.round("count", 6).desc(), "word"], words
        )
        rows = sorted(top_words.select("topic", "place", "word").collect())
        topics = range(len(self.totals))
        return [
            " ".join(row.word for row in rows if row.topic == topic) for topic in topics
        ]

    def _infer(
        self,
        corpus: Corpus,
        aggregate_fn: Callable,
        schema: str,
        with_documents: bool = False,
    ) -> DataFrame:
        """Infer each token's topic probabilities (E-step) and apply ``aggregate_fn`` per block."""
        totals = self.totals + 1

        def infer_block(block: pa.Table, words: pa.Table) -> pa.Table:
            words = words.sort_by("place")
            counts = (
                _flatten_column(words, "counts").to_numpy().reshape(-1, len(totals))
            )
            return aggregate_fn(
                block,
                words,
                _infer_responsibilities(
                    block, _approx_exp_digamma(counts + _WORD_PRIOR) / totals
                ),
            )

        blocks = corpus.blocks.select(
            "block", "lengths", "places", *["documents"] * with_documents
        )
        blocks, words = (
            df.repartitionById(corpus.count, "block").groupBy("block")
            for df in (blocks, corpus.words.join(self.words, "word"))
        )
        return blocks.cogroup(words).applyInArrow(infer_block, schema)


def _build_block(uses: pa.Table) -> pa.Table:
    uses = uses.sort_by([("document", "ascending"), ("word", "ascending")])
    documents = uses["document"].value_counts()
    words = uses["word"].combine_chunks().dictionary_encode()
    columns = {
        "documents": documents.field("values"),
        "lengths": documents.field("counts").cast(pa.int32()),
        "words": words.dictionary,
        "places": words.indices,
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
    return pa.table({"block": uses["block"][:1], **list_columns})


def _flatten_column(table: pa.Table, column: str) -> pa.Array:
    return table[column].combine_chunks().flatten()


def _infer_responsibilities(
    block: pa.Table, word_likelihoods: np.ndarray
) -> _Responsibilities:
    all_lengths, all_word_ids = (
        _flatten_column(block, name).to_numpy() for name in ("lengths", "places")
    )
    starts = np.cumsum(all_lengths) - all_lengths
    split_indices = np.flatnonzero(np.diff(starts // _TOKENS_PER_CHUNK)) + 1
    for lengths, word_ids in zip(
        np.split(all_lengths, split_indices),
        np.split(all_word_ids, starts[split_indices]),
    ):
        weights = likelihoods = word_likelihoods[word_ids]
        for _ in range(_ITERATIONS_PER_DOCUMENT):
            doc_topic_counts = _segment_sum(
                weights / weights.sum(axis=1, keepdims=True), lengths
            )
            weights = likelihoods * _approx_exp_digamma(
                doc_topic_counts + _TOPIC_PRIOR
            ).repeat(lengths, axis=0)
        yield lengths, word_ids, weights / weights.sum(axis=1, keepdims=True)


def _approx_exp_digamma(counts: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(counts))``."""
    return np.where(counts > 1, counts - 0.5, counts**2 / 2)


def _segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _word_topic_counts(
    block: pa.Table, words: pa.Table, portions: _Responsibilities
) -> pa.Table:
    counts = np.zeros((len(words), len(words["counts"][0])))
    for _, word_ids, topic_probs in portions:
        np.add.at(counts, word_ids, topic_probs)
    return pa.table({"word": words["word"], "counts": _to_list_array(counts)})


def _document_topic_mixtures(
    block: pa.Table, words: pa.Table, portions: _Responsibilities
) -> pa.Table:
    chunks = [
        _segment_sum(topic_probs, lengths) / lengths[:, None]
        for lengths, _, topic_probs in portions
    ]
    mixtures = _to_list_array(np.concatenate(chunks))
    return pa.table(
        {"document": _flatten_column(block, "documents"), "mixture": mixtures}
    )
