"""An interpolated modified Kneser-Ney word n-gram model, trained with Spark.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
A text is represented as a start marker, its words with A-Z lowercased, and an end marker. All but
the start marker count as tokens. A null text is treated as empty, and so has one token.

Orders are counted from highest to lowest, with one scan and one shuffle each. Kneser-Ney needs
the number of *distinct* words that precede and follow an n-gram. Since the next higher order is
already stored, each occurrence of a longer n-gram can contribute 1 / its count. Every statistic is
therefore a plain sum keyed by the n-gram's own hash, avoiding skew on frequent words or contexts.
"""

import math
import uuid
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length

from trendlake.llm import exchange
from trendlake.llm.hash_arrays import MAX_MAPPED_FILES, ShardedHashTable
from trendlake.llm.kernels.arrays import (
    combine_hashes,
    mix64,
    dense_rank,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)
from trendlake.llm.texts import TextBatch, map_texts
from trendlake.operators.relational import union_all
from trendlake.scratch import intermediate_folder, materialize
from trendlake.session import temporary_settings
from trendlake.sources import storage

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START, _END = mix64(np.array([1, 2], np.uint64))
_TOTAL_FIELDS = ("types", "tokens", "mass", "n1", "n2", "n3", "n4")
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Each pass scans all texts, so cap the number of passes rather than their size.
_MAX_PASSES = 16


class _NgramCounts(NamedTuple):
    """Count statistics for a batch of n-grams. The highest order needs only ``raw``.

    ``adjusted`` is the continuation count (distinct preceding words), or the raw count if no word
    can precede the n-gram. ``mass`` sums the adjusted counts of its one-word extensions, and the
    last three fields count the extensions with an adjusted count of 1, 2 and 3+.
    """

    raw: np.ndarray
    adjusted: np.ndarray
    mass: np.ndarray = 0
    once: np.ndarray = 0
    twice: np.ndarray = 0
    more: np.ndarray = 0

    @classmethod
    def of(cls, fields: np.ndarray) -> Self:
        return cls(fields[0], fields[0]) if len(fields) == 1 else cls(*fields)


@dataclass(frozen=True)
class KneserNey:
    """A persisted model. ``totals`` holds the ``_TOTAL_FIELDS`` sums per order, unigrams first.

    Workers cache memory-mapped files by path, so each training run puts a unique ``edition`` in
    its paths.
    """

    folder: str
    edition: str
    shards: int
    totals: list[dict[str, int]]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_bytes: int = 8 << 20,
    ) -> Self:
        """Count every n-gram in ``docs`` without pruning, using one shard per ``shard_bytes``.

        ``folder`` must not exist yet and must be shared by the executors. By default the model is
        kept for the lifetime of this process. With no training text, every token maps to the
        single unknown word.
        """
        spark = docs.sparkSession
        folder = (
            storage.resolve_uri(spark, folder)
            if folder
            else intermediate_folder(spark, "n-grams")
        )
        if order < 1 or storage.exists(folder):
            raise ValueError(
                "Expected an order of at least 1, and a folder that is new."
            )
        edition = uuid.uuid4().hex
        num_shards = exchange.estimate_part_count(docs, shard_bytes)
        totals, higher_order_table = [], None
        for n, table in reversed(
            _tables(f"{folder}/{edition}", num_shards, order).items()
        ):
            totals.insert(0, _count_order(docs, n, table, higher_order_table).asDict())
            higher_order_table = table
        model = cls(folder, edition, num_shards, totals)
        storage.write_json(f"{folder}/model.json", asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        folder = storage.resolve_uri(spark, folder)
        return cls(**storage.read_json(f"{folder}/model.json") | {"folder": folder})

    def score(
        self,
        docs: DataFrame,
        most_mapped_shards: int | None = None,
        pass_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Return the log10 probability of each input row's full text as ``score``.

        The result also has ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
        ``train_tokens`` (training corpus size) and per-token ``perplexity``. ``base_score`` is the
        score under a unigram model with add-0.5 smoothing.

        A model on a mounted filesystem is memory-mapped by each worker, as in training, avoiding
        a shuffle. This applies up to ``most_mapped_shards`` shards, by default as many as a worker
        can keep mapped. Otherwise n-grams are shuffled to their shards, so that each task opens
        only its own, and more than ``pass_bytes`` of text is processed in several passes. Both
        strategies produce the same scores.
        """
        if most_mapped_shards is None:
            most_mapped_shards = MAX_MAPPED_FILES // len(self.totals)
        if self.shards <= most_mapped_shards and self.folder.startswith("file:"):
            scores = map_texts(docs, self._score, _SCORES_SCHEMA)
        else:
            scores = union_all(
                map(self._score_by_exchange, _split_into_passes(docs, pass_bytes))
            )
        return scores.withColumns(
            {
                "train_tokens": lit(self.totals[0]["tokens"]).cast("long"),
                "perplexity": expr("pow(10, -score / n_tokens)"),
            }
        )

    def discounts(self, n: int) -> np.ndarray:
        """Return the order-``n`` discounts for adjusted counts of 0, 1, 2 and 3+."""
        counts = np.array(
            [self.totals[n - 1][f"n{count}"] for count in (1, 2, 3, 4)], float
        )
        if counts.all():
            ratio = counts[0] / (counts[0] + 2 * counts[1])
            k = np.array([1, 2, 3])
            estimates = k - (k + 1) * ratio * counts[1:] / counts[:-1]
            if (estimates > 0).all():
                return np.append(0, estimates)
        return np.append(0, FALLBACK_DISCOUNTS)

    def _tables(self) -> dict[int, ShardedHashTable]:
        return _tables(f"{self.folder}/{self.edition}", self.shards, len(self.totals))

    def _score_by_exchange(self, docs: DataFrame) -> DataFrame:
        """Score via shuffled lookups. Keep only the scores, as shuffles are several times the input."""
        blocks = exchange.BlockExchange.of(docs)
        for n, table in self._tables().items():
            blocks = _lookup_ngrams(blocks, n, table)
        with temporary_settings(docs.sparkSession, exchange.SHUFFLE_CLEANUP_CONF):
            return materialize(blocks.apply(self._score, _SCORES_SCHEMA), "text-scores")

    def _score(self, texts: TextBatch, *responses: np.ndarray) -> dict:
        order = len(self.totals)
        unigram_totals = self.totals[0]
        ngrams, positions = _hash_ngrams(texts, order)
        n3_plus = unigram_totals["types"] - unigram_totals["n1"] - unigram_totals["n2"]
        context = _NgramCounts(
            0,
            0,
            unigram_totals["mass"],
            unigram_totals["n1"],
            unigram_totals["n2"],
            n3_plus,
        )
        probs = np.full(len(positions), 1 / (unigram_totals["types"] + 1))
        for (n, table), keys in zip(self._tables().items(), ngrams):
            fields = (
                responses[n - 1]["fields"][dense_rank(keys)].T
                if responses
                else table.look_up(keys)
            )
            counts = _NgramCounts.of(fields)
            if n == 1:
                unigram_counts = counts.raw
            discounts = self.discounts(n)
            discounted_counts = (
                counts.adjusted
                - discounts[np.minimum(counts.adjusted, 3).astype(np.intp)]
            )
            backoff_mass = (
                discounts[1] * context.once
                + discounts[2] * context.twice
                + discounts[3] * context.more
            )
            has_context = (context.mass > 0) & (positions >= n - 1)
            np.divide(
                discounted_counts + backoff_mass * probs,
                context.mass,
                out=probs,
                where=has_context,
            )
            if n < order:
                context = _NgramCounts(
                    0, 0, *(np.roll(field, 1) for field in counts[2:])
                )

        base_probs = (unigram_counts + 0.5) / (
            unigram_totals["tokens"] + 0.5 * (unigram_totals["types"] + 1)
        )
        doc_starts = np.flatnonzero(positions == 0)

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            values[doc_starts] = 0
            return np.add.reduceat(values, doc_starts)

        return {
            "doc_id": texts.ids,
            "n_tokens": sum_per_doc(np.ones(len(positions), np.int64)),
            "n_known": sum_per_doc((unigram_counts > 0).astype(np.int64)),
            "base_score": sum_per_doc(np.log10(base_probs)),
            "score": sum_per_doc(np.log10(probs)),
        }


def _tables(folder: str, num_shards: int, order: int) -> dict[int, ShardedHashTable]:
    """Return the hash table for each order. Unigrams store the full hash for exact counts."""
    widths = dict.fromkeys(range(1, order), len(_NgramCounts._fields)) | {order: 1}
    return {
        n: ShardedHashTable(
            f"{folder}/order-{n}", num_shards, width, stored_bits=64 if n == 1 else 32
        )
        for n, width in widths.items()
    }


def _split_into_passes(docs: DataFrame, pass_bytes: int) -> list[DataFrame]:
    """Split documents into passes, using a different hash from the one that assigns blocks."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_passes = min(math.ceil(total_bytes / pass_bytes), _MAX_PASSES)
    return [
        docs.where(f"pmod(hash(doc_id), {num_passes}) = {pass_id}")
        for pass_id in range(num_passes)
    ]


def _lookup_ngrams(
    blocks: exchange.BlockExchange, n: int, table: ShardedHashTable
) -> exchange.BlockExchange:
    """Add an exchange round that fetches the count records of each block's distinct n-grams."""
    record_dtype = np.dtype([("fields", float, (table.width,))])

    def build_requests(
        texts: TextBatch, *previous_responses: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        keys = np.sort(_hash_ngrams(texts, n)[0][-1])
        keys = keys[find_runs(keys)[0]]
        return keys, {"key": keys.view(np.int64)}

    def lookup_records(key: pa.Array) -> np.ndarray:
        return (
            table.look_up(key.to_numpy().view(np.uint64)).T.ravel().view(record_dtype)
        )

    return blocks.consult(build_requests, {"key": "long"}, lookup_records, record_dtype)


def _hash_ngrams(texts: TextBatch, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hashes of the n-gram ending at each token, and its position in its text.

    The start marker is at position 0. An n-gram hash is invalid at positions below n - 1.
    """
    hashes, word_counts = texts.word_hashes()
    offsets = counts_to_offsets(word_counts + 2)
    tokens = np.full(offsets[-1], _END)
    tokens[offsets[:-1]] = _START
    tokens[concat_ranges(offsets[:-1] + 1, word_counts)] = hashes
    ngrams = [tokens]
    while len(ngrams) < order:
        ngrams.append(combine_hashes(np.roll(ngrams[-1], 1), tokens))
    return ngrams, concat_ranges(0, word_counts + 2)


def _count_batch(
    texts: TextBatch, n: int, higher_order_table: ShardedHashTable | None
) -> tuple[np.ndarray, list]:
    """Return a batch's distinct n-gram keys and their partial ``_NgramCounts``."""
    ngrams, positions = _hash_ngrams(texts, n + bool(higher_order_table))
    # A start marker on its own matters only as the context of a longer n-gram.
    is_valid = positions >= max(n - 1, higher_order_table is None)
    key_indices = np.zeros(len(positions), np.intp)
    keys, key_indices[is_valid] = np.unique(
        ngrams[n - 1][is_valid], return_inverse=True
    )

    def sum_by_key(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(keys)).astype(float, copy=False)

    raw = sum_by_key(key_indices[is_valid])
    if higher_order_table is None:
        return keys, [raw]
    ends = np.flatnonzero(positions >= n)
    extensions = _NgramCounts.of(higher_order_table.look_up(ngrams[n][ends]))
    weight = 1 / extensions.raw
    count = extensions.adjusted
    contexts = key_indices[ends - 1]
    adjusted = sum_by_key(key_indices[ends], weight) + sum_by_key(
        key_indices[(positions == n - 1) & (positions > 0)]
    )
    extension_stats = count, count == 1, count == 2, count > 2
    return keys, [
        raw,
        adjusted,
        *(sum_by_key(contexts, weight * stat) for stat in extension_stats),
    ]


def _count_order(
    docs: DataFrame,
    n: int,
    table: ShardedHashTable,
    higher_order_table: ShardedHashTable | None,
) -> Row:
    """Write the n-gram counts of one order to ``table``, and return their totals."""
    spark = docs.sparkSession
    fields = _NgramCounts._fields[: table.width]

    def emit_partial_counts(texts: TextBatch) -> dict:
        keys, counts = _count_batch(texts, n, higher_order_table)
        shard_ids = exchange.assign_shards(keys, table.shards)
        # Sort similar counts together so that the shuffle compresses them to almost nothing.
        sort_order = np.argsort(shard_ids + 1 / (1 + sum(counts)))
        columns = {name: values[sort_order] for name, values in zip(fields, counts)}
        return exchange.pack(
            shard_ids, {"key": keys[sort_order].view(np.int64), **columns}
        )

    def merge_and_write_shard(messages: pa.Table) -> pa.Table:
        keys = exchange.unpack(messages, "key").to_numpy().view(np.uint64)
        keys, key_indices = np.unique(keys, return_inverse=True)
        records = np.empty((len(keys), table.width), np.int64)
        for field_index, name in enumerate(fields):
            partial_counts = exchange.unpack(messages, name).to_numpy()
            records[:, field_index] = np.rint(np.bincount(key_indices, partial_counts))
        table.write_shard(messages["shard"][0].as_py(), keys, records)
        raw = records[:, 0]
        adjusted = records[:, min(1, table.width - 1)]
        is_token = adjusted > 0
        counts_of_counts = np.bincount(np.minimum(adjusted, 5), minlength=5)[1:5]
        totals = is_token.sum(), raw[is_token].sum(), adjusted.sum(), *counts_of_counts
        return pa.table(
            {name: [int(total)] for name, total in zip(_TOTAL_FIELDS, totals)}
        )

    schema = exchange.message_schema({"key": "long", **dict.fromkeys(fields, "double")})
    all_shards = spark.range(table.shards).selectExpr("int(id) AS shard")
    messages = union_all([map_texts(docs, emit_partial_counts, schema), all_shards])
    by_shard = exchange.repartition_by_part(messages, "shard", table.shards).groupBy(
        "shard"
    )
    shard_totals = by_shard.applyInArrow(
        merge_and_write_shard, ", ".join(f"{name} long" for name in _TOTAL_FIELDS)
    )
    storage.make_folder(table.folder)
    with temporary_settings(spark, exchange.SHUFFLE_CLEANUP_CONF):
        return shard_totals.agg(
            *(F.sum(name).alias(name) for name in _TOTAL_FIELDS)
        ).first()
