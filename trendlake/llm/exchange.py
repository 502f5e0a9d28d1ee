"""Shuffle one key per word or n-gram of a corpus without creating a Spark row for each.

Each task first deduplicates its keys, so a hot key costs one entry per task. It then sends each
*shard* of the key range a *message*: a single row of arrays. The number of shards and blocks
scales with the corpus to keep their size bounded. Messages shrink as a result, down to the one
key per row of an ordinary shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from trendlake.llm.kernels.arrays import (
    to_binary_array,
    get_binary_buffers,
    counts_to_offsets,
    find_runs,
)
from trendlake.llm.texts import BATCH_BYTES, TextBatch, select_text_bytes
from trendlake.operators.relational import union_all
from trendlake.shipping import ship_package

# For steps whose output is materialised, after which their shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MAX_PARTS_PER_TASK = 128


def estimate_part_count(docs: DataFrame, part_bytes: int) -> int:
    """Estimate the part count for ``part_bytes`` of text each, at least one per shuffle partition."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(total_bytes / part_bytes), shuffle_partitions)


def repartition_by_part(df: DataFrame, part_col: str, num_parts: int) -> DataFrame:
    """Repartition evenly by part id. For a very large corpus, each task handles several parts."""
    target_tasks = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min(num_parts, target_tasks), math.ceil(num_parts / _MAX_PARTS_PER_TASK)
    )
    return df.repartitionById(num_tasks, part_col)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards by their high 32 bits, preserving key order."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int32)


def message_schema(columns: dict[str, str]) -> str:
    fields = {
        name: dtype if dtype == "binary" else f"array<{dtype}>"
        for name, dtype in columns.items()
    }
    return ", ".join(map(" ".join, {"shard": "int", **fields}.items()))


def pack(
    shard_ids: np.ndarray, columns: dict[str, np.ndarray | pa.BinaryArray]
) -> dict:
    """Pack each run of ``shard_ids`` into one row: numbers as arrays, bytes as compressed blobs."""
    starts, lengths = find_runs(shard_ids)
    offsets = counts_to_offsets(lengths)
    messages = {"shard": shard_ids[starts]}
    for name, values in columns.items():
        encode = (
            _compress_values
            if isinstance(values, pa.BinaryArray)
            else pa.ListArray.from_arrays
        )
        messages[name] = encode(offsets, values)
    return messages


def unpack(messages: pa.Table, column: str) -> pa.Array:
    if messages[column].type == pa.binary():
        return pa.concat_arrays(
            [_decompress_values(value) for value in messages[column].to_pylist()]
        )
    return messages[column].combine_chunks().flatten()


@dataclass(frozen=True)
class BlockExchange:
    """A corpus hash-partitioned by id into blocks that share data in request/response rounds.

    The texts are shuffled once, and Spark reuses that shuffle in each round. A block is a
    deterministic function of the rows, so a retried task sends identical requests.
    """

    docs: DataFrame
    count: int
    answers: tuple[DataFrame, ...] = ()
    answer_types: tuple[np.dtype, ...] = ()

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BATCH_BYTES) -> Self:
        ship_package(docs.sparkSession)
        num_blocks = estimate_part_count(docs, block_bytes)
        blocks_df = select_text_bytes(docs).selectExpr(
            "*", f"int(pmod(xxhash64(doc_id), {num_blocks})) AS block"
        )
        return cls(repartition_by_part(blocks_df, "block", num_blocks), num_blocks)

    def consult(
        self,
        request_fn: Callable,
        columns: dict[str, str],
        response_fn: Callable,
        response_dtype: DTypeLike,
    ) -> Self:
        """Add a request/response round.

        ``request_fn(texts, *prior_responses)`` returns ascending 64-bit keys and a dict of the
        ``columns``, with one entry per key. ``response_fn(**columns)`` receives one shard's
        entries from all blocks as Arrow arrays, and returns one value per entry.
        """
        num_parts, round_id, response_dtype = (
            self.count,
            len(self.answers),
            np.dtype(response_dtype),
        )

        def build_requests(
            block_id: int, texts: TextBatch, *prior_responses: np.ndarray
        ) -> dict:
            keys, entries = request_fn(texts, *prior_responses)
            messages = pack(assign_shards(keys, num_parts), entries)
            return {
                **messages,
                "block": np.full(len(messages["shard"]), block_id, np.int32),
            }

        def resolve_requests(messages: pa.Table) -> pa.Table:
            values = response_fn(
                **{name: unpack(messages, name) for name in columns}
            ).astype(response_dtype)
            numeric_col = next(
                name for name, dtype in columns.items() if dtype != "binary"
            )
            sizes = messages[numeric_col].combine_chunks().value_lengths().to_numpy()
            responses = to_binary_array(values.tobytes(), sizes * values.itemsize)
            return messages.select(["block", "shard"]).append_column("reply", responses)

        requests_df = self._visit(
            build_requests, message_schema(columns) + ", block int"
        )
        by_shard = repartition_by_part(requests_df, "shard", num_parts).groupBy("shard")
        responses_df = by_shard.applyInArrow(
            resolve_requests, "block int, shard int, reply binary"
        )
        routed_df = repartition_by_part(responses_df, "block", num_parts).withColumn(
            "turn", lit(round_id)
        )
        return replace(
            self,
            answers=(*self.answers, routed_df),
            answer_types=(*self.answer_types, response_dtype),
        )

    def apply(self, func: Callable, schema: str) -> DataFrame:
        """Apply ``func(texts, *responses)`` to each block. It must return named columns."""
        return self._visit(lambda _, *args: func(*args), schema)

    def _visit(self, func: Callable, schema: str) -> DataFrame:
        response_dtypes = self.answer_types

        def process_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
            texts = TextBatch.of(
                docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            )
            round_responses = [
                _merge_responses(responses, i, dtype)
                for i, dtype in enumerate(response_dtypes)
            ]
            return pa.table(func(docs["block"][0].as_py(), texts, *round_responses))

        def process_first_round(docs: pa.Table) -> pa.Table:
            return process_block(docs, pa.table({}))

        by_block = self.docs.groupBy("block")
        if not self.answers:
            return by_block.applyInArrow(process_first_round, schema)
        responses_df = union_all(self.answers)
        if len(self.answers) > 1:
            # A union loses its partitioning, and Spark would reshuffle the texts to match it.
            responses_df = repartition_by_part(responses_df, "block", self.count)
        return by_block.cogroup(responses_df.groupBy("block")).applyInArrow(
            process_block, schema
        )


def _merge_responses(responses: pa.Table, round_id: int, dtype: np.dtype) -> np.ndarray:
    """Concatenate a block's responses for one round, in request order."""
    responses = responses.filter(responses["turn"].to_numpy() == round_id).sort_by(
        "shard"
    )
    return np.frombuffer(b"".join(responses["reply"].to_pylist()), dtype)


def _compress_values(bounds: np.ndarray, values: pa.BinaryArray) -> pa.Array:
    """Compress each slice of ``values`` between consecutive ``bounds`` with Zstandard.

    The shuffle codec has no entropy coder, so it barely compresses short texts.
    """
    data, offsets = get_binary_buffers(values)
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_slice(start: int, stop: int) -> bytes:
        header = np.append(stop - start, np.diff(offsets[start : stop + 1])).astype(
            np.int32
        )
        return compress(
            header.tobytes() + data[offsets[start] : offsets[stop]].tobytes()
        )

    return pa.array(
        [compress_slice(*span) for span in pairwise(bounds.tolist())], pa.binary()
    )


def _decompress_values(compressed: bytes) -> pa.BinaryArray:
    payload = zstandard.decompress(compressed)
    (count,) = np.frombuffer(payload, np.int32, 1)
    return to_binary_array(
        payload[4 + 4 * count :], np.frombuffer(payload, np.int32, count, 4)
    )
