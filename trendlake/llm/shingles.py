"""Build the sparse document-shingle matrix, pruning entries that cannot contribute to a match."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlake.llm.copies import exchange_text_digests, get_duplicate_groups
from trendlake.llm.exchange import SHUFFLE_CLEANUP_CONF, BlockExchange
from trendlake.llm.kernels import arrays
from trendlake.llm.kernels.arrays import counts_to_offsets, concat_ranges
from trendlake.llm.texts import TextBatch
from trendlake.scratch import materialize
from trendlake.session import temporary_settings

_SHINGLE_TABLE_SCHEMA = (
    "doc_id long, original_id long, n_copies long, n_shingles long, shared array<long>"
)


def build_shingle_table(
    docs: DataFrame, words: int, percent: int, block_bytes: int
) -> DataFrame:
    """Materialize each input row's distinct shingle count and exact-duplicate group.

    ``n_copies`` is the number of rows with the same text, and ``original_id`` is their minimum ID.
    ``shared`` lists the hashes of shingles that also occur in another text, rarest first. It is
    populated for only one row per duplicate group, and is empty if shared shingles make up less
    than ``percent`` of the text's shingles.
    """
    blocks = exchange_text_digests(BlockExchange.of(docs, block_bytes)).consult(
        functools.partial(_build_shingle_requests, words),
        {"shingle": "int", "n_texts": "int"},
        _resolve_shingle_requests,
        np.uint8,
    )
    shingles_df = blocks.apply(
        functools.partial(_build_shingle_rows, words, percent), _SHINGLE_TABLE_SCHEMA
    )
    with temporary_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(shingles_df, "shingles")


def _build_incidence(
    texts: TextBatch, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted shingle hashes and COO row and column indices in row-major order."""
    hashes, word_counts = texts.word_hashes()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - words + 1, 1), 0
    )
    offsets = counts_to_offsets(shingle_counts + words - 1)
    padded = np.zeros(offsets[-1] + words, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hashes
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(words):
        window_hashes *= arrays.GOLDEN_RATIO
        window_hashes += padded[i : i + len(window_hashes)]
    shingles = arrays.mix64(window_hashes[concat_ranges(offsets[:-1], shingle_counts)])
    shingles, columns = np.unique(shingles, return_inverse=True)
    packed_coords = np.sort(
        arrays.counts_to_segment_ids(shingle_counts) << 32 | columns
    )
    packed_coords = packed_coords[arrays.find_runs(packed_coords)[0]]
    return shingles, packed_coords >> 32, packed_coords & 0xFFFFFFFF


def _build_shingle_requests(
    words: int, texts: TextBatch, copies: np.ndarray
) -> tuple[np.ndarray, dict]:
    shingles, rows, columns = _build_incidence(texts, words)
    original_doc_columns = columns[
        get_duplicate_groups(texts, copies).is_original[rows]
    ]
    n_texts = np.bincount(original_doc_columns, minlength=len(shingles)).astype(
        np.int32
    )
    return shingles, {"shingle": arrays.low_32_bits(shingles), "n_texts": n_texts}


def _resolve_shingle_requests(shingle: pa.Array, n_texts: pa.Array) -> np.ndarray:
    """Return the bit length of each shingle's document frequency.

    Collisions between the truncated 32-bit hashes can only cause overestimates.
    """
    group_ids = arrays.dense_rank(shingle.to_numpy())
    return np.frexp(np.bincount(group_ids, n_texts.to_numpy()))[1][group_ids]


def _build_shingle_rows(
    words: int, percent: int, texts: TextBatch, copies: np.ndarray, levels: np.ndarray
):
    groups = get_duplicate_groups(texts, copies)
    shingles, rows, columns = _build_incidence(texts, words)
    freq_buckets = levels[columns]
    shingle_counts = np.bincount(rows, minlength=len(texts))
    shared_counts = np.bincount(rows[freq_buckets > 1], minlength=len(texts))
    is_candidate = groups.is_original & (
        100 * shared_counts >= percent * shingle_counts
    )
    entry_indices = np.flatnonzero((freq_buckets > 1) & is_candidate[rows])
    entry_indices = entry_indices[
        np.argsort(
            rows[entry_indices] << 8 | freq_buckets[entry_indices], kind="stable"
        )
    ]
    shared_hashes = shingles[columns[entry_indices]].view(np.int64)
    return {
        "doc_id": texts.ids,
        "original_id": groups.original_ids,
        "n_copies": groups.sizes,
        "n_shingles": shingle_counts,
        "shared": pa.ListArray.from_arrays(
            counts_to_offsets(shared_counts * is_candidate), shared_hashes
        ),
    }
