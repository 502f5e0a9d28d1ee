"""Deduplicate substrings across documents using suffix arrays.

A corpus-wide suffix array is too large for one task, so the corpus is partitioned by content in a
way that preserves every match. After excluding exact duplicates, there are two exchanges between
blocks and shards:

1. Blocks send their window anchors (see ``kernels.pieces``). A window with a unique anchor cannot
   be a duplicate, so most text needs no further shuffle.
2. Blocks send the pieces for the remaining anchors. Each shard builds suffix arrays over them (see
   ``kernels.suffix_array``) to find the earliest document containing each window.

A hot anchor with many distinct pieces, such as one at the boundary of a common line, would skew
its shard. Its windows are instead partitioned individually by their own hashes. Hashes are used
only for routing; windows are compared byte for byte.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trendlake.llm.copies import exchange_text_digests, get_duplicate_groups
from trendlake.llm.exchange import BlockExchange
from trendlake.llm.kernels.arrays import (
    to_binary_array,
    min_by_group,
    low_32_bits,
    dense_rank,
    counts_to_offsets,
    hash_spans,
)
from trendlake.llm.kernels.pieces import MAX_WINDOWS, Pieces, find_duplicate_windows
from trendlake.llm.texts import BATCH_BYTES, TextBatch

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"

_ALONE, _SHARED, _CROWDED = range(3)
# Each piece sets one bit in its anchor's 32-bit bitmap. This popcount implies ~50 distinct pieces.
_HOT_ANCHOR_THRESHOLD = 26


def deduplicate_substrings(
    docs: DataFrame, width: int = 50, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every ``width``-byte substring that also occurs under a smaller ``doc_id``.

    Substrings are matched against the original input and never cross document boundaries. Returns
    one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte
    offsets, and the remaining bytes in ``kept``. That column is binary because a removal may
    split a multi-byte character.

    Null text is treated as empty, and text shorter than ``width`` is unchanged. Duplicates within
    a document or between rows with the same ID are preserved.
    """
    if width < 1:
        raise ValueError("width must be at least 1.")
    blocks = exchange_text_digests(BlockExchange.of(docs, block_bytes))
    blocks = blocks.consult(
        functools.partial(_build_anchor_requests, width),
        {"anchor": "int", "marks": "int", "in_several": "boolean"},
        _resolve_anchor_requests,
        np.uint8,
    )
    blocks = blocks.consult(
        lambda *args: _Candidates(width, *args).questions(),
        {"key": "int", "owner": "long", "piece": "binary"},
        functools.partial(_resolve_piece_requests, width),
        np.uint32,
    )
    return blocks.apply(
        functools.partial(_remove_duplicate_spans, width), _RESULT_SCHEMA
    )


def _build_anchor_requests(
    width: int, texts: TextBatch, copies: np.ndarray
) -> tuple[np.ndarray, dict]:
    pieces = Pieces.cut(
        texts.data,
        texts.offsets,
        get_duplicate_groups(texts, copies).is_original,
        width,
    )
    anchors, group_ids = np.unique(pieces.anchors, return_inverse=True)
    hashes = hash_spans(texts.data, pieces.starts, pieces.windows + width - 1)
    bitmaps = np.zeros(len(anchors), np.uint64)
    in_multiple_docs = np.zeros(len(anchors), bool)
    np.bitwise_or.at(bitmaps, group_ids, 1 << (hashes & 31))
    in_multiple_docs[
        group_ids[pieces.rows > min_by_group(group_ids, pieces.rows)[group_ids]]
    ] = True
    requests = {
        "anchor": low_32_bits(anchors),
        "marks": low_32_bits(bitmaps),
        "in_several": in_multiple_docs,
    }
    return anchors, requests


def _resolve_anchor_requests(
    anchor: pa.Array, marks: pa.Array, in_several: pa.Array
) -> np.ndarray:
    group_ids = dense_rank(anchor.to_numpy())
    is_shared = (
        np.bincount(group_ids, 1 + in_several.to_numpy(zero_copy_only=False)) > 1
    )
    bitmaps = np.zeros(len(is_shared), np.uint32)
    np.bitwise_or.at(bitmaps, group_ids, marks.to_numpy().view(np.uint32))
    is_hot = np.bitwise_count(bitmaps) >= _HOT_ANCHOR_THRESHOLD
    return np.select([~is_shared, is_hot], [_ALONE, _CROWDED], _SHARED)[group_ids]


class _Candidates:
    """A block's candidate duplicate pieces, and the distinct subset it sends to the shards."""

    def __init__(
        self, width: int, texts: TextBatch, copies: np.ndarray, standings: np.ndarray
    ):
        self.copies = get_duplicate_groups(texts, copies)
        pieces = Pieces.cut(texts.data, texts.offsets, self.copies.is_original, width)
        anchor_status = standings[dense_rank(pieces.anchors)]
        hot_windows = pieces.where(anchor_status == _CROWDED).split(1)
        window_hashes = hash_spans(
            texts.data, hot_windows.starts, hot_windows.windows + width - 1
        )
        field_pairs = zip(
            pieces.where(anchor_status == _SHARED),
            hot_windows._replace(anchors=window_hashes),
        )
        self.pieces = Pieces(*map(np.concatenate, field_pairs))
        self.contents, self.which = self.pieces.distinct(texts.data, width)
        self.doc_ids = texts.ids[self.pieces.rows]
        self.owners = min_by_group(self.which, self.doc_ids)
        self.keys = min_by_group(self.which, self.pieces.anchors)
        self.order = np.argsort(self.keys, kind="stable")

    def questions(self) -> tuple[np.ndarray, dict]:
        keys = self.keys[self.order]
        pieces = self.contents.take(self.order)
        return keys, {
            "key": low_32_bits(keys),
            "owner": self.owners[self.order],
            "piece": pieces,
        }

    def repeated_windows(self, responses: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows that occur in an earlier document in any block."""
        masks = np.empty_like(responses)
        masks[self.order] = responses
        is_duplicate = self.doc_ids > self.owners[self.which]
        masks = np.where(
            is_duplicate, (1 << self.pieces.windows) - 1, masks[self.which]
        ).astype("<u4")
        bits = (
            np.unpackbits(masks.view(np.uint8), bitorder="little")
            .view(bool)
            .nonzero()[0]
        )
        return self.pieces.starts[bits // MAX_WINDOWS] + bits % MAX_WINDOWS


def _resolve_piece_requests(
    width: int, key: pa.Array, owner: pa.Array, piece: pa.Array
) -> np.ndarray:
    keys = dense_rank(key.to_numpy())
    has_shared_key = np.bincount(keys)[keys] > 1
    masks = np.zeros(len(keys), np.uint32)
    if has_shared_key.any():
        pieces = piece.filter(has_shared_key)
        doc_ids = owner.to_numpy()[has_shared_key]
        encoded = pieces.dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        min_doc_ids = min_by_group(group_ids, doc_ids)
        keys = min_by_group(group_ids, keys[has_shared_key])
        duplicate_masks = find_duplicate_windows(
            encoded.dictionary, keys, min_doc_ids, width
        )[group_ids]
        window_counts = pc.binary_length(pieces).to_numpy().astype(np.int64) - width + 1
        masks[has_shared_key] = np.where(
            doc_ids > min_doc_ids[group_ids], (1 << window_counts) - 1, duplicate_masks
        )
    return masks


def _remove_duplicate_spans(
    width: int,
    texts: TextBatch,
    copies: np.ndarray,
    standings: np.ndarray,
    masks: np.ndarray,
) -> dict:
    candidates = _Candidates(width, texts, copies, standings)
    is_removed = np.zeros(len(texts.data), bool)
    covered_bytes = 1
    is_removed[candidates.repeated_windows(masks)] = True
    while step := min(covered_bytes, width - covered_bytes):
        is_removed[step:] |= is_removed[:-step].copy()
        covered_bytes += step
    is_duplicate_doc = (candidates.copies.original_ids < texts.ids) & (
        texts.lengths >= width
    )
    is_removed |= is_duplicate_doc.repeat(texts.lengths)

    starts, lengths, counts = texts.spans_of(is_removed)
    span_offsets = counts_to_offsets(counts)
    output_offsets = texts.offsets - counts_to_offsets(lengths)[span_offsets]
    starts -= texts.offsets[:-1].repeat(counts)
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "stop"])
    return {
        "doc_id": texts.ids,
        "n_bytes": texts.lengths,
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": to_binary_array(texts.data[~is_removed], np.diff(output_offsets)),
    }
