"""Detect exact duplicate texts across blocks by exchanging their digests.

Operators that compare documents run this exchange first, so they process each duplicate group
as a single text regardless of its size.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendlake.llm.exchange import BlockExchange
from trendlake.llm.kernels.arrays import min_by_group
from trendlake.llm.texts import TextBatch

_RESPONSE_DTYPE = np.dtype([("original_id", np.int64), ("size", np.int64)])


class DuplicateGroups(NamedTuple):
    """Per document: its group's minimum id and row count, and whether it is the canonical row."""

    original_ids: np.ndarray
    sizes: np.ndarray
    is_original: np.ndarray


def exchange_text_digests(exchange: BlockExchange) -> BlockExchange:
    """Add the first exchange round, whose responses are read by :func:`get_duplicate_groups`."""
    columns = {"digest": "binary", "first_id": "long", "size": "long"}
    return exchange.consult(
        _build_digest_requests, columns, _resolve_digest_requests, _RESPONSE_DTYPE
    )


def get_duplicate_groups(texts: TextBatch, responses: np.ndarray) -> DuplicateGroups:
    _, first_indices, group_ids, _ = _distinct_digests(texts)
    original_ids = responses["original_id"][group_ids]
    is_original = (original_ids == texts.ids) & (
        first_indices[group_ids] == np.arange(len(texts))
    )
    return DuplicateGroups(original_ids, responses["size"][group_ids], is_original)


def _distinct_digests(texts: TextBatch) -> tuple[np.ndarray, ...]:
    digests = np.frombuffer(
        b"".join(hashlib.sha256(text).digest() for text in texts), "V32"
    )
    return np.unique(
        digests, return_index=True, return_inverse=True, return_counts=True
    )


def _build_digest_requests(texts: TextBatch) -> tuple[np.ndarray, dict]:
    digests, first_indices, _, sizes = _distinct_digests(texts)
    keys = digests.view(">u8")[::4].astype(np.uint64)
    digests = pa.array(digests.tolist(), pa.binary())
    return keys, {
        "digest": digests,
        "first_id": texts.ids[first_indices],
        "size": sizes,
    }


def _resolve_digest_requests(
    digest: pa.Array, first_id: pa.Array, size: pa.Array
) -> np.ndarray:
    group_ids = digest.dictionary_encode().indices.to_numpy()
    responses = np.empty(len(group_ids), _RESPONSE_DTYPE)
    responses["original_id"] = min_by_group(group_ids, first_id.to_numpy())[group_ids]
    responses["size"] = np.bincount(group_ids, size.to_numpy())[group_ids]
    return responses
