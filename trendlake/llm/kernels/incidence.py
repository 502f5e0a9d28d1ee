"""Sparse binary document-by-hash matrices, their products, and connected components."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from trendlake.llm.kernels.arrays import (
    dense_rank,
    counts_to_offsets,
    counts_to_segment_ids,
    slices_by_weight,
    concat_ranges,
)

# Use dense multiplication for columns that contribute to more than 1/N of the output cells.
_DENSE_THRESHOLD_DIVISOR = 256
_DENSE_COLUMNS = 4096
_PAIRS_PER_BATCH = 1 << 21


class IncidenceMatrix(NamedTuple):
    """Sparse binary matrix with ``height`` rows, stored in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, column_lists: pa.ChunkedArray) -> Self:
        """Build a matrix from each row's list of distinct columns."""
        column_lists = column_lists.combine_chunks()
        rows = counts_to_segment_ids(column_lists.value_lengths().to_numpy())
        return cls(len(column_lists), rows, column_lists.flatten().to_numpy())

    def where(self, mask: np.ndarray) -> Self:
        return IncidenceMatrix(self.height, self.rows[mask], self.columns[mask])


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows."""
    columns = dense_rank(np.concatenate([left.columns, right.columns]))
    left = left._replace(columns=columns[: len(left.rows)])
    right = right._replace(columns=columns[len(left.rows) :])
    width = columns.max(initial=0) + 1
    pair_counts = np.bincount(left.columns, minlength=width) * np.bincount(
        right.columns, minlength=width
    )
    is_dense = pair_counts * _DENSE_THRESHOLD_DIVISOR > left.height * right.height
    product = _dense_product(left, right, is_dense)
    if (is_sparse := (pair_counts > 0) & ~is_dense).any():
        product += _sparse_product(left.where(is_sparse[left.columns]), right, width)
    return product


def least_linked(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node ID in its connected component."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _dense_product(
    left: IncidenceMatrix, right: IncidenceMatrix, is_dense: np.ndarray
) -> np.ndarray:
    product = np.zeros((left.height, right.height), np.int64)
    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = int(is_dense.sum())

    def to_dense_block(matrix: IncidenceMatrix, start: int, stop: int) -> np.ndarray:
        col_idx = dense_indices[matrix.columns]
        in_block = (col_idx >= start) & (col_idx < stop)
        dense = np.zeros((matrix.height, stop - start), np.float32)
        dense[matrix.rows[in_block], col_idx[in_block] - start] = 1
        return dense

    for start in range(0, n_dense, _DENSE_COLUMNS):
        stop = min(start + _DENSE_COLUMNS, n_dense)
        product += (
            to_dense_block(left, start, stop) @ to_dense_block(right, start, stop).T
        ).astype(np.int64)
    return product


def _sparse_product(
    left: IncidenceMatrix, right: IncidenceMatrix, width: int
) -> np.ndarray:
    postings = right.rows[np.argsort(right.columns)]
    sizes = np.bincount(right.columns, minlength=width)
    starts = counts_to_offsets(sizes)[left.columns]
    counts = sizes[left.columns]
    product = np.zeros(left.height * right.height, np.int64)
    for batch in slices_by_weight(counts, _PAIRS_PER_BATCH):
        right_rows = postings[concat_ranges(starts[batch], counts[batch])]
        flat_indices = (
            left.rows[batch].repeat(counts[batch]) * right.height + right_rows
        )
        product += np.bincount(flat_indices, minlength=len(product))
    return product.reshape(left.height, right.height)
