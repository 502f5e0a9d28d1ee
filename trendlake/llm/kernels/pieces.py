"""Split texts into short overlapping pieces so that identical windows get the same key.

The *anchor* of a byte window is its minimizer: the minimum hash of its half-length substrings.
It depends only on the window's content. A *piece* spans consecutive windows with the same
anchor. See Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison"
(Bioinformatics 2004).
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trendlake.llm.kernels import arrays
from trendlake.llm.kernels.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    slices_by_weight,
    concat_ranges,
    runs_from_breaks,
)
from trendlake.llm.kernels.suffix_array import build_suffix_arrays

MAX_WINDOWS = 32

_LANE_BYTES = 128
_SORT_BATCH_SIZE = 1 << 19


class Pieces(NamedTuple):
    """Parallel arrays of each piece's source row, start offset, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, row_mask: np.ndarray, width: int
    ) -> Self:
        """Split the texts selected by ``row_mask`` so that each window is in exactly one piece."""
        anchors = _window_anchors(data, width)
        stops = offsets[:-1] + np.maximum(np.diff(offsets) - width + 1, 0) * row_mask
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets] = is_boundary[stops] = True
        boundaries = is_boundary.nonzero()[0]
        starts = boundaries[:-1]
        rows = counts_to_segment_ids(np.diff(boundaries.searchsorted(offsets)))
        pieces = cls(rows, starts, np.diff(boundaries), arrays.mix64(anchors[starts]))
        return pieces.where(starts < stops[rows]).split(MAX_WINDOWS)

    def where(self, mask: np.ndarray) -> Self:
        return Pieces(*(column[mask] for column in self))

    def split(self, max_windows: np.ndarray | int) -> Self:
        """Split the pieces so that each has at most ``max_windows`` windows."""
        limits = np.broadcast_to(max_windows, len(self.rows))
        n_parts = (self.windows + limits - 1) // limits
        rows, starts, windows, anchors, limits = (
            column.repeat(n_parts) for column in (*self, limits)
        )
        offsets = concat_ranges(0, n_parts) * limits
        return Pieces(
            rows, starts + offsets, np.minimum(windows - offsets, limits), anchors
        )

    def distinct(self, data: np.ndarray, width: int) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the pieces, returning the distinct values and each piece's index."""
        lengths = self.windows + width - 1
        chunks = [
            arrays.to_binary_array(
                data[concat_ranges(self.starts[batch], lengths[batch])], lengths[batch]
            )
            for batch in slices_by_weight(lengths, arrays.CACHE_BLOCK_ELEMENTS * 4)
        ]
        if not chunks:
            return pa.array([], pa.binary()), np.empty(0, np.int32)
        encoded = pa.chunked_array(chunks).dictionary_encode()
        indices = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
        return encoded.chunks[-1].dictionary, indices


def find_duplicate_windows(
    pieces: pa.Array, keys: np.ndarray, owner_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a bitmask per piece of the windows also found in a piece with a lower owner ID.

    Identical windows must have the same key. Pieces with the same key are suffix-sorted together
    in one lane, and lanes of similar length are batched together.
    """
    lengths = np.diff(arrays.get_binary_buffers(pieces)[1])
    buckets = arrays.dense_rank(keys)
    order = np.lexsort((buckets, np.bincount(buckets, lengths)[buckets]))
    starts, _ = arrays.find_runs(buckets[order])
    starts = starts[
        arrays.find_runs(counts_to_offsets(lengths[order])[starts] // _LANE_BYTES)[0]
    ]
    lane_lengths = np.add.reduceat(lengths[order], starts)
    boundaries = np.append(starts, len(order))
    masks = np.zeros(len(pieces), np.uint32)
    for batch in slices_by_weight(lane_lengths, _SORT_BATCH_SIZE):
        indices = order[boundaries[batch.start] : boundaries[batch.stop]]
        masks[indices] = _scan_lanes(
            pieces.take(indices), lane_lengths[batch], owner_ids[indices], width
        )
    return masks


def _scan_lanes(
    pieces: pa.Array, lane_lengths: np.ndarray, owner_ids: np.ndarray, width: int
) -> np.ndarray:
    """Compute the duplicate-window bitmasks for a batch of lanes.

    Identical windows are adjacent in suffix order, so each run yields their minimum owner ID.
    """
    data, offsets = arrays.get_binary_buffers(pieces)
    window_counts = np.diff(offsets) - width + 1
    piece_by_offset = np.full(len(data), -1, np.int32)
    piece_by_offset[concat_ranges(offsets[:-1], window_counts)] = counts_to_segment_ids(
        window_counts
    )

    suffixes = build_suffix_arrays(data, lane_lengths)
    starts = suffixes[piece_by_offset[suffixes] >= 0]
    content = sliding_window_view(data, width)[starts].view(f"S{width}").ravel()
    run_starts, run_lengths = runs_from_breaks(content[1:] != content[:-1], len(starts))
    piece_ids = piece_by_offset[starts]
    is_duplicate = owner_ids[piece_ids] > np.minimum.reduceat(
        owner_ids[piece_ids], run_starts
    ).repeat(run_lengths)
    bits = 1 << (starts - offsets[piece_ids])[is_duplicate]
    return np.bincount(piece_ids[is_duplicate], bits, len(pieces))


def _window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's minimizer. Values are undefined for windows that run past the end."""
    gram_size = max(width // 2 // 8 * 8, min(width, 8))
    all_words = arrays.uint64_windows(np.pad(data, (0, width)))
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), arrays.CACHE_BLOCK_ELEMENTS):
        count = min(arrays.CACHE_BLOCK_ELEMENTS, len(data) - start)
        words = (
            all_words[start : start + count + width]
            & arrays.BYTE_MASKS[min(gram_size, 8)]
        )
        hashes = np.zeros(count + width - gram_size, np.uint64)
        for offset in range(0, gram_size, 8):
            hashes ^= (hashes >> 32) ^ words[offset : offset + len(hashes)]
            hashes *= arrays.GOLDEN_RATIO
        span = 1
        while step := min(span, len(hashes) - count):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        anchors[start : start + count] = hashes
    return anchors
