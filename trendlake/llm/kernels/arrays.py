"""NumPy utilities for ragged arrays, run-length encoding and 64-bit hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Number of elements per block, small enough to fit in the CPU cache.
CACHE_BLOCK_ELEMENTS = 1 << 14

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The two multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# BYTE_MASKS[n] keeps the first n bytes of a little-endian word.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(counts)


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each element."""
    return np.arange(len(counts)).repeat(counts)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    return runs_from_breaks(values[1:] != values[:-1], len(values))


def runs_from_breaks(
    breaks: np.ndarray, n_elements: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths, given a mask of the breaks between adjacent elements."""
    is_boundary = np.ones(n_elements + 1, bool)
    is_boundary[1:-1] = breaks
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit`` each.

    An element that exceeds the limit gets its own slice.
    """
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_binary_array(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.BinaryArray:
    """Wrap bytes in a zero-copy Arrow binary array with the given value lengths."""
    offsets = pa.array(counts_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def get_binary_buffers(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow array, which must not contain nulls."""
    values = pa.chunked_array(values.cast(pa.large_binary())).combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    return mix64(hashes * GOLDEN_RATIO + following)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    hashes = np.empty(len(starts), np.uint64)
    windows = uint64_windows(data)
    word_counts = (lengths + 7) >> 3
    for batch in slices_by_weight(word_counts, CACHE_BLOCK_ELEMENTS):
        counts = word_counts[batch]
        offsets = concat_ranges(0, counts) << 3
        remaining = lengths[batch].repeat(counts) - offsets
        words = (
            windows[starts[batch].repeat(counts) + offsets]
            & BYTE_MASKS[np.minimum(remaining, 8)]
        )
        terms = combine_hashes(remaining.view(np.uint64), mix64(words))
        hashes[batch] = np.add.reduceat(terms, counts_to_offsets(counts)[:-1])
    return hashes


def low_32_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each hash as int32, since Spark has no unsigned types."""
    return hashes.astype(np.uint32).view(np.int32)


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value per group. Group IDs must be contiguous and start at 0."""
    minima = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, values)
    return minima


def dense_rank(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]
