"""Approximate passage matching by edit distance, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of ``m`` characters that matches with ``k`` edits shares at least
``m + 1 - q * (k + 1)`` q-grams with the match, all on ``k + 1`` adjacent diagonals, so the filter
has no false negatives. See Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All
ε-Matches over a Given Length" (2006). Characters are code points, and 0 matches nothing.

Passages are the sliding windows of an item. Each item's q-grams are indexed once, and a hit
counts toward every passage that contains it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trendlake.llm.kernels.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    slices_by_weight,
    concat_ranges,
    runs_from_breaks,
)

_CHUNK_CHARS = 1 << 17
_MAX_HITS = 1 << 21
_CANDIDATES_PER_BATCH = 1 << 15
_BANDS_PER_BATCH = 1 << 11
_HASH_FACTOR = np.uint32(0x9E3779B1)


class PassageIndex:
    """Inverted q-gram index over ``items``, with per-item passage ``lengths`` and ``max_edits``.

    A passage is identified by its start offset in ``chars``. ``owners`` maps offsets to items.
    """

    def __init__(
        self, items: Sequence[np.ndarray], lengths: np.ndarray, max_edits: np.ndarray
    ):
        item_lengths = np.array([len(item) for item in items])
        self.lengths, self.budgets = lengths, max_edits
        self.longest = int(lengths.max())
        self.most_edits = int(max_edits.max())
        self.item_starts = counts_to_offsets(item_lengths)[:-1]
        self.passage_counts = item_lengths - lengths + 1
        # A random hit counts toward many overlapping passages, so reduce q to require more hits.
        self.q = max(
            int((lengths // (max_edits + 1 + (self.passage_counts > 1))).min()), 1
        )
        self.needed = lengths + 1 - self.q * (max_edits + 1)
        # A band spans two adjacent bins of diagonals, so every alignment fits within some band.
        self.bin_bits = self.most_edits.bit_length()
        self.chars = np.concatenate([*items, np.zeros(self.longest, np.uint32)])
        self.owners = counts_to_segment_ids(item_lengths).astype(np.int32)

        positions = concat_ranges(self.item_starts, item_lengths - self.q + 1)
        hashes = _hash_qgrams(self.chars, self.q)[positions]
        slot_bits = min(len(hashes).bit_length() + 3, 24)
        self.slot_shift = 32 - slot_bits
        self.places = positions[np.argsort(hashes)].astype(np.int32)
        slot_sizes = np.bincount(hashes >> self.slot_shift, minlength=1 << slot_bits)
        self.slot_used = slot_sizes > 0
        self.slot_offsets = counts_to_offsets(slot_sizes).astype(np.int32)

    def matches(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of matches as (passage, inclusive end position, edit distance) rows."""
        overlap = self.longest + self.most_edits
        chunks = [(start, _CHUNK_CHARS) for start in range(0, len(text), _CHUNK_CHARS)]
        while chunks:
            start, length = chunks.pop()
            chunk = text[start : start + length + overlap]
            text_positions, posting_starts, counts = self._look_up(chunk)
            if counts.sum() > _MAX_HITS and length > overlap:
                chunks += [
                    (start, length // 2),
                    (start + length // 2, length - length // 2),
                ]
                continue
            postings = self.places[concat_ranges(posting_starts, counts)]
            for passages, bands in self._full_bands(
                postings, text_positions.repeat(counts) - postings
            ):
                candidates = np.flatnonzero(self._overlap_fits(chunk, passages, bands))
                for batch_start in range(0, len(candidates), _BANDS_PER_BATCH):
                    batch = candidates[batch_start : batch_start + _BANDS_PER_BATCH]
                    yield self._align(chunk, passages[batch], bands[batch]) + (
                        0,
                        start,
                        0,
                    )

    def _look_up(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of possible q-gram hits and their posting list starts and sizes."""
        slots = _hash_qgrams(text, self.q) >> self.slot_shift
        positions = np.flatnonzero(self.slot_used.take(slots))
        slots = slots[positions].astype(np.intp)
        posting_starts = self.slot_offsets[slots]
        return positions, posting_starts, self.slot_offsets[slots + 1] - posting_starts

    def _full_bands(
        self, positions: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of passages and bands that meet the q-gram lemma's hit threshold.

        Each band is identified by its first diagonal.
        """
        min_diagonal = -len(self.chars) - (1 << self.bin_bits)
        hits = (diagonals - min_diagonal) >> self.bin_bits << 32 | positions
        hits = np.sort(np.concatenate([hits, hits - (1 << 32)]))
        items = self.owners[hits & 0xFFFFFFFF]
        last_idx = np.arange(len(hits)) + self.needed[items] - 1
        is_close = hits.take(last_idx, mode="clip") - hits < self.longest
        first_idx = np.flatnonzero(is_close & (last_idx < len(hits)))
        items = items[first_idx]
        band_keys = hits[first_idx] >> 32 << 32

        # For each hit, select the passages in which it is the first hit and enough others follow.
        earliest = hits[last_idx[first_idx]] + self.q - self.lengths[items]
        earliest = np.maximum(
            earliest, np.where(first_idx > 0, hits[first_idx - 1] + 1, 0)
        )
        item_starts = self.item_starts[items]
        starts = np.maximum(earliest - band_keys, item_starts)
        stops = np.minimum(
            hits[first_idx] - band_keys + 1, item_starts + self.passage_counts[items]
        )
        counts = np.maximum(stops - starts, 0)
        bands = (band_keys >> 32 << self.bin_bits) + min_diagonal
        for batch in slices_by_weight(counts, _CANDIDATES_PER_BATCH):
            if counts[batch].any():
                yield concat_ranges(starts[batch], counts[batch]), bands[batch].repeat(
                    counts[batch]
                )

    def _overlap_fits(
        self, text: np.ndarray, passages: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Check whether the substring shared by adjacent passages is within the edit limit.

        A substring needs no more edits than the full passage, so one alignment can prune them all.
        """
        items = self.owners[passages]
        group_keys = np.stack([bands, items, passages // (self.longest // 3 + 1)])
        run_starts, run_lengths = runs_from_breaks(
            np.diff(group_keys).any(axis=0), len(passages)
        )
        items = items[run_starts]
        starts = passages[run_starts + run_lengths - 1]
        lengths = passages[run_starts] + self.lengths[items] - starts
        edits = self._edits(text, starts, lengths, bands[run_starts])
        return (edits.min(axis=0) <= self.budgets[items]).repeat(run_lengths)

    def _align(
        self, text: np.ndarray, passages: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Run a banded semi-global alignment of each passage against the text."""
        items = self.owners[passages]
        lengths = self.lengths[items]
        edits = self._edits(text, passages, lengths, bands)
        # Adjacent end positions belong to the same match, so keep only the local minimum.
        is_match = edits <= self.budgets[items]
        is_match[1:] &= edits[1:] < edits[:-1]
        is_match[:-1] &= edits[:-1] <= edits[1:]
        diagonal, band = np.nonzero(is_match)
        ends = (passages + bands + lengths - 1)[band] + diagonal
        return np.column_stack([passages[band], ends, edits[diagonal, band]])

    def _edits(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        bands: np.ndarray,
    ) -> np.ndarray:
        """Compute banded edit distances, indexed by (end diagonal, substring of ``chars``)."""
        width = 2 << self.bin_bits
        span = self.longest + width
        regions = sliding_window_view(np.pad(text, span), span)[
            starts + bands + span
        ].T.copy()
        chars = sliding_window_view(self.chars, self.longest)[starts].T.copy()
        costs = np.zeros((width, len(starts)), np.min_scalar_type(span))
        edits = costs.copy()
        last_rows = set((lengths - 1).tolist())
        for row in range(lengths.max()):
            deletion_costs = costs[1:] + 1
            costs += regions[row : row + width] != chars[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for bit in range(self.bin_bits):
                n_inserts = 1 << bit
                np.minimum(
                    costs[n_inserts:],
                    costs[:-n_inserts] + n_inserts,
                    out=costs[n_inserts:],
                )
            if row in last_rows:
                finished = np.flatnonzero(lengths == row + 1)
                edits[:, finished] = costs[:, finished]
        return edits


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(chars) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= _HASH_FACTOR
    return hashes
