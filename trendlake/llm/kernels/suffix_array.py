"""Suffix array construction by grouping, based on Baier, "Linear-time Suffix Sorting" (CPM 2016).

The *Lyndon prefix* of a suffix extends to the next smaller suffix. Phase one sorts suffixes into
groups with equal Lyndon prefixes. It processes groups in descending order, and each group extends
the prefixes of its members' previous smaller suffixes, which move into new, higher groups. Phase
two processes groups in ascending order and sorts each by the smaller suffixes that follow its
prefixes. No lexicographic renaming or recursion is needed.

Sorting is vectorized across many short texts, called *lanes*. Each step handles one group per
lane, so the number of NumPy calls depends on the longest lane rather than the number of lanes.
"""

from typing import NamedTuple

import numpy as np

from trendlake.llm.kernels.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
    runs_from_breaks,
)


def build_suffix_arrays(data: np.ndarray, lane_lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all lanes, as offsets into ``data``."""
    # Delimit each lane on both sides with a sentinel that sorts before any byte.
    lane_ids = counts_to_segment_ids(np.append(lane_lengths, 0) + 1)
    sentinels = counts_to_offsets(lane_lengths + 1)
    is_byte = np.ones(len(lane_ids), bool)
    is_byte[sentinels] = False
    symbols = lane_ids * 257
    symbols[is_byte] += data.astype(np.int64) + 1

    groups = _SuffixGroups(symbols)
    ties = _group_by_lyndon_prefix(groups, sentinels)
    ranks = groups.start_of
    ranks[sentinels] = 0
    for tie in reversed(ties):
        _order_within_groups(tie, ranks)
    order = np.empty(len(data), np.int64)
    order[(ranks - lane_ids - 1)[is_byte]] = np.arange(len(data))
    return order


class _TiedSuffixes(NamedTuple):
    """Suffixes that share a group and need tie-breaking.

    Each consists of its Lyndon prefix, ``repeats`` more copies of it, and the suffix at ``rests``.
    """

    suffixes: np.ndarray
    repeats: np.ndarray
    rests: np.ndarray


class _SuffixGroups:
    """Ordered partition of the suffixes. Each group is a slot range identified by its start."""

    def __init__(self, symbols: np.ndarray):
        positions = np.arange(len(symbols))
        position_bits = len(symbols).bit_length()
        packed = np.sort(symbols << position_bits | positions)
        self.suffix_in = packed & ((1 << position_bits) - 1)
        starts, sizes = find_runs(packed >> position_bits)
        self.slot_of, self.start_of, self.size_at = np.empty(
            (3, len(symbols)), np.int64
        )
        self.slot_of[self.suffix_in] = positions
        self.start_of[self.suffix_in] = starts.repeat(sizes)
        self.size_at[starts] = sizes

    def promote(self, suffixes: np.ndarray, extension_counts: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their old ones, ordered by extension count."""
        keys = self.start_of[suffixes] * len(self.slot_of) + extension_counts
        order = keys.argsort(kind="stable")
        suffixes = suffixes[order]
        old_starts = self.start_of[suffixes]
        run_starts, counts = find_runs(old_starts)
        self.size_at[old_starts[run_starts]] -= counts
        split_points = old_starts + self.size_at[old_starts]
        slots = split_points + np.arange(len(suffixes)) - run_starts.repeat(counts)

        run_starts, counts = find_runs(keys[order])
        self.start_of[suffixes] = slots[run_starts].repeat(counts)
        self.size_at[slots[run_starts]] = counts

        old_slots = self.slot_of[suffixes]
        displaced = self.suffix_in[slots]
        self._seat(
            displaced[self.start_of[displaced] < split_points],
            old_slots[old_slots < split_points],
        )
        self._seat(suffixes, slots)

    def _seat(self, suffixes: np.ndarray, slots: np.ndarray) -> None:
        self.suffix_in[slots] = suffixes
        self.slot_of[suffixes] = slots


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> list[_TiedSuffixes]:
    """Refine ``groups`` in descending order and return the tied suffixes from each step.

    Unprocessed suffixes form a doubly linked list. When a group is processed, ``prev_ptr`` and
    ``next_ptr`` therefore point to the previous and next suffix in the same or a smaller group.
    """
    prev_ptr, next_ptr = np.arange(len(groups.slot_of)) + np.array([[-1], [1]])
    lane_starts = sentinels[:-1] + 1
    lane_stops = sentinels[1:]
    ties = []
    while (is_active := lane_stops > lane_starts).any():
        lane_starts = lane_starts[is_active]
        lane_stops = lane_stops[is_active]
        starts = groups.start_of[groups.suffix_in[lane_stops - 1]]
        sizes, lane_stops = lane_stops - starts, starts
        members = np.sort(groups.suffix_in[concat_ranges(starts, sizes)])

        # Members with adjacent prefixes share the same previous smaller suffix (their parent).
        previous = prev_ptr[members]
        run_starts, run_lengths = runs_from_breaks(
            previous[1:] != members[:-1], len(members)
        )
        run_ends = run_starts + run_lengths - 1
        parents = previous[run_starts]
        next_smaller = next_ptr[members[run_ends]]
        next_ptr[parents], prev_ptr[next_smaller] = next_smaller, parents
        groups.promote(parents, run_lengths)

        if len(tied := (sizes > 1).repeat(sizes).nonzero()[0]):
            run_ids = run_ends.searchsorted(tied)
            ties.append(
                _TiedSuffixes(
                    members[tied], run_ends[run_ids] - tied, next_smaller[run_ids]
                )
            )
    return ties


def _order_within_groups(tie: _TiedSuffixes, ranks: np.ndarray) -> None:
    """Replace the group starts of tied suffixes with their final ranks, in place.

    Each suffix in ``tie.rests`` belongs to a smaller group, so its rank is already final.
    """
    starts = ranks[tie.suffixes]
    order = np.argsort(
        (starts + tie.repeats) * len(ranks) + ranks[tie.rests], kind="stable"
    )
    run_starts, run_lengths = find_runs(starts)
    ranks[tie.suffixes[order]] = concat_ranges(starts[run_starts], run_lengths)
