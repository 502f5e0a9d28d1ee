"""Convert texts to model inputs: overlapping token windows and per-word features.

A word is a lowercased sequence of letters, marks and digits. Its features are the word itself and
its byte n-grams, which let the model generalise to unseen inflections.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from trendlake.llm.kernels import arrays
from trendlake.llm.kernels.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from trendlake.llm.texts import TextBatch

NGRAM_SIZES = (4, 5, 6, 7, 8)

_SPACE = ord(" ")
_FILTER_BITS = 20


class WordFeatures(NamedTuple):
    """(word ID, feature) pairs stored as parallel arrays."""

    words: np.ndarray
    features: np.ndarray

    def in_eighths(self) -> Iterator[Self]:
        """Split the pairs into 8 buckets by feature hash prefix to limit memory use when counting."""
        bucket_ids = (self.features >> 61).astype(np.uint8)
        return (
            WordFeatures(*(column[bucket_ids == bucket] for column in self))
            for bucket in range(8)
        )


class TokenizedTexts:
    """A batch of texts split into words. ``tokens`` holds the word ID of each occurrence."""

    def __init__(self, texts: TextBatch):
        normalised = texts.folded()
        starts, lengths, self.counts = normalised.spans_of(normalised.data != _SPACE)
        hashes = arrays.hash_spans(normalised.data, starts, lengths)
        self.hashes, self.tokens = np.unique(hashes, return_inverse=True)
        word_to_token = np.empty(len(self.hashes), np.intp)
        word_to_token[self.tokens] = np.arange(len(self.tokens))
        self._lengths = lengths[word_to_token]
        self._offsets = counts_to_offsets(self._lengths + 1)
        self._spellings = np.full(self._offsets[-1] + 1, _SPACE, np.uint8)
        word_bytes = normalised.data[
            concat_ranges(starts[word_to_token], self._lengths)
        ]
        self._spellings[concat_ranges(self._offsets[:-1] + 1, self._lengths)] = (
            word_bytes
        )

    def __len__(self) -> int:
        return len(self.hashes)

    def whole(self) -> Iterator[WordFeatures]:
        yield WordFeatures(np.arange(len(self)), self.hashes)

    def grams(self) -> Iterator[WordFeatures]:
        """Yield the hashed byte n-grams of each size, padding words with a space on both sides."""
        byte_windows = arrays.uint64_windows(self._spellings)[:-2]
        word_ids = np.arange(len(self), dtype=np.int32).repeat(self._lengths + 1)
        remaining_bytes = (self._offsets[1:] + 1).astype(np.int32)[word_ids]
        remaining_bytes -= np.arange(len(word_ids), dtype=np.int32)
        for size in NGRAM_SIZES:
            hashes = byte_windows[remaining_bytes >= size]
            hashes &= arrays.BYTE_MASKS[size]
            hashes *= arrays.GOLDEN_RATIO
            yield WordFeatures(word_ids[remaining_bytes >= size], hashes)

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of word IDs, padded with -1, and the window count per text."""
        counts = np.where(
            self.counts > 0, 1 - np.minimum(size - self.counts, 0) // stride, 0
        )
        offsets = counts_to_offsets(self.counts)
        text_ids = counts_to_segment_ids(counts)
        positions = (offsets[text_ids] + stride * concat_ranges(0, counts))[
            :, None
        ] + np.arange(size)
        positions[positions >= offsets[text_ids + 1, None]] = -1
        return np.append(self.tokens, -1).astype(np.int32)[positions], counts


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the features that have an embedding, sorted in ascending order."""

    hashes: np.ndarray

    @classmethod
    def choose(
        cls, groups: Iterator[WordFeatures], doc_freqs: np.ndarray, size: int
    ) -> tuple[Self, np.ndarray]:
        """Select the most discriminative features and return them with their scores for label 1.

        ``doc_freqs`` holds each word's document frequency per label. The score is the log-odds
        ratio, shrunk toward zero by three standard errors.
        """
        totals = doc_freqs.sum(axis=1, keepdims=True) + 1
        hashes, scores = [], []
        for word_ids, features in (
            bucket for group in groups for bucket in group.in_eighths()
        ):
            unique_features, inverse = np.unique(features, return_inverse=True)
            counts = (
                np.stack([np.bincount(inverse, row[word_ids]) for row in doc_freqs])
                + 0.5
            )
            log_odds = np.diff(np.log(counts / totals), axis=0)[0]
            shrunk_magnitude = np.maximum(
                np.abs(log_odds) - 3 * np.sqrt((1 / (counts + 1)).sum(axis=0)), 0
            )
            significant = np.flatnonzero(
                (shrunk_magnitude > 0) & (counts.sum(axis=0) >= 4)
            )
            hashes.append(unique_features[significant])
            scores.append(np.copysign(shrunk_magnitude, log_odds)[significant])
        hashes = np.concatenate(hashes)
        scores = np.concatenate(scores)
        top_indices = np.argsort(-np.abs(scores), kind="stable")[:size]
        top_indices = top_indices[np.argsort(hashes[top_indices])]
        return cls(hashes[top_indices]), scores[top_indices]

    def known(self, groups: Iterator[WordFeatures]) -> WordFeatures:
        """Return (word ID, vocabulary index) pairs for in-vocabulary features, sorted by word ID."""
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self.hashes >> 64 - _FILTER_BITS] = True
        pairs = []
        for word_ids, features in groups:
            candidates = np.flatnonzero(
                prefix_filter[(features >> 64 - _FILTER_BITS).view(np.int64)]
            )
            feature_ids = np.minimum(
                self.hashes.searchsorted(features[candidates]), len(self.hashes) - 1
            )
            is_known = self.hashes[feature_ids] == features[candidates]
            pairs.append(
                (word_ids[candidates].astype(np.int64) << 32 | feature_ids)[is_known]
            )
        pairs = np.sort(np.concatenate(pairs))
        return WordFeatures(pairs >> 32, pairs & 0xFFFFFFFF)
