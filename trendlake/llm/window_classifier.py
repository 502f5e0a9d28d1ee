"""A classifier of whole texts that reads them in overlapping windows.

Each word enters as its own embedding, next to the maximum over the embeddings of its character
n-grams. A bidirectional GRU with attention pooling scores each window, and a last layer weighs a
text's few worst windows. Labels belong to whole texts, so training alternates between finding each
text's worst window and learning from those. Every window of a clean text is a clean example too.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from trendlake.llm.kernels import gru
from trendlake.llm.kernels.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
)
from trendlake.llm.texts import TextBatch
from trendlake.llm.word_inputs import WordFeatures, Vocabulary, TokenizedTexts

_CHANNELS = {
    "word_embeddings": TokenizedTexts.whole,
    "character_embeddings": TokenizedTexts.grams,
}
_WINDOW_BATCH_SIZE = 512
_TOP_K_WINDOWS = 4
# Training allows for this share of wrong labels, and so doesn't learn them by heart.
_LABEL_NOISE = 0.05
# Embeddings start from evidence over the whole sample, so they move more slowly than the rest.
_EMBEDDING_LR_SCALE = 0.2


@dataclass(frozen=True)
class ClassifierConfig:
    """The network's shape and its course of training."""

    window_words: int = 32
    stride_words: int = 24
    embedding_size: int = 6
    hidden_size: int = 12
    features_per_channel: int = 4096
    passes: int = 3
    steps_per_pass: int = 120
    windows_per_step: int = 96
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class WindowClassifier:
    """Vocabularies and weights, whose size the ``design`` fixes whatever the corpus is."""

    design: ClassifierConfig
    vocabularies: dict[str, Vocabulary]
    weights: gru.Weights
    last_layer: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: TextBatch,
        labels: np.ndarray,
        design: ClassifierConfig = ClassifierConfig(),
    ) -> Self:
        """Learn from texts with labels 0 and 1. If only one occurs, all texts are given that."""
        rng = np.random.default_rng(design.seed)
        words = TokenizedTexts(texts)
        model = cls._untrained(words, labels, design, rng)
        windows, counts = words.windows(design.window_words, design.stride_words)
        labels = labels[counts > 0]
        counts = counts[counts > 0]
        if labels.all() or not labels.any():
            model.last_layer[-1] = 10 if labels.any() else -10
            return model

        features = model._features(words)
        embeddings = gru.Adam({name: model.weights[name] for name in _CHANNELS})
        network = gru.Adam(
            {k: values for k, values in model.weights.items() if k not in _CHANNELS}
        )
        clean = np.flatnonzero(labels.repeat(counts) == 0)
        share = design.windows_per_step // 3
        targets = np.repeat(np.float32([1, 0, 0]), share)
        rates = np.linspace(
            design.learning_rate, 0, design.passes * design.steps_per_pass
        )
        for number, rates_of_pass in enumerate(np.split(rates, design.passes)):
            vectors = model._vectors(features, len(words))
            if number:
                suspicion = model._logits(vectors, windows)
            else:
                suspicion = (
                    vectors[:, :: design.embedding_size]
                    .max(axis=1)[windows]
                    .max(axis=1)
                )
            worst = np.lexsort((suspicion, counts_to_segment_ids(counts)))[
                counts_to_offsets(counts)[1:] - 1
            ]
            pools = worst[labels == 1], worst[labels == 0], clean
            for rate in rates_of_pass:
                batch = windows[
                    np.concatenate([rng.choice(pool, share) for pool in pools])
                ]
                gradients = model._gradients(features, batch, targets, rng)
                network.step(gradients, rate)
                embeddings.step(gradients, rate * _EMBEDDING_LR_SCALE)
        logits = model._logits(model._vectors(features, len(words)), windows)
        return replace(
            model,
            last_layer=_fit_logistic_regression(_top_k_logits(logits, counts), labels),
        )

    def score(self, texts: TextBatch) -> np.ndarray:
        """Each text's probability of label 1, from all its windows; 0 if it has no word."""
        words = TokenizedTexts(texts)
        windows, counts = words.windows(
            self.design.window_words, self.design.stride_words
        )
        logits = self._logits(self._vectors(self._features(words), len(words)), windows)
        scores = np.zeros(len(texts))
        scores[counts > 0] = gru.sigmoid(
            _top_k_logits(logits, counts[counts > 0]) @ self.last_layer
        )
        return scores

    @classmethod
    def _untrained(
        cls,
        words: TokenizedTexts,
        labels: np.ndarray,
        design: ClassifierConfig,
        rng: np.random.Generator,
    ) -> Self:
        """Random weights, except that an embedding's first value is its feature's evidence."""
        pairs = np.sort(counts_to_segment_ids(words.counts) << 32 | words.tokens)
        pairs = pairs[find_runs(pairs)[0]]
        cells = labels[pairs >> 32] * len(words) + (pairs & 0xFFFFFFFF)
        uses = np.bincount(cells, minlength=2 * len(words)).reshape(2, len(words))
        inputs = len(_CHANNELS) * design.embedding_size
        vocabularies = {}
        weights = gru.init_weights(inputs, design.hidden_size, rng)
        for name, channel in _CHANNELS.items():
            chosen, evidence = Vocabulary.choose(
                channel(words), uses, design.features_per_channel
            )
            noise = rng.normal(0, 0.01, (len(evidence), design.embedding_size - 1))
            vocabularies[name] = chosen
            weights[name] = np.column_stack([evidence, noise]).astype(np.float32)
        return cls(design, vocabularies, weights, np.zeros(_TOP_K_WINDOWS + 1))

    def _features(self, words: TokenizedTexts) -> dict[str, WordFeatures]:
        return {
            name: self.vocabularies[name].known(of(words))
            for name, of in _CHANNELS.items()
        }

    def _vectors(
        self, features: dict[str, WordFeatures], word_count: int
    ) -> np.ndarray:
        """The input for each distinct word, and a last row of zeros for the lack of one."""
        vectors = np.zeros(
            (word_count + 1, len(features), self.design.embedding_size), np.float32
        )
        for channel, (name, (words, numbers)) in enumerate(features.items()):
            firsts, _ = find_runs(words)
            pooled = np.maximum.reduceat(self.weights[name][numbers], firsts)
            vectors[words[firsts], channel] = pooled
        return vectors.reshape(word_count + 1, -1)

    def _run(
        self, vectors: np.ndarray, windows: np.ndarray, tape: bool = False
    ) -> gru.ForwardPass:
        return gru.ForwardPass(
            self.weights, vectors.take(windows.T, axis=0).mT, windows.T >= 0, tape
        )

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        parts = np.array_split(windows, len(windows) // _WINDOW_BATCH_SIZE + 1)
        return np.concatenate([self._run(vectors, part).logits for part in parts])

    def _gradients(
        self,
        features: dict[str, WordFeatures],
        windows: np.ndarray,
        targets: np.ndarray,
        rng: np.random.Generator,
    ) -> gru.Weights:
        """The gradient of the mean cross-entropy. A third of the features drop out."""
        used = np.unique(windows[windows >= 0])
        windows = np.where(windows >= 0, used.searchsorted(windows), -1)
        local = {}
        for name, (words, numbers) in features.items():
            firsts = words.searchsorted(used)
            counts = words.searchsorted(used, "right") - firsts
            kept = rng.random(counts.sum()) > 1 / 3
            local[name] = WordFeatures(
                counts_to_segment_ids(counts)[kept],
                numbers[concat_ranges(firsts, counts)][kept],
            )

        vectors = self._vectors(local, len(used))
        result = self._run(vectors, windows, tape=True)
        chances = gru.sigmoid(result.logits)
        labelled = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * chances
        errors = (
            (labelled - targets) * chances * (1 - chances) / (labelled * (1 - labelled))
        )
        gradients, by_inputs = result.gradients(errors / len(targets))
        by_vectors = np.zeros_like(vectors)
        np.add.at(by_vectors, windows.T, by_inputs.mT)
        parts = zip(np.hsplit(vectors, len(local)), np.hsplit(by_vectors, len(local)))
        for (name, (words, numbers)), (pooled, by_pooled) in zip(local.items(), parts):
            is_maximum = self.weights[name][numbers] == pooled[words]
            gradients[name] = np.zeros_like(self.weights[name])
            np.add.at(gradients[name], numbers, by_pooled[words] * is_maximum)
        return gradients


def _top_k_logits(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each text's highest window logits, the last one repeated if it has too few, and a 1."""
    ascending = logits[np.lexsort((logits, counts_to_segment_ids(counts)))]
    behind = np.minimum(np.arange(1, _TOP_K_WINDOWS + 1), counts[:, None])
    return np.column_stack(
        [ascending[counts_to_offsets(counts)[1:, None] - behind], np.ones(len(counts))]
    )


def _fit_logistic_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression in which no input but the last, the constant, may weigh negatively."""
    weights = np.eye(1, inputs.shape[1])[0]
    optimiser = gru.Adam({"weights": weights})
    for rate in np.linspace(0.05, 0, 400):
        errors = gru.sigmoid(inputs @ weights) - labels
        optimiser.step({"weights": errors @ inputs + weights}, rate)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
