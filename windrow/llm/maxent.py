"""A hashed maximum-entropy model of the next token's class (Goodman, 2001; Mikolov et al., 2011).

A two-level hierarchical softmax predicts one of 16 groups, then one of that group's 16 classes.
Each context feature hashes to a row of 16 weights at each level, so a token accesses eight rows of
a fixed-size table regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from windrow.llm.batches import TextBatch
from windrow.llm.words import GOLDEN_RATIO_64, Words, mix64

BRANCHING_FACTOR = 16
NUM_CLASSES = BRANCHING_FACTOR**2
NUM_FEATURE_TEMPLATES = 4

_END_TOKEN = 0
_SPELLING_BYTES = 6
_NUM_SINGLETON_CLASSES = 48
_MINIBATCH_SIZE = 1024
_CUMSUM_MATRIX = np.tri(BRANCHING_FACTOR, dtype=np.float32)

# Pseudocount added to each row's update count to keep the weights of rare features small.
_PRIOR_USES = 64


@dataclass(frozen=True)
class TokenBatch:
    """A batch of tokenized texts, each followed by an end token."""

    words: Words
    hashes: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        """Tokenize texts. ``spellings`` holds sortable word prefixes; the end token sorts first."""
        words = Words.of(texts)
        hashes = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN).view(np.int64)
        prefixes = np.insert(words.beginnings(_SPELLING_BYTES), words.offsets[1:], -1)
        return cls(
            words, hashes, prefixes, words.offsets + np.arange(len(words.offsets))
        )

    def features(self) -> list[np.ndarray]:
        """Return context features: previous word, bigram, skip-gram and previous word's suffix."""
        prev = np.roll(self.hashes.view(np.uint64), 1)
        prev2 = np.where(prev == _END_TOKEN, prev, np.roll(prev, 1))
        suffix = np.roll(
            np.insert(self.words.endings(2), self.words.offsets[1:], _END_TOKEN), 1
        )
        return [prev, prev2 * GOLDEN_RATIO_64 + prev, prev2, mix64(suffix)]


def class_bounds(prefixes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute class boundaries: one class per top prefix, and equal-frequency bins for the rest.

    Each class is a range of word prefixes, so any word maps to a class without a vocabulary lookup.
    """
    unique_prefixes, inverse = np.unique(prefixes, return_inverse=True)
    freqs = np.bincount(inverse, counts)
    top_idx = np.argsort(-freqs, kind="stable")[:_NUM_SINGLETON_CLASSES]
    freqs[top_idx] = 0
    bin_ids = (
        np.cumsum(freqs)
        * (NUM_CLASSES - 2 * _NUM_SINGLETON_CLASSES - 2)
        // (freqs.sum() + 1)
    )
    splits = unique_prefixes[1:][np.diff(bin_ids) > 0]
    bounds = np.concatenate(
        [[0], splits, unique_prefixes[top_idx], unique_prefixes[top_idx] + 1]
    )
    return np.unique(bounds.clip(0))


@dataclass(frozen=True)
class ClassModel:
    """Hashed feature weights, with log class frequencies as biases.

    ``uses`` holds each row's update count. The step size decays with its inverse square root.
    """

    bounds: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(
        cls, bounds: np.ndarray, class_sizes: np.ndarray, hash_bits: int
    ) -> Self:
        """Create a model that predicts classes in proportion to their size, ignoring context."""
        grouped = class_sizes.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR) + 1e-12
        sizes = np.vstack([grouped.sum(axis=1), grouped])
        biases = np.log(sizes / sizes.sum(axis=1, keepdims=True)).astype(np.float32)
        n_rows = NUM_FEATURE_TEMPLATES << hash_bits
        return cls(
            bounds,
            biases,
            np.zeros((n_rows, BRANCHING_FACTOR), np.float32),
            np.zeros(n_rows),
        )

    def classes(self, tokens: TokenBatch) -> np.ndarray:
        """Return the class id of each token."""
        return np.searchsorted(self.bounds, tokens.spellings, "right")

    def log10_probabilities(
        self, tokens: TokenBatch, classes: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each class given the corresponding token's context."""
        log_probs = []
        for rows, nodes, labels in self._batches(tokens, classes):
            odds = self._odds(rows, nodes)
            label_odds = odds.take(np.arange(0, odds.size, BRANCHING_FACTOR) + labels)
            probs = label_odds / (odds @ _CUMSUM_MATRIX[-1])
            log_probs.append(np.log10(probs).reshape(2, -1).sum(axis=0))
        return np.concatenate(log_probs)

    def learn(self, tokens: TokenBatch, rate: float) -> None:
        """Update the weights by minibatch gradient ascent on the log likelihood.

        The gradient is the observed outcome minus the expected one. Sampling from the model gives
        an unbiased estimate of the expectation, so each step updates only two weights per row.
        """
        # Unpickled arrays have a copy of their dtype, making ``ufunc.at`` several times slower.
        weights = self.weights.view(np.float32).ravel()
        counts = self.uses.view(np.float64)
        rng = np.random.default_rng(abs(int(tokens.hashes.sum())))
        for rows, nodes, labels in self._batches(tokens, self.classes(tokens)):
            cumulative_odds = _CUMSUM_MATRIX @ self._odds(rows, nodes).T
            thresholds = cumulative_odds[-1] * rng.random(len(nodes), np.float32)
            samples = (cumulative_odds < thresholds).sum(axis=0)
            np.add.at(counts, rows.ravel(), 1.0)
            step_sizes = rate / np.sqrt(
                counts.take(rows.ravel()).astype(np.float32) + _PRIOR_USES
            )
            np.add.at(weights, (rows * BRANCHING_FACTOR + labels).ravel(), step_sizes)
            np.subtract.at(
                weights, (rows * BRANCHING_FACTOR + samples).ravel(), step_sizes
            )

    def _batches(
        self, tokens: TokenBatch, classes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse minibatches with two entries per token: one for group and one for class.

        Each minibatch holds the active weight rows, the softmax node ids and the observed labels.
        """
        num_buckets = len(self.weights) // NUM_FEATURE_TEMPLATES
        hashes = np.array(
            [(feature >> 33).astype(np.int32) for feature in tokens.features()]
        )
        offsets = np.arange(NUM_FEATURE_TEMPLATES)[:, None] * num_buckets
        for start in range(0, len(classes), _MINIBATCH_SIZE):
            batch_slice = slice(start, start + _MINIBATCH_SIZE)
            groups, members = np.divmod(classes[batch_slice], BRANCHING_FACTOR)
            nodes = np.concatenate([np.zeros_like(groups), groups + 1])
            rows = (
                (np.tile(hashes[:, batch_slice], 2) + nodes) & (num_buckets - 1)
            ) + offsets
            yield rows, nodes, np.append(groups, members)

    def _odds(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        logits = self.biases.take(nodes, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        return np.exp(logits.clip(-40, 40, out=logits), out=logits)
