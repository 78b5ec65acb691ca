"""Static byte-context trees for prediction by partial matching (PPM), method C with exclusion.

An *n-gram* is a byte and its preceding context, packed into one integer with the predicted byte in
the lowest bits. Shifting right by one byte gives the context; masking shortens the context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from windrow.llm.batches import TextBatch, sliding_uint64, run_offsets, segment_sums

MAX_ORDER = 6
STRETCH_BYTES = 3 * 2**20


def gram_mask(order: int) -> int:
    """Return the bitmask for one byte plus ``order`` bytes of context."""
    return 256 ** (order + 1) - 1


def iter_ngrams(
    texts: TextBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram of every byte in bounded chunks, with each text's offset in the chunk.

    The context before the start of a text is padded with spaces.
    """
    padding = int.from_bytes(b" " * (order + 1))
    windows = sliding_uint64(np.concatenate([np.zeros(7, np.uint8), texts.data]))
    for start in range(0, len(texts.data), STRETCH_BYTES):
        end = min(start + STRETCH_BYTES, len(texts.data))
        ngrams = windows[start:end].view(">i8").astype(np.int64)
        ngrams &= gram_mask(order)
        # Apply the nearest text start last, so it determines how much of the context is padding.
        for context_len in reversed(range(order)):
            idx = texts.offsets[:-1] + context_len
            idx = idx[(idx >= start) & (idx < end)] - start
            ngrams[idx] = ngrams[idx] & gram_mask(context_len) | padding & ~gram_mask(
                context_len
            )
        yield ngrams, np.clip(texts.offsets, start, end) - start


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted keys, and the matching key indices."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth of a tree: the sorted ``grams`` and the ``contexts`` they occur in.

    A context's escape count is the number of distinct bytes that followed it. ``totals`` holds each
    context's probability denominator. ``totals_below`` holds the denominator of the next shorter
    context after an escape, excluding the bytes seen in the longer context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    totals: np.ndarray
    totals_below: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM statistics for one language, ordered from the empty context to the longest."""

    levels: Sequence[_TreeLevel]

    @classmethod
    def from_counts(
        cls, counts_by_order: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> Self:
        """Build a tree from sorted n-grams and counts. Every n-gram's suffixes must be included."""
        levels: list[_TreeLevel] = []
        for order, (ngrams, counts) in enumerate(counts_by_order):
            offsets = run_offsets(ngrams >> 8)
            contexts = ngrams[offsets[:-1]] >> 8
            escapes = np.diff(offsets)
            totals = segment_sums(counts, offsets) + escapes
            if order == 0:
                totals_below = 256.0 - escapes
            else:
                backoff, mask = levels[-1], gram_mask(order - 1)
                excluded_counts = backoff.counts[
                    np.searchsorted(backoff.grams, ngrams & mask)
                ]
                suffix_idx = np.searchsorted(backoff.contexts, contexts & mask >> 8)
                totals_below = backoff.totals[suffix_idx] - segment_sums(
                    excluded_counts, offsets
                )
            levels.append(
                _TreeLevel(ngrams, counts, contexts, escapes, totals, totals_below)
            )
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's predicted byte, including escapes."""
        bits = np.zeros(len(ngrams))
        totals = np.full(len(ngrams), np.nan)
        uncoded = np.ones(len(ngrams), bool)
        for order, level in reversed(list(enumerate(self.levels))):
            active = np.flatnonzero(uncoded)
            in_tree, nodes = _search_sorted(
                level.contexts, (ngrams[active] & gram_mask(order)) >> 8
            )
            active = active[in_tree]
            seen, ngram_idx = _search_sorted(
                level.grams, ngrams[active] & gram_mask(order)
            )
            counts = level.escapes[nodes]
            counts[seen] = level.counts[ngram_idx]
            denominators = np.where(
                np.isnan(totals[active]), level.totals[nodes], totals[active]
            )
            bits[active] += np.log2(denominators / counts)
            totals[active] = level.totals_below[nodes]
            uncoded[active[seen]] = False
        # Bytes never seen in this language fall back to a uniform distribution.
        bits[uncoded] += np.log2(np.nan_to_num(totals[uncoded], nan=256))
        return bits
