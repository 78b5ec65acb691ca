"""Vectorized tokenization with numpy. Words are delimited by space, tab, CR, LF, VT and FF."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import xxhash

from windrow.llm.batches import TextBatch, sliding_uint64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Words up to this length are hashed in vectorized 8-byte blocks; longer ones individually.
_SHORT_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every bit affects all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def find_word_spans(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in ``texts.data``."""
    is_word_byte = np.zeros(len(texts.data) + 2, bool)
    is_word_byte[1:-1] = (texts.data != ord(" ")) & (
        (texts.data < ord("\t")) | (texts.data > ord("\r"))
    )
    prev_is_word = is_word_byte[:-1]
    next_is_word = is_word_byte[1:]
    is_boundary = ~(prev_is_word & next_is_word)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(next_is_word & is_boundary), np.flatnonzero(
        prev_is_word & is_boundary
    )


def count_words(texts: TextBatch) -> np.ndarray:
    """Return the number of words in each text."""
    starts, _ = find_word_spans(texts)
    return np.diff(np.searchsorted(starts, texts.offsets))


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a text batch. Text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        """Split texts into words."""
        starts, ends = find_word_spans(texts)
        is_upper = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
        lowercased = texts.data + is_upper * np.uint8(ord("a") - ord("A"))
        return cls(
            lowercased, starts, ends - starts, np.searchsorted(starts, texts.offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        blocks = sliding_uint64(self.data)
        first_block = blocks[self.starts] & _BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(first_block + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for index, start in zip(pending, self.starts[pending], strict=True):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[index]]
            )
        return hashes

    def beginnings(self, size: int) -> np.ndarray:
        """Encode each word's ``size``-byte prefix (``size`` < 8) as an order-preserving integer."""
        prefixes = (
            sliding_uint64(self.data)[self.starts]
            & _BYTE_MASKS[np.minimum(self.lengths, size)]
        )
        return (prefixes.byteswap() >> 8 * (8 - size)).view(np.int64)

    def endings(self, size: int) -> np.ndarray:
        """Encode each word's ``size``-byte suffix (``size`` <= 8) as an integer."""
        sizes = np.minimum(self.lengths, size)
        return (
            sliding_uint64(self.data)[self.starts + self.lengths - sizes]
            & _BYTE_MASKS[sizes]
        )
