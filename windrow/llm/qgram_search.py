"""Approximate passage matching with a q-gram filter (Rasmussen et al., 2006).

By the q-gram lemma, an edit changes at most ``q`` of a passage's q-grams, so a match of ``m``
characters with ``k`` edits preserves at least ``m + 1 - q * (k + 1)`` of them. They lie on
``k + 1`` adjacent diagonals, where a diagonal is a text position minus an index position.
Diagonals are grouped into lanes at least ``k`` wide, and two adjacent lanes form a *band*. Bands
overlap, so every match is fully contained in at least one band.

A passage may start at any character of an *excerpt*, whose q-grams are indexed only once. It is
aligned in each band that contains enough of its q-grams, so the filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np

from windrow.llm.batches import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    split_by_weight,
)
from windrow.llm.words import GOLDEN_RATIO_64

_MAX_GRAM_LENGTH = 8
_SLOT_BITS = 22
_HITS_AT_ONCE = 2**19
_CHARS_PER_CHUNK = 2**17
_BANDS_PER_BATCH = 2**13
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions can only add false positives to the filter."""
    grams = sliding_uint64(chars.astype(np.uint8))[
        : max(len(chars) - q + 1, 0)
    ] << 8 * (8 - q)
    grams ^= grams >> 32
    grams *= GOLDEN_RATIO_64
    grams >>= 64 - _SLOT_BITS
    return grams.view(np.int64)


@dataclass(frozen=True)
class PassageIndex:
    """A q-gram hash index over excerpts concatenated in ``chars`` and delimited by ``offsets``.

    Every substring of ``lengths[n]`` characters of excerpt ``n`` is a passage, which can match with
    up to ``budgets[n]`` edits. The q-grams with hash ``h`` are the entries from ``first_entry[h]``
    to ``first_entry[h + 1]``.
    """

    chars: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    q: int
    first_entry: np.ndarray
    is_used: np.ndarray
    entry_place: np.ndarray

    @classmethod
    def of(
        cls,
        excerpts: Sequence[str],
        edit_percent: int,
        passage_chars: int | None = None,
    ) -> Self:
        """Index excerpts using the largest ``q`` for which every match must preserve a q-gram.

        An excerpt is a single passage if ``passage_chars`` is unset or exceeds its length.
        """
        sizes = np.array([len(excerpt) for excerpt in excerpts])
        lengths = sizes if passage_chars is None else np.minimum(sizes, passage_chars)
        budgets = lengths * edit_percent // 100
        q = min(_MAX_GRAM_LENGTH, int((lengths // (budgets + 1)).min()))
        chars = to_code_points("".join(excerpts))
        offsets = lengths_to_offsets(sizes)

        starts = concat_ranges(offsets[:-1], sizes - q + 1)
        slots = _hash_qgrams(chars, q)[starts]
        slot_counts = np.bincount(slots, minlength=2**_SLOT_BITS)
        positions = starts[np.argsort(slots)].astype(np.int32)
        first_entry = lengths_to_offsets(slot_counts).astype(np.int32)
        return cls(
            chars, offsets, lengths, budgets, q, first_entry, slot_counts > 0, positions
        )

    @property
    def lane(self) -> int:
        """The lane width in diagonals, which is half the band width."""
        return max(int(self.budgets.max()), 1)

    def matches(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the excerpt, edit distance and end position of each passage's best match per band.

        ``text`` must start and end with a zero sentinel, which matches no passage character.
        """
        for hits in self._hits(text):
            start_keys, counts = self._promising_passages(hits)
            for start, end in split_by_weight(
                counts + self.lengths.max(), _CHARS_PER_CHUNK
            ):
                keys = self._sifted(text, start_keys[start:end], counts[start:end])
                for offset in range(0, len(keys), _BANDS_PER_BATCH):
                    yield from self._align(
                        text, keys[offset : offset + _BANDS_PER_BATCH]
                    )

    def _unpacked(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack each key into its position in ``chars`` and the first diagonal of its band."""
        return keys & _POSITION_MASK, (keys >> _POSITION_BITS) * self.lane

    def _excerpts_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def _hits(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted (band, position in ``chars``) keys for both bands of each shared q-gram."""
        slots = _hash_qgrams(text, self.q)
        positions = np.flatnonzero(self.is_used[slots])
        slots = slots[positions]
        entry_starts = self.first_entry[slots]
        hits = self.first_entry[slots + 1] - entry_starts
        width = self.lane
        max_span = int(self.lengths.max()) + 2 * width

        # Chunks overlap by the maximum match span, so each match is fully contained in one chunk.
        for start, end in split_by_weight(hits, _HITS_AT_ONCE):
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + max_span)
            )
            index_pos = self.entry_place[
                concat_ranges(entry_starts[chunk], hits[chunk])
            ]
            keys = (
                np.repeat(positions[chunk], hits[chunk]) - index_pos
            ) // width << _POSITION_BITS | index_pos
            keys.sort()
            # A stable sort only has to merge the two sorted halves.
            yield np.sort(
                np.concatenate([keys - 2**_POSITION_BITS, keys]), kind="stable"
            )

    def _promising_passages(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ranges (start keys, counts) of passages that meet the q-gram bound in a band."""
        min_hits = self.lengths + 1 - self.q * (self.budgets + 1)
        # Prefilter with the loosest bound to discard most hits before looking up their excerpts.
        shifted = hits[min_hits.min() - 1 :]
        first_hit = np.flatnonzero(
            shifted - hits[: len(shifted)] <= self.lengths.max() - self.q
        )
        excerpts = self._excerpts_at(hits[first_hit] & _POSITION_MASK)
        last_hit = first_hit + min_hits[excerpts] - 1

        # A passage must contain both the first and the last hit, and lie within its excerpt.
        bands = hits[first_hit] & ~_POSITION_MASK
        lengths = self.lengths[excerpts]
        start_keys = hits.take(last_hit, mode="clip") + self.q - lengths
        start_keys = np.maximum(start_keys, bands + self.offsets[excerpts])
        end_keys = (
            np.minimum(hits[first_hit], bands + self.offsets[excerpts + 1] - lengths)
            + 1
        )
        is_valid = (last_hit < len(hits)) & (start_keys < end_keys)
        start_keys = start_keys[is_valid]
        end_keys = end_keys[is_valid]
        has_gap = start_keys[1:] > end_keys[:-1]
        start_keys = np.append(start_keys[:1], start_keys[1:][has_gap])
        return start_keys, np.append(end_keys[:-1][has_gap], end_keys[-1:]) - start_keys

    def _sifted(
        self, text: np.ndarray, start_keys: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the keys in these ranges whose passages also meet the bound for half-length grams.

        A single shared phrase can meet the bound for long grams, but a true match also preserves
        most short ones.
        """
        q, width = max(self.q // 2, 1), 2 * self.lane
        starts, diagonals = self._unpacked(start_keys)
        excerpts = self._excerpts_at(starts)
        sizes = counts + self.lengths[excerpts] + width
        index_chars = self.chars.take(
            concat_ranges(starts, sizes)[:-width], mode="clip"
        )
        text_chars = text.take(concat_ranges(starts + diagonals, sizes), mode="clip")
        shared = np.zeros(len(index_chars) - q + 1, bool)
        for shift in range(width):
            equal = index_chars == text_chars[shift : shift + len(index_chars)]
            shared |= reduce(
                np.logical_and, (equal[i : i + len(shared)] for i in range(q))
            )

        prefix_sums = lengths_to_offsets(shared)
        positions = concat_ranges(lengths_to_offsets(sizes)[:-1], counts)
        n_grams = np.repeat(self.lengths[excerpts] - q + 1, counts)
        n_missing = n_grams - (
            prefix_sums[positions + n_grams] - prefix_sums[positions]
        )
        return concat_ranges(start_keys, counts)[
            n_missing <= np.repeat(q * self.budgets[excerpts], counts)
        ]

    def _align(
        self, text: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Compute banded edit distances, vectorised across passages, one character per step."""
        starts, diagonals = self._unpacked(keys)
        excerpts = self._excerpts_at(starts)
        lengths = self.lengths[excerpts]
        budgets = self.budgets[excerpts]
        text_starts = starts + diagonals
        width = 2 * self.lane
        window = text.take(text_starts + np.arange(width)[:, None], mode="clip")
        edits = np.zeros(window.shape, np.min_scalar_type(lengths.max() + 1))
        for step in range(1, lengths.max() + 1):
            prev_edits = edits
            edits = edits + (window != self.chars.take(starts + step - 1))
            # Allow one deletion from the text, then any number of insertions.
            np.minimum(edits[:-1], prev_edits[1:] + 1, out=edits[:-1])
            for prev_row, row in pairwise(edits):
                np.minimum(row, prev_row + 1, out=row)

            min_edits = edits.min(axis=0)
            within_budget = min_edits <= budgets
            is_match = within_budget & (lengths == step)
            if is_match.any():
                ends = text_starts[is_match] + step + edits[:, is_match].argmin(axis=0)
                yield excerpts[is_match], min_edits[is_match].astype(np.int32), ends
            active = np.flatnonzero(within_budget & ~is_match)
            if not len(active):
                return
            if len(active) < len(starts):
                excerpts = excerpts[active]
                starts = starts[active]
                text_starts = text_starts[active]
                lengths = lengths[active]
                budgets = budgets[active]
                window = window.take(active, axis=1)
                edits = edits.take(active, axis=1)
            window = np.vstack(
                [window[1:], text.take(text_starts + (step + width - 1), mode="clip")]
            )
