"""Choose how many documents of each length to select to meet a word budget."""

import numpy as np

# Words of the budget reserved for the exact solver, whose time and memory scale with this value.
EXACT_WORDS = 2**15


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the number of documents to select for each length, capped at its count.

    ``lengths`` must be positive and ascending. All but ``EXACT_WORDS`` of the budget is allocated
    proportionally to preserve the length distribution. A bounded knapsack then matches the
    remainder as closely as possible.
    """
    selected = _allocate_proportionally(
        lengths.tolist(), counts.tolist(), max(budget - EXACT_WORDS, 0)
    )
    return selected + _solve_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), seed
    )


def _allocate_proportionally(
    lengths: list[int], counts: list[int], budget: int
) -> np.ndarray:
    """Allocate each length's share, longest first, rounding down and carrying the remainder."""
    total_words = sum(
        length * count for length, count in zip(lengths, counts, strict=True)
    )
    selected = np.zeros(len(lengths), np.int64)
    cumulative_words = allocated_words = 0
    for idx in reversed(range(len(lengths))):
        cumulative_words += lengths[idx] * counts[idx]
        quota = cumulative_words * budget // total_words - allocated_words
        selected[idx] = n_docs = min(counts[idx], quota // lengths[idx])
        allocated_words += n_docs * lengths[idx]
    return selected


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose word total is closest to the budget, preferring fewer on a tie."""
    # A sum above twice the budget is always further from it than the empty selection.
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    items = _binary_split_counts(np.minimum(counts, 2 * budget // lengths))
    np.random.default_rng(seed).shuffle(items)
    for item_idx, (length_idx, n_docs) in enumerate(items):
        n_words = n_docs * lengths[length_idx]
        new_sums = n_words + np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:])
        reachable[new_sums], backpointers[new_sums] = True, item_idx
        if reachable[budget]:
            break

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while remaining:
        length_idx, n_docs = items[backpointers[remaining]]
        selected[length_idx] += n_docs
        remaining -= n_docs * lengths[length_idx]
    return selected


def _binary_split_counts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split each count into 1, 2, 4, ... plus a remainder, so any smaller count is a subset sum."""
    items = []
    for length_idx, remaining in enumerate(counts.tolist()):
        size = 1
        while remaining:
            items.append((length_idx, min(size, remaining)))
            remaining -= min(size, remaining)
            size *= 2
    return items
