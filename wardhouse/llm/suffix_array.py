"""Suffix arrays and longest common prefix (LCP) arrays for integer sequences."""

import numpy as np

_COMPARISONS_PER_BATCH = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be a unique sentinel.

    Uses prefix doubling. Each pass sorts only the suffixes that are still tied; in typical
    text, almost none remain after the first few passes.
    """
    order = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        order[tied] = suffixes = order[tied[sort_indices]]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing windows that double in size."""
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 2
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        left_window, right_window = (
            symbols.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_window == right_window, axis=1).sum(
            axis=1
        )
        lengths[active] += n_matched
        active = active[n_matched == width]
        width = max(2, min(2 * width, _COMPARISONS_PER_BATCH // max(len(active), 1)))
    return lengths


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, in sorted order.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the
    pair starting one position earlier. Only the remaining, left-maximal pairs are compared, and their
    lengths sum to O(n log n) even if the text is a single repeated word.
    """
    positions = np.arange(len(symbols))
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    has_common_prefix = (symbols == symbols[predecessor]) & (positions != order[0])
    is_reducible = np.roll(has_common_prefix, 1) & (
        np.roll(predecessor, 1) + 1 == predecessor
    )
    left_maximal = np.flatnonzero(has_common_prefix & ~is_reducible)
    match_ends = positions.copy()
    match_ends[left_maximal] += _match_lengths(
        symbols, left_maximal, predecessor[left_maximal]
    )
    return (np.maximum.accumulate(match_ends) - positions)[order]


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This equals the depth of the deepest LCP interval containing that position's suffix.
    """
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    lengths = np.empty_like(lcp)
    lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths
