"""Suffix array construction and maximal repeat detection for a batch of documents.

The input is a sequence of integer symbols that must end with a unique sentinel.
"""

import numpy as np

from placard.llm.batches import run_start_mask

_MAX_COMPARISONS = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_positions = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied_positions):
        sort_order = np.argsort(keys)
        suffix_array[tied_positions] = suffixes = suffix_array[tied_positions][
            sort_order
        ]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_run_start, tied_positions, 0)
        )
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied_positions = tied_positions[~is_unique]
        suffixes = suffixes[~is_unique]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing blocks of increasing width."""
    lengths, pending, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(pending):
        offsets = lengths[pending, None] + np.arange(width)
        left_block, right_block = (
            symbols.take(starts[pending, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        mismatches = left_block != right_block
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending = pending[~has_mismatch]
        width = max(1, min(2 * width, _MAX_COMPARISONS // (len(pending) + 1)))
    return lengths


def _left_diverse_positions(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Return the positions in ``suffix_array`` whose preceding symbol differs from that of the previous entry."""
    return np.flatnonzero(run_start_mask(symbols[suffix_array - 1]))[1:]


def lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``suffix_array`` and its predecessor.

    Only irreducible values need direct comparison. Every other value is one less than that of the suffix starting
    one symbol earlier (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    positions = _left_diverse_positions(symbols, suffix_array)
    match_ends = np.arange(len(symbols))
    match_ends[suffix_array[positions]] += _common_prefix_lengths(
        symbols, suffix_array[positions], suffix_array[positions - 1]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal repeat occurrences that together cover every repeated substring.

    An LCP interval holds the occurrences of a right-maximal repeat. The repeat is also left-maximal if two adjacent
    suffixes in the interval are preceded by different symbols. Only those adjacent occurrences are returned; the
    rest of the interval's occurrences are contained in occurrences of longer repeats.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_array)
    positions = _left_diverse_positions(symbols, suffix_array)
    positions = positions[lcp[positions] > 0]
    return np.concatenate(
        [suffix_array[positions - 1], suffix_array[positions]]
    ), np.tile(lcp[positions], 2)
