"""Recompression (Jeż, 2015) of a sequence of word hashes, to find an anchor symbol shared by identical windows.

Each round compresses runs of equal symbols, partitions the alphabet into left and right symbols, and compresses each
adjacent left-right pair. Symbol ids and left/right assignments are content hashes. They are therefore globally
consistent, and all tasks parse identical text the same way without exchanging a dictionary between rounds.

Near its boundaries, a substring's parse depends on the surrounding text, so each symbol tracks its context: the range
of words it depends on. A symbol is interior to a window that contains its context, and occurs at the same offset in
every copy of that window. A window's anchor is its longest interior symbol, with lengths capped at a quarter of the
window, which is selective enough. Ties go to the symbol with the smallest context, as it is interior to the most
windows.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from placard.llm.batches import expand_ranges, combine_hashes

_WINDOWS_PER_BLOCK = 1 << 16


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each spanning words ``start`` to ``end`` with context ``seen_from`` to ``seen_to``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    seen_from: np.ndarray
    seen_to: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*[column[indices] for column in self])

    def fitting(self, window: int) -> np.ndarray:
        return self.seen_to - self.seen_from <= window

    def with_neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each left neighbour's context start and right neighbour's context end (out of bounds at the edges)."""
        return np.append(-1, self.seen_from[:-1]), np.append(
            self.seen_to[1:], self.end[-1] + 1
        )


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Collapse each run into one symbol. Return the compressed sequence and a mask of its new symbols."""
    boundaries = np.flatnonzero(level.name[1:] != level.name[:-1])
    first = np.append(0, boundaries + 1)
    last = np.append(boundaries, len(level.name) - 1)
    symbol_ids = level.name[first]
    start = level.start[first]
    end = level.end[last]
    is_run = last > first
    symbol_ids[is_run] = combine_hashes(
        symbol_ids[is_run], (last - first)[is_run].astype(np.uint64)
    )

    # A run ends where the neighbouring symbol differs. One word of context proves that, unless the word matches
    # what another repetition would have there, in which case the neighbour's context is needed too.
    left_start, right_end = level.with_neighbours()
    context_start = np.where(
        words[start - 1] == words[end - 1], left_start[first], start - 1
    )
    context_end = np.where(
        words.take(end, mode="wrap") == words[start], right_end[last], end + 1
    )
    context = np.minimum(context_start, level.seen_from[first]), np.maximum(
        context_end, level.seen_to[last]
    )
    return Symbols(symbol_ids, start, end, *context), is_run


def _compress_pairs(level: Symbols, level_index: int) -> tuple[Symbols, np.ndarray]:
    """Merge each left-right pair into one symbol. Return the compressed sequence and a mask of its new symbols."""
    is_left = combine_hashes(level.name, level_index) >= 1 << 63
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    is_pair = is_pair_start[first]
    is_left = is_left[first]
    symbol_ids = level.name[first]
    symbol_ids[is_pair] = combine_hashes(
        symbol_ids[is_pair], level.name[first[is_pair] + 1]
    )

    # A left symbol depends on its right neighbour and vice versa, so extend the context in that direction.
    left_start, right_end = level.with_neighbours()
    context_start = np.where(is_left, level.seen_from[first], left_start[first])
    context_end = np.where(is_left, right_end[first], level.seen_to[first])
    return (
        Symbols(
            symbol_ids,
            level.start[first],
            level.end[first + is_pair],
            context_start,
            context_end,
        ),
        is_pair,
    )


def interior_symbols(words: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each level's new symbols whose context fits in ``window`` words, stopping once no symbol fits."""
    positions = np.arange(len(words))
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    for level_index in count():
        level, is_new = (
            _compress_pairs(level, level_index)
            if level_index % 2
            else _compress_runs(level, words)
        )
        fits_window = level.fitting(window)
        yield level.at(np.flatnonzero(is_new & fits_window))
        if not fits_window.any():
            return


def _block_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    n_windows = len(words) - window + 1
    symbols = Symbols(*map(np.concatenate, zip(*interior_symbols(words, window))))
    score = np.minimum(symbols.end - symbols.start, window // 4) * window - (
        symbols.seen_to - symbols.seen_from
    )
    # Sort by ascending score, breaking ties by position. Each window selects its last interior symbol in this order.
    symbols = symbols.at(
        np.argsort(
            (score * len(words) - symbols.start) * window + symbols.end - symbols.start
        )
    )
    first = np.maximum(symbols.seen_to - window, 0)
    window_counts = np.maximum(np.minimum(symbols.seen_from + 1, n_windows) - first, 0)
    best = np.arange(n_windows)
    np.maximum.at(
        best,
        expand_ranges(first, window_counts),
        np.repeat(n_windows + np.arange(len(first)), window_counts),
    )
    return (
        np.append(words[:n_windows], symbols.name)[best],
        np.append(np.arange(n_windows), symbols.start)[best],
    )


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor id and start offset, falling back to its first word if it has no interior symbols.

    An anchor depends only on its own window, so long sequences are parsed in overlapping blocks.
    """
    anchor_ids, starts = [words[:0]], [np.arange(0)]
    for offset in range(0, len(words) - window + 1, _WINDOWS_PER_BLOCK):
        block_anchor_ids, local_starts = _block_anchors(
            words[offset : offset + _WINDOWS_PER_BLOCK + window - 1], window
        )
        anchor_ids.append(block_anchor_ids)
        starts.append(local_starts + offset)
    return np.concatenate(anchor_ids), np.concatenate(starts)


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Return a hash of the words in each sliding window."""
    hashes, width = words, 1
    while width < window:
        step = min(width, window - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes
