"""Recompression (Jeż, 2015) of a word sequence to select a representative symbol per window.

At each level, runs of equal symbols and then pairs of a "left" and a "right" symbol are replaced
by new symbols. A symbol's name is a hash of the symbols it replaces, and its side is a hash of its
name, so all tasks assign the same names without coordination. Identical passages therefore get
identical symbols, except near their boundaries.

To bound this edge effect, each symbol tracks its dependency range: the words read to form it.
Wherever those words recur, so does the symbol. The longest symbol whose dependency range lies
inside a window therefore depends only on that window, so identical windows always share it.
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import combine, hash_ngrams

# Approximate compression ratio per level.
_SHRINKAGE = 4 / 3
_WINDOWS_PER_BATCH = 2**16


class _Symbols(NamedTuple):
    """Ordered symbols with their word spans ``[start, end)`` and dependency ranges ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "_Symbols":
        return _Symbols(*(column[indices] for column in self))


def compute_window_symbols(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a symbol key and an occurrence id for the window starting at each word.

    ``word_hashes`` are 64-bit values. If it fits in the window, a quarter window of adjacent
    context is included in the key, so that a common phrase alone does not make two keys match.
    """
    keys = np.empty_like(word_hashes)
    occurrence_ids = np.empty(len(word_hashes), np.int64)
    context_size = max(window_size // 4, 1)
    for batch_start in range(0, len(word_hashes), _WINDOWS_PER_BATCH):
        batch_slice = slice(
            batch_start, batch_start + _WINDOWS_PER_BATCH + window_size - 1
        )
        longest = _find_longest_symbols(word_hashes[batch_slice], window_size)
        positions = np.arange(len(longest.name))
        use_right = longest.end + context_size <= positions + window_size
        use_left = ~use_right & (longest.start - context_size >= positions)
        context_start = np.where(use_right, longest.end, longest.start - context_size)
        context = hash_ngrams(word_hashes[batch_slice], context_size).take(
            context_start, mode="clip"
        ) * (use_right | use_left)
        keys[batch_slice] = combine(longest.name, context)
        start = batch_start + longest.start.astype(np.int64)
        occurrence_ids[batch_slice] = (
            start * (window_size + 1) + longest.end - longest.start
        )
    return keys, occurrence_ids


def _find_longest_symbols(word_hashes: np.ndarray, window_size: int) -> _Symbols:
    """Return the longest symbol in each sliding window, falling back to the window's first word."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = terminals = _Symbols(
        word_hashes, positions, positions + 1, positions, positions + 1
    )
    merged = []
    for level in range(2 + int(np.log(window_size) / np.log(_SHRINKAGE))):
        symbols, new_runs = _compress_runs(symbols, word_hashes)
        symbols, new_pairs = _compress_pairs(symbols, level)
        merged += [new_runs, new_pairs]
    merged = _Symbols(*map(np.concatenate, zip(*merged)))
    candidates = merged.at(
        np.flatnonzero((merged.high - merged.low <= window_size) & (merged.low >= 0))
    )

    lengths = np.minimum(candidates.end - candidates.start, 2**10 - 1).astype(np.int64)
    indices = len(word_hashes) + np.arange(len(lengths))
    priority = (
        (lengths << 52) | ((candidates.name >> 44).astype(np.int64) << 32) | indices
    )
    max_priority = _max_over_covering_ranges(
        np.maximum(candidates.high - window_size, 0),
        candidates.low,
        priority,
        len(word_hashes),
    )
    return _Symbols(*map(np.concatenate, zip(terminals, candidates))).at(
        np.maximum(max_priority, positions) % 2**32
    )


def _compress_runs(
    symbols: _Symbols, word_hashes: np.ndarray
) -> tuple[_Symbols, _Symbols]:
    """Merge runs of equal symbols. One word of a neighbour is usually enough to rule out a match."""
    first = word_hashes[symbols.start]
    last = word_hashes[symbols.end - 1]
    same_first_word = first[:-1] == first[1:]
    same_last_word = last[:-1] == last[1:]
    equals_next = (
        (symbols.name[:-1] == symbols.name[1:]) & same_first_word & same_last_word
    )
    extended = symbols._replace(
        low=np.minimum(symbols.low, symbols.start - 1),
        high=np.maximum(symbols.high, symbols.end + 1),
    )
    return _replace(extended, same_first_word, same_last_word, equals_next)


def _compress_pairs(symbols: _Symbols, level: int) -> tuple[_Symbols, _Symbols]:
    is_left = combine(symbols.name, level) < 2**63
    return _replace(symbols, is_left[:-1], ~is_left[1:], is_left[:-1] & ~is_left[1:])


def _replace(
    symbols: _Symbols,
    depends_on_next: np.ndarray,
    depends_on_prev: np.ndarray,
    merge_mask: np.ndarray,
) -> tuple[_Symbols, _Symbols]:
    """Merge adjacent symbols and return the compressed sequence and its new symbols.

    For each adjacent pair, the masks indicate whether the left symbol depends on the right,
    whether the right depends on the left, and whether the two are merged.
    """
    low = symbols.low.copy()
    high = symbols.high.copy()
    next_deps = np.flatnonzero(depends_on_next)
    prev_deps = np.flatnonzero(depends_on_prev)
    for dependent, neighbour in (
        (next_deps, next_deps + 1),
        (prev_deps + 1, prev_deps),
    ):
        low[dependent] = np.minimum(low[dependent], symbols.low[neighbour])
        high[dependent] = np.maximum(high[dependent], symbols.high[neighbour])

    first_idx = np.flatnonzero(np.append(True, ~merge_mask)[: len(low)])
    compressed = symbols._replace(low=low, high=high).at(first_idx)
    source_idx = np.flatnonzero(merge_mask) + 1
    target_idx = source_idx - np.arange(1, len(source_idx) + 1)
    np.minimum.at(compressed.low, target_idx, low[source_idx])
    np.maximum.at(compressed.high, target_idx, high[source_idx])

    counts = np.diff(first_idx, append=len(low))
    new_idx = np.flatnonzero(counts > 1)
    last_idx = first_idx[new_idx] + counts[new_idx] - 1
    compressed.end[new_idx] = symbols.end[last_idx]
    compressed.name[new_idx] = combine(
        combine(compressed.name[new_idx], symbols.name[last_idx]), counts[new_idx]
    )
    return compressed, compressed.at(new_idx)


def _max_over_covering_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
):
    """Return the maximum value of the ranges covering each position, or -1 if there are none.

    Uses a reverse sparse table: each range is inserted as two blocks of power-of-two length, and
    each block's value is then pushed down to its halves.
    """
    levels = np.log2(last - first + 1).astype(np.int8)
    max_values = np.full(size, -1)
    for level in range(levels.max(initial=0), -1, -1):
        step = 2**level
        indices = np.flatnonzero(levels == level)
        max_values[step:] = np.maximum(max_values[step:], max_values[:-step])
        np.maximum.at(max_values, first[indices], values[indices])
        np.maximum.at(max_values, last[indices] - step + 1, values[indices])
    return max_values
