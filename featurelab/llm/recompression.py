"""Recompression (Jeż, 2015): alternating rounds that replace runs, then pairs, of symbols with new symbols.

A symbol's name is a hash of the symbols it replaces, and the partition into left and right symbols is derived from the
names. Every task therefore builds the same grammar, and identical passages get identical symbols except near their
boundaries. This boundary effect is tracked exactly: each symbol stores its context, the range of words that determined
its creation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from featurelab.llm.words import find_run_starts, combine_hashes

# Maximum context length as a fraction of the window. A symbol whose context nearly fills a window could anchor only a
# few windows, which would mean more passages to shuffle.
CONTEXT_SHARE = 0.6

# Sentinel context bound for a symbol that depends on the start or end of the input.
_UNBOUNDED = 2**40
_SIZE_BITS = 6


class Symbols(NamedTuple):
    """Parallel arrays of symbol names, sizes in words, and contexts as half-open word ranges [`low`, `high`)."""

    name: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))

    def context(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the combined context of symbols `first` through `last`. Indices may be one past either end."""
        return (
            np.append(-_UNBOUNDED, self.low)[first + 1],
            np.append(self.high, _UNBOUNDED)[last],
        )


def _replace_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    run_starts = find_run_starts(symbols.name)
    run_lengths = np.diff(run_starts, append=len(symbols.name))
    names = symbols.name[run_starts]
    new_indices = np.flatnonzero(run_lengths > 1)
    names[new_indices] = combine_hashes(names[new_indices], run_lengths[new_indices])
    # A run's boundaries depend on the symbol on either side, so its context includes both.
    return (
        Symbols(
            names,
            symbols.size[run_starts] * run_lengths,
            *symbols.context(run_starts - 1, run_starts + run_lengths),
        ),
        new_indices,
    )


def _replace_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    is_left = ((symbols.name >> level % 64) & 1).astype(bool)
    starts_pair = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(np.append(True, ~starts_pair[:-1]))
    last = first + starts_pair[first]
    names = symbols.name[first]
    sizes = symbols.size[first]
    new_indices = np.flatnonzero(last > first)
    names[new_indices] = combine_hashes(
        names[new_indices], symbols.name[last[new_indices]]
    )
    sizes[new_indices] += symbols.size[last[new_indices]]
    # The context of an unpaired symbol includes the neighbour it could have paired with.
    return (
        Symbols(
            names,
            sizes,
            *symbols.context(first - ~is_left[first], last + is_left[last]),
        ),
        new_indices,
    )


def build_grammar(words: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the words, then each round's new symbols whose context is at most `max_context` words long."""
    positions = np.arange(len(words))
    symbols = Symbols(words, np.ones_like(positions), positions, positions + 1)
    yield symbols
    for step in count():
        symbols, new_indices = (
            _replace_pairs(symbols, step // 2) if step % 2 else _replace_runs(symbols)
        )
        within_limit = symbols.high - symbols.low <= max_context
        if not within_limit.any():
            return
        yield symbols.take(new_indices[within_limit[new_indices]])


def find_anchor_symbols(words: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the `window` words starting at each position.

    The anchor is the longest symbol whose context lies inside the window and within the `CONTEXT_SHARE` limit. Such
    symbols depend only on the window's words, so identical windows always have the same anchor.
    """
    # Sparse table for range-max updates: row k holds the best rank for the 2**k windows starting at each position.
    # Any range is covered by two such blocks.
    best_ranks = np.zeros((window.bit_length(), len(words)), np.uint64)
    for name, size, low, high in build_grammar(
        words, math.ceil(window * CONTEXT_SHARE)
    ):
        rank = (
            np.minimum(size, 2**_SIZE_BITS - 1).astype(np.uint64) << (64 - _SIZE_BITS)
            | name >> _SIZE_BITS
        )
        first_window = np.maximum(high - window, 0)
        k = np.log2(low - first_window + 1).astype(np.int64)
        for start in (first_window, low + 1 - (1 << k)):
            np.maximum.at(best_ranks.ravel(), k * len(words) + start, rank)
    for k in range(len(best_ranks) - 1, 0, -1):
        half_block = 1 << (k - 1)
        lower_level = best_ranks[k - 1]
        np.maximum(lower_level, best_ranks[k], out=lower_level)
        np.maximum(
            lower_level[half_block:],
            best_ranks[k, :-half_block],
            out=lower_level[half_block:],
        )
    return best_ranks[0]
