"""Memoize an expensive per-word function within a fixed per-task memory limit."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurelab.llm.words import hash_strings

REMEMBERED_BYTES = 32 * 2**20
SLOT_BITS = 22


class WordCache:
    """Caches the results of `compute`, which returns one value per word, and applies it only to cache misses."""

    def __init__(self, compute: Callable[[pa.StringArray], pa.Array]):
        self._compute = compute
        self._forget()

    def __len__(self) -> int:
        return len(self._words)

    def _forget(self) -> None:
        self._words = pa.array([""])
        self._values, self._slots = self._compute(self._words), np.zeros(
            2**SLOT_BITS, np.int32
        )

    def look_up(self, words: pa.StringArray) -> pa.Array:
        """Return the value for each word. Entries are located by hash, then compared in full to rule out collisions."""
        if self._words.nbytes + self._values.nbytes > REMEMBERED_BYTES:
            self._forget()
        words = words.dictionary_encode()
        slot = (hash_strings(words.dictionary) >> (64 - SLOT_BITS)).view(np.int64)
        index = self._slots[slot]
        misses = np.flatnonzero(pc.not_equal(self._words.take(index), words.dictionary))
        index[misses] = self._slots[slot[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        uncached_words = words.dictionary.take(misses)
        self._values = pa.concat_arrays(
            [self._values, self._compute(uncached_words)], pa.system_memory_pool()
        )
        self._words = pa.concat_arrays(
            [self._words, uncached_words], pa.system_memory_pool()
        )
        return self._values.take(index).take(words.indices)
