"""Executor-side text utilities: size-bounded batch slicing, tokenization, and 64-bit word and n-gram hashing.

Hashes depend only on content, so they are consistent across tasks without a shared vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurelab.runtime import ship_package

SLICE_BYTES = 2**20
# Per-row overhead added to the text size, which also caps the number of rows in a slice.
ROW_BYTES = 512
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))

# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to bound memory use. A slice exceeds `max_bytes` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
        for start, end in pairwise(
            [*find_run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)
    # Release freed memory that an idle worker would otherwise retain; the executor's next stage may need it.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to slices of `df` bounded by the byte size of `column`. `func` returns a dict of output columns."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes, column):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _GOLDEN + right.astype(np.uint64, copy=False))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every full window of `n` consecutive hashes by repeatedly doubling the window size."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size = window_size + step
    return hashes


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte range. `data` must have eight bytes of padding after the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)])

    hashes = hash_chunk(starts, ends)
    lengths = ends - starts
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, n_extra_chunks)
    chunk_idx = concat_ranges(1, n_extra_chunks)
    chunk_hashes = combine_hashes(
        hash_chunk(starts[range_idx] + 8 * chunk_idx, ends[range_idx]), chunk_idx
    )
    hashes[long_ranges] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return combine_hashes(hashes, lengths)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    _, offsets, data = pa.concat_arrays([strings, pa.array([" " * 8])]).buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1)
    return _hash_byte_ranges(np.frombuffer(data, np.uint8), bounds[:-1], bounds[1:])


class WordBatch:
    """A batch of tokenized texts in one flat buffer. `word_byte_mask` is 1 for each byte value allowed in a word."""

    def __init__(self, texts: pa.Array, word_byte_mask: bytes = NON_SPACE_MASK):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad with trailing spaces so that an eight-byte read from the start of any word stays in bounds.
        joined = b" ".join([b"", *encoded, b" " * 8])
        is_word_byte = np.frombuffer(joined.translate(word_byte_mask), bool)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.bounds)

    def names(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return _hash_byte_ranges(self.data, self.starts, self.ends)

    def ngram_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and batch-wide first word index of each n-gram. N-grams never span texts."""
        counts = np.maximum(self.counts - n + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )
