"""Task-side geometry for a cosine similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity t have a squared distance of `2 - 2t`. When their coordinates are split into
blocks, at least one block contributes no more than its proportional share of that distance. A random rotation first
spreads the variance evenly, so unrelated vectors are rarely that close in any block.

Rotated coordinates are quantized to int8 codes. Block distances are therefore integers that are identical across
tasks, and the distance budgets account for the rounding error, so quantization causes no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np

# Standard deviation of a quantized coordinate of a random unit vector.
QUANTIZATION_SCALE = 32
PAIRS_PER_STEP = 2**20


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale each by a power of two, preserving cosines and avoiding overflow when squared."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    ).Q


def _squared_distance_table(n_intervals: int) -> np.ndarray:
    """Return the squared distance from each code (starting at -128) to each of up to `n_intervals` quantile bins."""
    distribution = NormalDist(0, QUANTIZATION_SCALE)
    starts = np.unique(
        [
            -128,
            *(
                round(distribution.inv_cdf(k / n_intervals))
                for k in range(1, n_intervals)
            ),
        ]
    )
    codes = np.arange(-128, 128)[:, None]
    return (codes - np.clip(codes, starts, [*starts[1:] - 1, 127])) ** 2


@dataclass(frozen=True)
class Subspaces:
    """Blocks of `width` rotated coordinates, used to find vectors with cosine similarity of at least `threshold`."""

    threshold: float = 0.93
    width: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.width <= 64):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a block 1 to 64 coordinates wide"
            )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate and quantize unit vectors. Clipping the rare large coordinate can only reduce distances."""
        rotated = (
            vectors
            @ _random_rotation(vectors.shape[1], self.seed)
            * (QUANTIZATION_SCALE * math.sqrt(vectors.shape[1]))
        )
        return np.rint(rotated).clip(-127, 127).astype(np.int8)

    def blocks(self, codes: np.ndarray) -> list[np.ndarray]:
        """Split codes into float32 blocks, whose sums of squares are exact. The last block may be narrower."""
        return [
            codes[:, start : start + self.width].astype(np.float32)
            for start in range(0, len(codes.T), self.width)
        ]

    def budget(self, block: np.ndarray) -> int:
        """Return the block's share of the maximum squared distance, allowing a rounding error of 1 per coordinate."""
        return math.ceil(
            block.shape[1]
            * (QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.threshold) + 1) ** 2
        )

    def is_close(self, block: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check whether each pair of rows indexed by `a` and `b` is within the block's distance budget."""
        diffs = block.take(a, axis=0) - block.take(b, axis=0)
        return np.einsum("ij,ij->i", diffs, diffs) <= self.budget(block)

    def cells(
        self, block: np.ndarray, n_splits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign rows to a grid that bisects the block `n_splits` times. Return row indices, cells and replica flags.

        Each row has one home cell and is replicated to the lower-numbered cells within its distance budget. Two close
        rows therefore share exactly one cell in which they are not both replicas.
        """
        home_cell = np.zeros(len(block), np.int64)
        row = np.arange(len(block))
        cell = home_cell
        partial_dist = home_cell
        for axis in range(min(n_splits, block.shape[1])):
            dists = _squared_distance_table(
                2 ** min(len(range(axis, n_splits, block.shape[1])), 8)
            )
            dists = dists[block[:, axis].astype(np.intp) + 128]
            in_range, interval = np.nonzero(
                partial_dist[:, None] + dists[row] <= self.budget(block)
            )
            row = row[in_range]
            home_cell = home_cell * dists.shape[1] + dists.argmin(axis=1)
            cell = cell[in_range] * dists.shape[1] + interval
            partial_dist = partial_dist[in_range] + dists[row, interval]
        is_assigned = cell <= home_cell[row]
        return row[is_assigned], cell[is_assigned], (cell < home_cell[row])[is_assigned]

    def range_join(
        self, block: np.ndarray, left: np.ndarray, right: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of `left` and `right` rows within the block's budget. Self-join `left` if `right` is None.

        Both sides are sorted and swept along the first coordinate, comparing a bounded number of pairs at a time.
        """
        is_self_join = right is None
        budget = self.budget(block)
        sq_norms = np.square(block).sum(axis=1)
        left, right = (
            rows[np.argsort(block[rows, 0], kind="stable")]
            for rows in (left, left if is_self_join else right)
        )
        probes = np.column_stack(
            [block[left], sq_norms[left], np.ones(len(left), np.float32)]
        )
        targets = np.column_stack(
            [-2 * block[right], np.ones(len(right), np.float32), sq_norms[right]]
        )
        sort_keys = block[right, 0]
        radius = math.isqrt(budget)
        batch_size = PAIRS_PER_STEP // len(right) + 1
        for offset in range(0, len(left), batch_size):
            batch = probes[offset : offset + batch_size]
            start = (
                offset
                if is_self_join
                else np.searchsorted(sort_keys, batch[0, 0] - radius)
            )
            is_match = (
                batch
                @ targets[
                    start : np.searchsorted(sort_keys, batch[-1, 0] + radius, "right")
                ].T
                <= budget
            )
            a, b = np.unravel_index(np.flatnonzero(is_match), is_match.shape)
            a, b = (a[a < b], b[a < b]) if is_self_join else (a, b)
            yield left[offset + a], right[start + b]
