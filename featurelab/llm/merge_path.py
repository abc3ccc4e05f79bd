"""Find the overlapping tokens of two tokenizations with merge-path partitioning (Odeh et al., 2012).

Merging the two sorted lists of token end offsets traces a path through a grid. A binary search along evenly spaced
diagonals finds where the path crosses each one. This splits the merge into independent segments of equal work,
regardless of text or token length. All segments then advance in lockstep, with one vectorized operation per step.

A path is encoded as one step per pair of overlapping tokens, recording which of the two tokens ends there.
"""

from __future__ import annotations

import numpy as np

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
ENDS_PER_PIECE = 128


def partition_merge_path(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, return how many of the first d merged end offsets come from A. On ties, A comes first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        take_a = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[take_a]], high[active[~take_a]] = mid[take_a] + 1, mid[~take_a]
    return low


def merge_segments(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_size: int
) -> np.ndarray:
    """Return one row of steps per segment, starting at its split point.

    The second of two equal end offsets is not an overlap and is encoded as 0.
    """
    diagonals = np.arange(0, len(a_ends) + len(b_ends), segment_size)
    a_idx = partition_merge_path(a_ends, b_ends, diagonals)
    b_idx = diagonals - a_idx
    prev_end = np.where(a_idx > 0, a_ends[a_idx - 1], 0)
    segments = np.empty((segment_size, len(diagonals)), np.uint8)
    for steps in segments:
        a_end = a_ends.take(a_idx, mode="clip")
        b_end = b_ends.take(b_idx, mode="clip")
        end = np.minimum(a_end, b_end)
        is_a_end, is_b_end = a_end == end, b_end == end
        steps[:] = (is_a_end * np.uint8(A_ENDS) + is_b_end * np.uint8(B_ENDS)) * (
            end > prev_end
        )
        a_idx = a_idx + is_a_end
        b_idx = b_idx + ~is_a_end
        prev_end = end
    return segments.T


def compute_overlap_path(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_size: int = ENDS_PER_PIECE
) -> np.ndarray:
    """Return the merge path of two tokenizations of the same bytes.

    The segments are concatenated in order. Only a shared end offset closes a group, so a group can span any number of
    segments.
    """
    steps = merge_segments(a_ends, b_ends, segment_size).ravel()
    return steps[steps > 0]


def linked_token_indices(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the A token index and the B token index of each step."""
    end_masks = ((path & side) > 0 for side in (A_ENDS, B_ENDS))
    return tuple(np.cumsum(mask) - mask for mask in end_masks)


def group_bounds(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each group and the end of the last one, as A token indices and as B token indices."""
    group_ends = np.flatnonzero(path == BOTH_END)
    return tuple(
        np.concatenate(([0], indices[group_ends] + 1))
        for indices in linked_token_indices(path)
    )
