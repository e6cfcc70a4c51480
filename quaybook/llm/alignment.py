"""Banded alignment of two sequences of word hashes."""

from __future__ import annotations

import numpy as np

# Maximum number of word pairs compared in one vectorized step along the diagonals.
_MAX_CELLS_PER_STEP = 2**16


def banded_edit_distance(
    source: np.ndarray, target: np.ndarray, max_edits: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds `max_edits`.

    Based on Ukkonen, "Algorithms for Approximate String Matching" (1985). Each edit widens the band by one diagonal on
    each side, pruning diagonals that cannot reach the end within the remaining edits. Only the furthest row on each
    diagonal is stored, so memory scales with the band width, and time with the length plus the squared distance.
    """
    final_diagonal = len(target) - len(source)
    if abs(final_diagonal) > max_edits:
        return None
    diagonals = np.zeros(1, np.int64)
    rows = np.zeros(1, np.int64)
    for edits in range(max_edits + 1):
        if edits:
            remaining_edits = max_edits - edits
            prev_min_diagonal = diagonals[0]
            prev_rows = np.concatenate([[-2, -2], rows, [-2, -2]])
            diagonals = np.arange(
                max(-edits, final_diagonal - remaining_edits, -len(source)),
                min(edits, final_diagonal + remaining_edits, len(target)) + 1,
            )
            prev_indices = diagonals - prev_min_diagonal + 2
            rows = np.maximum(
                prev_rows[prev_indices - 1],
                np.maximum(prev_rows[prev_indices], prev_rows[prev_indices + 1]) + 1,
            )
        rows = _extend_diagonals(source, target, diagonals, rows)
        if diagonals[0] <= final_diagonal <= diagonals[-1] and rows[
            final_diagonal - diagonals[0]
        ] == len(source):
            return edits
    return None


def _extend_diagonals(
    source: np.ndarray, target: np.ndarray, diagonals: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Advance along each diagonal while the words match, using exponentially growing strides."""
    end_rows = np.minimum(len(source), len(target) - diagonals)
    rows = np.minimum(rows, end_rows)
    active = np.flatnonzero(rows < end_rows)
    stride = 64 if len(rows) < 64 else 1
    while len(active):
        positions = rows[active, None] + np.arange(stride)
        matches = source.take(positions, mode="clip") == target.take(
            positions + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match & (rows[active] < end_rows[active])]
        stride = min(8 * stride, _MAX_CELLS_PER_STEP // max(len(active), 1) + 1)
    return np.minimum(rows, end_rows)
