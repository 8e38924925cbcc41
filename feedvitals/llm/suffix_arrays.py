"""Longest previous factor (LPF) arrays (Crochemore and Ilie, 2008) for the suffixes within a single task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ROW_BATCH_SIZE = 1 << 14


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """For each suffix in ``starts``, return the longest common prefix length with any suffix of smaller position.

    The best match is the nearest suffix with a smaller position on either side in the suffix array.
    Suffixes must be at least ``depth`` bytes long and are only compared up to that length. Longer factors
    are reported as ``depth``. Shorter ones are reported as 0, because the search exits early once the
    common prefix drops below ``depth``.
    """
    suffix_array = build_suffix_array(data, starts, depth)
    lcp = compute_lcp_array(data, starts[suffix_array], depth)
    sorted_positions = positions[suffix_array]
    previous_lcp = _lcp_with_previous_smaller(sorted_positions, lcp, depth)
    next_lcp = _lcp_with_previous_smaller(sorted_positions[::-1], lcp[::-1], depth)[
        ::-1
    ]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def build_suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts`` by their first ``depth`` bytes."""
    return np.argsort(
        sliding_window_view(data, depth)[starts].view(f"S{depth}").ravel(),
        kind="stable",
    )


def compute_lcp_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the next, capped at ``depth``."""
    windows = sliding_window_view(data, depth)
    lcp = np.empty(len(starts) - 1, np.int64)
    for batch_start in range(0, len(lcp), _ROW_BATCH_SIZE):
        prefixes = windows[starts[batch_start : batch_start + _ROW_BATCH_SIZE + 1]]
        mismatches = np.ones((len(prefixes) - 1, depth + 1), bool)
        np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :depth])
        lcp[batch_start : batch_start + _ROW_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix of smaller position, or 0 if below ``min_length``.

    Uses pointer jumping: while a suffix's target does not have a smaller position, follow the target's pointer.
    """
    pointers = np.arange(len(positions)) - 1
    min_lcp = np.concatenate([[0], lcp])
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        targets = pointers[active]
        min_lcp[active], pointers[active] = (
            np.minimum(min_lcp[active], min_lcp[targets]),
            pointers[targets],
        )
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)
