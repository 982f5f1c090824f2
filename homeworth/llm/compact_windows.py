"""Compact windows, which encode the min-hashes of all subsequences of a text (Peng et al., 2023).

In the Cartesian tree of a text's token hashes, each node is the minimum of the range spanned by its
subtree. All subsequences in that range that include the node share it as their min-hash.
"""

from typing import NamedTuple

import numpy as np

from homeworth.llm import arrays

_CHUNK_SIZE = 2**15


class CompactWindows(NamedTuple):
    """Windows where ``centre`` is the argmin of each ``[left, right]`` subrange containing it."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> CompactWindows:
    """Return a window for each Cartesian tree node that spans at least ``min_length`` tokens.

    ``offsets`` delimits the texts. ``hashes`` are unsigned 32-bit values; ties are broken in favour
    of the leftmost position.
    """
    centres = find_window_centres(hashes, offsets, min_length)
    text_indices = np.searchsorted(offsets, centres, side="right") - 1
    # A node's range is bounded by two of its ancestors, which also span at least min_length tokens.
    keys = hashes[centres].astype(np.int64) << 31 | np.arange(len(centres))
    prev_smaller = _find_previous_smaller(keys, text_indices)
    next_smaller = (
        len(keys) - 1 - _find_previous_smaller(keys[::-1], text_indices[::-1])[::-1]
    )
    left = np.where(prev_smaller >= 0, centres[prev_smaller] + 1, offsets[text_indices])
    right = (
        np.where(
            next_smaller < len(keys),
            centres.take(next_smaller, mode="clip"),
            offsets[text_indices + 1],
        )
        - 1
    )
    return CompactWindows(left, centres, right)


def find_window_centres(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the upper tree nodes: positions that are the minimum of a ``min_length`` window."""
    n_starts = np.maximum(np.diff(offsets) - min_length + 1, 0)
    run_lengths = np.column_stack([n_starts, np.diff(offsets) - n_starts]).ravel()
    is_valid_start = np.repeat(np.tile([True, False], len(n_starts)), run_lengths)
    positions = np.arange(_CHUNK_SIZE + min_length)
    centre_chunks = [np.empty(0, np.int64)]
    for start in range(0, len(hashes) - min_length + 1, _CHUNK_SIZE):
        chunk = (
            hashes[start : start + _CHUNK_SIZE + min_length - 1].astype(np.int64) << 31
        )
        minima = arrays.sliding_min(chunk | positions[: len(chunk)], min_length)
        minima = minima[is_valid_start[start : start + len(minima)]]
        centre_chunks.append(
            start + (minima[arrays.run_start_mask(minima)] & (2**31 - 1))
        )
    centres = np.concatenate(centre_chunks)
    return centres[arrays.run_start_mask(centres)]


def _find_previous_smaller(keys: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Find the index of each key's previous smaller key in its text, or -1, by pointer jumping."""
    nearest = np.where(
        arrays.run_start_mask(text_indices), -1, np.arange(len(keys)) - 1
    )
    pending = np.flatnonzero(nearest >= 0)
    while len(
        pending := pending[
            (nearest[pending] >= 0) & (keys[nearest[pending]] > keys[pending])
        ]
    ):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
