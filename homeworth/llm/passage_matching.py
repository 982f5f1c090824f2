"""Passage similarity settings and exact Jaccard comparison of a text with a candidate source."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from homeworth.llm import arrays
from homeworth.llm.words import (
    SHINGLE_WORDS,
    hash_shingles,
    find_word_bounds,
    hash_words,
)

# Key collisions only cost an extra comparison; they never produce an incorrect result.
SPARE_KEY_BITS = 12
PAIR_KEYS = ["doc_id", "text_hash", "source_id"]
MATCH_COLUMNS = (
    "start",
    "end",
    "source_start",
    "source_end",
    "n_words",
    "n_common",
    "n_distinct",
)
VERIFIED_SCHEMA = ", ".join(f"{name} bigint" for name in (*PAIR_KEYS, *MATCH_COLUMNS))

# Ascending shingle indices in a passage, and the matching index of each in the source.
type Matches = tuple[np.ndarray, np.ndarray]
# A passage range, a source range, and the intersection and union sizes of their shingle sets.
type Part = tuple[slice, slice, int, int]


@dataclass(frozen=True)
class PassageSearchConfig:
    """Settings for near-duplicate passage search.

    A passage has at least ``min_words`` words. To be a candidate, at least ``min_collisions`` of
    its ``n_hashes`` min-hashes must collide.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    n_hashes: int = 8
    min_collisions: int = 2

    def __post_init__(self) -> None:
        if not (0 < self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "A passage must hold a shingle, and the threshold must be in (0, 1]"
            )
        if not 0 < self.min_collisions <= self.n_hashes:
            raise ValueError("min_collisions must be between 1 and n_hashes")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


class Shingles(NamedTuple):
    """Ordered shingle hashes for a batch of texts, with each shingle's byte range in its text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> Shingles:
        word_hashes, word_offsets = hash_words(texts)
        hashes, offsets = hash_shingles(word_hashes, word_offsets, width)
        first_words = arrays.concat_ranges(word_offsets[:-1], np.diff(offsets))
        last_words = (
            np.minimum(
                first_words + width, np.repeat(word_offsets[1:], np.diff(offsets))
            )
            - 1
        )
        starts, ends = find_word_bounds(texts)
        return cls(hashes, starts[first_words], ends[last_words], offsets)

    def of_text(self, row: int) -> np.ndarray:
        return np.arange(self.offsets[row], self.offsets[row + 1])

    def span(self, indices: np.ndarray) -> np.ndarray:
        return np.array([self.starts[indices[0]], self.ends[indices[-1]]])

    def excerpts(
        self,
        texts: pa.ChunkedArray,
        rows: np.ndarray,
        begin: np.ndarray,
        end: np.ndarray,
    ) -> list[bytes]:
        """Extract the bytes covered by each shingle range from its row of ``texts``."""
        data, offsets = arrays.to_byte_buffer(texts)
        spans = zip(
            offsets[rows] + self.starts[begin], offsets[rows] + self.ends[end - 1]
        )
        return [data[low:high].tobytes() for low, high in spans]


def find_overlaps(
    groups: np.ndarray, begins: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal ranges covered by at least ``min_depth`` intervals of the same group.

    Returns the group, begin and end of each range.
    """
    endpoints = np.concatenate([groups << 32 | begins, groups << 32 | ends])
    points, inverse = np.unique(endpoints, return_inverse=True)
    is_covered = (
        np.cumsum(np.bincount(inverse, np.repeat([1, -1], len(groups)))) >= min_depth
    )
    boundaries = points[np.diff(is_covered, prepend=False)]
    return (
        boundaries[::2] >> 32,
        boundaries[::2] & 0xFFFFFFFF,
        boundaries[1::2] & 0xFFFFFFFF,
    )


def find_equal_ranges(
    sorted_hashes: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper bound of each shingle in ``sorted_hashes``."""
    order, (first, end) = shingles.argsort(), np.empty((2, len(shingles)), np.int64)
    # Binary search is much faster on sorted queries, as consecutive lookups follow similar paths.
    sorted_queries = shingles[order]
    first[order], end[order] = (
        sorted_hashes.searchsorted(sorted_queries, side) for side in ("left", "right")
    )
    return first, end


def periods_of(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's distance from its previous occurrence, or 0 if there is none."""
    order = arrays.stable_argsort(shingles)
    periods = np.zeros(len(shingles), np.int64)
    repeats = np.flatnonzero(~arrays.run_start_mask(shingles[order]))
    periods[order[repeats]] = order[repeats] - order[repeats - 1]
    return periods


def find_nearest_matches(
    passage: np.ndarray,
    source: np.ndarray,
    expected_positions: np.ndarray,
    source_positions: np.ndarray,
) -> Matches:
    """Match each shared shingle to the source occurrence nearest its expected position."""
    order = arrays.stable_argsort(source)
    sorted_hashes = source[order]
    positions = source_positions[order]
    first, end = find_equal_ranges(sorted_hashes, passage)
    matched = np.flatnonzero(first < end)
    first = first[matched]
    last = end[matched] - 1
    expected = expected_positions[matched]
    if (first == last).all():
        return matched, order[first]
    keys = (sorted_hashes.searchsorted(sorted_hashes) << 32) + positions
    right = keys.searchsorted((first << 32) + expected).clip(first, last)
    left = np.maximum(right - 1, first)
    is_left_nearest = expected - positions[left] <= positions[right] - expected
    return matched, order[np.where(is_left_nearest, left, right)]


def count_shingles(ours: np.ndarray, theirs: np.ndarray) -> tuple[int, int]:
    """Return the intersection and union sizes of two shingle sets. Neither may be empty."""
    sorted_arrays = map(np.sort, (ours, theirs, np.concatenate([ours, theirs])))
    n_ours, n_theirs, n_union = (
        1 + np.count_nonzero(arr[1:] != arr[:-1]) for arr in sorted_arrays
    )
    return n_ours + n_theirs - n_union, n_union


class RangeComparator:
    """Compare shingle ranges of two texts by Jaccard similarity, caching each pair's result."""

    def __init__(
        self, passage: np.ndarray, source: np.ndarray, threshold: float
    ) -> None:
        self.own = passage
        self.source = source
        self.threshold = threshold
        self._compared = {}

    def similar(
        self, begin: int, end: int, source_begin: int, source_end: int
    ) -> Part | None:
        """Return both ranges and their shingle counts if they meet the threshold, else None."""
        if (cache_key := (begin, end, source_begin, source_end)) not in self._compared:
            passage_range = slice(begin, end)
            source_range = slice(source_begin, source_end)
            result = None
            # The first pair is often the only one, so skip the cost of setting up the upper bound.
            if (
                not self._compared
                or self._most_similarity(passage_range, source_range) >= self.threshold
            ):
                n_common, n_distinct = count_shingles(
                    self.own[passage_range], self.source[source_range]
                )
                if n_common / n_distinct >= self.threshold:
                    result = passage_range, source_range, n_common, n_distinct
            self._compared[cache_key] = result
        return self._compared[cache_key]

    def _most_similarity(self, ours: slice, theirs: slice) -> float:
        """Return an upper bound on the Jaccard similarity of the two ranges.

        Assumes that every shingle in ``ours`` that occurs anywhere in the source is in ``theirs``.
        """
        passage_prev, shared_prev, source_prev = self._previous_places
        n_ours = int(np.count_nonzero(passage_prev[ours] < ours.start))
        n_theirs = int(np.count_nonzero(source_prev[theirs] < theirs.start))
        n_common = min(int(np.count_nonzero(shared_prev[ours] < ours.start)), n_theirs)
        return n_common / (n_ours + n_theirs - n_common)

    @cached_property
    def _previous_places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of each shingle's previous occurrence, used to count distinct shingles in a range.

        A shingle is counted only if the range begins after its previous occurrence.
        """
        passage_prev, source_prev = (
            np.where(periods > 0, np.arange(len(periods)) - periods, -1).astype(
                np.int32
            )
            for periods in map(periods_of, (self.own, self.source))
        )
        first, end = find_equal_ranges(np.sort(self.source), self.own)
        return (
            passage_prev,
            np.where(first < end, passage_prev, len(passage_prev)),
            source_prev,
        )


def find_similar_ranges(
    passage: np.ndarray,
    source: np.ndarray,
    matches: Matches,
    config: PassageSearchConfig,
    target_mask: np.ndarray | None = None,
    comparator: RangeComparator | None = None,
) -> Iterator[Part]:
    """Yield range pairs that meet the similarity threshold, with intersection and union sizes.

    Each range starts and ends on a matched shingle. A range below the threshold is split at its
    largest gap and retried. If ``target_mask`` is given, only ranges containing a position set in
    the mask are considered. Calls for the same two texts can share a ``comparator`` to avoid
    comparing the same pair of ranges twice.
    """
    (passage_idx, source_idx), min_length = matches, config.min_shingles
    comparator = comparator or RangeComparator(passage, source, config.threshold)
    gaps = np.maximum(
        passage_idx[1:] - passage_idx[:-1], np.abs(source_idx[1:] - source_idx[:-1])
    )
    mask_bytes = None if target_mask is None else target_mask.tobytes()
    stack = [(0, len(passage_idx) - 1)] if len(passage_idx) else []
    while stack:
        first, last = stack.pop()
        begin = passage_idx.item(first)
        end = passage_idx.item(last) + 1
        if end - begin < min_length or (
            mask_bytes is not None and mask_bytes.find(1, begin, end) < 0
        ):
            continue
        matched_idx = source_idx[first : last + 1]
        source_begin = matched_idx.item(matched_idx.argmin())
        source_end = matched_idx.item(matched_idx.argmax()) + 1
        if result := comparator.similar(begin, end, source_begin, source_end):
            yield result
        else:
            split_idx = first + int(gaps[first:last].argmax())
            stack += [(split_idx + 1, last), (first, split_idx)]
