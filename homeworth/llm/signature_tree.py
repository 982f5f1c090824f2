"""Jaccard similarity self-join over a bounded block of sets, using a tree of token bitmaps."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from homeworth.llm import arrays
from homeworth.llm.components import merge_component_labels

_BITS_PER_TOKEN = 8
_MIN_BITS = 1024
_WORDS_PER_BATCH = 2**16


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one level of the tree. Node ``i`` has children ``2 i`` and ``2 i + 1``.

    ``bitmaps`` is the OR of the token bitmaps in a node's subtree. Over the sets in that subtree,
    ``hidden`` is the maximum number of tokens lost to bit collisions, and ``matchable`` is the
    maximum number of tokens that also occur in other sets.
    """

    bitmaps: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray
    matchable: np.ndarray
    hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> _TreeLevel:
        left_children = np.arange(0, len(self), 2)
        upper_bounds = (self.max_sizes, self.matchable, self.hidden)
        return _TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, left_children),
            np.minimum.reduceat(self.min_sizes, left_children),
            *(np.maximum.reduceat(values, left_children) for values in upper_bounds),
        )

    def may_link(self, pairs: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return a mask of the node pairs whose size and overlap bounds can meet ``threshold``."""
        common_bits = np.bitwise_count(
            self.bitmaps[pairs[0]] & self.bitmaps[pairs[1]]
        ).sum(1, int)
        max_overlap = np.minimum(
            common_bits + self.hidden[pairs].min(0), self.matchable[pairs].min(0)
        )
        min_sizes = self.min_sizes[pairs]
        max_sizes = self.max_sizes[pairs]
        passes_size_filter = _meets_threshold(
            max_sizes.min(0), min_sizes.max(0), threshold
        )
        return passes_size_filter & _meets_threshold(
            max_overlap, min_sizes.sum(0) - max_overlap, threshold
        )


class SignatureTree:
    """Binary tree with one leaf per set of ``tokens``, in ``offsets`` order.

    Similar sets should be adjacent. ``sizes`` holds the full set sizes, so tokens that occur in only
    one set may be omitted.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> None:
        _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = (counts > 1)[inverse]
        self._tokens = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
        self._offsets = arrays.lengths_to_offsets(is_shared)[offsets]

        target_bits = max(_MIN_BITS, _BITS_PER_TOKEN * len(self._tokens) // len(sizes))
        n_bits = 64 * (min(target_bits, np.count_nonzero(counts > 1)) // 64 + 1)
        bits = np.zeros((len(sizes), n_bits), dtype=bool)
        bits[arrays.offsets_to_row_indices(self._offsets), self._tokens % n_bits] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        shared_counts = np.diff(self._offsets)
        collision_counts = shared_counts - np.bitwise_count(bitmaps).sum(1, int)
        self._levels = [
            _TreeLevel(bitmaps, sizes, sizes, shared_counts, collision_counts)
        ]
        while len(self._levels[-1]) > 1:
            self._levels.append(self._levels[-1].parents())

    def links(
        self, threshold: Fraction, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a 2 x N array of the set index pairs with Jaccard similarity of at least ``threshold``.

        Given ``labels`` for known connected components, return only a spanning forest of the merged
        components instead. Nodes in the same component are never compared, so a large cluster of
        near-duplicates costs far less than an all-pairs comparison.
        """
        matches = [np.empty((2, 0), int)]
        node_labels = self._node_groups(
            np.arange(len(self._levels[0])) if labels is None else labels
        )
        stack = [(len(self._levels) - 1, np.zeros((2, 1), int))]
        while stack:
            height, pairs = stack.pop()
            left_labels, right_labels = node_labels[height][pairs]
            pairs = pairs[:, (left_labels != right_labels) | (left_labels < 0)]
            pairs = pairs[:, self._levels[height].may_link(pairs, threshold)]
            if height:
                stack += [
                    (height - 1, batch) for batch in self._children(pairs, height)
                ][::-1]
            elif labels is None:
                matches.append(self._verified(pairs, threshold))
            elif pairs.size:
                labels = merge_component_labels(
                    labels, *self._verified(pairs, threshold, labels)
                )
                node_labels = self._node_groups(labels)
        if labels is None:
            return np.hstack(matches)
        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        return np.stack([labels[non_roots], non_roots])

    def _children(self, pairs: np.ndarray, height: int) -> Iterator[np.ndarray]:
        child_level = self._levels[height - 1]
        child_offsets = np.array([[[0, 0, 1, 1]], [[0, 1, 0, 1]]])
        children = (2 * pairs[:, :, None] + child_offsets).reshape(2, -1)
        children = children[
            :, (children[0] <= children[1]) & (children[1] < len(child_level))
        ]
        batch_size = max(_WORDS_PER_BATCH // child_level.bitmaps.shape[1], 1)
        return (
            children[:, start : start + batch_size]
            for start in range(0, children.shape[1], batch_size)
        )

    def _node_groups(self, labels: np.ndarray) -> list[np.ndarray]:
        """Return, per level, the label shared by all sets in each node's subtree, or -1 if they differ."""
        node_labels = [labels]
        while len(node_labels[-1]) > 1:
            left_children = np.arange(0, len(node_labels[-1]), 2)
            low, high = (
                ufunc.reduceat(node_labels[-1], left_children)
                for ufunc in (np.minimum, np.maximum)
            )
            node_labels.append(np.where(low == high, low, -1))
        return node_labels

    def _verified(
        self, pairs: np.ndarray, threshold: Fraction, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Filter candidate pairs by exact similarity. With ``labels``, skip pairs already connected."""
        sizes = self._levels[0].min_sizes
        matches = []
        parents = {}

        def find_root(set_index: int) -> int:
            root = labels[set_index]
            while root in parents:
                root = parents[root]
            return root

        for left, right in pairs.T.tolist():
            if labels is not None and find_root(left) == find_root(right):
                continue
            overlap = len(
                np.intersect1d(self._set(left), self._set(right), assume_unique=True)
            )
            if _meets_threshold(
                overlap, sizes[left] + sizes[right] - overlap, threshold
            ):
                matches.append((left, right))
                if labels is not None:
                    low, high = sorted((find_root(left), find_root(right)))
                    parents[high] = low
        return np.array(matches, int).reshape(-1, 2).T

    def _set(self, set_index: int) -> np.ndarray:
        return self._tokens[self._offsets[set_index] : self._offsets[set_index + 1]]


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return threshold.denominator * numerator >= threshold.numerator * denominator
