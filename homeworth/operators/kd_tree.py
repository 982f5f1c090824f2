"""A k-d tree with methods vectorised over batches of points.

The nearest-neighbour search uses it twice: a tree built on a sample assigns rows to the regions
used as shuffle keys, and a tree built on each region prunes distance computations within a task.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LEAF_ROWS = 1_024
_LEAF_TO_MIN_CHILD_RATIO = 8
_SPLIT_SAMPLE_ROWS = 512
_QUERY_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-12


class Points(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


class _SplitNode(NamedTuple):
    """Points at or below ``cut`` on ``axis`` go to node ``left``, the rest to ``left + 1``."""

    axis: int
    cut: float
    left: int


class _LeafNode(NamedTuple):
    """A leaf's bounding box, and its points as offsets from ``low`` on the non-constant ``axes``."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    axes: np.ndarray
    shifted: np.ndarray
    half_norms: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, indices: np.ndarray, k: int) -> _LeafNode:
        values = points.take(indices, axis=0)
        low, high = values.min(axis=0), values.max(axis=0)
        axes = np.flatnonzero(low != high)
        # If all points are identical, any k suffice; keep one extra in case it is the query itself.
        indices = indices if axes.size else indices[: k + 1]
        shifted = values[: len(indices)].take(axes, axis=1) - low[axes]
        return cls(
            low,
            high,
            indices,
            axes,
            shifted,
            np.einsum("ij,ij->i", shifted, shifted) / 2,
        )


@dataclass
class KdTree:
    """A tree stored as a flat list of split nodes and leaf IDs, with parents before children."""

    nodes: list[_SplitNode | int]
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int, first_leaf_no: int = 0
    ) -> tuple[KdTree, list[np.ndarray]]:
        """Return the tree and per-leaf row indices. Only all-duplicate leaves exceed ``leaf_size``."""
        nodes = []
        leaves = []
        queue = deque([np.arange(len(points))])
        while queue:
            indices = queue.popleft()
            if len(indices) > leaf_size and (
                split := _choose_split(points, indices, leaf_size)
            ):
                axis, threshold = split
                nodes.append(
                    _SplitNode(axis, threshold, left=len(nodes) + len(queue) + 1)
                )
                left_mask = points[indices, axis] <= threshold
                queue += [indices[left_mask], indices[~left_mask]]
            else:
                nodes.append(first_leaf_no + len(leaves))
                leaves.append(indices)
        return cls(nodes), leaves

    def enclose(self, low: np.ndarray, high: np.ndarray) -> None:
        """Compute every node's bounding box bottom-up from the bounds of the leaves."""
        self.low, self.high = np.empty((2, len(self.nodes), low.shape[1]))
        for node_idx, node in reversed(list(enumerate(self.nodes))):
            if isinstance(node, _SplitNode):
                self.low[node_idx] = self.low[node.left : node.left + 2].min(axis=0)
                self.high[node_idx] = self.high[node.left : node.left + 2].max(axis=0)
            else:
                self.low[node_idx], self.high[node_idx] = low[node], high[node]

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf that each point falls into."""
        leaf_ids = np.empty(len(points), dtype=np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node_idx, indices = stack.pop()
            if not isinstance(node := self.nodes[node_idx], _SplitNode):
                leaf_ids[indices] = node
            elif indices.size:
                left_mask = points[indices, node.axis] <= node.cut
                stack += [
                    (node.left, indices[left_mask]),
                    (node.left + 1, indices[~left_mask]),
                ]
        return leaf_ids

    def within(
        self, points: np.ndarray, radius_sq: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaf IDs and the indices of points within squared distance ``radius_sq`` of the leaf.

        The caller may reduce ``radius_sq`` in place while iterating to prune the remaining traversal.
        Split nodes update a lower bound on the split axis only; leaves test the full bounding box.
        """
        stack = [(0, np.arange(len(points)), np.zeros(len(points)))]
        while stack:
            node_idx, indices, lower_bound = stack.pop()
            in_range = lower_bound < radius_sq[indices]
            indices = indices[in_range]
            lower_bound = lower_bound[in_range]
            node = self.nodes[node_idx]
            if indices.size and isinstance(node, _SplitNode):
                coords = points[indices, node.axis]
                bounds_idx = ([node_idx, node.left, node.left + 1], node.axis, None)
                parent_sq, left_sq, right_sq = (
                    coords - coords.clip(self.low[bounds_idx], self.high[bounds_idx])
                ) ** 2
                stack.append((node.left, indices, lower_bound + (left_sq - parent_sq)))
                stack.append(
                    (node.left + 1, indices, lower_bound + (right_sq - parent_sq))
                )
            elif indices.size:
                diffs = points.take(indices, axis=0)
                diffs -= diffs.clip(self.low[node_idx], self.high[node_idx])
                yield node, indices[
                    np.einsum("ij,ij->i", diffs, diffs) < radius_sq[indices]
                ]


def find_nearest_points(
    queries: Points,
    references: Points,
    radius_sq: np.ndarray,
    k: int,
    shrink_factor: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and squared distances of each query's ``k`` neighbours, excluding itself.

    Missing neighbours have infinite distance. Results are exact only within ``radius_sq``, which
    shrinks during the search to ``shrink_factor`` times the k-th best squared distance.
    """
    best_distances = np.full((len(queries.ids), k), np.inf)
    best_ids, radius_sq = (
        np.zeros(best_distances.shape, dtype=np.int64),
        radius_sq.copy(),
    )
    if not len(queries.ids) or not len(references.ids):
        return best_ids, best_distances
    tree, indices_by_leaf = KdTree.build(references.values, _LEAF_ROWS)
    leaves = [
        _LeafNode.of(references.values, indices, k) for indices in indices_by_leaf
    ]
    tree.enclose(
        np.array([leaf.low for leaf in leaves]),
        np.array([leaf.high for leaf in leaves]),
    )

    def search_leaf(leaf_id: int, query_indices: np.ndarray) -> None:
        low, _, indices, axes, shifted, half_norms = leaves[leaf_id]
        n_candidates = min(k + 1, len(indices))
        for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
            batch = query_indices[start : start + _QUERY_BATCH_SIZE]
            # Select candidates with a matrix product, then compute their exact distances.
            shifted_queries = queries.values.take(batch, axis=0) - low
            similarity = shifted_queries.take(axes, axis=1) @ shifted.T
            similarity -= half_norms
            norms = np.einsum("ij,ij->i", shifted_queries, shifted_queries)
            tolerance = _ROUNDING_TOLERANCE * (norms + half_norms.max())
            may_improve = (
                norms - 2 * similarity.max(axis=1)
                <= best_distances[batch, -1] + tolerance
            )
            batch = batch[may_improve]
            similarity = similarity[may_improve]
            candidates = indices[
                similarity.argpartition(-n_candidates, axis=1)[:, -n_candidates:]
            ]
            diffs = references.values[candidates] - queries.values[batch, None]
            distances = np.einsum("ijk,ijk->ij", diffs, diffs)
            distances[references.ids[candidates] == queries.ids[batch, None]] = np.inf
            distances = np.hstack([best_distances[batch], distances])
            ids = np.hstack([best_ids[batch], references.ids[candidates]])
            top_k = distances.argsort(axis=1, kind="stable")[:, :k]
            best_distances[batch] = np.take_along_axis(distances, top_k, axis=1)
            best_ids[batch] = np.take_along_axis(ids, top_k, axis=1)
            radius_sq[batch] = np.minimum(
                radius_sq[batch], best_distances[batch, -1] * shrink_factor
            )

    query_leaf_ids = tree.homes(queries.values)
    sort_order = query_leaf_ids.argsort(kind="stable")
    for query_indices in np.split(
        sort_order, np.flatnonzero(np.diff(query_leaf_ids[sort_order])) + 1
    ):
        search_leaf(query_leaf_ids[query_indices[0]], query_indices)
    for leaf_id, query_indices in tree.within(queries.values, radius_sq):
        if (
            cross_leaf_indices := query_indices[
                query_leaf_ids[query_indices] != leaf_id
            ]
        ).size:
            search_leaf(leaf_id, cross_leaf_indices)
    return best_ids, best_distances


def _choose_split(
    points: np.ndarray, indices: np.ndarray, leaf_size: int
) -> tuple[int, float] | None:
    """Return the axis and threshold that explain the most variance, or None if all points are equal.

    This splits on one-hot indicators before continuous features, which prunes well because
    standardised indicator values lie far apart. Splits that leave a tiny child are a last resort.
    """
    min_child_fraction = leaf_size / _LEAF_TO_MIN_CHILD_RATIO / len(indices)
    for sample_indices in (indices[:: 1 + len(indices) // _SPLIT_SAMPLE_ROWS], indices):
        sample = points[sample_indices]
        low, high = sample.min(axis=0), sample.max(axis=0)
        axes = np.flatnonzero(low < high)
        if axes.size:
            sample = sample[:, axes]
            thresholds = sample.mean(axis=0).clip(
                low[axes], np.nextafter(high[axes], -np.inf)
            )
            right_fraction = (sample > thresholds).mean(axis=0)
            explained_var = np.abs(sample - thresholds).mean(axis=0) ** 2 / (
                right_fraction * (1 - right_fraction)
            )
            balance = np.minimum(right_fraction, 1 - right_fraction).clip(
                max=min_child_fraction
            )
            best_idx = np.lexsort((explained_var, balance))[-1]
            return int(axes[best_idx]), float(thresholds[best_idx])
    return None
