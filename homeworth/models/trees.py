"""Array representation of boosted trees, and the fitted ensemble model."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from homeworth.operators.matrix import DenseView
from homeworth.runtime import ship_package
from homeworth.sources.folders import Folder

# Up to this many bytes per row, scanning every node in a level is faster than a per-row lookup.
_SWEPT_BYTES = 32


class TreeArrays(NamedTuple):
    """Complete binary trees of equal depth, stored as one array row per tree.

    The root is node 1. At node ``n``, a sample goes to ``2n + 1`` if its ``feature`` exceeds the
    ``threshold``, otherwise to ``2n``. ``value`` is indexed by tree, class and leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def between(self, start: int, end: int) -> TreeArrays:
        return TreeArrays(*(array[start:end] for array in self))

    def nodes(self, tree_index: int, values: np.ndarray, level: int) -> np.ndarray:
        """Return the node each sample reaches at ``level``; ``values`` has one row per feature."""
        features = self.feature[tree_index]
        thresholds = self.threshold[tree_index]
        n_scanned_levels = min(level, (_SWEPT_BYTES // values.itemsize).bit_length())
        nodes = np.ones(values.shape[1], np.uint8)
        for depth in range(n_scanned_levels):
            level_slice = slice(2**depth, 2 ** (depth + 1))
            goes_right = (
                values.take(features[level_slice], axis=0)
                > thresholds[level_slice, None]
            )
            goes_right &= (
                nodes
                == np.arange(level_slice.start, level_slice.stop, dtype=np.uint8)[
                    :, None
                ]
            )
            nodes += nodes + goes_right.any(axis=0)
        sample_indices = np.arange(len(nodes))
        nodes = nodes.astype(np.intp)
        offsets = features.astype(np.intp) * len(sample_indices)
        for _ in range(n_scanned_levels, level):
            nodes += nodes + (
                values.take(offsets.take(nodes) + sample_indices)
                > thresholds.take(nodes)
            )
        return nodes

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Return leaf values summed over all trees, with shape ``(n_classes, n_samples)``."""
        _, n_classes, n_leaves = self.value.shape
        scores = np.zeros((n_classes, values.shape[1]), np.float32)
        for tree_index, leaf_values in enumerate(self.value):
            leaves = (
                self.nodes(tree_index, values, n_leaves.bit_length() - 1) - n_leaves
            )
            scores += leaf_values.take(leaves, axis=1)
        return scores


@dataclass(frozen=True)
class TreeEnsemble:
    """Predicts the class with the highest score: its ``prior`` plus its summed leaf values."""

    view: DenseView
    prior: list[float]
    trees: TreeArrays

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        ship_package(rows.sparkSession)

        @arrow_udf("int")
        def predict_class(features: pa.Array) -> pa.Array:
            scores = self.trees.scores(np.ascontiguousarray(self.view(features).T))
            return pa.array((scores.T + self.prior).argmax(axis=1), pa.int32())

        return rows.withColumn(output_col, predict_class("features"))

    def save(self, folder: Folder) -> None:
        trees = {name: array.tolist() for name, array in self.trees._asdict().items()}
        folder.store_json(
            "trees.json", {"view": asdict(self.view), "prior": self.prior, **trees}
        )

    @classmethod
    def load(cls, folder: Folder) -> TreeEnsemble:
        state = folder.read_json("trees.json")
        trees = TreeArrays(*(np.array(state[name]) for name in TreeArrays._fields))
        return cls(DenseView(**state["view"]), state["prior"], trees)
