"""Support vector classifier with an RBF kernel.

An exact kernel SVM needs the kernel value of every pair of rows. This module approximates the
kernel with a fixed number of landmark rows (the Nystroem method; Williams and Seeger, 2001) and
fits MLlib's ``LinearSVC`` in that feature space for each pair of classes (one-vs-one). MLlib caches
the expanded features, which are many times larger than the input. Large class pairs therefore use
the ``hinge`` solver, which minimises the same objective over all rows without materializing them.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, var_pop
from pyspark.sql.types import StructType

from homeworth.functions.draws import SEED, uniform
from homeworth.models.examples import Examples, Learner
from homeworth.models.hinge import Plane, fit_plane
from homeworth.operators.matrix import DenseView, matrix_to_list_array
from homeworth.runtime import checkpoint, run_concurrently, ship_package
from homeworth.sources.folders import Folder

MAX_STORED_VALUES = 2**26

_MIN_EIGENVALUE = 1e-8
_ROWS_PER_BLOCK = 512
_ROWS_PER_PARTITION = 20_000
_EXPANDED_FEATURES_SCHEMA = (
    StructType().add("label", "double").add("features", VectorUDT())
)


@dataclass(frozen=True)
class KernelSvm(Learner):
    """RBF SVM learner. ``cost`` penalises margin violations; gamma is set from feature variance.

    The solver stops when the relative change in its objective falls below ``tolerance``. If it
    reaches ``max_iterations`` first, ``fit`` warns and the model is marked as not converged.
    """

    cost: float = 1.0
    n_landmarks: int = 400
    tolerance: float = 1e-4
    max_iterations: int = 1_000
    seed: int = SEED

    def fit(self, dataset: Examples) -> KernelMachine:
        spark = dataset.rows.sparkSession
        view = dataset.view
        ship_package(spark)
        rows = dataset.training_rows
        sample = rows.orderBy(uniform("landmarks", "row_id", seed=self.seed)).limit(
            self.n_landmarks
        )
        variance, sample = run_concurrently(
            spark, lambda: _pooled_variance(rows, view), sample.toArrow
        )
        landmarks = view(sample.sort_by("row_id")["features"])
        gamma = 1 / (len(view.positions) * variance) if variance > 0 else 1.0

        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        keep_mask = eigenvalues > _MIN_EIGENVALUE * eigenvalues[-1]
        basis = eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])

        def expand_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                expanded = (
                    _rbf_kernel(view(batch["features"]), landmarks, gamma) @ basis
                )
                yield pa.record_batch(
                    {"label": batch["label"], "features": _to_dense_vectors(expanded)}
                )

        sizes = dataset.class_sizes
        classes = np.flatnonzero(dataset.class_sizes).tolist()
        pairs = list(combinations(classes, 2))
        large_pairs = [
            (a, b)
            for a, b in pairs
            if (sizes[a] + sizes[b]) * len(basis) > MAX_STORED_VALUES
        ]
        blocks_df = checkpoint(_to_feature_blocks(rows, view)) if large_pairs else None

        def fit_with_hinge(neg_label: int, pos_label: int) -> Plane:
            def compute_kernels(
                batch: pa.RecordBatch,
            ) -> Iterator[tuple[np.ndarray, int]]:
                for label, block in zip(batch["label"].to_pylist(), batch["points"]):
                    points = np.frombuffer(block.as_py()).reshape(
                        -1, len(view.positions)
                    )
                    yield _rbf_kernel(points, landmarks, gamma), (
                        1 if label == pos_label else -1
                    )

            pair_df = blocks_df.where(col("label").isin(neg_label, pos_label))
            return fit_plane(
                pair_df,
                compute_kernels,
                basis,
                self.cost,
                self.tolerance,
                self.max_iterations,
            )

        def fit_with_mllib(neg_label: int, pos_label: int) -> Plane:
            n_rows = sizes[neg_label] + sizes[pos_label]
            pair_df = (
                rows.where(col("label").isin(neg_label, pos_label))
                .repartition(math.ceil(n_rows / _ROWS_PER_PARTITION), "row_id")
                .selectExpr(f"double(label = {pos_label}) AS label", "features")
                .mapInArrow(expand_features, _EXPANDED_FEATURES_SCHEMA)
            )
            reg_param = 1 / (self.cost * n_rows)
            stopping_params = {"tol": self.tolerance, "maxIter": self.max_iterations}
            model = LinearSVC(
                regParam=reg_param, standardization=False, **stopping_params
            ).fit(pair_df)
            n_iterations = model.summary().totalIterations
            return Plane(model.coefficients.toArray(), model.intercept, n_iterations)

        def fit_pair(*pair: int) -> dict:
            plane = (
                fit_with_hinge(*pair) if pair in large_pairs else fit_with_mllib(*pair)
            )
            return {
                "classes": list(pair),
                "weights": (basis @ plane.weights).tolist(),
                "offset": plane.offset,
                "n_iterations": plane.n_iterations,
                "converged": plane.n_iterations < self.max_iterations,
            }

        pair_models = run_concurrently(
            spark, *[partial(fit_pair, *pair) for pair in pairs]
        )
        if unconverged := [
            model["classes"] for model in pair_models if not model["converged"]
        ]:
            message = f"Classes {unconverged} did not converge in {self.max_iterations} iterations"
            warnings.warn(message, RuntimeWarning, stacklevel=2)
        return KernelMachine(view, gamma, landmarks.tolist(), classes, pair_models)


@dataclass(frozen=True)
class KernelMachine:
    """Predicts by voting among the one-vs-one models in ``duels``; summed margins break ties."""

    view: DenseView
    gamma: float
    landmarks: list[list[float]]
    classes: list[int]
    duels: list[dict]

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        ship_package(rows.sparkSession)

        @arrow_udf("int")
        def predict_class(features: pa.Array) -> pa.Array:
            kernel = _rbf_kernel(
                self.view(features), np.array(self.landmarks), self.gamma
            )
            votes, margins = np.zeros((2, len(self.classes), len(kernel)))
            for pair_model in self.duels:
                margin = kernel @ pair_model["weights"] + pair_model["offset"]
                class_indices = np.searchsorted(self.classes, pair_model["classes"])
                votes[class_indices] += [margin <= 0, margin > 0]
                margins[class_indices] += [-margin, margin]
            best_indices = np.where(
                votes == votes.max(axis=0), margins, -np.inf
            ).argmax(axis=0)
            return pa.array(np.take(self.classes, best_indices), pa.int32())

        return rows.withColumn(output_col, predict_class("features"))

    def save(self, folder: Folder) -> None:
        folder.store_json("machine.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> KernelMachine:
        state = folder.read_json("machine.json")
        return cls(**state | {"view": DenseView(**state["view"])})


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    exponents = points @ (2 * gamma * landmarks.T)
    exponents -= gamma * (points**2).sum(axis=1, keepdims=True)
    exponents -= gamma * (landmarks**2).sum(axis=1)
    return np.exp(exponents, out=exponents)


def _to_feature_blocks(rows: DataFrame, view: DenseView) -> DataFrame:
    """Pack the selected features into small ``points`` matrices, each with a single ``label``."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in view.in_slices(batches):
            points = view(batch["features"])
            labels = batch["label"].to_numpy()
            for label in np.unique(labels).tolist():
                class_points = points[labels == label]
                blocks = np.array_split(
                    class_points, math.ceil(len(class_points) / _ROWS_PER_BLOCK)
                )
                packed = [block.tobytes() for block in blocks]
                yield pa.record_batch(
                    {"label": [label] * len(packed), "points": packed}
                )

    return rows.select("label", "features").mapInArrow(
        pack_blocks, "label bigint, points binary"
    )


def _to_dense_vectors(values: np.ndarray) -> pa.StructArray:
    """Convert matrix rows to the SQL struct representation of MLlib dense vectors."""
    fields = {
        "type": pa.array(np.ones(len(values), dtype=np.int8)),
        "size": pa.nulls(len(values), pa.int32()),
        "indices": pa.nulls(len(values), pa.list_(pa.int32())),
        "values": matrix_to_list_array(values),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _pooled_variance(rows: DataFrame, view: DenseView) -> float:
    """Return the population variance over all values of all selected features."""
    return rows.select(explode(view.as_array())).agg(var_pop("col")).first()[0]
