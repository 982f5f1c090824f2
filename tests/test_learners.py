from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col

from homeworth.models import svm
from homeworth.models.examples import Examples
from homeworth.models.forest import RandomForest
from homeworth.models.mllib import MllibLearner, MllibModel
from homeworth.models.svm import KernelSvm
from homeworth.models.trees import TreeArrays
from homeworth.operators.matrix import DenseView
from tests.helpers import make_feature_matrix

N_TRAINING, N_HELD_OUT = 1_200, 300


@pytest.fixture(scope="module")
def rings(spark) -> Examples:
    """Build three concentric rings (not linearly separable) with two extra noise features."""
    rng = np.random.default_rng(0)
    n_rows = N_TRAINING + N_HELD_OUT
    labels = np.arange(n_rows) % 3
    angles = rng.uniform(0, 2 * np.pi, n_rows)
    radii = 1 + labels + rng.normal(0, 0.2, n_rows)
    noise = rng.normal(0, 0.3, n_rows), rng.random(n_rows) < 0.05
    points = np.column_stack([radii * np.cos(angles), radii * np.sin(angles), *noise])
    bin_edges = [
        np.unique(np.quantile(x, np.arange(1, 32) / 32)).tolist() for x in points.T
    ]
    is_held_out = col("row_id") >= N_TRAINING
    df = make_feature_matrix(spark, points, labels).rows.withColumn(
        "held_out", is_held_out
    )
    return Examples(
        df.cache(), [N_TRAINING // 3] * 3, DenseView([0.0] * 4, [0, 1, 2, 3]), bin_edges
    )


def get_tree_nodes(model) -> list:
    if isinstance(model, MllibModel):
        return model.fitted.stages[0].toDebugString.splitlines()[1:]
    return [array.tolist() for array in model.trees]


def to_numpy_arrays(dataset: Examples) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature values with shape (n_features, n_rows), the labels and the training mask."""
    table = dataset.rows.toArrow()
    values = dataset.view(table["features"]).T.copy()
    return values, table["label"].to_numpy(), ~table["held_out"].to_numpy()


def n_correct(model, dataset: Examples) -> int:
    return (
        model.predict(dataset.rows, "guess").where("held_out AND guess = label").count()
    )


def make_mllib_forest() -> MllibLearner:
    return MllibLearner(RandomForestClassifier(numTrees=10, maxDepth=10, seed=42))


def test_forest_passes_params_to_mllib_and_subsampled_model_scores_all_rows(rings):
    learner = RandomForest(4, 20, min_samples_split=5, criterion="entropy", n_bins=64)
    subsampled_model = replace(learner, max_rows=300).fit(rings)
    full_forest = learner.fit(rings).fitted.stages[0]
    subsampled_forest = subsampled_model.fitted.stages[0]
    assert (full_forest.getNumTrees, full_forest.getMinInstancesPerNode()) == (4, 3)
    assert (
        full_forest.getMaxDepth(),
        full_forest.getImpurity(),
        full_forest.getMaxBins(),
    ) == (20, "entropy", 64)
    assert subsampled_forest.totalNumNodes < 0.6 * full_forest.totalNumNodes
    assert (
        subsampled_model.predict(rings.rows, "guess").count() == N_TRAINING + N_HELD_OUT
    )


@pytest.mark.parametrize("kind", [np.uint8, float])
def test_tree_traversal_returns_correct_nodes_at_every_depth(kind):
    rng = np.random.default_rng(0)
    expected = np.ones(500, int)
    values, thresholds = (
        rng.integers(0, 32, shape).astype(kind) for shape in ((6, 500), 1_024)
    )
    split_features = rng.integers(0, 6, 1_024)
    trees = TreeArrays(split_features[None], thresholds[None], np.zeros((1, 3, 1_024)))
    for depth in range(1, 11):
        expected += expected + (
            values[split_features[expected], np.arange(500)] > thresholds[expected]
        )
        np.testing.assert_array_equal(trees.nodes(0, values, depth), expected)


def test_svm_derives_gamma_from_variance_and_warns_on_non_convergence(rings):
    with pytest.warns(RuntimeWarning, match="did not converge"):
        model = KernelSvm(n_landmarks=8, max_iterations=1).fit(rings)
    values, _, is_train = to_numpy_arrays(rings)
    assert model.gamma == pytest.approx(1 / (4 * values[:, is_train].var()))
    assert not any(classifier["converged"] for classifier in model.duels)
    assert all(
        classifier["converged"]
        for classifier in KernelSvm(n_landmarks=8).fit(rings).duels
    )


def test_svm_reaches_same_optimum_without_materializing_kernel_features(
    rings, monkeypatch
):
    values, labels, is_train = to_numpy_arrays(rings)

    def compute_objectives(model) -> np.ndarray:
        landmarks = np.array(model.landmarks)
        objectives = []
        for classifier in model.duels:
            mask = is_train & np.isin(labels, classifier["classes"])
            weights = np.array(classifier["weights"])
            scores = (
                svm._rbf_kernel(values.T[mask], landmarks, model.gamma) @ weights
                + classifier["offset"]
            )
            losses = 1 - np.where(
                labels[mask] == classifier["classes"][1], scores, -scores
            )
            squared_norm = (
                weights @ svm._rbf_kernel(landmarks, landmarks, model.gamma) @ weights
            )
            objectives.append(squared_norm / 2 + losses.clip(0).sum())
        return np.array(objectives)

    materialized_model = KernelSvm(n_landmarks=40).fit(rings)
    monkeypatch.setattr(svm, "MAX_STORED_VALUES", 1_000)
    monkeypatch.setattr(svm, "LinearSVC", None)
    multipass_model = KernelSvm(n_landmarks=40).fit(rings)
    assert all(classifier["converged"] for classifier in multipass_model.duels)
    assert (
        compute_objectives(multipass_model)
        <= compute_objectives(materialized_model) * (1 + 2e-4)
    ).all()
    assert n_correct(multipass_model, rings) > 0.9 * N_HELD_OUT
