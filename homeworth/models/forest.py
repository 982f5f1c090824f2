"""Random forest classifier backed by MLlib."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassifier

from homeworth.functions.draws import SEED, uniform
from homeworth.models.examples import Examples, Learner
from homeworth.models.mllib import MllibLearner, MllibModel

MAX_DEPTH = 30


@dataclass(frozen=True)
class RandomForest(Learner):
    """Fits trees on bootstrap samples, considering ``sqrt(n_features)`` features per split.

    MLlib only supports a minimum child size, so ``min_samples_split`` is approximated by requiring
    half that many rows per child. Split thresholds are the edges of ``n_bins`` quantile bins.

    Deep trees grow with the row count, and MLlib holds the whole forest in one JVM. ``max_rows``
    limits memory use by downsampling the training data to about that many rows, using a hash of
    the row ID and the same fraction for every class. All rows are still scored.
    """

    n_estimators: int = 50
    max_depth: int = 10
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    criterion: str = "gini"
    n_bins: int = 32
    max_rows: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.criterion not in ("gini", "entropy"):
            raise ValueError(
                f"The criterion must be gini or entropy, not {self.criterion!r}"
            )
        if (
            min(self.n_estimators, self.min_samples_leaf) < 1
            or not 0 < self.max_depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"Sizes must be positive and the depth at most {MAX_DEPTH}: {self}"
            )

    def fit(self, dataset: Examples) -> MllibModel:
        estimator = RandomForestClassifier(
            numTrees=self.n_estimators,
            maxDepth=self.max_depth,
            minInstancesPerNode=max(
                self.min_samples_leaf, math.ceil(self.min_samples_split / 2)
            ),
            impurity=self.criterion,
            featureSubsetStrategy="sqrt",
            maxBins=self.n_bins,
            seed=self.seed,
            cacheNodeIds=True,
            rawPredictionCol="",
            probabilityCol="",
        )
        return MllibLearner(estimator).fit(self.bounded(dataset))

    def bounded(self, dataset: Examples) -> Examples:
        """Downsample the dataset to about ``max_rows`` training rows if it exceeds that limit."""
        if self.max_rows is None or dataset.n_training <= self.max_rows:
            return dataset
        fraction = self.max_rows / dataset.n_training
        sampled_df = dataset.rows.where(
            uniform("forest rows", "row_id", seed=self.seed) < fraction
        )
        class_sizes = [round(fraction * size) for size in dataset.class_sizes]
        return replace(dataset, rows=sampled_df, class_sizes=class_sizes)
