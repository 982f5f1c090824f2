"""Training pipeline shared by all classifiers: scale, oversample, select features, fit.

Scaling, oversampling and feature scores do not depend on a learner's hyperparameters, so they are
computed once, persisted as a training set, and reused by every fit on the same data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from homeworth.models.examples import Examples, Learner, Model, Trial
from homeworth.models.mllib import MllibModel
from homeworth.models.svm import KernelMachine
from homeworth.models.trees import TreeEnsemble
from homeworth.operators.information import (
    SELECT_K,
    ValueCounts,
    mutual_information,
    compute_quantile_edges,
    select_k_best,
)
from homeworth.operators.matrix import DenseView, FeatureMatrix
from homeworth.operators.oversampling import smote
from homeworth.operators.quantiles import Distribution
from homeworth.operators.scaling import Scaler
from homeworth.operators.splitting import N_FOLDS, stratified_folds
from homeworth.runtime import run_concurrently
from homeworth.sources.folders import Folder

TREE_BINS = 32

# Maps per-class feature value counts to a DataFrame of ``feature_pos`` and ``score``.
type FeatureScore = Callable[[ValueCounts], DataFrame]

_EXAMPLE_COLUMNS = ("row_id", "label", "features")
_EXAMPLE_SCHEMA = "row_id bigint, label int, features map<int, double>"
_MODEL_REGISTRY = {
    model.__name__: model for model in (TreeEnsemble, KernelMachine, MllibModel)
}


@dataclass(frozen=True)
class Classifier:
    """A fitted scaler, feature selection and model. Prediction never adds or drops rows."""

    scaler: Scaler
    model: Model
    settings: dict

    def predict(
        self, matrix: FeatureMatrix, output_col: str = "prediction"
    ) -> DataFrame:
        """Replace the unscaled ``features`` column with the predicted class in ``output_col``."""
        return self.model.predict(
            self.scaler.standard_scale(matrix).rows, output_col
        ).drop("features")

    def save(self, folder: Folder) -> None:
        self.scaler.save(folder)
        self.model.save(folder)
        model_type = type(self.model).__name__
        folder.store_json(
            "classifier.json", {"model": model_type, "settings": self.settings}
        )

    @classmethod
    def load(cls, folder: Folder) -> Classifier:
        metadata = folder.read_json("classifier.json")
        return cls(
            Scaler.load(folder),
            _MODEL_REGISTRY[metadata["model"]].load(folder),
            metadata["settings"],
        )

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        return folder.has("classifier.json")


@dataclass(frozen=True)
class TrainingSet:
    """Persisted scaled, balanced training rows, and validation rows using the same scaler.

    ``ranking`` lists the features from most to least informative, with ``scores`` in the same
    order. ``edges`` holds candidate split thresholds for boosted trees, by feature position.
    """

    folder: Folder
    scaler: Scaler
    class_sizes: list[int]
    n_validation: int
    ranking: list[int]
    scores: list[float]
    edges: list[list[float]]

    @classmethod
    def build(
        cls,
        training: FeatureMatrix,
        folder: Folder,
        validation: FeatureMatrix | None = None,
        score: FeatureScore | None = None,
        n_bins: int = TREE_BINS,
        balance: bool = True,
    ) -> TrainingSet:
        """Write the training set to ``folder``, or load it if it already exists.

        Features are ranked by ``score``, which defaults to binned mutual information with the
        label. If ``balance`` is false, no synthetic rows are added.
        """
        if not folder.has("summary.json"):
            summary = _write_training_set(
                training, validation, folder, score, n_bins, balance
            )
            folder.store_json("summary.json", summary)
        return cls(folder, Scaler.load(folder), **folder.read_json("summary.json"))

    @property
    def balanced(self) -> DataFrame:
        return self.folder.read("balanced", f"{_EXAMPLE_SCHEMA}, is_synthetic boolean")

    @property
    def validation(self) -> DataFrame:
        return self.folder.read("validation", _EXAMPLE_SCHEMA)

    @property
    def examples(self) -> Examples:
        """The training rows, plus any validation rows flagged as ``held_out``."""
        df = self.balanced.selectExpr(*_EXAMPLE_COLUMNS, "false AS held_out")
        if self.n_validation:
            df = df.union(
                self.validation.selectExpr(*_EXAMPLE_COLUMNS, "true AS held_out")
            )
        view = DenseView(self.scaler.background, self.ranking)
        edges = [self.edges[position] for position in self.ranking]
        return Examples(df, self.class_sizes, view, edges)

    def fit(
        self, learner: Learner, folder: Folder, select_k: int = SELECT_K
    ) -> Classifier:
        """Fit and save a classifier unless one exists in ``folder``, then load and return it."""
        if not Classifier.is_saved(folder):
            ranked_features = [self.scaler.names[position] for position in self.ranking]
            folder.store_json(
                "feature_scores.json", dict(zip(ranked_features, self.scores))
            )
            top_features = ranked_features[:select_k]
            settings = {
                "select_k": len(top_features),
                **learner.settings(),
                "features": top_features,
            }
            model = learner.fit(self.examples.keeping(select_k))
            Classifier(self.scaler, model, settings).save(folder)
        return Classifier.load(folder)


def build_cv_folds(
    training: FeatureMatrix, folder: Folder, n_folds: int = N_FOLDS
) -> list[TrainingSet]:
    """Build one training set per stratified fold, holding that fold out for validation."""
    with_folds = training.with_rows(
        stratified_folds(training.rows, ["row_id"], "label", n_folds)
    )

    def build_fold(fold_no: int) -> TrainingSet:
        train = with_folds.where(f"fold_no != {fold_no}")
        validation = with_folds.where(f"fold_no = {fold_no}")
        return TrainingSet.build(train, folder / f"fold_{fold_no}", validation)

    return run_concurrently(
        folder.spark, *[partial(build_fold, fold_no) for fold_no in range(n_folds)]
    )


def cross_validate(
    learner: Learner, folds: Sequence[TrainingSet], select_k: int = SELECT_K
) -> list[int]:
    """Return the number of correct predictions on each fold after fitting on the other folds."""
    results = {}
    datasets = [fold.examples.keeping(select_k) for fold in folds]
    learner.validate([Trial(learner, select_k)], datasets, results.__setitem__)
    return results[0]


def _write_training_set(
    training: FeatureMatrix,
    validation: FeatureMatrix | None,
    folder: Folder,
    score: FeatureScore | None,
    n_bins: int,
    balance: bool,
) -> dict:
    training = training.with_rows(training.rows.select(*_EXAMPLE_COLUMNS))
    class_sizes = training.class_sizes()
    if not class_sizes:
        raise ValueError("There are no rows to train on")
    scaler = Scaler.fit(training, sum(class_sizes.values()))
    scaler.save(folder)

    def write_validation() -> int:
        if validation is None:
            return 0
        scaled_df = scaler.standard_scale(validation).rows.select(*_EXAMPLE_COLUMNS)
        return folder.store("validation", scaled_df).count()

    def write_training() -> dict:
        scaled = scaler.standard_scale(training)
        sizes_to_balance = class_sizes if balance else {}
        balanced = scaled.with_rows(
            folder.store("balanced", lambda: smote(scaled, sizes_to_balance).rows)
        )
        balanced_sizes = class_sizes | dict.fromkeys(
            sizes_to_balance, max(class_sizes.values())
        )
        value_counts = ValueCounts.of(balanced, balanced_sizes)
        distributions = value_counts.distributions(n_bins)
        scores_df = (
            score(value_counts)
            if score
            else mutual_information(value_counts, distributions)
        )
        scores_df = select_k_best(scores_df, balanced.width)
        ranked = sorted(
            scores_df.selectExpr("score_rank", "feature_pos", "score").collect()
        )
        return {
            "class_sizes": [
                balanced_sizes.get(label, 0) for label in range(max(class_sizes) + 1)
            ],
            "ranking": [position for _, position, _ in ranked],
            "scores": [value for _, _, value in ranked],
            "edges": [
                _compute_tree_bin_edges(distribution, n_bins)
                for distribution in distributions
            ],
        }

    summary, n_validation = run_concurrently(
        folder.spark, write_training, write_validation
    )
    return {**summary, "n_validation": n_validation}


def _compute_tree_bin_edges(distribution: Distribution, n_bins: int) -> list[float]:
    """Return quantile bin edges, plus the minimum value so it can be split off even when rare."""
    edges = {distribution.buckets[0].low, *compute_quantile_edges(distribution, n_bins)}
    return sorted(edges - {distribution.buckets[-1].high})
