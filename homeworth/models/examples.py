"""Learner and model interfaces, and the labelled datasets used for training."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from threading import Semaphore
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from homeworth.operators.matrix import DenseView
from homeworth.runtime import run_concurrently
from homeworth.sources.folders import Folder

MAX_CONCURRENT_FITS = 8

# MLlib builds each model on the driver's JVM heap.
_HEAP_BYTES_PER_FIT = 768 * 2**20
# Fitting makes many short passes, so task count and size grow together until the size limit.
_SINGLE_TASK_ROWS = 2_500
_MAX_TASK_ROWS = 500_000


@dataclass(frozen=True)
class Examples:
    """Rows of ``row_id, label, held_out, features``, and the features selected for training.

    ``view`` lists the selected features from most to least informative, and ``edges`` gives each
    one's candidate split thresholds for boosted trees. Held-out rows are never used for fitting.
    ``class_sizes`` is the number of training rows per label.
    """

    rows: DataFrame
    class_sizes: Sequence[int]
    view: DenseView
    edges: Sequence[Sequence[float]]

    @property
    def n_training(self) -> int:
        return sum(self.class_sizes)

    @property
    def training_rows(self) -> DataFrame:
        return self.rows.where("NOT held_out")

    def keeping(self, select_k: int) -> Examples:
        """Return the dataset restricted to its ``select_k`` most informative features."""
        view = replace(self.view, positions=self.view.positions[:select_k])
        return replace(self, view=view, edges=self.edges[:select_k])


class Model(Protocol):
    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the class predicted from the scaled ``features``."""

    def save(self, folder: Folder) -> None:
        """Persist the model so that ``load`` can restore it."""


class Trial(NamedTuple):
    learner: Learner
    select_k: int


# Callback that receives a trial's index and its number of correct held-out predictions per fold.
type Recorder = Callable[[int, list[int]], None]


class Learner(ABC):
    """Base class for learners: frozen dataclasses holding one model type's hyperparameters."""

    @abstractmethod
    def fit(self, dataset: Examples) -> Model:
        """Fit on the rows that are not held out."""

    def count_correct(self, dataset: Examples) -> int:
        predictions = self.fit(dataset).predict(
            dataset.rows.where("held_out"), "predicted"
        )
        return predictions.where("predicted = label").count()

    @classmethod
    def validate(
        cls, trials: Sequence[Trial], folds: Sequence[Examples], record: Recorder
    ) -> None:
        """Evaluate trials on all folds concurrently, calling ``record`` as each trial completes."""
        spark = folds[0].rows.sparkSession
        fit_semaphore = Semaphore(compute_max_concurrent_fits(spark))

        def score_fold(trial: Trial, fold: Examples) -> int:
            with fit_semaphore:
                return trial.learner.count_correct(fold.keeping(trial.select_k))

        def run_trial(index: int, trial: Trial) -> None:
            record(
                index,
                run_concurrently(
                    spark, *[partial(score_fold, trial, fold) for fold in folds]
                ),
            )

        run_concurrently(
            spark, *[partial(run_trial, *args) for args in enumerate(trials)], limit=3
        )

    def settings(self) -> dict:
        return asdict(self)


def repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Partition and sort by ``row_id`` only, so that fits are reproducible across clusters."""
    return df.repartition(
        num_deterministic_partitions(n_rows), "row_id"
    ).sortWithinPartitions("row_id")


def num_deterministic_partitions(n_rows: int) -> int:
    """Return the partition count used by :func:`repartition_deterministically`."""
    return max(
        math.ceil(math.sqrt(n_rows / _SINGLE_TASK_ROWS)), n_rows // _MAX_TASK_ROWS, 2
    )


def compute_tasks_per_pass(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for the fewest full waves that fit ``n_rows``, as startup is slow."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_rows / _MAX_TASK_ROWS / cores))


def compute_max_concurrent_fits(spark: SparkSession) -> int:
    """Return how many models can be fitted concurrently given the driver's heap size."""
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return max(1, min(heap_bytes // _HEAP_BYTES_PER_FIT, MAX_CONCURRENT_FITS))
