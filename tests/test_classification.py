import math

import numpy as np
import pytest
from homeworth.operators.information import select_k_best
from homeworth.plans import classification
from homeworth.sources.tables import read_table
from tests.helpers import to_sorted_pandas, read_arrow, write_tables


def test_cross_validation_uses_each_training_row_once(spark, awkward_dir):
    folds = to_sorted_pandas(
        classification.cross_validate_forest(spark, awkward_dir), "fold_no"
    )
    assert list(folds.fold_no) == [0, 1, 2, 3, 4] and np.ptp(folds.n_validation) <= 1
    assert set(folds.n_train) == {folds.n_validation.sum()} == {400}
    assert folds.mean_accuracy[0] == pytest.approx(
        (folds.n_correct / folds.n_validation).mean()
    )
    assert folds.mean_accuracy[0] > 0.7


@pytest.mark.slow
def test_all_models_are_validated_on_the_same_folds(spark, awkward_dir):
    folds = to_sorted_pandas(
        classification.cross_validate_models(spark, awkward_dir),
        "model_name",
        "fold_no",
    )
    assert list(folds.model_name.unique()) == ["boosting", "forest", "svm"]
    assert list(folds.n_validation) == [80] * 15 and folds.mean_accuracy.min() > 0.6


def test_refit_returns_empty_result_without_completed_trials(
    spark, awkward_dir, tmp_path
):
    data_dir = write_tables(
        tmp_path, search_trials=read_arrow(awkward_dir, "search_trials")[:0]
    )
    result = classification.refit_best_forest(spark, data_dir)
    assert result.isEmpty() and result.columns[-2:] == ["n_correct", "accuracy"]


def test_classifier_and_regression_use_the_same_test_set(spark, sample_dir):
    results = to_sorted_pandas(
        classification.classifier_vs_regression(spark, sample_dir), "approach", "tier"
    )
    assert list(results.approach) == ["forest"] * 3 + ["regression"] * 3
    assert list(results.n_test[:3]) == list(results.n_test[3:])
    for _, tier_metrics in results.groupby("approach"):
        assert set(tier_metrics.accuracy) == {tier_metrics.n_correct.sum() / 300}
        assert tier_metrics.n_correct.sum() > 0.55 * 300
