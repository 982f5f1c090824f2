from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from homeworth.models.training import build_cv_folds
from homeworth.operators.matrix import DenseView
from homeworth.plans import classification
from homeworth.sources.folders import Folder
from tests.helpers import to_sorted_pandas


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    """Run the fold job and return its row counts, preprocessed sales and reloaded folds."""
    out = Folder(spark, str(tmp_path_factory.mktemp("folds")))
    counts = to_sorted_pandas(
        classification.fold_training_sets(spark, awkward_dir, out.path), "fold_no"
    )
    sales = classification.write_split_features(awkward_dir, out)
    return (
        counts,
        sales,
        build_cv_folds(sales.where(classification.IS_TRAIN), out / "folds"),
    )


def to_dense_pandas(df, default_values) -> pd.DataFrame:
    table = df.select("row_id", "features").toArrow()
    values = DenseView(default_values, range(len(default_values)))(table["features"])
    return pd.DataFrame(values, index=table["row_id"].to_numpy()).sort_index()


def test_folds_are_balanced_by_synthetic_rows(stored):
    counts, _, _ = stored
    assert (
        len(counts) == 15
        and (counts.n_real + counts.n_validation == counts.n_tier).all()
    )
    assert (counts.groupby("tier").n_validation.transform("sum") == counts.n_tier).all()
    majority_class_size = counts.groupby("fold_no").n_real.transform("max")
    assert (counts.n_real + counts.n_synthetic == majority_class_size).all()


def test_scaler_is_fitted_on_training_folds_only(stored):
    _, sales, folds = stored
    fold = folds[2]
    raw = to_dense_pandas(sales.rows.where(classification.IS_TRAIN), sales.background)
    train = to_dense_pandas(
        fold.balanced.where("NOT is_synthetic"), fold.scaler.background
    )
    validation = to_dense_pandas(fold.validation, fold.scaler.background)
    assert sorted([*train.index, *validation.index]) == list(raw.index)
    raw_train = raw.loc[train.index]
    expected = (raw - raw_train.mean()) / raw_train.std(ddof=0).replace(0, 1)
    np.testing.assert_allclose(
        pd.concat([train, validation]).sort_index(), expected, atol=1e-8
    )
