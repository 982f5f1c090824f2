import math

import numpy as np
import pytest
from homeworth.operators.information import (
    ValueCounts,
    mutual_information,
    select_k_best,
)
from homeworth.operators.scaling import Scaler
from homeworth.plans import features, features_sql
from homeworth.runtime import create_local_dataframe
from tests.helpers import to_sorted_pandas, make_feature_matrix, run_sql


def test_scaler_uses_population_stddev_and_includes_zeros(spark, out):
    matrix = make_feature_matrix(
        spark, np.array([[1, 0.1, 0, 0], [2, 0.1, 0, 0], [3, 0.1, 0, 1]]), [0] * 3
    )
    Scaler.fit(matrix).save(out)
    scaled = to_sorted_pandas(
        Scaler.load(out).standard_scale(matrix).as_columns("row_id"), "row_id"
    )
    np.testing.assert_allclose(scaled.x0, [-math.sqrt(1.5), 0, math.sqrt(1.5)])
    np.testing.assert_allclose(scaled.x3, np.array([-1, -1, 2]) / math.sqrt(2))
    assert not scaled.x1.any() and not scaled.x2.any()


def test_mutual_information_of_label_copy_equals_label_entropy(spark):
    matrix = make_feature_matrix(
        spark, np.array([[0, 0, 7], [0, 1, 7], [1, 0, 7], [1, 1, 7]]), [0, 0, 1, 1]
    )
    scores = to_sorted_pandas(mutual_information(ValueCounts.of(matrix)), "feature_pos")
    assert list(scores.score) == [pytest.approx(math.log(2)), 0, 0]
    assert list(scores.n_bins) == [2, 2, 1]


def test_select_k_best_breaks_ties_by_highest_feature_index(spark):
    scores_df = create_local_dataframe(
        spark, enumerate([0.5, 0.2 + 1e-12, 0.2]), "feature_pos int, score double"
    )
    assert sorted(select_k_best(scores_df, 2).collect()) == [
        (0, 0.5, 1, 0),
        (2, 0.2, 2, 1),
    ]


def test_select_k_best_writes_only_selected_features(spark, awkward_dir, out):
    selected = features.select_k_best(spark, awkward_dir, out.path).toPandas()
    nonzero_values = (
        run_sql(features_sql.NONZERO_FEATURES, awkward_dir).to_pandas().merge(selected)
    )
    actual = to_sorted_pandas(
        out.read("features").selectExpr("row_id", "explode(features)"), "row_id", "key"
    )
    expected = nonzero_values.sort_values(["row_id", "new_pos"])[
        ["row_id", "new_pos", "feature_value"]
    ]
    np.testing.assert_allclose(actual[actual.value != 0], expected)


@pytest.mark.parametrize(
    ("tables", "n_rows"), [("sample_dir", 1_500), ("awkward_dir", 501)]
)
def test_mutual_information_with_approx_bin_edges_is_within_tolerance(
    spark, request, tables, n_rows
):
    data_dir = request.getfixturevalue(tables)
    estimated = to_sorted_pandas(
        features.mutual_information_approx(spark, data_dir), "feature_pos"
    )
    exact = to_sorted_pandas(
        run_sql(features_sql.MUTUAL_INFORMATION_SCORES, data_dir), "feature_pos"
    )
    errors = (estimated.score - exact.score).abs()
    assert errors.max() < 0.002 + 10 / n_rows
    assert errors[exact.n_bins <= 2].max() < 1e-9


def reference_neighbour_score(
    values: np.ndarray, labels: np.ndarray, k: int = 3
) -> float:
    def digamma_plus_constant(n: int) -> float:
        return (1 / np.arange(1, n)).sum()

    terms = []
    for value, label in zip(values, labels):
        distances, is_same_class = np.abs(values - value), labels == label
        radius = np.sort(distances[is_same_class])[: k + 1][-1]
        n_same_class, n_any_class = (
            (distances[mask] <= radius).sum() - (radius > 0)
            for mask in (is_same_class, ...)
        )
        counts = (n_same_class, len(values), n_any_class, is_same_class.sum())
        terms.append(np.dot([1, 1, -1, -1], [digamma_plus_constant(n) for n in counts]))
    return max(np.mean(terms), 0)


def test_knn_and_binned_mutual_information_are_correlated(spark, sample_dir):
    knn_scores = to_sorted_pandas(
        features.mutual_information_neighbours(spark, sample_dir), "feature_pos"
    )
    binned_scores = to_sorted_pandas(
        run_sql(features_sql.MUTUAL_INFORMATION_SCORES, sample_dir), "feature_pos"
    )
    assert list(knn_scores.feature_name) == list(binned_scores.feature_name)
    assert knn_scores.score.between(0, math.log(3)).all()
    assert knn_scores.score.corr(binned_scores.score) > 0.85
