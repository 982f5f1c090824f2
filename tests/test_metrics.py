import pytest

from homeworth.operators.class_metrics import ClassPredictions
from homeworth.operators.error_metrics import regression_report
from homeworth.runtime import create_local_dataframe
from tests.helpers import to_sorted_pandas


def test_classification_metrics_match_hand_computed_values(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1), (None, 1), (2, None)]
    predictions = ClassPredictions(
        create_local_dataframe(spark, pairs, "y int, guess int"), "y", "guess"
    )
    assert predictions.accuracy().first() == (6, 3, 2, 1, 0.5)
    confusion_matrix = to_sorted_pandas(predictions.confusion_matrix(), "y", "guess")
    assert list(confusion_matrix.n_rows) == [2, 1, 0, 1, 1, 0, 0, 1, 0]
    f1 = {
        row.report_line: row.f1_score
        for row in predictions.classification_report().collect()
    }
    expected_by_class = {"0": 2 / 3, "1": 0.4, "2": 0}
    expected_overall = {"accuracy": 0.5, "macro_avg": 16 / 45, "weighted_avg": 7 / 15}
    assert f1 == pytest.approx(expected_by_class | expected_overall)


def test_regression_metrics_match_hand_computed_values(spark):
    rows = [("plain", 100.0, 110.0), ("plain", 200.0, 180.0), ("plain", 400.0, 400.0)]
    rows += [("exact", 5.0, 5.0), ("off", 1.0, 4.0), ("off", 1.0, float("nan"))]
    df = create_local_dataframe(spark, rows, "run string, y double, guess double")
    report = {
        run: metrics
        for run, *metrics in regression_report(df, "y", "guess", ["run"]).collect()
    }
    assert report["plain"] == pytest.approx([3, 20 / 3, 280 / 3, 500 / 3, 277 / 280])
    assert report["exact"] == [1, 0, 100, 0, 1]
    assert report["off"] == [1, 300, -200, 9, 0]
