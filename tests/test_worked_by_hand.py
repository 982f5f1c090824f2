"""Test jobs on small synthetic datasets against hand-computed expected results."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeworth.plans import cleaning, evaluation
from homeworth.sources.tables import SCHEMAS
from tests.helpers import write_tables

NAN = float("nan")


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a function that writes a table (omitted columns are null) and returns the data dir."""

    def write_table(table: str, columns: str, *rows: tuple) -> str:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return write_tables(tmp_path, **{table: pa.Table.from_pylist(records, schema)})

    return write_table


@pytest.fixture
def logs(tables):
    tables(
        "search_trials",
        "run_id model_name trial_no params fold_scores",
        (1, "forest", 0, None, [0.9, NAN, 0.9]),
        (1, "forest", 1, {"select_k": 5}, [0.5] * 5),
        (1, "forest", 2, {"select_k": 6}, [0.5, 1, 0.75, 0.75, 0.75]),
        (1, "forest", 2, {"select_k": 6}, [0.5, 1, 0.75, 0.75, 0.75]),
        (1, "forest", 3, {"select_k": 7}, [0.75] * 5),
    )
    return tables(
        "tier_predictions",
        "run_id model_name sale_id actual_tier predicted_tier",
        *[
            (1, "forest", *row)
            for row in [(1, 0, 0), (1, 0, 0), (2, 0, 1), (3, 2, 2), (4, 1, -1)]
        ],
        *[(1, "svm", *row) for row in [(1, 0, 0), (2, 0, 1), (3, 2, None)]],
        (1, "boosting", 1, 0, 2),
    )


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def test_derive_features(spark, tables):
    data_dir = tables(
        "listings",
        "row_id sale_date rooms bedroom2 landsize building_area year_built",
        (1, "31/2/2021", 3, 0, 0, 100, 2000),
        (2, "3/12/2021", 4, 2, 400, 100, 1971),
        (3, None, None, 4, 400, 50, 2030),
        (4, "01/02/2022", 2, NAN, None, None, None),
    )
    assert collect_sorted_rows(cleaning.derive_features(spark, data_dir)) == [
        (1, None, None, None, 0, 0, 3),
        (2, 2021, 12, 3, 0.25, 50, 2),
        (3, 2021, 12, 3, 0.125, 0, 0.75),
        (4, 2022, 2, 1, 0.25, 0, 1),
    ]


def test_preview_listings(spark, tables):
    data_dir = tables(
        "listings", "row_id price", *[(i, i) for i in (70, 9, 8, 30, 5)], (6, NAN)
    )
    columns = ("row_id", "price", "n_rows", "n_columns")
    actual = collect_sorted_rows(cleaning.preview_listings(spark, data_dir), *columns)
    assert actual == [
        (5, 5, 6, 19),
        (6, None, 6, 19),
        (8, 8, 6, 19),
        (9, 9, 6, 19),
        (30, 30, 6, 19),
    ]


def test_best_trial_breaks_ties_by_earliest_trial(spark, logs):
    columns = ("trial_no", "score", "n_complete", "select_k")
    assert collect_sorted_rows(evaluation.best_trial(spark, logs), *columns) == [
        (2, 0.75, 3, 6)
    ]


def test_search_progress(spark, logs):
    columns = ("trial_no", "score", "best_so_far", "improved")
    assert collect_sorted_rows(evaluation.search_progress(spark, logs), *columns) == [
        (0, None, None, False),
        (1, 0.5, 0.5, True),
        (2, 0.75, 0.75, True),
        (3, 0.75, 0.75, False),
    ]


def test_unfinished_searches(spark, logs):
    assert collect_sorted_rows(evaluation.unfinished_searches(spark, logs)) == [
        *[(1, "boosting", trial_no, "not_started", 0) for trial_no in range(30)],
        (1, "forest", 0, "failed", 2),
        *[(1, "forest", trial_no, "not_started", 0) for trial_no in range(4, 30)],
    ]


def test_validation_vs_test(spark, logs):
    assert collect_sorted_rows(evaluation.validation_vs_test(spark, logs)) == [
        (1, "boosting", None, 1, 0, None),
        (1, "forest", 0.75, 4, 0.5, True),
        (1, "svm", None, 2, 0.5, None),
    ]


def test_compare_models_assigns_same_rank_to_ties(spark, logs):
    assert collect_sorted_rows(evaluation.compare_models(spark, logs)) == [
        (1, "boosting", 1, 0, 0, 3),
        (1, "forest", 4, 2, 0.5, 1),
        (1, "svm", 2, 1, 0.5, 1),
    ]


def test_pooled_confusion_matrices(spark, logs):
    confusion_df = evaluation.compare_confusions(spark, logs)
    assert confusion_df.count() == 27
    assert collect_sorted_rows(
        confusion_df.where("model_name = 'forest' AND n_rows + row_share > 0")
    ) == [
        ("forest", "High", "High", 1, 1, 2 / 3),
        ("forest", "Low", "Low", 1, 0.5, 2 / 3),
        ("forest", "Low", "Medium", 1, 0.5, 2 / 3),
    ]


def test_compare_model_pairs(spark, logs):
    assert collect_sorted_rows(evaluation.compare_model_pairs(spark, logs)) == [
        (1, "boosting", "forest", 1, 0, 0, 1, 0, 0),
        (1, "boosting", "svm", 1, 0, 0, 1, 0, 0),
        (1, "forest", "svm", 2, 1, 0, 0, 1, 2),
    ]
