"""Test helpers for reading, writing and comparing small tables."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from homeworth.operators.matrix import FeatureMatrix, assemble_features
from homeworth.sources.tables import SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(query).to_arrow_table()


def read_arrow(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


def write_tables(folder: Path, **tables: pa.Table) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, table_path(folder, name))
    return str(folder)


def write_csv_files(folder: Path, lines: pa.Table) -> str:
    """Write a table of numbered lines as one CSV file per ``file_id``."""
    folder.mkdir(exist_ok=True)
    for file_id, texts in (
        to_sorted_pandas(lines, "line_no").groupby("file_id").line_text
    ):
        (folder / f"{file_id:010}.csv").write_text(
            "".join(f"{text}\n" for text in texts), "utf-8"
        )
    return str(folder)


def to_sorted_pandas(data, *sort_columns: str) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, sorted by ``sort_columns``."""
    return (
        _as_arrow(data).to_pandas().sort_values(list(sort_columns), ignore_index=True)
    )


def drop_incomplete_rows(df: pd.DataFrame, columns) -> pd.DataFrame:
    return df.replace([np.inf, -np.inf], np.nan).dropna(
        subset=list(columns), ignore_index=True
    )


def predict_prices_with_numpy(
    sales: pd.DataFrame, features, is_train=slice(None)
) -> np.ndarray:
    """Fit least squares on the training rows with NumPy and predict the price of every row."""
    values = sales[list(features)].to_numpy(float)
    values = values[:, np.ptp(values, axis=0) > 0]
    design = np.column_stack(
        [np.ones(len(values)), (values - values.mean(0)) / values.std(0)]
    )
    return (
        design
        @ np.linalg.lstsq(design[is_train], sales.price.to_numpy()[is_train], 1e-10)[0]
    )


def make_feature_matrix(
    spark, features: np.ndarray, labels, row_ids=None, n_partitions=3
) -> FeatureMatrix:
    feature_names = [f"x{i}" for i in range(features.shape[1])]
    columns = {
        "row_id": np.arange(len(features)) if row_ids is None else row_ids,
        "label": np.asarray(labels, dtype=np.int32),
        **dict(zip(feature_names, features.T.astype(float))),
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(n_partitions)
    matrix = assemble_features(df, feature_names)
    return matrix.with_rows(matrix.rows.drop(*feature_names))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats within tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert all(
                _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
            ), (actual_row, expected_row)


def _as_arrow(data) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    return list(
        zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
