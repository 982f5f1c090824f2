"""Helpers for column selection, row filtering, deduplication and DataFrame previews."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from homeworth.functions import sql
from homeworth.functions.values import finite


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``source``."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(
            f"Required columns are absent from {source}: {', '.join(missing)}"
        )


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` present in ``df``, for steps that skip missing columns."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order. All of them must exist."""
    require_columns(df.columns, columns, "the table")
    return df.selectExpr(*map(sql.quoted, columns))


def drop_columns_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose name matches a regular expression."""
    remaining_columns = [name for name in df.columns if not re.search(pattern, name)]
    return select_columns(df, remaining_columns)


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``columns`` is null, NaN or infinite."""
    conditions = [f"{sql.quoted(name)} IS NOT NULL" for name in columns]
    conditions += [
        sql.is_finite(sql.quoted(name))
        for name in _get_float_columns(df)
        if name in columns
    ]
    return df.where(" AND ".join(conditions))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns({name: finite(name) for name in _get_float_columns(df)})


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols`` values.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    ranked_df = df.withColumn("_age", row_number().over(window))
    return ranked_df.where("_age = 1").drop("_age")


def get_table_shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and column count."""
    return df.count(), len(df.columns)


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, plus the table's shape excluding those columns."""
    n_rows, n_columns = get_table_shape(df.drop(*order_by))
    head_df = nullify_non_finite(df.orderBy(*order_by).limit(limit))
    return head_df.selectExpr("*", f"{n_rows}L AS n_rows", f"{n_columns} AS n_columns")


def _get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]
