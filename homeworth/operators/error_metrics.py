"""Regression metrics as aggregate expressions, for both batch and streaming queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    greatest,
    lit,
    try_divide,
    var_pop,
    when,
)

from homeworth.operators.columns import drop_incomplete_rows

# Minimum MAPE denominator, which avoids division by zero when the actual value is 0.
EPSILON = 2.0**-52


def mape(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute percentage error, in percent."""
    return 100 * avg(F.abs(actual - predicted) / greatest(F.abs(actual), lit(EPSILON)))


def mse(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return avg(error * error)


def r2(actual: Column, predicted: Column) -> Column:
    """Return R-squared. If ``actual`` is constant, return 1 for a perfect fit and 0 otherwise."""
    unexplained_ratio = try_divide(mse(actual, predicted), var_pop(actual))
    all_exact = bool_and(actual == predicted).cast("double")
    return when(F.min(actual) == F.max(actual), all_exact).otherwise(
        1 - unexplained_ratio
    )


def regression_report(
    df: DataFrame, actual_col: str, predicted_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics per group, over the rows in which both values are finite.

    ``price_accuracy`` is 100 minus ``mape``, so it can be negative.
    """
    input_cols = col(actual_col), col(predicted_col)
    percent_error = mape(*input_cols)
    return (
        drop_incomplete_rows(df, [actual_col, predicted_col])
        .groupBy(*group_by)
        .agg(
            count("*").alias("n_rows"),
            percent_error.alias("mape"),
            (100 - percent_error).alias("price_accuracy"),
            mse(*input_cols).alias("mse"),
            r2(*input_cols).alias("r2"),
        )
    )
