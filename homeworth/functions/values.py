"""Expressions for missing values, null-safe arithmetic and tier assignment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from homeworth.functions import sql


def finite(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return expr(sql.finite(sql.quoted(column)))


def is_missing(column: str) -> Column:
    """Return whether a numeric value is null, NaN or infinite."""
    return expr(f"({sql.is_finite(sql.quoted(column))}) IS NOT TRUE")


def ratio(numerator: str, denominator: str, otherwise: Column | float = 0.0) -> Column:
    """Divide where the denominator is positive, else use ``otherwise``. Null results become 0."""
    divisor = col(denominator)
    quotient = when(divisor > 0, col(numerator) / divisor).otherwise(otherwise)
    return coalesce(quotient, lit(0.0))


def years_since(start_year: str, end_year: str) -> Column:
    """Return the elapsed years, or 0 if either year is missing or the start is after the end."""
    return greatest(finite(end_year) - finite(start_year), lit(0.0))


def assign_tier(column: str, thresholds: Sequence[float | None]) -> Column:
    """Return the number of thresholds below the value; boundary values get the lower tier."""
    quoted_column = sql.quoted(column)
    tier_sql = " + ".join(
        f"int({quoted_column} > {sql.double(threshold)})" for threshold in thresholds
    )
    return expr(f"if({sql.is_finite(quoted_column)}, {tier_sql}, NULL)")


def code_to_name(column: str, names: Sequence[str]) -> Column:
    """Map a 0-based code to its name, or to null if the code is out of range."""
    return expr(f"get(array({', '.join(map(sql.text, names))}), {sql.quoted(column)})")
