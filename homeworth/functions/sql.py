"""Render identifiers and literals as SQL, for expressions that are repeated over many columns."""

import json
from collections.abc import Iterable

_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a string literal. Dollar signs are escaped too, or Spark would expand ``${...}``."""
    return f"'{value.translate(_ESCAPES)}'"


def double(value: float | None) -> str:
    """Return a double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Return an array literal that is a single query plan node regardless of its length."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def bigint_array_literal(values: Iterable[int]) -> str:
    return (
        f"from_json('{json.dumps([int(value) for value in values])}', 'array<bigint>')"
    )


def is_finite(expression: str) -> str:
    """Return a finiteness check. Spark orders NaN above infinity, so one comparison covers both."""
    return f"abs(double({expression})) < double('inf')"


def finite(expression: str) -> str:
    """Cast the expression to double, replacing NaN and infinities with NULL."""
    return f"if({is_finite(expression)}, double({expression}), NULL)"
