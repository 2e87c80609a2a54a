"""Helpers for building expressions over hundreds of columns.

Every ``Column`` method call is a round trip to the JVM, so wide expressions are passed as a single string.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, lit


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, safe for Hangul, spaces and dots."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def array_literal(values: Iterable, element_type: str | None = None) -> Column:
    """Build an array literal, mapping None to null. ``element_type`` is inferred from the values if omitted."""
    values = list(values)
    return from_json(
        lit(json.dumps(values)), f"array<{element_type or _infer_element_type(values)}>"
    )


def _infer_element_type(values: list) -> str:
    non_null = [value for value in values if value is not None]
    for python_type, sql_type in (
        (str, "string"),
        (bool, "boolean"),
        (float, "double"),
    ):
        if not non_null or any(isinstance(value, python_type) for value in non_null):
            return sql_type
    return "int" if max(map(abs, non_null)) < 2**31 else "bigint"


def double_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return expr("array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")")


def double_literal(value: float | None) -> str:
    """Format a finite number or None as an SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def finite_sql(name: str) -> str:
    """Return SQL that casts a column to double and replaces NaN and infinities with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('infinity'), {value}, NULL)"
