"""Helpers for quoting column names and converting SQL expressions to columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each output column name to a Column or an SQL expression string.
Expressions = Mapping[str, Column | str]


def quoted(name: str) -> str:
    """Quote `name` as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_columns(expressions: Expressions) -> dict[str, Column]:
    """Convert expressions to a name-to-Column mapping for `withColumns`."""
    return {
        name: F.expr(expr) if isinstance(expr, str) else expr
        for name, expr in expressions.items()
    }


def as_aliased_columns(expressions: Expressions) -> list[Column]:
    """Convert expressions to aliased columns for `select` and `agg`."""
    return [column.alias(name) for name, column in as_columns(expressions).items()]
