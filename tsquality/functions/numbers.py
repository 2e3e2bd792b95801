"""Numeric comparison, rounding and null-handling helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tsquality.functions.names import quoted

# Values within this tolerance are treated as equal, so summation order never affects a comparison.
TOLERANCE = 1e-9

# The storage type of all measures and statistics, and the smallest magnitude that overflows it.
STORED_TYPE = "decimal(10,2)"
_STORED_LIMIT = 99_999_999.995


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(col_name)})"
    return F.expr(f"CASE WHEN abs({value}) < double('infinity') THEN {value} END")


def exceeds(value: Column, limit: Column) -> Column:
    """Return whether `value` exceeds `limit` by more than the tolerance; false if either is null or NaN."""
    return F.coalesce(F.nanvl(value - limit, F.lit(0.0)) > TOLERANCE, F.lit(False))


def to_stored_decimal(col_name: str) -> Column:
    """Cast the column to the storage type, rounding half away from zero and returning null on overflow."""
    return F.expr(f"try_cast({quoted(col_name)} AS {STORED_TYPE})")


def overflows(col_name: str) -> Column:
    """Return whether a finite value is too large for the storage type."""
    return F.coalesce(F.abs(finite_or_null(col_name)) >= _STORED_LIMIT, F.lit(False))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, terms)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return total(F.when(condition, 1).otherwise(0) for condition in conditions)
