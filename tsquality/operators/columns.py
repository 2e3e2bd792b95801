"""Helpers for selecting, normalising and reshaping value columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import Expressions, as_aliased_columns
from tsquality.functions.numbers import finite_or_null, to_stored_decimal


def nullify_non_finite(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing NaN and infinities with null."""
    return df.withColumns({name: finite_or_null(name) for name in value_cols})


def stored_values(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Cast the columns to the decimal storage type, replacing values that do not fit with null."""
    return df.withColumns({name: to_stored_decimal(name) for name in value_cols})


def unpivot_measures(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to long format (`id_cols`, `measure_name`, `value`), dropping null values."""
    return df.unpivot(list(id_cols), list(value_cols), "measure_name", "value").where(
        "value IS NOT NULL"
    )


def explode_labelled_rows(
    label_col: str, fields_by_label: Mapping[str, Expressions]
) -> Column:
    """Return a generator column that emits one row per mapping entry, with its key in `label_col`."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(label).alias(label_col), *as_aliased_columns(fields))
                for label, fields in fields_by_label.items()
            )
        )
    )
