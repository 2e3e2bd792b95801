"""Holdout evaluation of a model on the most recent days of readings."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.time import DAY, step_number, step_start
from tsquality.workspace import materialize_with

logger = logging.getLogger(__name__)

TEST_DAYS = 7


@dataclass(frozen=True)
class Predictions:
    """Predictions for the holdout period, with the errors of the model and of a naive baseline."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None

    @classmethod
    def scored(
        cls, df: DataFrame, metric_name: str, model_error: str, baseline_error: str
    ) -> Predictions:
        """Materialize `df`, then log and return both errors, which are given as SQL aggregate expressions."""
        df, errors = materialize_with(
            df, model_error=model_error, baseline_error=baseline_error
        )
        logger.info(
            "%s: model %s, baseline %s",
            metric_name,
            errors["model_error"],
            errors["baseline_error"],
        )
        return cls(df, **errors)


def holdout_start(readings: DataFrame) -> Column:
    """Return the start of the holdout period: the seven UTC days ending on the date of the latest reading."""
    last_day = readings.agg(F.zeroifnull(step_number("max(ts)", DAY))).first()[0]
    return step_start(f"{last_day - TEST_DAYS + 1}L", DAY)
