"""Time series specifications: key, time and value columns, and the sampling interval."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import timedelta

from tsquality.functions.time import HOUR

MEASURES = ("wind_speed", "wind_direction", "power_output")


@dataclass(frozen=True)
class SeriesSpec:
    """Describes one time series per distinct `keys`, each expected to have one row of `values` per `step`."""

    keys: tuple[str, ...]
    time: str
    values: tuple[str, ...]
    step: timedelta = HOUR

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a series needs at least one key column")
        if self.step <= timedelta(0):
            raise ValueError(f"the step must be positive, not {self.step}")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"a column has two roles in {self.columns}")
        for name in self.columns:
            if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
                raise ValueError(
                    f"a column name must be a letter followed by letters, digits or _, not {name!r}"
                )

    @property
    def identity(self) -> list[str]:
        """The columns that identify a reading."""
        return [*self.keys, self.time]

    @property
    def columns(self) -> list[str]:
        """The key, time and value columns, in that order."""
        return [*self.identity, *self.values]

    def require_free(self, *names: str) -> None:
        """Raise `ValueError` if an operator's output column name collides with a series column, ignoring case."""
        if collisions := {name.lower() for name in names}.intersection(
            map(str.lower, self.columns)
        ):
            raise ValueError(
                f"the result has its own column {min(collisions)}, so the series' column needs another name"
            )

    def with_values(self, *values: str) -> SeriesSpec:
        """Return a copy of this spec with the given value columns."""
        return replace(self, values=values)


TURBINES = SeriesSpec(keys=("turbine_id",), time="ts", values=MEASURES)
POWER = TURBINES.with_values("power_output")
WIND_AND_POWER = TURBINES.with_values("wind_speed", "power_output")
