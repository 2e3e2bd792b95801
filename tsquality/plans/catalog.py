"""Query registry used by the CLI to look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tsquality.plans import (
    anomalies,
    audits,
    cleaning,
    deliveries,
    loads,
    models,
    outliers,
    storage,
    streams,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loads,
    deliveries,
    storage,
    audits,
    cleaning,
    outliers,
    summaries,
    anomalies,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
