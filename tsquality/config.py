"""Job configuration loaded from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tsquality.jobs.ingest import Quarantine
from tsquality.jobs.ledger import Ledger
from tsquality.jobs.load import Load, LoadSettings
from tsquality.operators.anomalies import AnomalyRule
from tsquality.sources.csv_formats import CsvFormat
from tsquality.sources.database import Database
from tsquality.sources.store import TurbineStore


@dataclass(frozen=True)
class Config:
    """Source and target settings for a load. `series` and `summaries` are paths, or tables if `database` is set."""

    source: str
    series: str
    summaries: str
    quarantine: str
    ledger: str | None = None
    database: Database | None = None
    cleaning: LoadSettings = LoadSettings()
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, path: str) -> Config:
        """Parse a TOML config file. Raise `ValueError` if a setting is missing, unknown or out of range."""
        with open(path, "rb") as file:
            settings = tomllib.load(file)
        try:
            if "database" in settings:
                settings["database"] = Database.from_settings(settings["database"])
            rule = AnomalyRule(**settings.pop("anomalies", {}))
            csv_format = CsvFormat(**settings.pop("csv", {}))
            settings["cleaning"] = LoadSettings(
                **settings.get("cleaning", {}), anomalies=rule, csv=csv_format
            )
            return cls(**settings)
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from error

    def store(self, spark: SparkSession) -> TurbineStore:
        """Return the store for the target series and summary tables."""
        return TurbineStore.at(spark, self.series, self.summaries, self.database)

    def load(self, spark: SparkSession) -> Load:
        """Build the load job from this configuration."""
        ledger = Ledger.at(spark, self.ledger) if self.ledger else None
        return Load(
            self.source,
            self.store(spark),
            Quarantine.at(spark, self.quarantine),
            self.cleaning,
            ledger,
        )
