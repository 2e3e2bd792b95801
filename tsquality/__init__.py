"""Loading, cleaning and monitoring of keyed sensor time series on Apache Spark."""

from tsquality.operators.anomalies import AnomalyRule
from tsquality.operators.cleaning import clean_series
from tsquality.series import MEASURES, POWER, TURBINES, SeriesSpec
from tsquality.session import create_session
from tsquality.workspace import scratch_space

__all__ = [
    "MEASURES",
    "POWER",
    "TURBINES",
    "AnomalyRule",
    "SeriesSpec",
    "clean_series",
    "create_session",
    "scratch_space",
]
