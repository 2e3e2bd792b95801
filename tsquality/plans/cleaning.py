"""Queries that apply the cleaning pipeline, or its individual steps, to turbine messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.functions.time import floor_time
from tsquality.operators.anomalies import AnomalyRule
from tsquality.operators.cleaning import clean_series
from tsquality.operators.fill import (
    interpolate_directions,
    interpolate,
    interpolate_to_clock_steps,
    with_next_reading,
)
from tsquality.operators.grid import align_to_grid, resample
from tsquality.operators.keys import MERGE_MAX
from tsquality.operators.outliers import estimated_fences
from tsquality.operators.runs import describe_null_runs
from tsquality.plans.inputs import read_cleaned_messages, read_message_series
from tsquality.reports.cleaning import backtest_fills
from tsquality.series import MEASURES, POWER, TURBINES, SeriesSpec
from tsquality.sources.snapshot import read_table

EVENTS = SeriesSpec(keys=("user_id",), time="ts", values=("value",))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour from each turbine's first reading to its last, with nulls for missing readings."""
    return align_to_grid(read_message_series(spark, data_dir), TURBINES)


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to clock-hour averages so that high-frequency or off-grid readings are not dropped."""
    hourly_df = resample(read_message_series(spark, data_dir), TURBINES)
    return hourly_df.selectExpr(
        "turbine_id", "ts AS hour_ts", "row_count AS reading_count", *MEASURES
    )


def null_run_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each reading with its run of null power values and the inputs used to interpolate that run."""
    return describe_null_runs(
        read_message_series(spark, data_dir, POWER), POWER, "power_output"
    ).drop("power_output")


def interpolate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing measures using linear interpolation by row position."""
    return interpolate(read_message_series(spark, data_dir), TURBINES)


def interpolate_to_clock_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each turbine's power from irregular timestamps onto common clock hours."""
    non_null_series = read_message_series(spark, data_dir, POWER).where(
        "power_output IS NOT NULL"
    )
    hourly_df = interpolate_to_clock_steps(
        with_next_reading(non_null_series, POWER), POWER, non_null_series.extent
    )
    return hourly_df.withColumnRenamed("ts", "hour_ts")


def fill_direction_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing wind directions along the shorter arc: the midpoint of 350 and 10 is 0, not 180."""
    spec = TURBINES.with_values("wind_direction")
    return interpolate_directions(
        read_message_series(spark, data_dir, spec), spec, "wind_direction"
    )


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and null values at each of the four stages of the cleaning pipeline."""
    return read_cleaned_messages(spark, data_dir).stage_counts()


def clean_series_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned hourly series with lineage showing whether each value was observed or why it was imputed."""
    return read_cleaned_messages(spark, data_dir).with_origins()


def clean_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power series cleaned with approximate IQR fences, plus the raw values and quartiles used."""
    cleaned = read_cleaned_messages(spark, data_dir, POWER, estimated_fences)
    fence = cleaned.fence("power_output")
    return cleaned.clean(
        cleaned.grid.selectExpr(*POWER.columns, "power_output AS raw_power")
    ).select(
        *POWER.identity,
        "raw_power",
        F.lit(fence.q1).cast("double").alias("q1"),
        F.lit(fence.q3).cast("double").alias("q3"),
        "power_output",
    )


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest linear interpolation against forward fill on known hourly values."""
    return backtest_fills(read_cleaned_messages(spark, data_dir))


def event_series_quality(
    spark: SparkSession, data_dir: str, spec: SeriesSpec = EVENTS
) -> DataFrame:
    """Apply the same cleaning and anomaly detection to event data, using each user's maximum value per hour."""
    events_df = read_table(spark, data_dir, "events").withColumn(
        spec.time, floor_time(spec.time, spec.step)
    )
    cleaned = clean_series(events_df, spec, MERGE_MAX)
    value_column = spec.values[0]
    flagged_df = cleaned.flag(cleaned.rows, AnomalyRule(value_column))
    return flagged_df.withColumnsRenamed(
        {spec.time: "hour_ts", value_column: "hourly_value"}
    )
