"""Anomaly detection: flag values more than a given number of standard deviations from the mean."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.numbers import exceeds
from tsquality.functions.time import DAY, to_micros, step_number, utc_date
from tsquality.operators.groups import Groups
from tsquality.operators.joins import Lookup
from tsquality.operators.keys import DAY_KEY, Readings, group_by_series_day
from tsquality.operators.summary import DATE_COL
from tsquality.series import SeriesSpec

SIDES = ("high", "low", "both")

# Null when all of a day's values are equal, so floating-point rounding cannot produce false anomalies.
_STDDEV_SQL = "CASE WHEN _least < _peak THEN _deviation END"


@dataclass(frozen=True)
class AnomalyRule:
    """Rule that sets `flag` where `target` is more than `factor` standard deviations from the mean on `side`."""

    target: str = "power_output"
    factor: float = 2
    side: str = "high"
    flag: str = "is_anomaly"

    def __post_init__(self) -> None:
        if self.side not in SIDES:
            raise ValueError(f"side must be one of {SIDES}, not {self.side!r}")
        if not self.factor > 0:
            raise ValueError(f"factor must be positive, not {self.factor}")

    def threshold(self, mean: str, stddev: str) -> Column:
        """Return the upper anomaly threshold. The result is exact if the statistics are decimals."""
        return F.expr(f"{mean} + {self.factor} * {stddev}")

    def holds(self, mean: str, stddev: str) -> Column:
        """Return the anomaly predicate, which is false where the value or a statistic is null."""
        value = F.col(self.target)
        if self.side == "high":
            return exceeds(value, self.threshold(mean, stddev))
        is_low = exceeds(F.expr(f"{mean} - {self.factor} * {stddev}"), value)
        return (
            is_low
            if self.side == "low"
            else is_low | exceeds(value, self.threshold(mean, stddev))
        )


def with_daily_stats(
    readings: Readings, spec: SeriesSpec, target_col: str
) -> DataFrame:
    """Add `_day_mean` and `_day_deviation` of `target_col`, computed per series and UTC day."""
    moments = _moment_aggregates(target_col)
    stats_df = group_by_series_day(readings, spec).aggregate(moments).rows
    return stats_df.selectExpr(
        "*", "_mean AS _day_mean", f"{_STDDEV_SQL} AS _day_deviation"
    ).drop(DAY_KEY, *moments)


def flag_daily_anomalies(
    readings: Readings, spec: SeriesSpec, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Flag anomalies against daily statistics that include the value being tested.

    In a sample of size n, no value can be more than (n - 1) / sqrt(n) standard deviations from the
    mean, so with factor 2 a day with five or fewer values never has an anomaly.
    """
    spec.require_free(rule.flag)
    stats_df = with_daily_stats(readings, spec, rule.target)
    return stats_df.withColumn(
        rule.flag, rule.holds("_day_mean", "_day_deviation")
    ).drop("_day_mean", "_day_deviation")


def flag_by_summaries(
    df: DataFrame,
    summary_df: DataFrame,
    spec: SeriesSpec,
    rule: AnomalyRule = AnomalyRule(),
) -> DataFrame:
    """Flag anomalies against precomputed daily summaries. Rows with no matching summary are not flagged."""
    summary_exprs = (
        f"{DATE_COL} AS {DAY_KEY}",
        f"avg_{rule.target} AS _mean",
        f"stddev_{rule.target} AS _deviation",
    )
    daily_lookup = Lookup.of(
        summary_df.selectExpr(*spec.keys, *summary_exprs), [*spec.keys, DAY_KEY]
    )
    joined_df = daily_lookup.join(df.withColumn(DAY_KEY, utc_date(spec.time)), "left")
    return joined_df.select(
        *df.drop(rule.flag).columns, rule.holds("_mean", "_deviation").alias(rule.flag)
    )


def sigma_clip_by_day(
    readings: Readings,
    spec: SeriesSpec,
    rule: AnomalyRule = AnomalyRule(),
    max_iterations: int = 5,
) -> DataFrame:
    """Sigma-clip high values per series and day, excluding already flagged values on each iteration.

    Returns the flagged readings with the iteration that flagged them (`round_no`) and its `threshold`.
    All iterations share one shuffle, and a day is no longer processed once an iteration flags nothing in it.
    """
    if rule.side != "high":
        raise ValueError("clipping tests the high side only")
    spec.require_free("round_no", "threshold")
    moments = _moment_aggregates(f"if(round_no IS NULL, {rule.target}, NULL)")
    threshold = rule.threshold("_mean", _STDDEV_SQL)
    is_anomaly = exceeds(F.col(rule.target), threshold)
    should_keep = F.isnotnull("round_no") | exceeds(F.col("_peak"), threshold)

    daily_groups = group_by_series_day(readings, spec).where(
        f"{rule.target} IS NOT NULL"
    )
    daily_groups = daily_groups.with_columns(
        {"round_no": "int(NULL)", "threshold": "double(NULL)"}
    )
    for iteration in range(1, max_iterations + 1):
        updates = {
            "round_no": F.coalesce("round_no", F.when(is_anomaly, iteration)),
            "threshold": F.coalesce("threshold", F.when(is_anomaly, threshold)),
        }
        daily_groups = (
            daily_groups.aggregate(moments).where(should_keep).with_columns(updates)
        )
        daily_groups = daily_groups.transform(lambda df: df.drop(*moments))
    return daily_groups.rows.where("round_no IS NOT NULL").select(
        *spec.identity, rule.target, "round_no", "threshold"
    )


def flag_rolling_anomalies(
    df: DataFrame, spec: SeriesSpec, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Test each non-null value against the preceding 24 hours of its series, excluding the value itself.

    A sliding window is quadratic in the sampling rate. Instead, each value is emitted twice: once for
    its own day and once as a `yesterday` value for the next. The baseline is then a prefix of today plus
    a suffix of yesterday, two running sums with constant cost per row. Each sum is centred on one of its
    own values and values are never removed from it, so a constant baseline has exactly zero variance.
    """
    value_col = rule.target
    exploded_df = df.where(f"{value_col} IS NOT NULL").selectExpr(
        "*", "explode(array(true, false)) AS _is_today"
    )
    exploded_df = exploded_df.select(
        *spec.identity,
        value_col,
        "_is_today",
        (step_number(spec.time, DAY) + F.expr("int(NOT _is_today)")).alias("_day"),
        F.expr(
            f"2 * pmod(unix_micros({spec.time}), {to_micros(DAY)}L) + int(NOT _is_today) AS _clock"
        ),
    )
    centres = {
        "_today_centre": f"min_by({value_col}, if(_is_today, _clock, NULL))",
        "_yesterday_centre": f"max_by({value_col}, if(_is_today, NULL, _clock))",
    }
    desc_groups = (
        Groups.of(exploded_df, [*spec.keys, "_day"], ["_clock"])
        .reversed()
        .aggregate(centres)
    )
    desc_groups = desc_groups.sum_before(
        _centred_moment_terms("_yesterday", f"if(_is_today, NULL, {value_col})")
    )
    running_sums = (
        desc_groups.where("_is_today")
        .reversed()
        .sum_before(_centred_moment_terms("_today", value_col))
    )
    is_anomaly = rule.holds("baseline_mean", "baseline_deviation")
    baseline_df = _combine_moments(running_sums.rows, "_today", "_yesterday")
    return baseline_df.select(
        *spec.identity,
        value_col,
        "baseline_count",
        "baseline_mean",
        is_anomaly.alias(rule.flag),
    )


def _centred_moment_terms(prefix: str, value: str) -> dict[str, str]:
    delta = f"({value} - {prefix}_centre)"
    return {
        f"{prefix}_n": f"int({value} IS NOT NULL)",
        f"{prefix}_sum": delta,
        f"{prefix}_squares": f"pow({delta}, 2)",
    }


def _combine_moments(sums_df: DataFrame, first: str, second: str) -> DataFrame:
    """Combine two samples' summed `_centred_moment_terms` into a count, mean and stddev (Chan et al., 1979)."""
    for prefix in (first, second):
        sums_df = sums_df.selectExpr(
            "*",
            f"{prefix}_centre + try_divide({prefix}_sum, {prefix}_n) AS {prefix}_mean",
            f"greatest({prefix}_squares - try_divide({prefix}_sum * {prefix}_sum, {prefix}_n), 0) AS {prefix}_spread",
        )
    count = f"({first}_n + {second}_n)"
    mean_delta = f"({second}_mean - {first}_mean)"
    mean_shift = f"try_divide({mean_delta} * {second}_n, {count})"
    sum_of_squares = f"{first}_spread + {second}_spread + coalesce({mean_delta} * {mean_shift} * {first}_n, 0)"
    return sums_df.selectExpr(
        "*",
        f"{count} AS baseline_count",
        f"coalesce({first}_mean + {mean_shift}, {first}_mean, {second}_mean) AS baseline_mean",
        f"CASE WHEN {count} > 1 THEN sqrt(({sum_of_squares}) / ({count} - 1)) END AS baseline_deviation",
    )


def _moment_aggregates(value: str) -> dict[str, str]:
    return {
        "_mean": f"avg({value})",
        "_deviation": f"stddev({value})",
        "_least": f"min({value})",
        "_peak": f"max({value})",
    }
