"""Distribution reports for the measures, used to check whether one set of outlier fences suits every turbine and day.

`readings` must have one row per turbine and timestamp, with finite or null measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.numbers import exceeds, finite_or_null
from tsquality.functions.time import week_start
from tsquality.operators.columns import explode_labelled_rows, unpivot_measures
from tsquality.operators.groups import Groups
from tsquality.operators.joins import Lookup
from tsquality.operators.outliers import Fences, with_group_bounds
from tsquality.operators.quantiles import group_sorted_values, rank_values, value_counts
from tsquality.operators.skew import partitioned
from tsquality.operators.summary import DATE_COL, with_date
from tsquality.series import MEASURES, TURBINES
from tsquality.workspace import checkpoint, checkpoint_with

# Size parameter (k) of the daily KLL quantile sketches: a few kilobytes each, with a rank error below 0.01.
DIGEST_SIZE = 400


def turbine_fences(readings: DataFrame, fleet_fences: Fences) -> DataFrame:
    """Compute fences per turbine and measure, and count outliers against both those and `fleet_fences`."""
    groups = _group_values_by_turbine(readings)
    return _count_values(
        groups,
        own_outliers=_is_below_lower_bound() | _is_above_upper_bound(),
        fleet_outliers=~_is_within_fences(fleet_fences),
    )


def daily_fences(readings: DataFrame) -> DataFrame:
    """Compute fences per date and measure from that date's values only, and count the low and high outliers."""
    values = unpivot_measures(with_date(readings, TURBINES), [DATE_COL], MEASURES)
    groups = _group_distinct_values(values, [DATE_COL, "measure_name"])
    return _count_values(
        groups,
        low_outliers=_is_below_lower_bound(),
        high_outliers=_is_above_upper_bound(),
    )


def ks_distance_from_fleet(readings: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov `distance` between each turbine and the fleet, per measure.

    A turbine's empirical CDF is constant between its own values while the fleet's increases, so the
    maximum difference occurs at one of those values or just below it.
    """
    fleet_ranks = rank_values(
        _group_distinct_values(
            unpivot_measures(readings, [], MEASURES), ["measure_name"]
        )
    ).rows
    fleet_cdf = fleet_ranks.selectExpr(
        "measure_name",
        "value",
        "below / value_count AS fleet_below",
        "(below + copies) / value_count AS fleet_up_to",
    )
    cdf_diff = "greatest((below + copies) / value_count - fleet_up_to, fleet_below - below / value_count)"
    return (
        Lookup.of(fleet_cdf, ["measure_name", "value"])
        .join(rank_values(_group_values_by_turbine(readings)).rows)
        .groupBy("turbine_id", "measure_name", "value_count")
        .agg(F.expr(f"max({cdf_diff}) AS distance"))
    )


def find_recurring_outliers(
    readings: DataFrame, fences: Fences, recurrence_factor: float = 4
) -> DataFrame:
    """Find extreme values that repeat exactly, which suggests error codes rather than random spikes.

    A value is extreme if it is outside the fences by more than their width, which excludes strong winds.
    In a large fleet spikes also repeat by chance, but only about as often as neighbouring values
    (those within roughly 30%). To count as an error code, a value must be reported by at least
    `recurrence_factor * (1 + mean turbine count of its neighbours)` turbines.
    """
    extreme_cols = {}
    for name, fence in fences.items():
        width = fence.upper - fence.lower
        extreme_cols[name] = F.when(
            ~F.col(name).between(fence.lower - width, fence.upper + width), F.col(name)
        )
    values = unpivot_measures(
        readings.withColumns(extreme_cols), TURBINES.identity, list(fences)
    )
    aggregates = {
        "reading_count": "count(*)",
        "turbines": "count(DISTINCT turbine_id)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
    }
    value_stats = values.groupBy("measure_name", F.col("value").alias("code")).agg(
        *as_aliased_columns(aggregates)
    )
    candidates = checkpoint(
        value_stats.withColumn(
            "band", F.expr("bigint(sign(code) * floor(5 * ln(1 + abs(code))))")
        )
    )
    neighbour_stats = (
        candidates.withColumn("band", F.expr("explode(sequence(band - 1, band + 1))"))
        .groupBy("measure_name", "band")
        .agg(
            F.expr("count(*) AS near_values"), F.expr("sum(turbines) AS near_turbines")
        )
    )
    baseline = F.expr("(near_turbines - turbines) / greatest(near_values - 1, 1)")
    joined = Lookup.of(neighbour_stats, ["measure_name", "band"]).join(candidates)
    return joined.where(F.col("turbines") >= recurrence_factor * (1 + baseline)).select(
        *value_stats.columns
    )


def daily_digests(df: DataFrame, target: str = "power_output") -> DataFrame:
    """Build one mergeable KLL quantile sketch (`digest`) per date from the finite values of `target`."""
    values = (
        with_date(df, TURBINES)
        .select(DATE_COL, finite_or_null(target).alias("value"))
        .dropna()
    )
    return values.groupBy(DATE_COL).agg(
        F.kll_sketch_agg_double("value", DIGEST_SIZE).alias("digest")
    )


def quartiles_from_digests(digests: DataFrame) -> DataFrame:
    """Estimate quartiles for each `grain` ('day', 'week' and 'all') by merging the sketches from `daily_digests`."""
    periods = {"day": DATE_COL, "week": week_start(DATE_COL), "all": "date(NULL)"}
    return (
        digests.select(
            "*",
            explode_labelled_rows(
                "grain", {grain: {"period": start} for grain, start in periods.items()}
            ),
        )
        .groupBy("grain", "period")
        .agg(
            F.min(DATE_COL).alias("first_date"),
            F.kll_merge_agg_double("digest", DIGEST_SIZE).alias("digest"),
        )
        .selectExpr(
            "grain",
            "coalesce(period, first_date) AS period_start",
            "kll_sketch_get_n_double(digest) AS value_count",
            *(
                f"kll_sketch_get_quantile_double(digest, {quartile / 4}D) AS q{quartile}"
                for quartile in (1, 2, 3)
            ),
        )
    )


def _group_values_by_turbine(readings: DataFrame) -> Groups:
    """Group values by turbine and measure. Shuffles before unpivoting, which triples the row count."""

    def unpivot(df: DataFrame) -> DataFrame:
        values = explode_labelled_rows(
            "measure_name", {name: {"value": name} for name in MEASURES}
        )
        return df.select("turbine_id", values).where("value IS NOT NULL")

    turbines = Groups.of(readings, ["turbine_id"])
    value_count = len(MEASURES) * turbines.row_count
    values = turbines.transform(
        lambda df: unpivot(partitioned(df, turbines.keys, value_count)),
        hot_step=unpivot,
    )
    return values.subdivide(["measure_name"], ["value"])


def _group_distinct_values(values: DataFrame, keys: Sequence[str]) -> Groups:
    """Pre-aggregate to distinct values before ranking. Intended for a small number of large groups."""
    counts, metrics = checkpoint_with(value_counts(values, keys), values="count(*)")
    return group_sorted_values(counts, keys, largest=metrics["values"])


def _count_values(groups: Groups, **conditions: Column) -> DataFrame:
    counts = {
        name: F.sum(F.when(condition, F.col("copies")).otherwise(0))
        for name, condition in conditions.items()
    }
    with_bounds = with_group_bounds(groups)
    return with_bounds.groupBy(
        *groups.keys, "value_count", "lower_bound", "upper_bound"
    ).agg(*as_aliased_columns(counts))


def _is_within_fences(fences: Fences) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("measure_name") == name, fence.admits("value"))
            for name, fence in fences.items()
        )
    )


def _is_below_lower_bound() -> Column:
    return exceeds(F.col("lower_bound"), F.col("value"))


def _is_above_upper_bound() -> Column:
    return exceeds(F.col("value"), F.col("upper_bound"))
