"""Group turbines that experience the same weather, using locality-sensitive hashing.

Turbine locations are unknown, and an all-pairs comparison would not scale. Instead each turbine's
wind speeds in each multi-day period are reduced to a SimHash sketch over 64 random hyperplanes.
Sketches of correlated series have a small Hamming distance, so they are likely to be adjacent when
sorted under one of several bit rotations (Charikar, 2002). These candidate pairs are linked if their
measured wind speeds correlate, and each connected component is a group. None of these parameters
depend on the size of the fleet.

Hourly values are stored and shuffled as arrays, one row per turbine and period, and are exploded only
within the task that processes them. They are bucketed by turbine, so they are shuffled only for
cross-turbine comparisons: once to verify the links, and once to fit the groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsquality.functions.names import as_columns, as_aliased_columns
from tsquality.functions.time import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    step_number,
    step_start,
)
from tsquality.operators.components import connected_components
from tsquality.operators.fill import interpolate_to_clock_steps, with_next_reading
from tsquality.operators.grid import average_by_interval
from tsquality.operators.groups import Groups
from tsquality.operators.joins import Lookup
from tsquality.operators.keys import Readings, group_by_series
from tsquality.operators.skew import (
    materialize_by_keys,
    partitioned,
    estimate_task_count,
)
from tsquality.series import WIND_AND_POWER
from tsquality.workspace import checkpoint, materialize, materialize_with

# Minimum overlapping hours and wind speed correlation required to impute a turbine from its group.
LEAST_SHARED_HOURS = 24
LEAST_CORRELATION = 0.7

_PERIOD = 3 * DAY
_PERIOD_HOURS = _PERIOD // HOUR
_PLANES = 64

# Sketches are sorted once per 4-bit rotation. Each sort is partitioned by the leading bits of the rotated sketch.
_ROTATION = 4
_LEADING_BITS = 8

# Maximum Hamming distance for a candidate link, and maximum mean distance to reach the correlation check. Of 64 bits,
# unrelated series differ in about 32, and series with a correlation of 0.7 in about 16.
_BITS_TO_SUGGEST = 11
_BITS_TO_CHECK = 16

# One false link would merge two groups, so a correlation must exceed the minimum by this many standard errors.
_CAUTION = 6

# Number of array elements that take up as much space as one row.
_VALUES_PER_ROW = 6

_WINDS = WIND_AND_POWER.with_values("wind_speed_z")
_VALUES = WIND_AND_POWER.values
_MOMENTS = {
    f"{name}_{moment}": f"{moment}({name})"
    for name in _VALUES
    for moment in ("avg", "stddev")
}
_TOTALS = {
    f"{name}_{func}": f"{func}({name}_z)"
    for name in _VALUES
    for func in ("sum", "count")
}


@dataclass(frozen=True)
class History:
    """Hourly means for a fleet of size `turbines`: `hour_count` in total, and at most `most_hours` per turbine.

    Each of the `period_count` rows of `periods` holds a turbine's `offsets` (hours since the start of the
    `period`) and, per measure, the matching `<measure>_values` and the turbine's mean and standard deviation.
    """

    periods: DataFrame
    turbines: int
    period_count: int
    hour_count: int
    most_hours: int

    def series(self, name: str) -> Groups:
        """Return the non-null hourly values of a measure or its z-score (`<measure>_z`), grouped by turbine."""
        spec = WIND_AND_POWER.with_values(name)
        return group_by_series(
            _hours(self.periods).select(*spec.columns).dropna(),
            spec,
            largest=self.most_hours,
        )


@dataclass(frozen=True)
class WeatherGroups:
    """Weather groups fitted to `history`. `group_hours` holds its hourly rows grouped by `weather_group` and time.

    `turbines` lists each turbine that has peers, with its `weather_group` and the regression coefficients
    (`<measure>_intercept`, `<measure>_slope`) that predict its values from the peer mean. `members` is
    the subset whose fit is good enough for imputation.
    """

    history: History
    group_hours: Groups
    turbines: DataFrame
    members: Lookup

    @cached_property
    def weather(self) -> Lookup:
        """Lookup of the `<measure>_sum` and `<measure>_count` of turbine z-scores by group and hour."""
        keys = self.group_hours.keys
        totals = self.group_hours.transform(
            lambda hours: hours.groupBy(*keys).agg(*as_aliased_columns(_TOTALS))
        )
        return Lookup.of(totals.rows.drop("period"), ["weather_group", "ts"])


def learn_weather_groups(readings: Readings) -> WeatherGroups:
    """Group turbines by wind speed correlation, and regress each on the mean of the others in its group."""
    history = _build_history(readings)
    sketches = _compute_sketches(history.series("wind_speed_z"))
    candidates = _filter_links_by_sketch_distance(
        _find_candidate_links(sketches, history), sketches, history
    )
    links = _filter_links_by_correlation(candidates, history)
    groups = Lookup.of(
        connected_components(links).toDF("turbine_id", "weather_group"), ["turbine_id"]
    )
    keys = ["weather_group", "period"]
    periods = Groups.of(
        groups.join(history.periods, largest=history.most_hours),
        keys,
        largest=history.turbines,
    )
    hours = periods.transform(
        lambda df: _hours(partitioned(df, keys, history.hour_count)), hot_step=_hours
    )
    group_hours = hours.subdivide(["ts"], order=["ts"])
    turbines = checkpoint(_fit_peer_regressions(group_hours.aggregate(_TOTALS).rows))
    is_good_fit = f"shared_hours >= {LEAST_SHARED_HOURS} AND wind_speed_slope > 0 AND correlation >= {LEAST_CORRELATION}"
    members = Lookup.of(turbines.where(is_good_fit), ["turbine_id"])
    return WeatherGroups(history, group_hours, turbines, members)


def _build_history(readings: Readings) -> History:
    offset = (
        F.pmod(step_number("ts", HOUR), F.lit(_PERIOD_HOURS))
        .cast("tinyint")
        .alias("offset")
    )
    arrays = {
        "offsets": "means.offset",
        **{f"{name}_values": f"means.{name}" for name in _VALUES},
    }

    def pack_periods(hours: DataFrame) -> DataFrame:
        periods = hours.groupBy(
            "turbine_id", step_number("ts", _PERIOD).alias("period")
        )
        aggregates = {
            "means": F.collect_list(F.struct(offset, *_VALUES)),
            **{name: F.max(name) for name in _MOMENTS},
        }
        return (
            periods.agg(*as_aliased_columns(aggregates))
            .withColumns(as_columns(arrays))
            .drop("means")
        )

    packed = (
        average_by_interval(readings, WIND_AND_POWER)
        .aggregate(_MOMENTS)
        .transform(pack_periods)
    )
    periods = materialize_by_keys(packed.rows, packed.keys, packed.row_count)
    turbine_counts = periods.groupBy("turbine_id").agg(
        *as_aliased_columns({"periods": "count(*)", "hours": "sum(size(offsets))"})
    )
    fleet_aggregates = {
        "turbines": "count(*)",
        "period_count": "coalesce(sum(periods), 0)",
        "hour_count": "coalesce(sum(hours), 0)",
        "most_hours": "coalesce(max(hours), 0)",
    }
    return History(
        periods,
        **turbine_counts.agg(*as_aliased_columns(fleet_aggregates)).first().asDict(),
    )


def _hours(periods: DataFrame, names: Sequence[str] = _VALUES) -> DataFrame:
    """Explode `periods` into one row per hour, with each measure's mean and per-turbine z-score (`<measure>_z`)."""
    hours = periods.selectExpr("*", "posexplode(offsets) AS (place, offset)")
    columns = {"ts": step_start(f"period * {_PERIOD_HOURS} + offset", HOUR)}
    for name in names:
        columns |= {
            name: f"{name}_values[place]",
            f"{name}_z": _z_score_sql(name, "place"),
        }
    packed_columns = ["offsets", *_MOMENTS, *(f"{name}_values" for name in names)]
    return hours.withColumns(as_columns(columns)).drop("place", *packed_columns)


def _z_score_sql(name: str, index: str) -> str:
    return f"try_divide(get({name}_values, {index}) - {name}_avg, {name}_stddev)"


def _compute_sketches(wind_series: Groups) -> DataFrame:
    """Compute a `sketch` per turbine and `period`. Each bit of an hour's hash is its sign in one hyperplane's normal.

    Gaps shorter than a period are interpolated, so that a sparse series gets a sketch comparable to its peers'.
    """
    is_short_gap = micros_between("ts", "_next.ts") < to_micros(_PERIOD)
    pairs = with_next_reading(wind_series, _WINDS).withColumn(
        "_next", F.when(is_short_gap, F.col("_next"))
    )
    hours = interpolate_to_clock_steps(pairs, _WINDS, to_micros(_PERIOD)).withColumn(
        "signs", F.xxhash64("ts")
    )
    sketch = " | ".join(
        f"shiftleft(bigint(2 * sum(wind_speed_z * getbit(signs, {plane})) > sum(wind_speed_z)), {plane})"
        for plane in range(_PLANES)
    )
    periods = hours.groupBy("turbine_id", step_number("ts", _PERIOD).alias("period"))
    return materialize(
        periods.agg(*as_aliased_columns({"sketch": sketch, "hours": "count(*)"}))
    )


def _find_candidate_links(sketches: DataFrame, history: History) -> DataFrame:
    """Return (`turbine_id`, `peer`) pairs with similar sketches that sort within two positions under some rotation."""
    rotated = (
        sketches.selectExpr(
            "*", f"explode(sequence(0, {_PLANES - 1}, {_ROTATION})) AS start"
        )
        .selectExpr(
            "turbine_id",
            "period",
            "start",
            "shiftleft(sketch, start) | (sketch >>> -start) AS bits",
        )
        .selectExpr(
            "*", f"xxhash64(period, start, bits >>> {_PLANES - _LEADING_BITS}) AS part"
        )
        .selectExpr("turbine_id", "bits", "part")
    )
    buckets = Groups.of(
        rotated, ["part"], ["bits", "turbine_id"], largest=history.turbines
    )
    row_count = history.period_count * _PLANES // _ROTATION
    repartitioned = buckets.transform(
        lambda df: partitioned(df, buckets.keys, row_count), hot_step=lambda df: df
    )
    with_neighbours = (
        repartitioned.with_columns({"own": "struct(turbine_id, bits)"})
        .neighbours("own")
        .neighbours("own_after")
    )
    candidates = with_neighbours.rows.selectExpr(
        "own", "explode(array(own_after, own_after_after)) AS other"
    ).where(f"bit_count(own.bits ^ other.bits) <= {_BITS_TO_SUGGEST}")
    pair_ids = "own.turbine_id, other.turbine_id"
    return candidates.selectExpr(
        f"greatest({pair_ids}) AS turbine_id", f"least({pair_ids}) AS peer"
    ).distinct()


def _filter_links_by_sketch_distance(
    candidates: DataFrame, sketches: DataFrame, history: History
) -> DataFrame:
    """Keep the pairs whose mean Hamming distance over their common periods is within the threshold.

    In a large fleet a turbine has hundreds of false-positive candidates. To avoid shuffling its sketches
    once per pair, turbines are hashed into blocks and pairs are assigned to one cell per pair of blocks.
    A turbine's sketches are replicated once to each cell of its block.
    """
    candidates, metrics = materialize_with(candidates, pairs="count(*)")
    row_count = metrics["pairs"] * _estimate_rows_per_turbine(
        history.period_count, history
    )
    spark = candidates.sparkSession
    num_blocks = math.isqrt(
        2
        * max(
            estimate_task_count(spark, row_count), spark.sparkContext.defaultParallelism
        )
    )
    turbine_block, peer_block = (
        f"pmod(hash({id_column}), {num_blocks})" for id_column in ("turbine_id", "peer")
    )
    sketch_list = "collect_list(struct(int(period) AS period, sketch, tinyint(hours) AS hours)) AS found"
    turbine_sketches = sketches.groupBy("turbine_id").agg(F.expr(sketch_list))
    arrays = "found.period AS periods, found.sketch AS bits, found.hours AS hours"
    all_blocks = f"explode(sequence(0, {num_blocks - 1})) AS block"
    replicated = turbine_sketches.selectExpr(
        "turbine_id", f"struct({arrays}) AS own", all_blocks
    )
    combined = candidates.selectExpr("*", f"{peer_block} AS block").unionByName(
        replicated, allowMissingColumns=True
    )
    cell = f"least({turbine_block}, block) * {num_blocks} + greatest({turbine_block}, block) AS cell"
    cells = partitioned(
        combined.selectExpr("turbine_id", "peer", "own", cell), ["cell"], row_count
    )
    peer_lists = cells.groupBy("cell", "turbine_id").agg(
        *as_aliased_columns({"peers": "collect_list(peer)", "own": "first(own, true)"})
    )
    periods = _join_peers(peer_lists, ["cell"]).selectExpr(
        "*", "posexplode(own.periods) AS (place, period)"
    )
    matched = periods.selectExpr(
        "*", "int(array_position(other.periods, period)) - 1 AS other_place"
    )
    # The mean distance, weighted by shared hours, is within the threshold if the weighted excesses sum to at most 0.
    distance = "bit_count(own.bits[place] ^ get(other.bits, other_place))"
    excess = f"least(own.hours[place], get(other.hours, other_place)) * ({distance} - {_BITS_TO_CHECK})"
    pairs = matched.groupBy("cell", "turbine_id", "peer").agg(
        F.expr(f"sum(coalesce({excess}, 0)) AS excess")
    )
    return pairs.where("excess <= 0").select("turbine_id", "peer")


def _filter_links_by_correlation(candidates: DataFrame, history: History) -> DataFrame:
    """Keep the pairs whose measured hourly wind speeds are sufficiently correlated.

    All of a turbine's pairs are co-located under one `host` key, its lowest peer id. Turbines at one site
    mostly share a host, so their hourly values are shuffled once instead of once per pair.
    """
    sources = candidates.groupBy("turbine_id").agg(
        *as_aliased_columns({"host": "min(peer)", "peers": "collect_list(peer)"})
    )
    sources, metrics = materialize_with(
        sources, ends="coalesce(sum(size(peers) + 1), 0)"
    )
    targets = sources.selectExpr("explode(peers) AS turbine_id", "host")
    endpoints = sources.unionByName(targets, allowMissingColumns=True)
    peer_lists = endpoints.groupBy("turbine_id", "host").agg(
        F.expr("flatten(collect_list(peers)) AS peers")
    )
    packed = F.struct(
        "offsets", "wind_speed_values", "wind_speed_avg", "wind_speed_stddev"
    ).alias("own")
    wind_periods = history.periods.select("turbine_id", "period", packed).join(
        peer_lists.hint("merge"), "turbine_id"
    )
    keys = ["host", "period"]
    periods = _join_peers(
        partitioned(
            wind_periods,
            keys,
            metrics["ends"] * _estimate_rows_per_turbine(history.hour_count, history),
        ),
        keys,
    )
    peer_z_score = _z_score_sql(
        "other.wind_speed", "int(array_position(other.offsets, offset)) - 1"
    )
    hours = _hours(
        periods.select("turbine_id", "peer", "period", "own.*", "other"), ["wind_speed"]
    )
    z_scores = hours.selectExpr(
        "turbine_id", "peer", "wind_speed_z", f"{peer_z_score} AS peer_z"
    ).dropna()
    regr_args = "wind_speed_z, peer_z"
    correlation = f"try_divide(regr_sxy({regr_args}), sqrt(regr_sxx({regr_args}) * regr_syy({regr_args})))"
    threshold = f"tanh(atanh({LEAST_CORRELATION}) + {_CAUTION} / sqrt(count(*)))"
    is_correlated = F.expr(
        f"count(*) >= {LEAST_SHARED_HOURS} AND {correlation} >= {threshold}"
    )
    return (
        z_scores.groupBy("turbine_id", "peer")
        .agg(is_correlated.alias("holds"))
        .where("holds")
        .drop("holds")
    )


def _join_peers(peer_lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each turbine to its `peers` that have the same `keys`, adding each peer's `own` values as `other`."""
    pairs = peer_lists.selectExpr(
        *keys, "turbine_id", "own", "explode(array_append(peers, turbine_id)) AS peer"
    )
    peer_values = F.expr("first(if(peer = turbine_id, own, NULL), true)").over(
        Window.partitionBy("peer", *keys)
    )
    return pairs.withColumn("other", peer_values).where(
        "peer != turbine_id AND other IS NOT NULL"
    )


def _estimate_rows_per_turbine(value_count: int, history: History) -> int:
    """Estimate the size, in equivalent rows, of one turbine's share of `value_count` array elements."""
    return math.ceil(value_count / max(history.turbines, 1) / _VALUES_PER_ROW)


def _fit_peer_regressions(hours: DataFrame) -> DataFrame:
    """Fit a linear regression per turbine and measure on the mean z-score of the other turbines in its group."""
    peer_means = {
        f"{name}_peers": f"try_divide({name}_sum - {name}_z, {name}_count - 1)"
        for name in _VALUES
    }
    aggregates = {
        "shared_hours": "count(wind_speed_peers)",
        "correlation": "sqrt(regr_r2(wind_speed, wind_speed_peers))",
    }
    for name in _VALUES:
        aggregates |= {
            f"{name}_{coef}": f"regr_{coef}({name}, {name}_peers)"
            for coef in ("slope", "intercept")
        }
        aggregates |= {f"{name}_{func}": f"{func}({name})" for func in ("min", "max")}
    return (
        hours.withColumns(as_columns(peer_means))
        .groupBy("turbine_id", "weather_group")
        .agg(*as_aliased_columns(aggregates))
    )
