"""DuckDB reference SQL for the cleaning queries."""

from tsquality.plans.inputs_sql import (
    POWER_ONLY,
    READINGS_CTES,
    cleaning_ctes,
    for_each_column,
    fenced,
    filled,
    grid,
    hourly_range_sql,
    as_utc,
)

HOURLY_GRID = f"WITH {READINGS_CTES}, {grid('readings')} SELECT * FROM grid"

HOURLY_RESAMPLE = f"""WITH {READINGS_CTES},
means AS (
    SELECT turbine_id, date_trunc('hour', ts) AS hour_ts, count(*) AS reading_count, {for_each_column("avg(@) AS @")}
    FROM readings GROUP BY ALL),
hours AS (SELECT turbine_id, {hourly_range_sql("min(hour_ts)", "max(hour_ts)")} AS hour_ts FROM means GROUP BY turbine_id)
SELECT * REPLACE (coalesce(reading_count, 0) AS reading_count) FROM hours LEFT JOIN means USING (turbine_id, hour_ts)"""

NULL_RUN_COLUMNS = f"""WITH {READINGS_CTES},
marked AS (
    SELECT turbine_id, ts, (power_output IS NULL)::INTEGER AS missing_seq,
        last_value(power_output IGNORE NULLS) OVER back AS a, last_value(power_output IGNORE NULLS) OVER ahead AS b,
        ((power_output IS NULL) != lag(power_output IS NULL, 1, false) OVER back)::INTEGER AS change
    FROM readings
    WINDOW back AS (PARTITION BY turbine_id ORDER BY ts), ahead AS (PARTITION BY turbine_id ORDER BY ts DESC)),
runs AS (SELECT *, (sum(change) OVER (PARTITION BY turbine_id ORDER BY ts))::BIGINT AS group_identifier FROM marked)
SELECT turbine_id, ts, coalesce(a, b) AS prev_value, coalesce(b, a) AS next_value, next_value - prev_value AS diff,
    missing_seq, change, group_identifier,
    (sum(missing_seq) OVER (PARTITION BY turbine_id, group_identifier ORDER BY ts))::BIGINT AS cum_sum,
    diff / (count(*) OVER (PARTITION BY turbine_id, group_identifier) + 1) AS step
FROM runs"""

INTERPOLATE_READINGS = f"WITH {READINGS_CTES}, {filled('readings')} SELECT turbine_id, ts, {for_each_column('@')} FROM filled"

INTERPOLATE_TO_CLOCK_HOURS = f"""WITH {READINGS_CTES},
known AS (SELECT turbine_id, ts, power_output AS p FROM readings WHERE power_output IS NOT NULL),
hours AS (
    SELECT turbine_id, {hourly_range_sql("date_trunc('hour', min(ts))", "max(ts)")} AS hour_ts FROM known GROUP BY turbine_id)
SELECT h.turbine_id, hour_ts,
    if(a.ts = b.ts, a.p,
        a.p + (b.p - a.p) * (epoch_us(hour_ts) - epoch_us(a.ts)) / (epoch_us(b.ts) - epoch_us(a.ts))) AS power_output,
    a.ts AS prev_ts, b.ts AS next_ts
FROM hours h
ASOF JOIN known a ON h.turbine_id = a.turbine_id AND hour_ts >= a.ts
ASOF JOIN known b ON h.turbine_id = b.turbine_id AND hour_ts <= b.ts"""

FILL_DIRECTION_CIRCULAR = f"""WITH {READINGS_CTES},
directions AS (
    SELECT turbine_id, ts, CASE WHEN wind_direction BETWEEN 0 AND 360 THEN wind_direction % 360 END AS d, d AS measured
    FROM readings), {filled("directions", ("d",))},
arcs AS (
    SELECT *, (d_b - d_a + 360) % 360 AS rising,
        (d_a + if(rising > 180 + 1e-9, rising - 360, rising) * (place - d_i) / (d_j - d_i) + 360) % 360 AS turned
    FROM filled)
SELECT turbine_id, ts, coalesce(measured, if(turned >= 360 - 1e-9, 0, turned), d) AS wind_direction,
    measured IS NULL AND d IS NOT NULL AS was_filled
FROM arcs"""

_STAGE_COUNTS = f"count(*) AS row_count, {for_each_column('count(*) - count(@)', separator=' + ')} AS null_cells"

CLEANING_STAGE_COUNTS = f"""WITH {READINGS_CTES}, {cleaning_ctes("readings")}
SELECT 'input' AS stage, {_STAGE_COUNTS} FROM readings UNION ALL SELECT 'gridded', {_STAGE_COUNTS} FROM grid UNION ALL
SELECT 'outliers_removed', {_STAGE_COUNTS} FROM fenced UNION ALL SELECT 'filled', {_STAGE_COUNTS} FROM filled"""

_ORIGIN_TEMPLATE = """CASE WHEN NOT observed THEN 'missing_row' WHEN raw_@ IS NULL THEN 'missing_value'
    WHEN raw_@ = @ THEN 'observed' ELSE 'outlier' END AS @_origin"""

CLEAN_SERIES_LINEAGE = f"""WITH {READINGS_CTES}, {cleaning_ctes("readings")}
SELECT turbine_id, ts, {for_each_column("@")}, {for_each_column(_ORIGIN_TEMPLATE)} FROM filled"""

_TRIALS_TEMPLATE = """SELECT turbine_id, '@' AS measure_name, @ AS v, lag(@) OVER (PARTITION BY turbine_id ORDER BY ts) AS a,
    lead(@) OVER (PARTITION BY turbine_id ORDER BY ts) AS b FROM fenced"""

INTERPOLATION_BACKTEST = f"""WITH {READINGS_CTES}, {grid("readings")}, {fenced("grid")}
SELECT turbine_id, measure_name, count(*) AS trials, avg(abs(v - (a + b) / 2)) AS linear_error,
    avg(abs(v - a)) AS carry_error
FROM ({for_each_column(_TRIALS_TEMPLATE, separator=" UNION ALL ")}) WHERE v + a + b IS NOT NULL GROUP BY ALL"""

EVENT_SERIES_QUALITY = f"""WITH hourly AS (
    SELECT user_id AS turbine_id, date_trunc('hour', ts) AS ts, max(value) FILTER (isfinite(value)) AS power_output
    FROM (SELECT user_id, value, {as_utc("ts")} FROM events) WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
{cleaning_ctes("hourly", POWER_ONLY)}
SELECT turbine_id AS user_id, ts AS hour_ts, power_output AS hourly_value, is_anomaly FROM flagged"""
