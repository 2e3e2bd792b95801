"""DuckDB reference queries for the summary plans."""

from tsquality.plans.inputs_sql import (
    POWER_ONLY,
    READINGS_CTES,
    STATISTICS,
    STORED_CTES,
    percentile_sql,
    cleaning_ctes,
    fenced,
    flagged,
)

DAILY_SUMMARY = f"""WITH {READINGS_CTES}
SELECT turbine_id, ts::DATE AS stat_date, {STATISTICS}
FROM (SELECT * REPLACE (if(isfinite(power_output), power_output, NULL) AS power_output) FROM messages) GROUP BY ALL"""

_ROLLUP_SQL = (
    f"count(*) AS value_count, {STATISTICS} FROM weeks GROUP BY ALL HAVING count(*) > 0"
)

SUMMARY_ROLLUP = f"""WITH {STORED_CTES},
weeks AS (SELECT *, date_trunc('week', ts)::DATE AS week_start FROM stored WHERE power_output IS NOT NULL)
SELECT 'turbine_week' AS grain, turbine_id, week_start, {_ROLLUP_SQL} UNION ALL
SELECT 'turbine', turbine_id, NULL, {_ROLLUP_SQL} UNION ALL
SELECT 'fleet_week', NULL, week_start, {_ROLLUP_SQL} UNION ALL
SELECT 'fleet', NULL, NULL, {_ROLLUP_SQL}"""

FLEET_HOURLY_OUTPUT = f"""WITH {READINGS_CTES}, {cleaning_ctes("readings", POWER_ONLY)}
SELECT date_trunc('hour', ts) AS hour_ts, count(*) AS turbines, sum(power_output) AS total_power,
    count(*) FILTER (raw_power_output IS DISTINCT FROM power_output) AS filled_turbines,
    coalesce(sum(power_output) FILTER (raw_power_output IS DISTINCT FROM power_output), 0) AS filled_power
FROM filled WHERE power_output IS NOT NULL GROUP BY ALL"""

POWER_CURVE = f"""WITH {READINGS_CTES}, {fenced("readings")},
binned AS (
    SELECT *, floor(2 * wind_speed)::BIGINT AS speed_bin FROM fenced WHERE power_output IS NOT NULL AND wind_speed >= 0)
SELECT turbine_id, speed_bin, count(*) AS reading_count, avg(power_output) AS avg_power_output,
    stddev_samp(power_output) AS stddev_power_output, fleet_avg_power
FROM binned JOIN (SELECT speed_bin, avg(power_output) AS fleet_avg_power FROM binned GROUP BY ALL) USING (speed_bin)
GROUP BY ALL"""

WIND_ROSE = f"""WITH {READINGS_CTES}
SELECT turbine_id, floor((wind_direction + 15) / 30)::INTEGER % 12 AS sector, count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY turbine_id) AS share, {percentile_sql("wind_speed", 50)} AS median_speed
FROM readings WHERE wind_direction BETWEEN 0 AND 360 AND wind_speed >= 0 GROUP BY turbine_id, sector"""

STANDSTILL_LOSSES = f"""WITH {READINGS_CTES}, {fenced("readings")},
hours AS (
    SELECT turbine_id, date_trunc('hour', ts) AS hour_ts, avg(wind_speed) + 1e-9 AS speed, avg(power_output) AS power
    FROM fenced GROUP BY ALL),
windy AS (
    SELECT *, avg(power) FILTER (power > 1e-9) OVER (PARTITION BY floor(2 * speed)) AS expected
    FROM hours WHERE speed >= 4 AND power IS NOT NULL)
SELECT turbine_id, hour_ts::DATE AS stat_date, count(*) AS windy_hours,
    count(*) FILTER (power <= 1e-9) AS standstill_hours,
    coalesce(sum(expected) FILTER (power <= 1e-9), 0) AS lost_energy
FROM windy GROUP BY ALL HAVING standstill_hours > 0"""

DAILY_ENERGY = f"""WITH {READINGS_CTES}, {fenced("readings")},
spans AS (
    SELECT turbine_id, ts, power_output AS a, lead(ts) OVER later AS until, lead(power_output) OVER later AS b
    FROM fenced WHERE power_output IS NOT NULL WINDOW later AS (PARTITION BY turbine_id ORDER BY ts)),
days AS (SELECT *, unnest(range(ts::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM spans),
pieces AS (
    SELECT turbine_id, midnight::DATE AS stat_date, epoch_us(until) - epoch_us(ts) AS whole,
        epoch_us(greatest(ts, midnight)) - epoch_us(ts) AS opens,
        epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(ts) AS closes, (closes - opens) / 3.6e9 AS hours,
        hours * (a + (b - a) * opens / whole + a + (b - a) * closes / whole) / 2 AS energy
    FROM days)
SELECT turbine_id, stat_date, sum(hours) AS covered_hours, sum(energy) AS energy_mwh,
    sum(if(whole > 5.4e9, hours, 0)) AS bridged_hours, sum(if(whole > 5.4e9, energy, 0)) AS bridged_mwh
FROM pieces GROUP BY ALL"""

ORDERED_REPORT = f"""WITH {STORED_CTES}, {flagged("stored_values")},
days AS (SELECT turbine_id, ts::DATE AS stat_date, {STATISTICS} FROM stored GROUP BY ALL)
SELECT s.turbine_id, ts, row_number() OVER (ORDER BY s.turbine_id, ts) AS line_no, s.power_output, f.is_anomaly,
    dense_rank() OVER (ORDER BY s.turbine_id, stat_date) AS summary_line_no, d.* EXCLUDE (turbine_id, stat_date)
FROM stored s JOIN flagged f USING (turbine_id, ts)
JOIN days d ON d.turbine_id = s.turbine_id AND stat_date = ts::DATE"""
