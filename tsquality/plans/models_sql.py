"""DuckDB reference queries for the models that have a unique, exact result."""

from tsquality.plans.inputs_sql import READINGS_CTES, percentile_sql, fenced

TURBINE_OFFSETS = f"""WITH RECURSIVE {READINGS_CTES}, {fenced("readings")},
sweeps AS (
    SELECT turbine_id, date_trunc('hour', ts) AS hour_ts, avg(wind_speed) AS cell, 0 AS sweep, 0::DOUBLE AS weather,
        0::DOUBLE AS bias
    FROM fenced WHERE wind_speed IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT *, avg(cell - weather) OVER (PARTITION BY turbine_id) FROM (
        SELECT turbine_id, hour_ts, cell, sweep + 1, avg(cell - bias) OVER (PARTITION BY hour_ts) AS weather
        FROM sweeps WHERE sweep < 10))
SELECT turbine_id, count(*) AS cell_count, min(bias) AS speed_offset,
    sqrt(avg((cell - weather - bias) ** 2)) AS residual_rms
FROM sweeps WHERE sweep = 10 GROUP BY turbine_id"""

MULTIVARIATE_ANOMALY_SCORES = f"""WITH {READINGS_CTES}, {fenced("readings")},
pairs AS (
    SELECT turbine_id, ts, wind_speed, power_output, count(*) OVER w AS n,
        wind_speed - avg(wind_speed) OVER w AS x, power_output - avg(power_output) OVER w AS y,
        var_samp(wind_speed) OVER w AS xx, var_samp(power_output) OVER w AS yy,
        covar_samp(wind_speed, power_output) OVER w AS xy
    FROM fenced WHERE wind_speed IS NOT NULL AND power_output IS NOT NULL WINDOW w AS (PARTITION BY turbine_id))
SELECT turbine_id, ts, wind_speed, power_output,
    CASE WHEN n >= 3 AND xx > 0 AND yy > 0 AND xy * xy <= 0.999999 * xx * yy
        THEN (yy * x * x - 2 * xy * x * y + xx * y * y) / (xx * yy - xy * xy) END AS score
FROM pairs"""

SENSOR_DRIFT = f"""WITH {READINGS_CTES}, {fenced("readings")},
used AS (
    SELECT *, floor(10 * power_output + 1e-9) AS bin FROM fenced WHERE wind_speed IS NOT NULL AND power_output > 1e-9),
bins AS (SELECT turbine_id, bin, {percentile_sql("wind_speed", 50)} AS usual FROM used GROUP BY ALL),
levels AS (
    SELECT turbine_id, ts::DATE - DATE '1970-01-01' AS day_no, {percentile_sql("wind_speed - usual", 50)} AS residual
    FROM used JOIN bins USING (turbine_id, bin) GROUP BY ALL)
SELECT turbine_id, count(*) AS day_count, if(count(*) > 1, regr_slope(residual, day_no), NULL) AS drift_per_day
FROM levels GROUP BY turbine_id"""
