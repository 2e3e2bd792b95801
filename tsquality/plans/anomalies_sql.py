"""DuckDB reference SQL for the anomaly queries."""

from tsquality.plans.inputs_sql import (
    POWER_ONLY,
    READINGS_CTES,
    cleaning_ctes,
    fenced,
    filled,
    flagged,
)

_CLEANED_CTES = f"{READINGS_CTES}, {cleaning_ctes('readings', POWER_ONLY)}"
_FENCED_CTES = f"{READINGS_CTES}, {fenced('readings', POWER_ONLY)}"

ANOMALY_FLAGS = f"WITH {READINGS_CTES}, {flagged('readings')} SELECT turbine_id, ts, power_output, is_anomaly FROM flagged"

ANOMALY_FLAGS_TWO_SIDED = f"""WITH {_CLEANED_CTES}
SELECT *, side != 'none' AS is_anomaly FROM (
    SELECT turbine_id, ts, power_output, CASE WHEN is_anomaly THEN 'high'
        WHEN day_stddev > 0 AND power_output < day_mean - 2 * day_stddev - 1e-9 THEN 'low' ELSE 'none' END AS side
    FROM flagged)"""

ROLLING_ANOMALY_FLAGS = f"""WITH {_FENCED_CTES}
SELECT turbine_id, ts, power_output, count(*) OVER w AS baseline_count, avg(power_output) OVER w AS baseline_mean,
    coalesce(power_output > avg(power_output) OVER w + 2 * stddev_samp(power_output) OVER w + 1e-9, false) AS is_anomaly
FROM fenced WHERE power_output IS NOT NULL
WINDOW w AS (PARTITION BY turbine_id ORDER BY epoch_us(ts) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)"""

SIGMA_CLIPPED_ANOMALIES = f"""WITH RECURSIVE {READINGS_CTES},
passes AS (
    SELECT turbine_id, ts, power_output, 0 AS round_no, NULL::DOUBLE AS threshold FROM readings
    WHERE power_output IS NOT NULL
    UNION ALL
    SELECT turbine_id, ts, power_output, round_no + 1,
        avg(power_output) OVER w + 2 * nullif(stddev_samp(power_output) OVER w, 0)
    FROM passes WHERE round_no < 5 AND (power_output > threshold + 1e-9) IS NOT TRUE
    WINDOW w AS (PARTITION BY turbine_id, ts::DATE))
SELECT * FROM passes WHERE power_output > threshold + 1e-9"""

ANOMALY_EPISODES = f"""WITH {_CLEANED_CTES}
SELECT turbine_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS step_count, max(power_output) AS peak_power
FROM (SELECT *, count(*) FILTER (NOT is_anomaly) OVER (PARTITION BY turbine_id ORDER BY ts) AS episode FROM flagged)
WHERE is_anomaly GROUP BY turbine_id, episode"""

TOP_ANOMALOUS_TURBINES = f"""WITH {_CLEANED_CTES}
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY anomaly_count DESC, turbine_id))::INTEGER AS place,
    turbine_id, anomaly_count
FROM (
    SELECT date_trunc('week', ts)::DATE AS week_start, turbine_id, count(*) AS anomaly_count FROM flagged
    WHERE is_anomaly GROUP BY ALL)
QUALIFY place <= 10"""

OUTLIER_POLICY_IMPACT = f"""WITH {_CLEANED_CTES}, {filled("grid", POWER_ONLY, "unfenced")}, {flagged("unfenced", "kept")}
SELECT turbine_id, count(r.raw_power_output) FILTER (r.raw_power_output IS DISTINCT FROM r.power_output) AS outliers,
    count(*) FILTER (k.is_anomaly) AS flags_kept, count(*) FILTER (r.is_anomaly) AS flags_removed,
    count(*) FILTER (k.is_anomaly != r.is_anomaly) AS flags_changed
FROM flagged r JOIN kept k USING (turbine_id, ts) GROUP BY turbine_id"""

FLEET_PEER_ANOMALIES = f"""WITH {_FENCED_CTES},
days AS (
    SELECT turbine_id, ts::DATE AS stat_date, avg(power_output) AS avg_power_output
    FROM fenced WHERE power_output IS NOT NULL GROUP BY ALL)
SELECT *, coalesce(abs(avg_power_output - fleet_mean) > 2 * fleet_stddev + 1e-9, false) AS is_anomaly FROM (
    SELECT *, avg(avg_power_output) OVER w AS fleet_mean, stddev_samp(avg_power_output) OVER w AS fleet_stddev
    FROM days WINDOW w AS (PARTITION BY stat_date))"""
