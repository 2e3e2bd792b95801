"""DuckDB reference queries that compute the streaming jobs' final results in a single batch."""

from tsquality.plans.inputs_sql import (
    FEED_CTES,
    READINGS_CTES,
    STATISTICS,
    STORED_CTES,
    percentile_sql,
    cleaning_ctes,
    for_each_column,
    flagged,
    hourly_range_sql,
    unpivot_sql,
    is_outlier_sql,
)

_DEDUPLICATED_CTES = f"{READINGS_CTES}, once AS (SELECT DISTINCT * REPLACE ({for_each_column('if(isfinite(@), @, NULL) AS @')}) FROM messages)"

STREAM_LOAD = f"""WITH {READINGS_CTES}, {STORED_CTES},
arrived AS (SELECT readings.* FROM readings LEFT JOIN marks USING (turbine_id) WHERE mark IS NULL OR ts > mark),
{cleaning_ctes("arrived", basis="stored_values")}
SELECT turbine_id, ts, {for_each_column("@")}, is_anomaly FROM flagged"""

STREAM_FILE_INGEST = f"""WITH {FEED_CTES}
SELECT turbine_id, ts::DATE AS stat_date, count(*) AS line_count, count(power_output) AS power_values,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM usable GROUP BY ALL"""

STREAM_LATEST_MARKS = f"""WITH {READINGS_CTES}, {STORED_CTES}
SELECT turbine_id, greatest(mark, latest) AS latest_timestamp,
    mark IS NULL OR coalesce(latest > mark, false) AS advanced
FROM marks FULL JOIN (SELECT turbine_id, max(ts) AS latest FROM messages GROUP BY turbine_id) USING (turbine_id)"""

STREAM_UPSERT_READINGS = f"WITH {READINGS_CTES} SELECT turbine_id, ts, reading_id, {for_each_column('@')} FROM readings"

STREAM_DAILY_SUMMARY = f"""WITH {_DEDUPLICATED_CTES}
SELECT turbine_id, ts::DATE AS stat_date, count(power_output) AS value_count, {STATISTICS} FROM once GROUP BY ALL"""

STREAM_GAP_FILL = f"""WITH {READINGS_CTES},
known AS (
    SELECT turbine_id, date_trunc('hour', ts) AS ts, avg(power_output) AS a FROM readings
    WHERE power_output IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(a) OVER w AS b FROM known
    WINDOW w AS (PARTITION BY turbine_id ORDER BY ts))
SELECT turbine_id, hour_ts,
    a + (b - a) * date_diff('hour', ts, hour_ts) / date_diff('hour', ts, next_ts) AS power_output,
    date_diff('hour', ts, next_ts) - 1 AS gap_hours
FROM (SELECT *, {hourly_range_sql("ts", "next_ts")} AS hour_ts FROM pairs) WHERE hour_ts > ts AND hour_ts < next_ts"""

STREAM_OUTLIER_ALERTS = f"""WITH {_DEDUPLICATED_CTES}, {STORED_CTES},
quartiles AS (
    SELECT measure_name, {percentile_sql("value", 25)} AS q1, {percentile_sql("value", 75)} AS q3
    FROM ({unpivot_sql("stored_values")}) GROUP BY measure_name)
SELECT reading_id, measure_name, turbine_id, ts, value AS measured_value, if(value < q1, 'low', 'high') AS side
FROM ({unpivot_sql("once")}) JOIN quartiles USING (measure_name) WHERE {is_outlier_sql("value")}"""

STREAM_ANOMALY_ALERTS = f"""WITH {READINGS_CTES}, {flagged("readings")}
SELECT turbine_id, ts, power_output, day_mean + 2 * day_stddev AS threshold FROM flagged WHERE is_anomaly"""

STREAM_REPORTING_SESSIONS = f"""WITH {READINGS_CTES},
times AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY turbine_id ORDER BY ts) + INTERVAL 90 MINUTE AS resumes
    FROM (SELECT DISTINCT turbine_id, ts FROM messages))
SELECT turbine_id, min(ts) AS start_ts, max(ts) AS end_ts
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY turbine_id ORDER BY ts) AS period FROM times)
GROUP BY turbine_id, period"""
