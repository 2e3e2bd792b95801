"""DuckDB reference SQL for the audit queries."""

from tsquality.plans.inputs_sql import (
    READINGS_CTES,
    STATISTICS,
    STORED_CTES,
    percentile_sql,
    for_each_column,
    unpivot_sql,
)

LATEST_PER_TURBINE = (
    f"WITH {STORED_CTES} SELECT turbine_id, mark AS latest_timestamp FROM marks"
)

LATE_READINGS = f"""WITH {READINGS_CTES}, {STORED_CTES}
SELECT turbine_id, ts, reading_id, (epoch_us(mark) - epoch_us(ts)) // 1000000 AS seconds_behind,
    CASE WHEN s.ts IS NULL THEN 'absent'
        WHEN {for_each_column("n.@ IS NOT NULL AND n.@ IS DISTINCT FROM s.@", separator=" OR ")} THEN 'different'
        ELSE 'same' END AS status
FROM storable n JOIN marks USING (turbine_id) LEFT JOIN stored s USING (turbine_id, ts) WHERE ts <= mark"""

_NULL_COUNTS_TEMPLATE = "SELECT '@' AS column_name, count(*) AS cells, count(*) - count(@) AS nulls, {} AS odd FROM turbine_readings"

NULL_PROFILE = f"""WITH counts AS (
    {for_each_column(_NULL_COUNTS_TEMPLATE.format("0"), ("reading_id", "ts", "turbine_id", "received_at"), " UNION ALL ")} UNION ALL
    {for_each_column(_NULL_COUNTS_TEMPLATE.format("count(*) FILTER (NOT isfinite(@))"), separator=" UNION ALL ")})
SELECT coalesce(column_name, 'total') AS column_name, sum(cells)::BIGINT AS cell_count,
    sum(counts.nulls)::BIGINT AS null_count, sum(odd)::BIGINT AS non_finite_count
FROM counts GROUP BY ROLLUP (counts.column_name)"""

KEY_VIOLATIONS = f"""WITH {READINGS_CTES}
SELECT turbine_id, ts, count(*) AS row_count, count(DISTINCT reading_id) AS reading_ids,
    count(DISTINCT ({for_each_column("@ + 0.0")})) AS versions
FROM messages GROUP BY ALL HAVING count(*) > 1"""

DEDUPE_READINGS = f"""WITH {READINGS_CTES}
SELECT turbine_id, ts, reading_id, {for_each_column("@")}, dropped_rows
FROM newest
JOIN (SELECT turbine_id, ts, count(*) - 1 AS dropped_rows FROM messages GROUP BY ALL) USING (turbine_id, ts)"""

OFF_GRID_ROWS = f"""WITH {READINGS_CTES}
SELECT turbine_id, ts, reading_id, ts - to_microseconds(offset_micros) AS step_ts, offset_micros
FROM (
    SELECT *, (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY turbine_id))) % 3600000000 AS offset_micros
    FROM newest)
WHERE offset_micros > 0"""

_MISMATCH_TEMPLATE = """(a.@_power_output IS NULL) != (s.@_power_output IS NULL)
    OR abs(a.@_power_output - s.@_power_output) > 0.01 + 1e-9"""

SUMMARY_RECONCILE = f"""WITH {STORED_CTES},
actual AS (SELECT turbine_id, ts::DATE AS stat_date, count(*) AS hour_rows, {STATISTICS} FROM stored GROUP BY ALL)
SELECT turbine_id, stat_date,
    CASE WHEN s.turbine_id IS NULL THEN 'missing_summary' WHEN a.turbine_id IS NULL THEN 'orphan_summary'
        WHEN {for_each_column(_MISMATCH_TEMPLATE, ("min", "max", "avg", "stddev"), " OR ")} THEN 'mismatch' END AS problem,
    coalesce(hour_rows, 0) AS hour_rows
FROM actual a FULL JOIN stored_summaries s USING (turbine_id, stat_date) WHERE problem IS NOT NULL"""

GAP_REPORT = f"""WITH {READINGS_CTES},
hours AS (SELECT DISTINCT turbine_id, date_trunc('hour', ts) AS ts FROM messages)
SELECT turbine_id, ts + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', ts, next_ts) - 1 AS missing_hours
FROM (SELECT *, lead(ts) OVER (PARTITION BY turbine_id ORDER BY ts) AS next_ts FROM hours) WHERE missing_hours > 0"""

DAILY_COMPLETENESS = f"""WITH {READINGS_CTES},
days AS (
    SELECT turbine_id, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS stat_date
    FROM readings GROUP BY turbine_id)
SELECT d.turbine_id, stat_date, count(DISTINCT hour(ts))::INTEGER AS hours_reported,
    (count(DISTINCT hour(ts)) FILTER ({for_each_column("@ IS NOT NULL", separator=" AND ")}))::INTEGER AS hours_complete,
    hours_reported = 24 AS whole_day, max(received_at) AS last_received_at
FROM days d LEFT JOIN readings r ON d.turbine_id = r.turbine_id AND ts::DATE = stat_date
GROUP BY d.turbine_id, stat_date"""

STOPPED_TURBINES = f"""WITH {READINGS_CTES},
turbines AS (
    SELECT turbine_id, max(ts) AS last_ts, epoch_us((SELECT max(ts) FROM readings)) - epoch_us(max(ts)) AS silence,
        arg_max(power_output, ts) FILTER (power_output IS NOT NULL) AS last_power_output
    FROM readings GROUP BY turbine_id)
SELECT turbine_id, last_ts, silence // 3600000000 AS silent_hours, last_power_output FROM turbines
WHERE silence > 86400000000"""

STUCK_SENSOR_RUNS = f"""WITH {READINGS_CTES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY ts) AS place FROM readings),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY turbine_id, measure_name, value ORDER BY ts) AS run
    FROM ({unpivot_sql("numbered")}) WHERE value != 0)
SELECT turbine_id, measure_name, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count, value AS stuck_value
FROM runs GROUP BY turbine_id, measure_name, value, run HAVING max(ts) >= min(ts) + INTERVAL 6 HOUR"""

ARRIVAL_DELAYS = f"""WITH {READINGS_CTES},
delays AS (
    SELECT ts::DATE AS stat_date,
        greatest(ceil((epoch_us(min(received_at)) - epoch_us(ts::DATE + 1)) / 3600000000), 0)::BIGINT AS hours
    FROM messages GROUP BY turbine_id, ts)
SELECT stat_date, count(*) AS reading_count, {percentile_sql("hours", 50)} AS p50_hours, {percentile_sql("hours", 90)} AS p90_hours,
    {percentile_sql("hours", 99)} AS p99_hours, max(hours) AS max_hours
FROM delays GROUP BY stat_date"""
