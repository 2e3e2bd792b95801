"""DuckDB reference queries for the storage plans."""

from tsquality.plans.inputs_sql import (
    FEED_CTES,
    READINGS_CTES,
    STATISTICS,
    STORED_CTES,
    averaged,
    cleaning_ctes,
    for_each_column,
    hourly_range_sql,
)

_POWER_SUM = "sum(power_output)::DECIMAL(20, 2) AS power_sum"

SINK_CONFORM = f"""WITH {READINGS_CTES}
SELECT turbine_id, ts, {for_each_column("s.@")}, {for_each_column("r.@ IS NOT NULL AND s.@ IS NULL", separator=" OR ")} AS overflowed
FROM storable s JOIN readings r USING (turbine_id, ts)"""

IDEMPOTENT_APPEND = f"""WITH {READINGS_CTES}, {STORED_CTES}
SELECT turbine_id, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS added_first,
    0::BIGINT AS added_second, count(*) AS rows_after, {_POWER_SUM}
FROM (
    SELECT turbine_id, power_output, false AS added FROM stored UNION ALL
    SELECT turbine_id, power_output, true FROM storable ANTI JOIN stored USING (turbine_id, ts))
GROUP BY turbine_id"""

UPSERT_CORRECTIONS = f"""WITH {READINGS_CTES}, {STORED_CTES},
merged AS (
    SELECT turbine_id, ts, {for_each_column("coalesce(n.@, s.@) AS @")}, is_anomaly,
        CASE WHEN s.ts IS NULL THEN 'inserted'
            WHEN {for_each_column("n.@ IS NOT NULL AND n.@ IS DISTINCT FROM s.@", separator=" OR ")} THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM stored s FULL JOIN storable n USING (turbine_id, ts))
SELECT * REPLACE (if(outcome = 'unchanged', is_anomaly, NULL) AS is_anomaly) FROM merged"""

SUMMARY_REFRESH = f"""WITH {READINGS_CTES}, {STORED_CTES},
merged AS (
    SELECT turbine_id, ts::DATE AS stat_date, coalesce(n.power_output, s.power_output) AS power_output,
        n.power_output IS NOT NULL AND n.power_output IS DISTINCT FROM s.power_output AS changed
    FROM stored s FULL JOIN storable n USING (turbine_id, ts)),
days AS (SELECT turbine_id, stat_date, {STATISTICS} FROM merged GROUP BY ALL HAVING bool_or(changed))
SELECT days.*, if(s.turbine_id IS NULL, 'inserted', 'replaced') AS outcome
FROM days LEFT JOIN stored_summaries s USING (turbine_id, stat_date)"""

STORED_GAP_REPAIR = f"""WITH {STORED_CTES},
pairs AS (
    SELECT *, lead(ts) OVER w AS next_ts, {for_each_column("lead(@) OVER w AS next_@")}
    FROM stored_values WINDOW w AS (PARTITION BY turbine_id ORDER BY ts)),
created AS (
    SELECT *, (epoch_us(new_ts) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)) AS done
    FROM (SELECT *, {hourly_range_sql("ts", "next_ts")} AS new_ts FROM pairs) WHERE new_ts > ts AND new_ts < next_ts)
SELECT turbine_id, new_ts AS ts, {for_each_column("coalesce(@ + (next_@ - @) * done, @, next_@) AS @")},
    count(*) OVER (PARTITION BY turbine_id, next_ts) AS gap_rows
FROM created"""

RECLEAN_STORED_HISTORY = f"""WITH {STORED_CTES}, {cleaning_ctes("stored_values")}
SELECT turbine_id, ts, {for_each_column("@")},
    {for_each_column("(raw_@ IS DISTINCT FROM @)::INTEGER * (@ IS NOT NULL)::INTEGER", separator=" + ")} AS filled_values,
    is_anomaly
FROM flagged"""

ANOMALY_FLAG_BACKFILL = f"""WITH {STORED_CTES}
SELECT r.turbine_id, ts, power_output,
    coalesce(power_output > avg_power_output + 2 * stddev_power_output, false) AS is_anomaly
FROM stored r LEFT JOIN stored_summaries s ON r.turbine_id = s.turbine_id AND ts::DATE = stat_date"""

EXPORT_BY_DATE = f"""WITH {STORED_CTES}
SELECT ts::DATE AS stat_date, count(*) AS hour_rows, count(DISTINCT turbine_id) AS turbines,
    min(ts) AS first_ts, max(ts) AS last_ts, {_POWER_SUM}
FROM stored GROUP BY ALL"""

DATABASE_ROUNDTRIP = f"""WITH {STORED_CTES}
SELECT turbine_id, count(ts) AS hour_rows, count(stat_date) AS summary_rows,
    count(*) FILTER (is_anomaly) AS flagged_rows,
    max(ts) AS latest_timestamp, {_POWER_SUM}
FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM stored_summaries) GROUP BY turbine_id"""

DATABASE_LOAD = f"""WITH {FEED_CTES}, {averaged("usable")}, {cleaning_ctes("averaged")}
SELECT turbine_id, count(*) AS hour_rows, count(DISTINCT ts::DATE) AS summary_rows,
    count(*) FILTER (is_anomaly) AS flagged_rows, max(ts) AS latest_timestamp
FROM flagged GROUP BY turbine_id"""
