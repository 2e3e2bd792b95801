"""DuckDB reference SQL for the load queries."""

from tsquality.plans.inputs_sql import (
    FEED_CTES,
    STATISTICS,
    STORED_CTES,
    averaged,
    cleaning_ctes,
    for_each_column,
    filled,
    flagged,
    grid,
)

_NEW_READINGS_CTES = f"""{FEED_CTES}, {STORED_CTES},
new_lines AS (SELECT usable.* FROM usable LEFT JOIN marks USING (turbine_id) WHERE mark IS NULL OR ts > mark),
{averaged("new_lines")}"""

_COLUMNS = f"turbine_id, ts, {for_each_column('@')}"

INGEST_NEW_READINGS = f"""WITH {FEED_CTES}, {STORED_CTES}
SELECT ts, turbine_id, {for_each_column("@")} FROM feed LEFT JOIN marks USING (turbine_id) WHERE mark IS NULL OR ts > mark"""

CLEAN_NEW_READINGS = f"WITH {_NEW_READINGS_CTES}, {cleaning_ctes('averaged')} SELECT {_COLUMNS} FROM filled"

INCREMENTAL_LOAD = f"WITH {_NEW_READINGS_CTES}, {cleaning_ctes('averaged')} SELECT {_COLUMNS}, is_anomaly FROM flagged"

INCREMENTAL_LOAD_KEEP_OUTLIERS = f"""WITH {_NEW_READINGS_CTES}, {grid("averaged")}, {filled("grid")}, {flagged("filled")}
SELECT {_COLUMNS}, is_anomaly FROM flagged"""

INCREMENTAL_LOAD_SUMMARIES = f"""WITH {_NEW_READINGS_CTES}, {cleaning_ctes("averaged")}
SELECT turbine_id, ts::DATE AS stat_date, {STATISTICS} FROM filled GROUP BY ALL"""

INCREMENTAL_LOAD_WITH_HISTORY = f"""WITH {_NEW_READINGS_CTES},
continued AS (
    SELECT * FROM averaged UNION ALL
    SELECT stored_values.* FROM stored_values JOIN marks USING (turbine_id)
    WHERE ts = mark AND turbine_id IN (SELECT turbine_id FROM averaged)),
{cleaning_ctes("continued")}
SELECT {_COLUMNS}, is_anomaly FROM flagged LEFT JOIN marks USING (turbine_id) WHERE mark IS NULL OR ts > mark"""

INITIAL_LOAD = f"""WITH {FEED_CTES}, {averaged("usable")}, {cleaning_ctes("averaged")}
SELECT turbine_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hour_rows,
    count(DISTINCT ts::DATE) AS summary_rows, count(*) FILTER (is_anomaly) AS anomaly_rows
FROM flagged GROUP BY ALL"""

LOAD_RESTART_AFTER_STOP = f"""WITH {_NEW_READINGS_CTES}, {grid("averaged")},
hours AS (
    SELECT turbine_id, ts::DATE AS stat_date, count(*) AS hour_rows, max(ts) AS last_ts
    FROM (SELECT turbine_id, ts FROM stored UNION ALL SELECT turbine_id, ts FROM grid) GROUP BY ALL),
days AS (
    SELECT turbine_id, stat_date, 1 AS present FROM stored_summaries UNION SELECT turbine_id, ts::DATE, 1 FROM grid)
SELECT turbine_id, stat_date, coalesce(hour_rows, 0) AS hour_rows, coalesce(present, 0)::BIGINT AS summary_rows, last_ts
FROM hours FULL JOIN days USING (turbine_id, stat_date)"""

# Per-turbine watermark after each numbered run in `runs`. A run only reads files that arrived before its `cutoff`.
_PROGRESS_SQL = """
progress AS (
    SELECT 0::BIGINT AS run_no, turbine_id, mark, 0::BIGINT AS new_lines, 0::BIGINT AS appended_rows, mark AS first_ts
    FROM (SELECT DISTINCT turbine_id FROM usable) LEFT JOIN marks USING (turbine_id)
    UNION ALL
    SELECT run_no, turbine_id, coalesce(first_ts + to_hours(steps - 1), mark), new_lines, coalesce(steps, 0), first_ts
    FROM (
        SELECT r.run_no, p.turbine_id, p.mark, count(u.ts) AS new_lines, min(u.ts) AS first_ts,
            (epoch_us(max(u.ts)) - epoch_us(min(u.ts))) // 3600000000 + 1 AS steps
        FROM progress p JOIN runs r ON r.run_no = p.run_no + 1
        LEFT JOIN usable u
            ON u.turbine_id = p.turbine_id AND u.arrived_at < r.cutoff AND u.ts > coalesce(p.mark, '-infinity')
        GROUP BY r.run_no, p.turbine_id, p.mark))"""

LOAD_RERUNS = f"""WITH RECURSIVE {FEED_CTES}, {STORED_CTES},
runs AS (SELECT unnest([1, 2, 3]) AS run_no, 'infinity'::TIMESTAMP AS cutoff), {_PROGRESS_SQL},
totals AS (
    SELECT run_no, coalesce(sum(new_lines), 0)::BIGINT AS new_lines, count(first_ts) AS turbines,
        coalesce(sum(appended_rows), 0)::BIGINT AS appended_rows
    FROM runs LEFT JOIN progress USING (run_no) GROUP BY run_no)
SELECT run_no::INTEGER AS run_no, if(new_lines = 0, 'empty', 'loaded') AS status, new_lines, turbines, appended_rows,
    ((SELECT count(*) FROM stored) + sum(appended_rows) OVER (ORDER BY run_no))::BIGINT AS table_rows
FROM totals"""

SCHEDULED_LOADS = f"""WITH RECURSIVE {FEED_CTES}, {STORED_CTES},
runs AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start) AS run_no, week_start + INTERVAL 7 DAY AS cutoff
    FROM (SELECT DISTINCT date_trunc('week', arrived_at)::DATE AS week_start FROM all_lines)), {_PROGRESS_SQL}
SELECT week_start, turbine_id, new_lines, appended_rows, first_ts, mark AS last_ts
FROM runs JOIN progress USING (run_no) WHERE new_lines > 0"""

_LINE_STATUSES = ("rejected", "known", "late", "loaded", "pending", "off_step")

DELIVERY_LEDGER = f"""WITH {_NEW_READINGS_CTES}, {grid("averaged")},
fates AS (
    SELECT file_id, CASE WHEN s.ts IS NOT NULL THEN 'known' WHEN u.ts <= mark THEN 'late'
        WHEN g.ts IS NOT NULL THEN 'loaded' WHEN u.ts > last_step THEN 'pending' ELSE 'off_step' END AS fate
    FROM usable u LEFT JOIN marks USING (turbine_id)
    LEFT JOIN (SELECT turbine_id, max(ts) AS last_step FROM grid GROUP BY ALL) USING (turbine_id)
    LEFT JOIN stored s ON s.turbine_id = u.turbine_id AND s.ts = u.ts
    LEFT JOIN grid g ON g.turbine_id = u.turbine_id AND g.ts = u.ts
    UNION ALL SELECT file_id, 'rejected' FROM lines WHERE reason IS NOT NULL)
SELECT file_id, {for_each_column("count(*) FILTER (fate = '@') AS @_lines", _LINE_STATUSES)}, pending_lines = 0 AS settled
FROM feed_files LEFT JOIN fates USING (file_id) GROUP BY file_id"""
