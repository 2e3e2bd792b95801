"""DuckDB reference SQL for the delivery queries."""

from tsquality.plans.inputs_sql import (
    FEED_CTES,
    for_each_column,
    is_valid_number,
    is_valid_timestamp,
)

CSV_SCAN = f"WITH {FEED_CTES} SELECT ts, turbine_id, {for_each_column('@')} FROM feed"

CSV_QUARANTINE = f"WITH {FEED_CTES} SELECT file_id, line_no, reason, line_text FROM lines WHERE reason IS NOT NULL"

CSV_SCHEMA_INFERENCE = rf"""WITH {FEED_CTES},
fields AS (SELECT file_id, generate_subscripts(f, 1) AS place, unnest(f) AS field FROM lines WHERE len(f) = 5),
file_columns AS (
    SELECT file_id, unnest([1, 2, 3, 4, 5]) AS place, unnest(['timestamp', 'turbine_id', {for_each_column("'@'")}]) AS column_name
    FROM feed_files)
SELECT file_id, column_name,
    CASE WHEN count(field) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(field, '-?\d{{1,18}}')) THEN 'integer'
        WHEN bool_and({is_valid_number("field")}) THEN 'double'
        WHEN bool_and({is_valid_timestamp("field")}) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(field) AS value_count
FROM file_columns LEFT JOIN (SELECT * FROM fields WHERE field != '') USING (file_id, place)
GROUP BY file_id, column_name"""

DELIVERY_AUDIT = f"""WITH {FEED_CTES},
files AS (SELECT file_id, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of FROM feed_files),
sizes AS (SELECT file_id, count(*) AS data_lines FROM lines GROUP BY file_id),
contents AS (
    SELECT file_id, count(*) AS usable_lines, count(DISTINCT turbine_id) AS turbines, min(ts) AS first_ts,
        max(ts) AS last_ts,
        count(DISTINCT (turbine_id, date_trunc('hour', ts))) = 24 * count(DISTINCT (turbine_id, ts::DATE)) AS whole_days
    FROM usable GROUP BY file_id)
SELECT file_id, {for_each_column("coalesce(@, 0) AS @", ("data_lines", "usable_lines", "turbines"))},
    first_ts, last_ts, coalesce(whole_days, false) AS whole_days, copy_of
FROM files LEFT JOIN sizes USING (file_id) LEFT JOIN contents USING (file_id)"""
