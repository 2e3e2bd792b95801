"""DuckDB reference queries for the exact outlier plans."""

from tsquality.plans.inputs_sql import (
    READINGS_CTES,
    percentile_sql,
    for_each_column,
    fenced,
    unpivot_sql,
    is_outlier_sql,
)

_VALUES_CTES = f"{READINGS_CTES}, measured AS ({unpivot_sql('readings')})"


def _bounds_sql(group_by: str) -> str:
    return f"""SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM (
    SELECT {group_by}, count(*) AS value_count, {percentile_sql("value", 25)} AS q1, {percentile_sql("value", 75)} AS q3
    FROM measured GROUP BY {group_by})"""


OUTLIER_BOUNDS = f"""WITH {_VALUES_CTES}
SELECT * REPLACE (coalesce(value_count, 0) AS value_count)
FROM (SELECT unnest([{for_each_column("'@'")}]) AS measure_name) LEFT JOIN ({_bounds_sql("measure_name")}) USING (measure_name)"""

OUTLIER_REMOVAL = f"""WITH {READINGS_CTES}, {fenced("readings")}
SELECT turbine_id, ts, {for_each_column("@")}, {for_each_column("(raw_@ IS DISTINCT FROM @)::INTEGER", separator=" + ")} AS removed_values
FROM fenced"""

OUTLIER_BOUNDS_PER_TURBINE = f"""WITH {_VALUES_CTES}
SELECT turbine_id, measure_name, o.value_count, o.lower_bound, o.upper_bound,
    count(*) FILTER {is_outlier_sql("value", "o.q1", "o.q3")} AS own_outliers,
    count(*) FILTER {is_outlier_sql("value", "f.q1", "f.q3")} AS fleet_outliers
FROM measured
JOIN ({_bounds_sql("turbine_id, measure_name")}) o USING (turbine_id, measure_name)
JOIN ({_bounds_sql("measure_name")}) f USING (measure_name)
GROUP BY ALL"""

OUTLIER_BOUNDS_PER_DAY = f"""WITH {READINGS_CTES},
measured AS (SELECT *, ts::DATE AS stat_date FROM ({unpivot_sql("readings")}))
SELECT stat_date, measure_name, value_count, lower_bound, upper_bound,
    count(*) FILTER (value < lower_bound - 1e-9) AS low_outliers,
    count(*) FILTER (value > upper_bound + 1e-9) AS high_outliers
FROM measured JOIN ({_bounds_sql("stat_date, measure_name")}) USING (stat_date, measure_name) GROUP BY ALL"""

# Compare the turbine and fleet empirical CDFs at every distinct value in the fleet.
DISTRIBUTION_CHECK = f"""WITH {_VALUES_CTES},
own AS (SELECT turbine_id, measure_name, value, count(*) AS copies FROM measured GROUP BY ALL),
sizes AS (SELECT turbine_id, measure_name, count(*) AS value_count FROM measured GROUP BY ALL),
fleet AS (
    SELECT DISTINCT measure_name, value, cume_dist() OVER (PARTITION BY measure_name ORDER BY value) AS fleet_share
    FROM measured),
shares AS (
    SELECT *,
        sum(coalesce(copies, 0)) OVER (PARTITION BY turbine_id, measure_name ORDER BY value) / value_count AS own_share
    FROM sizes JOIN fleet USING (measure_name) LEFT JOIN own USING (turbine_id, measure_name, value))
SELECT turbine_id, measure_name, value_count, max(abs(own_share - fleet_share)) AS distance FROM shares GROUP BY ALL"""

SUSPECTED_ERROR_CODES = f"""WITH {_VALUES_CTES},
far_out AS (
    SELECT measure_name, value AS code, count(*) AS reading_count, count(DISTINCT turbine_id) AS turbines,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM measured JOIN ({_bounds_sql("measure_name")}) USING (measure_name)
    WHERE value NOT BETWEEN lower_bound - (upper_bound - lower_bound) AND upper_bound + (upper_bound - lower_bound)
    GROUP BY ALL)
SELECT * FROM far_out QUALIFY turbines >= 4 * (1 + coalesce(avg(turbines) OVER (
    PARTITION BY measure_name ORDER BY (sign(code) * floor(5 * ln(1 + abs(code))))::BIGINT
    RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING EXCLUDE CURRENT ROW), 0))"""
