"""Shared SQL fragments for the DuckDB queries. Timestamps are converted to timezone-naive UTC on read."""

from __future__ import annotations

from collections.abc import Sequence

from tsquality.series import MEASURES

POWER_ONLY = ("power_output",)


def for_each_column(
    template: str, columns: Sequence[str] = MEASURES, separator: str = ", "
) -> str:
    """Render the template for each column, replacing `@` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def as_utc(column: str) -> str:
    """Build an expression that converts a timestamp column to timezone-naive UTC, keeping its name."""
    return f"make_timestamp(epoch_us({column})) AS {column}"


def percentile_sql(expr: str, percentile: int) -> str:
    """Build a nearest-rank aggregate: the non-null value at ascending rank ceil(n * percentile / 100)."""
    return f"list_sort(list({expr}) FILTER ({expr} IS NOT NULL))[(count({expr}) * {percentile} + 99) // 100]"


def hourly_range_sql(start: str, end: str) -> str:
    """Build an expression that generates one row per hour from `start` to `end`, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 HOUR))"


def is_outlier_sql(expr: str, q1: str = "q1", q3: str = "q3") -> str:
    """Build a predicate that checks whether `expr` is outside the IQR fences for the given quartiles."""
    return f"({expr} < {q1} - 1.5 * ({q3} - {q1}) - 1e-9 OR {expr} > {q3} + 1.5 * ({q3} - {q1}) + 1e-9)"


def unpivot_sql(table: str) -> str:
    """Build a query that unpivots `table` to one row per non-null measure, with `measure_name` and `value`."""
    return for_each_column(
        f"SELECT *, '@' AS measure_name, @ AS value FROM {table} WHERE @ IS NOT NULL",
        separator=" UNION ALL ",
    )


STATISTICS = """min(power_output::DOUBLE) AS min_power_output, max(power_output::DOUBLE) AS max_power_output,
    avg(power_output::DOUBLE) AS avg_power_output, stddev_samp(power_output::DOUBLE) AS stddev_power_output"""

ROUNDING_TEMPLATE = "CASE WHEN abs(@) < 0.001 THEN 0 ELSE try_cast(@::VARCHAR AS DECIMAL(10, 2)) END::DECIMAL(10, 2)"

# `messages` drops null keys, `newest` keeps the latest version per key, and `readings` nulls its non-finite values.
READINGS_CTES = f"""
messages AS (
    SELECT * REPLACE ({as_utc("ts")}, {as_utc("received_at")}) FROM turbine_readings
    WHERE turbine_id IS NOT NULL AND ts IS NOT NULL),
newest AS (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY turbine_id, ts ORDER BY reading_id DESC) = 1),
readings AS (SELECT * REPLACE ({for_each_column("CASE WHEN isfinite(@) THEN @ END AS @")}) FROM newest),
storable AS (SELECT turbine_id, ts, reading_id, {for_each_column(ROUNDING_TEMPLATE + " AS @")} FROM readings)"""

STORED_CTES = f"""
stored AS (SELECT * REPLACE ({as_utc("ts")}) FROM stored_readings),
stored_values AS (SELECT turbine_id, ts, {for_each_column("@::DOUBLE AS @")} FROM stored),
marks AS (SELECT turbine_id, max(ts) AS mark FROM stored GROUP BY turbine_id)"""


def grid(table: str, columns: Sequence[str] = MEASURES) -> str:
    """Build the `grid` CTE, which aligns `table` to an hourly grid per turbine."""
    return f"""
grid AS (
    SELECT s.turbine_id, s.ts, {for_each_column("r.@", columns)}, r.ts IS NOT NULL AS observed
    FROM (SELECT turbine_id, {hourly_range_sql("min(ts)", "max(ts)")} AS ts FROM {table} GROUP BY turbine_id) s
    LEFT JOIN {table} r ON s.turbine_id = r.turbine_id AND s.ts = r.ts)"""


def fenced(
    table: str, columns: Sequence[str] = MEASURES, basis: str | None = None
) -> str:
    """Build the `fenced` CTE, which nulls values outside the IQR fences of `basis` (default: `table`).

    The original values are kept in `raw_<column>`.
    """
    outlier_condition = is_outlier_sql(
        "@", "(SELECT @_q1 FROM quartiles)", "(SELECT @_q3 FROM quartiles)"
    )
    return f"""
quartiles AS (SELECT {for_each_column(f"{percentile_sql('@', 25)} AS @_q1, {percentile_sql('@', 75)} AS @_q3", columns)} FROM {basis or table}),
fenced AS (SELECT * REPLACE ({for_each_column(f"if({outlier_condition}, NULL, @) AS @", columns)}), {for_each_column("@ AS raw_@", columns)} FROM {table})"""


def filled(
    table: str, columns: Sequence[str] = MEASURES, cte_name: str = "filled"
) -> str:
    """Build a CTE that linearly interpolates the nulls in `table` by row position."""
    neighbours_template = """last_value(@ IGNORE NULLS) OVER back AS @_a, max(if(@ IS NULL, NULL, place)) OVER back AS @_i,
        last_value(@ IGNORE NULLS) OVER ahead AS @_b, min(if(@ IS NULL, NULL, place)) OVER ahead AS @_j"""
    return f"""
{cte_name} AS (
    SELECT * REPLACE ({for_each_column("coalesce(@, @_a + (@_b - @_a) * (place - @_i) / (@_j - @_i), @_a, @_b) AS @", columns)})
    FROM (
        SELECT *, {for_each_column(neighbours_template, columns)}
        FROM (SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY ts) AS place FROM {table})
        WINDOW back AS (PARTITION BY turbine_id ORDER BY ts), ahead AS (PARTITION BY turbine_id ORDER BY ts DESC)))"""


def flagged(table: str, cte_name: str = "flagged") -> str:
    """Build a CTE that flags power more than two standard deviations above the turbine's daily mean."""
    return f"""
{cte_name} AS (
    SELECT *, coalesce(day_stddev > 0 AND power_output > day_mean + 2 * day_stddev + 1e-9, false) AS is_anomaly
    FROM (
        SELECT *, avg(power_output) OVER same_day AS day_mean, stddev_samp(power_output) OVER same_day AS day_stddev
        FROM {table} WINDOW same_day AS (PARTITION BY turbine_id, ts::DATE)))"""


def cleaning_ctes(
    table: str, columns: Sequence[str] = MEASURES, basis: str | None = None
) -> str:
    """Build the CTEs for the full cleaning pipeline: `grid`, `fenced`, `filled` and `flagged`."""
    return ",".join(
        [
            grid(table, columns),
            fenced("grid", columns, basis),
            filled("fenced", columns),
            flagged("filled"),
        ]
    )


def is_valid_timestamp(field: str) -> str:
    """Build a predicate that checks whether a CSV field is a valid timestamp in the feed's format."""
    round_tripped = (
        f"strftime(try_strptime({field}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')"
    )
    has_valid_year = (
        rf"regexp_full_match({field}, '\d{{4}}-.{{14}}') AND {field} >= '0001'"
    )
    return f"({has_valid_year} AND {round_tripped} IS NOT DISTINCT FROM {field})"


def is_valid_number(field: str) -> str:
    """Build a predicate that checks whether a CSV field is a valid numeric measure."""
    return rf"regexp_full_match({field}, 'NaN|-?\d{{1,18}}(\.\d+)?')"


# `lines` holds the data lines with any rejection reason; `feed` casts the well-formed ones to typed columns.
FEED_CTES = rf"""
all_lines AS (
    SELECT file_id, {as_utc("arrived_at")}, generate_subscripts(parts, 1) AS line_no,
        regexp_replace(unnest(parts), '\r\z', '') AS line_text
    FROM (SELECT *, string_split(content, chr(10)) AS parts FROM feed_files)),
lines AS (
    SELECT *, string_split(line_text, ',') AS f, CASE
        WHEN len(f) != 5 THEN 'field_count'
        WHEN f[1] != '' AND NOT {is_valid_timestamp("f[1]")} THEN 'bad_timestamp'
        WHEN NOT regexp_full_match(f[2], '\d{{0,18}}') THEN 'bad_turbine'
        WHEN {for_each_column(f"@ != '' AND NOT {is_valid_number('@')}", ("f[3]", "f[4]", "f[5]"), " OR ")} THEN 'bad_measure'
        WHEN f[1] = '' OR f[2] = '' THEN 'missing_key' END AS reason
    FROM all_lines WHERE line_text NOT IN ('', 'timestamp,turbine_id,wind_speed,wind_direction,power_output')),
feed AS (
    SELECT file_id, arrived_at, try_cast(f[1] AS TIMESTAMP) AS ts, try_cast(f[2] AS BIGINT) AS turbine_id,
        try_cast(nullif(f[3], 'NaN') AS DOUBLE) AS wind_speed,
        try_cast(nullif(f[4], 'NaN') AS DOUBLE) AS wind_direction,
        try_cast(nullif(f[5], 'NaN') AS DOUBLE) AS power_output
    FROM lines WHERE reason IS NULL OR reason = 'missing_key'),
usable AS (SELECT * FROM feed WHERE ts IS NOT NULL AND turbine_id IS NOT NULL)"""


def averaged(table: str) -> str:
    """Build the `averaged` CTE, which deduplicates `table` by averaging measures per turbine and timestamp."""
    return f"averaged AS (SELECT turbine_id, ts, {for_each_column('avg(@) AS @')} FROM {table} GROUP BY turbine_id, ts)"
