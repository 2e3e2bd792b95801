"""Builders for small test inputs. All readings, files and data quality issues are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tsquality.sources.csv_feed import HEADER
from tsquality.sources.messages import MESSAGE_COLUMNS
from tsquality.sources.snapshot import TABLES

START = datetime(2024, 3, 1)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Two turbines with badly wrong clocks: near the Unix epoch, and on dates skipped by the Gregorian calendar reform.
_BAD_TIMESTAMP_KEYS = [
    (turbine_id, start + timedelta(hours=offset))
    for turbine_id, start in (
        (10, datetime(1969, 12, 31, 21, 30)),
        (11, datetime(1582, 10, 9, 21)),
    )
    for offset in (0, 1, 2, 5, 6)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def hour(number: float) -> datetime:
    """Return the naive UTC datetime `number` hours after `START`."""
    return START + timedelta(hours=number)


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, schema: Mapping[str, str] | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame. `schema` may be a 'name type, name type' string. Timestamps are interpreted as UTC."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_power_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (turbine id, hour offset, power) tuples."""
    readings = [
        (turbine_id, None if offset is None else hour(offset), power)
        for turbine_id, offset, power in rows
    ]
    return make_df(
        spark, "turbine_id bigint, ts timestamp, power_output double", readings
    )


def make_power_series(
    spark: SparkSession, *series: Sequence[float | None]
) -> DataFrame:
    """Build hourly power readings beginning at `START`, one series per turbine, with turbine ids starting at 1."""
    rows = [
        (turbine_id, *reading)
        for turbine_id, values in enumerate(series, 1)
        for reading in enumerate(values)
    ]
    return make_power_df(spark, rows)


def make_message(
    reading_id: int, turbine_id: int | None, number: float | None, power: float | None
) -> tuple:
    """Build a message row matching `MESSAGE_COLUMNS`, with constant wind speed and direction."""
    return (
        reading_id,
        None if number is None else hour(number),
        turbine_id,
        8.0,
        180.0,
        power,
        hour(1000),
    )


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, MESSAGE_COLUMNS, [make_message(*row) for row in rows])


def make_stored_row(
    turbine_id: int, number: float, power: str | None, flag: bool | None = None
) -> tuple:
    """Build a series table row with constant wind speed and direction."""
    return (
        turbine_id,
        hour(number),
        Decimal("8"),
        Decimal("180"),
        power and Decimal(power),
        flag,
    )


def make_csv_line(turbine_id: int | str, number: float, power: float | str) -> str:
    return f"{hour(number):%Y-%m-%d %H:%M:%S},{turbine_id},8,180,{power}"


def write_snapshot(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all snapshot tables as Parquet. Tables that are not provided are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_dirty_snapshot(output_dir: Path, seed: int = 7) -> str:
    """Write skewed tables with common data quality issues. In each, one turbine or user has over a third of the rows."""
    rng = random.Random(seed)
    stored_rows = _generate_dirty_stored_rows(rng)
    summary_keys = sorted(
        {(turbine_id, ts.date()) for turbine_id, ts, *_ in stored_rows}
        | {(1, hour(60).date()), (99, START.date())}
    )
    stat_values = [None, Decimal("0"), Decimal("0.4"), Decimal("1.5")]
    events = [
        (
            event_id,
            rng.choice([None, *[hour(rng.uniform(0, 60))] * 20]),
            rng.choice([None, 1, 1, 1, 2, 3]),
        )
        for event_id in range(200)
    ]
    return write_snapshot(
        output_dir,
        turbine_readings=generate_dirty_messages(rng),
        feed_files=_generate_dirty_files(rng),
        stored_readings=stored_rows,
        stored_summaries=[
            (*key, *rng.choices(stat_values, k=4)) for key in summary_keys[1:]
        ],
        events=[(*event, "click", _generate_dirty_value(rng, 50)) for event in events],
    )


def generate_dirty_messages(rng: random.Random) -> list[tuple]:
    """Generate out-of-order messages with duplicates, corrections, and one message repeated 150 times."""
    keys = [
        *_generate_dirty_keys(rng, 20, 110, fractions=True),
        (None, hour(30)),
        (1, None),
        (None, None),
        (8, None),
    ]
    keys += _BAD_TIMESTAMP_KEYS
    keys += rng.sample(keys, 60)
    rows = []
    for reading_id, (turbine_id, ts) in enumerate(keys):
        speed, direction, power = _generate_dirty_measures(rng, turbine_id)
        is_sensor_stuck = (
            turbine_id in (1, 9) and ts is not None and hour(48) <= ts <= hour(58)
        )
        arrival_ts = hour(rng.uniform(20, 200))
        rows.append(
            (
                reading_id,
                ts,
                turbine_id,
                7.5 if is_sensor_stuck else speed,
                direction,
                power,
                arrival_ts,
            )
        )
    rows += rng.sample(rows, 40) + [rows[len(rows) // 2]] * 150
    rng.shuffle(rows)
    return rows


def _generate_dirty_keys(
    rng: random.Random, start: int, end: int, fractions: bool = False
) -> list[tuple[int, datetime]]:
    """Generate irregularly sampled (turbine id, timestamp) keys.

    Turbine 2 is 15 minutes late, 3 has a long outage, 4 starts off the hour, 6 reports once,
    and 9 has a high sampling rate.
    """
    hours = {
        turbine_id: [offset for offset in range(start, end) if rng.random() < 0.85]
        for turbine_id in (1, 2, 3, 9)
    }
    hours[2] = [offset + 0.25 for offset in hours[2]]
    hours[3] = [offset for offset in hours[3] if not start + 10 < offset < end - 10]
    hours |= {
        4: [start - 0.5, *range(start, start + 8)],
        5: range(start, start + 12),
        6: [start + 3],
    }
    subhourly_offsets = [
        rng.uniform(start + 28, start + 40) for _ in range(4 * (end - start))
    ]
    hours[9] += (
        subhourly_offsets
        if fractions
        else [round(offset * 60) / 60 for offset in subhourly_offsets]
    )
    return sorted(
        {
            (turbine_id, hour(offset))
            for turbine_id, offsets in hours.items()
            for offset in offsets
        }
    )


def _generate_dirty_measures(rng: random.Random, turbine_id: int | None) -> tuple:
    """Generate (wind speed, wind direction, power). Power is always null for turbine 5."""
    return (
        _generate_dirty_value(rng, 12),
        _generate_dirty_value(rng, 360),
        None if turbine_id == 5 else _generate_dirty_value(rng, 3),
    )


def _generate_dirty_value(rng: random.Random, scale: float) -> float | None:
    if rng.random() < 0.2:
        return rng.choice(
            [
                None,
                None,
                None,
                math.nan,
                math.inf,
                -math.inf,
                -999.0,
                4294967295.0,
                0.0,
                -0.0,
                2.675,
            ]
        )
    return round(scale * rng.betavariate(2, 4), rng.choice([1, 3, 12]))


def _generate_dirty_stored_rows(rng: random.Random) -> list[tuple]:
    def to_decimal(value: float | None) -> Decimal | None:
        return (
            Decimal(f"{value:.2f}") if value is not None and abs(value) < 1e8 else None
        )

    return [
        (
            turbine_id,
            ts,
            *map(to_decimal, _generate_dirty_measures(rng, turbine_id)),
            rng.choice([None, None, True, False]),
        )
        for turbine_id, ts in _generate_dirty_keys(rng, -20, 26) + _BAD_TIMESTAMP_KEYS
        if turbine_id != 2
    ]


def _generate_dirty_files(rng: random.Random) -> list[tuple]:
    def format_value(value: float | None) -> str:
        return (
            ""
            if value is None
            else (
                f"{value:.4f}".rstrip("0").rstrip(".")
                if math.isfinite(value)
                else "NaN"
            )
        )

    keys = _generate_dirty_keys(rng, 20, 90)
    lines = [
        ",".join(
            [
                f"{ts:%Y-%m-%d %H:%M:%S}",
                str(turbine_id),
                *map(format_value, _generate_dirty_measures(rng, turbine_id)),
            ]
        )
        for turbine_id, ts in sorted(
            keys + rng.sample(keys, 50), key=lambda key: key[1]
        )
    ]
    for line in (*MALFORMED_LINES, *MALFORMED_LINES, "", HEADER):
        lines.insert(rng.randrange(len(lines)), line)
    full_day_csv = "\n".join(
        make_csv_line(7, offset, offset % 3) for offset in range(24, 48)
    )
    contents = [
        "\n".join([HEADER, *lines[:200], ""]),
        "\r\n".join([HEADER, *lines[300:]]),
        "",
        HEADER,
        full_day_csv,
        BYTE_ORDER_MARK + "\n".join([HEADER, *lines[150:300]]),
        *[full_day_csv] * 4,
        "",
    ]
    return [
        (file_id, f"site [{file_id}].csv", hour(60 + 9 * file_id), text)
        for file_id, text in enumerate(contents)
    ]


# Deliberately malformed lines, mapped to their expected rejection reason.
MALFORMED_LINES = {
    "2024-03-02 00:00:00,1,8,180": "field_count",
    "2024-03-02 00:00:00,1,8,180,1,5": "field_count",
    "2024-03-02 00:00:00;1;8;180;1": "field_count",
    " ": "field_count",
    HEADER.upper(): "bad_timestamp",
    "2024-02-30 00:00:00,1,8,180,1": "bad_timestamp",
    "2023-02-29 00:00:00,,8,180,1": "bad_timestamp",
    "2024-03-02 24:00:00,T1,8,180,1": "bad_timestamp",
    "2024-03-02 23:59:60,1,8,180,1": "bad_timestamp",
    "2024-03-02T00:00:00,1,8,180,1": "bad_timestamp",
    "2024-3-2 00:00:00,1,8,180,1": "bad_timestamp",
    "0000-01-01 00:00:00,1,8,180,1": "bad_timestamp",
    "2024-03-02 00:00:00,T1,8,180,ERR": "bad_turbine",
    "2024-03-02 00:00:00,-1,8,180,1": "bad_turbine",
    "2024-03-02 00:00:00,١,8,180,1": "bad_turbine",
    "2024-03-02 00:00:00,1234567890123456789,8,180,1": "bad_turbine",
    "2024-03-02 00:00:00,1, 8,180,1": "bad_measure",
    "2024-03-02 00:00:00,1,8,180°,1": "bad_measure",
    "2024-03-02 00:00:00,1,8.,.5,1": "bad_measure",
    '2024-03-02 00:00:00,1,8,180,"1"': "bad_measure",
    "2024-03-02 00:00:00,1,8,180,1e3": "bad_measure",
    "2024-03-02 00:00:00,1,8,180,nan": "bad_measure",
    ",1,8,180,Infinity": "bad_measure",
    ",1,8,180,1": "missing_key",
    ",77,8,180,1": "missing_key",
    "2024-03-02 00:00:00,,8,180,1": "missing_key",
    ",,,,": "missing_key",
}
