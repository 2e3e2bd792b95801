"""Tests for the CLI and its configuration file."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table, make_csv_line, hour, make_message
from tsquality import cli
from tsquality.config import Config
from tsquality.plans.catalog import all_queries
from tsquality.sources.messages import MESSAGE_COLUMNS

PROJECT_ROOT = Path(__file__).parent.parent


@pytest.fixture
def settings(tmp_path) -> Path:
    path = tmp_path / "settings.toml"
    folders = ("source", "series", "summaries", "quarantine")
    path.write_text("".join(f'{name} = "{tmp_path / name}"\n' for name in folders))
    return path


@pytest.fixture
def run(spark, settings, capsys, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session and returns its parsed JSON report."""
    monkeypatch.setattr(cli, "create_session", lambda name, overrides: spark)

    def run_command(*args, status: int = 0) -> dict | None:
        assert cli.main([*map(str, args), "--config", str(settings)]) == status
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def append_settings(settings: Path, text: str) -> str:
    settings.write_text(settings.read_text() + text)
    return str(settings)


def test_table_lifecycle_end_to_end(run, tmp_path):
    for folder in ("source", "messages"):
        (tmp_path / folder).mkdir()
    (tmp_path / "source" / "a.csv").write_text(
        f"{make_csv_line(1, 0, 1)}\n{make_csv_line(1, 2, 3)}\n{make_csv_line('', 2, 3)}"
    )
    pq.write_table(
        make_arrow_table(MESSAGE_COLUMNS, [make_message(1, 1, 5, 2.0)]),
        tmp_path / "messages" / "a.parquet",
    )
    run("create-tables")
    assert run("ingest", "--output", tmp_path / "new") == {
        "new_lines": 3,
        "rejected_lines": 0,
    }
    assert run("clean", "--output", tmp_path / "clean")["null_cells"]["gridded"] == 3
    assert sorted(pq.read_table(tmp_path / "clean")["power_output"].to_pylist()) == [
        1,
        2,
        3,
    ]
    assert (
        run("load").items()
        >= {"status": "loaded", "series_rows": 3, "rejected_lines": 1}.items()
    )
    assert run("load")["status"] == "empty"
    run("stream", "latest-marks", tmp_path / "messages", tmp_path / "live")
    assert pq.read_table(tmp_path / "live" / "marks")["advanced"].to_pylist() == [True]
    assert run("merge-corrections", tmp_path / "messages") == {
        "changed_rows": 1,
        "refreshed_summaries": 1,
    }
    assert run("repair-gaps") == {"created_rows": 2}
    run("backfill-flags")
    assert pq.read_table(tmp_path / "series")["is_anomaly"].to_pylist() == [False] * 6
    assert run("reclean") == {"series_rows": 6}


def test_clean_files_supports_custom_schema(run, tmp_path):
    (tmp_path / "levels.csv").write_text(
        "gauge,at,level\na,2024-03-01 00:00:00,1\na,2024-03-01 00:30:00,3"
    )
    series_args = [
        "--keys",
        "gauge",
        "--time",
        "at",
        "--values",
        "level",
        "--step-minutes",
        15,
    ]
    run(
        "clean-files",
        tmp_path / "levels.csv",
        *series_args,
        "--output",
        tmp_path / "clean",
    )
    assert pq.read_table(tmp_path / "clean").sort_by("at")["level"].to_pylist() == [
        1,
        2,
        3,
    ]


def test_query_writes_output_without_overwriting_existing_files(run, odd_dir, tmp_path):
    run("query", "null_profile", odd_dir, "--output", tmp_path / "result")
    run(
        "query",
        "latest_per_turbine",
        odd_dir,
        "--output",
        tmp_path / "result",
        status=1,
    )
    assert pq.read_table(tmp_path / "result").num_rows == 8


def test_printed_rows_and_reports_are_sorted(run, settings, tmp_path, capsys):
    (tmp_path / "source").mkdir()
    keys = [(turbine, hour_offset) for turbine in (2, 10) for hour_offset in (23, 24)]
    (tmp_path / "source" / "a.csv").write_text(
        "\n".join(make_csv_line(*key, 1) for key in reversed(keys))
    )

    def capture_printed_keys(*args) -> list[tuple[str, str]]:
        assert cli.main([*map(str, args), "--config", str(settings)]) == 0
        return re.findall(
            r"^\|(\d+) *\|(\d{4}-\d\d-\d\d[^|]*)", capsys.readouterr().out, re.MULTILINE
        )

    cleaned_keys = capture_printed_keys("clean")
    assert len(cleaned_keys) == 4 and cleaned_keys == sorted(
        cleaned_keys, key=lambda row: (int(row[0]), row[1])
    )
    run("load")
    daily_keys = [
        (str(turbine), str(hour(hour_offset).date())) for turbine, hour_offset in keys
    ]
    assert (
        capture_printed_keys("report", "--output", tmp_path / "reports")
        == daily_keys + cleaned_keys
    )
    (hourly_csv,) = (tmp_path / "reports" / "hourly").glob("*.csv")
    assert hourly_csv.read_text().splitlines()[:2] == [
        "turbine_id,ts,wind_speed,wind_direction,power_output,is_anomaly",
        "2,2024-03-01 23:00:00.000000,8.00,180.00,1.00,false",
    ]


def test_load_fails_when_source_is_missing(run, tmp_path, caplog):
    run("load", status=1)
    assert "load failed" in caplog.text
    assert not (tmp_path / "summaries").exists()


def test_every_query_is_listed_and_documented(capsys):
    assert cli.main(["queries"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    readme = (PROJECT_ROOT / "README.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []


def test_example_config_is_valid():
    assert (
        Config.read(str(PROJECT_ROOT / "config.example.toml")).cleaning.outliers
        == "remove"
    )


@pytest.mark.parametrize(
    "text",
    [
        "sorce = 'x'",
        "[cleaning]\noutliers = 'drop'",
        "[cleaning]\ncolumns = ['x']",
        "[anomalies]\nflag = 'odd'",
    ],
)
def test_invalid_config_is_rejected(settings, text):
    with pytest.raises(ValueError):
        Config.read(append_settings(settings, text))


def test_password_is_read_from_environment_and_omitted_from_repr(settings, monkeypatch):
    # The URL and credentials are dummy values for this test.
    monkeypatch.setenv("TEST_PASSWORD", "not-a-real-password")
    text = "[database]\nurl = 'jdbc:postgresql://db.example.com/x'\nuser = 'me'\npassword_env = 'TEST_PASSWORD'"
    config = Config.read(append_settings(settings, text))
    assert config.database.properties == {
        "user": "me",
        "password": "not-a-real-password",
    }
    assert "not-a-real-password" not in repr(config)
