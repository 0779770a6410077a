"""Tests for CLI commands and option parsing."""

import inspect
from calendar import SATURDAY
from datetime import date
from pathlib import Path

import pytest

from haulometer import cli
from haulometer.operators.periods import DateRange
from tests.rows import make_lead
from tests.support import rows_of

REQUIRED_OPTIONS = {
    "duration_baseline_check": ["--baseline-csv", "baseline.csv"],
    "metric_request": ["--metric", "nps"],
    "move_mart": ["--open-month", "2026-07"],
    "review_history_refresh": ["--open-month", "2026-07"],
    "snapshot_import": ["--fields", "orders", "fare"],
}


def test_parsed_arguments_match_job_signatures():
    for name, job in cli.discover_commands().items():
        command = cli.parse_command([name, "data", *REQUIRED_OPTIONS.get(name, [])])
        assert command.job is job
        inspect.signature(job).bind("spark", command.folder, **command.options)


def test_readme_lists_every_command():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in cli.discover_commands() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            "review_history_refresh d --open-month 2026-07 --dry-run",
            {"open_month": date(2026, 7, 1), "dry_run": True},
        ),
        (
            "freight_weekly_report d --week-start Saturday",
            {"week_start": SATURDAY, "output_dir": None},
        ),
        (
            "metric_request d --metric nps --week-start 2026-04-27",
            {"week_start": "2026-04-27"},
        ),
        (
            "feed_freshness d --report-days 2026-07-01 2026-07-02",
            {"report_days": [date(2026, 7, 1), date(2026, 7, 2)]},
        ),
        (
            "demand_distance d --first-day 2026-05",
            {"span": DateRange(date(2026, 5, 1))},
        ),
    ],
)
def test_options_are_converted_to_parameter_types(line, expected):
    options = cli.parse_command(line.split()).options
    assert {name: options[name] for name in expected} == expected


def test_malformed_date_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["moving_daily_digest", "data", "--report-date", "30/07/2026"])
    assert "30/07/2026" in capsys.readouterr().err


def test_cli_applies_calendar_options_and_saves_result(spark, make_tables, tmp_path):
    input_dir = make_tables(
        move_leads=[make_lead(opp_created_ts=f"2026-05-0{day}") for day in (1, 2, 3)]
    )
    output_path = str(tmp_path / "result")
    options = [
        "--grain",
        "week",
        "--week-start",
        "sunday",
        "--first-day",
        "2026-05-02",
        "--save-to",
        output_path,
    ]
    cli.main(["callback_rate", input_dir, *options])
    assert rows_of(spark.read.parquet(output_path), "week", "leads") == [
        (date(2026, 4, 26), 1),
        (date(2026, 5, 3), 1),
    ]
