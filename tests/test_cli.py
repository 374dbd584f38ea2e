"""Tests for the CLI as invoked by a scheduler."""

from uuid import uuid4

import pytest

from skyledger import cli
from skyledger.jobs import JOBS
from skyledger.sources.feed import HISTORY
from skyledger.sources.warehouse import LAYERS
from tests.rows import (
    DAY,
    make_response,
    city,
    make_weather_json,
    make_hourly_times,
    make_landing_file,
    reading,
    values,
    write_feed,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses a small feed and one database for all warehouse layers."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    feed_dir = write_feed(
        tmp_path / "feed",
        cities=[city("alder")],
        forecast_responses=[
            make_response(1, make_weather_json([*make_hourly_times(), "noon"]))
        ],
        landing_files=[
            make_landing_file(
                make_weather_json(make_hourly_times(count=3)), day="2024-03-30"
            )
        ],
    )
    database = f"weather_{uuid4().hex}"
    common_args = [f"--data={feed_dir}", f"--warehouse={tmp_path}/warehouse"]
    common_args += [f"--{layer}-database={database}" for layer in LAYERS]
    return lambda *args: cli.main(
        [*common_args, *(arg.format(db=database) for arg in args)]
    )


def test_daily_run_output_is_queryable(spark, run, tmp_path):
    assert run("daily", f"--date={DAY}") == 0
    assert run("sql", "TABLE {db}.mart_weather_daily", f"--output={tmp_path}/out") == 0
    assert values(spark.read.parquet(f"{tmp_path}/out"), "city", "record_count") == [
        ("alder", 24)
    ]


def test_bad_data_returns_dedicated_exit_code(run, capsys):
    assert run("daily", f"--date={DAY}", "--strict") == cli.EXIT_BAD_DATA
    assert capsys.readouterr().out.count("skipped") == 3


def test_failed_quality_checks_return_bad_data_exit_code(run, tmp_path, capsys):
    write_table(tmp_path / "feed" / f"{HISTORY}.parquet", HISTORY, [reading(city=None)])
    assert run("job", "warehouse_bootstrap") == 0
    assert run("job", "gated_refresh") == run("job", "gold_checks") == cli.EXIT_BAD_DATA
    capsys.readouterr()
    assert run("check") == cli.EXIT_BAD_DATA
    stdout = capsys.readouterr().out
    assert (stdout.count("true"), stdout.count("false")) == (7, 2)


def test_date_range_run_from_landing_tree_is_idempotent(run, tmp_path, capsys):
    for file in (
        make_landing_file(make_weather_json(make_hourly_times())),
        make_landing_file(make_weather_json(), day="2024-03-29"),
    ):
        (tmp_path / file["file_path"]).parent.mkdir(parents=True)
        (tmp_path / file["file_path"]).write_text(file["content"])
    for _ in range(2):
        assert (
            run("daily", f"--tree={tmp_path}", "--date=2024-03-30", f"--last={DAY}")
            == 0
        )
    assert run("check") == 0
    assert (
        run("sql", "SELECT concat(count(*), ' rows') FROM {db}.raw_weather_hourly") == 0
    )
    assert "24 rows" in capsys.readouterr().out


def test_job_receives_date_and_warehouse_options(run, capsys):
    assert run("job", "bronze_load_day", "--date=2024-03-30") == 0
    assert run("backfill", "--layers", "bronze") == 0
    assert (
        run("sql", "SELECT concat(count(*), ' rows') FROM {db}.raw_weather_hourly") == 0
    )
    assert "6 rows" in capsys.readouterr().out


def test_unsupported_job_option_is_rejected(run, capsys):
    with pytest.raises(SystemExit):
        run("job", "gold_daily", f"--date={DAY}")
    assert "takes no --date" in capsys.readouterr().err


def test_all_jobs_are_listed_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *description in entries if description] == list(JOBS)
