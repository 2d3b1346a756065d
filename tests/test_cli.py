"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from martsync import cli
from martsync.config import Config, ConfigError
from martsync.schema import ACCOUNTS, SOURCE_LINES
from tests.support import ACCOUNT, NOW, line, values, write_tables


@pytest.fixture
def run(spark, tmp_path, table_name, monkeypatch, capsys):
    """Provide a function that runs a job on a new source of ``lines`` and returns its exit code and report."""
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    run_ids = iter(range(100))

    def run_job(command: str, lines: list[dict], *options: str):
        data_dir = write_tables(
            tmp_path / f"source-{next(run_ids)}",
            source_lines=lines,
            shop_accounts=[ACCOUNT],
            key_requests=[line(1)],
            line_feed=[line(8, feed_id=1, polled_at=NOW)],
            pending_keys=[{"line_key": "a_7_1"}],
        )
        config_path = tmp_path / "sync.toml"
        config_path.write_text(f"""
            source = {{ lines = "{data_dir}/source_lines.parquet", accounts = "{data_dir}/shop_accounts.parquet" }}
            target = {{ table = "{table_name}", location = "{tmp_path}/target" }}
            control = {{ table = "{table_name}_control", location = "{tmp_path}/control" }}
            polls = {{ table = "{table_name}_polls", location = "{tmp_path}/polls" }}
            summary = {{ table = "{table_name}_summary", location = "{tmp_path}/summary" }}
            runs = {{ folder = "{tmp_path}/runs" }}""")
        exit_code = cli.main(
            [
                command,
                str(config_path),
                *(option.format(data=data_dir) for option in options),
            ]
        )
        return exit_code, json.loads(capsys.readouterr().out)

    return run_job


def test_cli_runs_every_job(spark, run, table_name, tmp_path, capsys):
    updated_lines = [line(1, quantity=1), line(2, quantity=8.5), line(3)]
    steps = [
        # job, source, options, rows deleted, rows inserted
        ("scheduled", [line(1)], ["--run-time", NOW.isoformat()], 0, 1),
        ("scheduled", [line(2)], ["--run-time", NOW.isoformat()], 0, 1),
        ("append", updated_lines, [], 0, 1),
        ("upsert", updated_lines, ["--watch", "quantity", "--tolerance", "1"], 1, 1),
        ("mirror", updated_lines, [], 1, 1),
        ("delete-keys", [], ["--keys", "{data}/key_requests.parquet"], 1, 0),
        ("load-keys", updated_lines, ["--keys", "{data}/key_requests.parquet"], 0, 1),
        ("delete-keys", [], ["--keys", "{data}/key_requests.parquet"], 1, 0),
        ("catch-up", [], ["--feed", "{data}/line_feed.parquet"], 0, 1),
        ("revert", [], ["--poll", NOW.isoformat()], 1, 0),
        ("widen-ids", [], [], 0, 0),
        ("resume", updated_lines * 2, ["--keys", "{data}/pending_keys.parquet"], 0, 2),
        ("remove-copies", updated_lines, [], 1, 0),
        (
            "repair-keys",
            updated_lines * 2,
            ["--keys", "{data}/key_requests.parquet"],
            1,
            2,
        ),
        ("upsert-latest", updated_lines, [], 2, 1),
        ("repair-months", updated_lines[:2], [], 3, 2),
        ("per-account", updated_lines, [], 0, 1),
        ("refresh-accounts", [], [], 0, 0),
        ("compact", [], ["--months", "202501"], 0, 0),
        ("refresh", [line(4)], ["--load-time", NOW.isoformat()], 3, 1),
    ]
    for job, lines, options, *expected_counts in steps:
        exit_code, report = run(job, lines, *options)
        assert [job, exit_code, report["deleted_rows"], report["inserted_rows"]] == [
            job,
            0,
            *expected_counts,
        ]
    assert values(spark.table(table_name), "line_id", "created_at") == [(4, NOW)]
    assert values(spark.table(f"{table_name}_summary"), "sale_month", "line_count") == [
        (202501, 1)
    ]

    cli.main(["superseded", str(tmp_path / "sync.toml")])
    superseded_dirs = {
        Path(urlparse(uri).path) for uri in capsys.readouterr().out.splitlines()
    }
    active_dirs = {
        Path(urlparse(path).path).parent
        for path in spark.table(table_name).inputFiles()
    }
    assert (
        superseded_dirs
        == {path.parent for path in (tmp_path / "target").rglob("*.parquet")}
        - active_dirs
    )


def test_full_refresh_without_control_row_requires_flag(run):
    option_sets = [[], ["--first-refresh"], ["--first-refresh"]]
    jobs = [
        run("scheduled", [line(1)], "--run-time", NOW.isoformat(), *options)[1]["job"]
        for options in option_sets
    ]
    assert jobs == ["append", "full_refresh", "append"]


@pytest.mark.usefixtures("run")
def test_unsigned_ids_setting_stores_ids_as_decimal(spark, tmp_path, table_name):
    data_dir = write_tables(
        tmp_path / "source", source_lines=[line(1)], shop_accounts=[ACCOUNT]
    )
    config_path = tmp_path / "wide.toml"
    config_path.write_text(
        f"""
        source = {{ lines = "{data_dir}/source_lines.parquet", accounts = "{data_dir}/shop_accounts.parquet" }}
        target = {{ table = "{table_name}", location = "{tmp_path}/target", unsigned_ids = true }}"""
    )
    assert cli.main(["upsert", str(config_path)]) == 0
    target_df = spark.table(table_name)
    assert (values(target_df, "line_id"), dict(target_df.dtypes)["line_id"]) == (
        [1],
        "decimal(20,0)",
    )


def test_refused_refresh_returns_dedicated_exit_code(run):
    exit_code, report = run("refresh", [])
    assert (exit_code, report["refused"]) == (cli.EXIT_REFUSED, True)


@pytest.mark.usefixtures("run")
def test_error_reports_missing_config_key(tmp_path, capsys):
    config_path = tmp_path / "incomplete.toml"
    config_path.write_text('target = { table = "lines" }')
    with pytest.raises(SystemExit):
        cli.main(["append", str(config_path)])
    assert "'location' in its [target] section" in capsys.readouterr().err


def test_reads_password_from_environment(spark, tmp_path, monkeypatch):
    # The URL, environment variable and password are dummy test values.
    config_path = tmp_path / "jdbc.toml"
    config_path.write_text(
        'target = { url = "jdbc:example://host", table = "mart", password_variable = "MADE_UP_SECRET" }'
    )
    with pytest.raises(ConfigError, match="MADE_UP_SECRET"):
        Config(spark, config_path).target()
    monkeypatch.setenv("MADE_UP_SECRET", "made-up")
    assert Config(spark, config_path).target().database.properties == {
        "password": "made-up"
    }


@pytest.mark.usefixtures("run")
def test_query_prints_results_or_writes_parquet(spark, samples, tmp_path, capsys):
    command = ["query", "profile_volume", str(samples / "sf0.001")]
    cli.main(command)
    assert "NORMAL" in capsys.readouterr().out
    cli.main([*command, "--output", str(tmp_path / "volume.parquet")])
    assert values(
        spark.read.parquet(str(tmp_path / "volume.parquet")), "warning_level"
    ) == ["NORMAL"]
