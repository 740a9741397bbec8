"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import airledger
from airledger.cli import main
from airledger.jobs import notify, reports
from airledger.operators.calendar import DayRange
from airledger.sources import tables
from airledger.sources.store import Store
from tests.compare import assert_same_rows
from tests.rows import at, day, feed_record, place, response, values


@pytest.fixture
def run(store, awkward_dir, tmp_path):
    """Yield a CLI runner for ``store`` that replaces each ``Table`` argument with a directory of its data.

    The data is split across three Parquet files in reverse order, so the oldest file holds the last rows.
    """
    original_timezone = store.spark.conf.get("spark.sql.session.timeZone")

    def to_cli_arg(value) -> str:
        if not isinstance(value, tables.Table):
            return str(value)
        input_dir = tmp_path / value.name
        input_dir.mkdir(exist_ok=True)
        rows = pq.read_table(value.path_in(awkward_dir))
        rows, rows_per_file = (
            rows.sort_by([(rows.column_names[0], "descending")]),
            len(rows) // 3 + 1,
        )
        for part in range(3):
            pq.write_table(
                rows.slice(part * rows_per_file, rows_per_file),
                input_dir / f"{part}.parquet",
            )
            os.utime(input_dir / f"{part}.parquet", (1e9 + part, 1e9 + part))
        return str(input_dir)

    def run_command(name, *args):
        main([name, "--store", store.root, *map(to_cli_arg, args)])
        store.refresh()

    yield run_command
    store.spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_package_runs_as_module():
    repo_root = Path(airledger.__file__).parent.parent
    result = subprocess.run(
        [sys.executable, "-m", "airledger", "-h"],
        cwd=repo_root,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0 and "hourly-run" in result.stdout


def test_nonexistent_store_is_rejected_and_not_created(run, store):
    with pytest.raises(SystemExit, match="no store"):
        run("ingest-feed", "--input", tables.CURRENT_RESPONSES)
    assert not Path(store.root).exists()


def test_json_input_produces_alert_from_empty_store(run, store, tmp_path, capsys):
    locations_path = tmp_path / "offers.json"
    responses_path = tmp_path / "polls.json"
    locations_path.write_text(json.dumps({"line_no": 1, **place(1, "Bay")}))
    body = [
        feed_record(at(16, 9), 120),
        feed_record(at(16, 9), 300, ParameterName="CO"),
    ]
    responses_path.write_text(
        json.dumps(response(1, 1, body), default=str) + "\n{cut off"
    )

    run("seed-locations", "--input", locations_path, "--format", "json")
    run(
        "ingest-feed",
        "--input",
        responses_path,
        "--format",
        "json",
        "--pollutants",
        "pm2.5",
    )
    run("refresh-daily", "--run-at", "2026-05-17")
    run("train-baseline")
    run("forecast", "--baseline", "--run-at", "2026-05-16T20:00-04:00")
    run("latest-forecasts")

    assert values(store.read(tables.OUTBOX), "run_at", "event", "forecast_aqi") == [
        (at(17), "alert", 120)
    ]
    output_path = capsys.readouterr().out.splitlines()[-1]
    assert values(
        store.spark.read.json(output_path), "location_name", "target_date"
    ) == [("Bay", "2026-05-17")]


def test_every_batch_command_runs_on_existing_data(run, store, awkward_dir, capsys):
    run_at_args = ("--run-at", "2026-05-17")
    small_forest_args = ("--trees", 3, "--max-depth", 3)
    date_range_args = ("--first-day", "2026-05-01", *run_at_args)
    run("import-store", "--input", awkward_dir)
    run("migrate-legacy", "--input", tables.DAILY_LEGACY)
    run("list-requests", "--counties", tables.COUNTIES, *date_range_args)
    run(
        "backfill-history",
        "--input",
        tables.HISTORY_RESPONSES,
        "--counties",
        tables.COUNTIES,
        *date_range_args,
    )
    run("interpolate", "--max-gap-days", 3)
    run("train-forest", *small_forest_args)
    run("try-challenger", *small_forest_args)
    run(
        "deploy-model",
        "--model",
        f"{store.output_path('active_model')}/stages",
        "--as-name",
        "mine",
    )
    run("roll-back-model")
    run("catch-up", "--input", tables.CURRENT_RESPONSES)
    run("hourly-run", "--input", tables.CURRENT_RESPONSES, *run_at_args)
    run(
        "ingest-feed",
        "--input",
        tables.CURRENT_RESPONSES,
        "--history",
        tables.HISTORY_RESPONSES,
    )
    run("screen-readings", "--input", tables.INCOMING_READINGS)
    run("load-readings", "--input", tables.INCOMING_READINGS)
    run("apply-forecasts", "--input", tables.INCOMING_FORECASTS)
    run("repair-late")
    run("rebuild-daily")
    run("reprocess-history")
    run("settle-alerts")
    run("lay-out")
    run("sql", "--query", "SELECT max(aqi) FROM observations WHERE day = '2026-05-15'")
    run("presence", "--names", "Varrowmere", *date_range_args)
    run("presence", *date_range_args)
    run("outlook", "--days-ahead", 7)
    run("dashboard", "--days-back", 30, "--location", "Varrowmere")
    run("report", "--name", "overview")
    capsys.readouterr()
    run("outputs")

    output_paths = dict(line.split() for line in capsys.readouterr().out.splitlines())
    assert {
        "active_model",
        "dashboard_cards",
        "history_requests",
        "latest_run",
        "outlook",
    } <= output_paths.keys()
    row_counts = dict(
        values(
            store.spark.read.parquet(output_paths["overview"]),
            "table_name",
            "row_count",
        )
    )
    assert (
        row_counts["observations"]
        == sum(filter(None, values(store.read(tables.DAILY), "readings")))
        > 400
    )


@pytest.mark.parametrize(
    ("stream", "batch", "source", "target"),
    [
        ("stream-feed", "ingest-feed", tables.CURRENT_RESPONSES, tables.OBSERVATIONS),
        (
            "stream-run --baseline",
            "ingest-feed",
            tables.CURRENT_RESPONSES,
            tables.OBSERVATIONS,
        ),
        (
            "stream-daily --horizon-hours 1e9",
            "load-readings",
            tables.INCOMING_READINGS,
            tables.DAILY,
        ),
        (
            "stream-readings",
            "load-readings",
            tables.INCOMING_READINGS,
            tables.OBSERVATIONS,
        ),
        ("stream-repair", "load-readings", tables.INCOMING_READINGS, tables.DAILY),
        (
            "stream-forecasts",
            "apply-forecasts",
            tables.INCOMING_FORECASTS,
            tables.FORECASTS,
        ),
        ("stream-alerts", "apply-forecasts", tables.INCOMING_FORECASTS, tables.OUTBOX),
    ],
)
def test_streaming_matches_batch_with_out_of_order_files(
    run, store, awkward_dir, stream, batch, source, target
):
    batch_store_args = ("--store", f"{store.root}-twin")
    run("init", "--source-folder", awkward_dir, *batch_store_args)
    run(batch, "--input", source, *batch_store_args)

    run("init", "--source-folder", awkward_dir)
    initial_count = store.read(target).count()
    run("train-baseline")
    run(*stream.split(), "--input", source)
    assert store.read(target).count() > initial_count
    assert_same_rows(
        store.read(target), Store(store.spark, batch_store_args[1]).read(target)
    )


@pytest.mark.parametrize(
    ("command", "source", "target"),
    [
        ("stream-run --baseline", tables.CURRENT_RESPONSES, tables.OUTBOX),
        ("stream-daily", tables.INCOMING_READINGS, tables.LATE_READINGS),
        (
            "stream-settled --lead-hours 12",
            tables.INCOMING_READINGS,
            tables.SETTLED_DAYS,
        ),
        ("stream-accuracy", tables.OBSERVATIONS, tables.ACCURACY),
    ],
)
def test_streams_populate_tables_without_batch_equivalent(
    run, awkward_store, command, source, target
):
    run("train-baseline")
    run(*command.split(), "--input", source)
    assert not awkward_store.read(target).isEmpty()


@pytest.mark.parametrize("name", reports.REPORTS)
def test_every_report_is_published(awkward_store, name):
    if name == "runs":
        notify.log_start(
            awkward_store,
            notify.create_run_df(awkward_store, at(17)),
            [DayRange(day(17))],
        )
    assert not reports.publish_report(
        awkward_store, name, DayRange(day(1), day(16)), day(17)
    ).isEmpty()
    assert name in awkward_store.outputs()


def test_date_range_requires_first_day_and_ends_day_before_run(run, awkward_store):
    with pytest.raises(SystemExit, match="--first-day"):
        run("list-requests", "--counties", tables.COUNTIES)
    with pytest.raises(ValueError, match="first day"):
        run("report", "--name", "coverage_by_date")
    run(
        "report",
        "--name",
        "coverage_by_date",
        "--first-day",
        "2026-05-07",
        "--run-at",
        "2026-05-09",
    )
    report_df = awkward_store.spark.read.parquet(
        awkward_store.output_path("coverage_by_date")
    )
    assert values(report_df, "date") == [day(7), day(8)]
