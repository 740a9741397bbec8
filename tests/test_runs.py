"""Scheduled runs: end-to-end execution, restarts and catch-up after an outage."""

from __future__ import annotations

import logging
from unittest.mock import Mock

import pandas as pd
import pytest

from airledger.functions.times import hour_end
from airledger.jobs import hourly, notify, rollup
from airledger.jobs.setup import create_tables
from airledger.models.baseline import BaselineModel
from airledger.models.forecaster import NotFittedError
from airledger.operators.calendar import DayRange, build_covering_ranges
from airledger.operators.features import build_latest_features
from airledger.operators.run_log import build_run_history
from airledger.plans import daily_sql, feeds_sql, modeling_sql, runs
from airledger.plans.runs import InterruptingStore, RunInterrupted
from airledger.plans.workspace import RUN_AT
from airledger.sources import feeds
from airledger.sources.store import Store
from airledger.sources.tables import (
    ALERT_LOG,
    ALERT_STATE,
    CURRENT_RESPONSES,
    DAILY,
    FORECASTS,
    LOCATIONS,
    OBSERVATIONS,
    OUTBOX,
)
from tests.awkward import generate_edge_case_tables
from tests.compare import collect_store_tables, run_sql
from tests.rows import (
    at,
    daily_row,
    day,
    feed_record,
    place,
    response,
    make_daily_series,
    values,
    write_tables,
)

PERSISTENCE = BaselineModel()


@pytest.fixture
def polls(spark, awkward_dir):
    return CURRENT_RESPONSES.read_from(spark, awkward_dir)


@pytest.fixture
def twin_store(spark, tmp_path, awkward_dir) -> Store:
    """Return a second store with the same initial data as ``awkward_store``."""
    store = Store(spark, str(tmp_path / "twin"))
    create_tables(store, awkward_dir)
    return store


def check_forest_run(
    actual: pd.DataFrame, daily_query: str, data_dir: str
) -> pd.DataFrame:
    """Check a run's forecasts and events against reference rows built from ``daily_query``; return those rows."""
    sql = f"""
        WITH days AS MATERIALIZED ({daily_query})
        SELECT f.*, l.name, coalesce(s.in_alert, false) AS was_in_alert, s.alert_started_at
        FROM ({modeling_sql.LATEST_FEATURES.replace("daily_aggregates", "days")}) f
        JOIN locations l ON l.id = f.location_id
        LEFT JOIN alert_state s USING (location_id)
        WHERE max_aqi IS NOT NULL
        ORDER BY location_id"""
    expected = run_sql(sql, data_dir).to_pandas()
    uses_forest = expected.roll7.notna()
    is_breach = actual.forecast_aqi >= 100

    assert list(actual.location_id) == list(expected.location_id)
    assert ((actual.target_date - expected.date) == pd.Timedelta(days=1)).all()
    assert list(actual.model_name) == list(
        uses_forest.map({True: "random_forest_v1", False: "persistence"})
    )
    assert (actual.forecast_aqi == expected.max_aqi)[~uses_forest].all()
    assert (
        actual.forecast_aqi[uses_forest].rank().corr(expected.roll3[uses_forest].rank())
        > 0.7
    )
    assert list(actual.was_in_alert) == list(expected.was_in_alert)
    expected_events = is_breach.map({True: "alert", False: "all_clear"}).where(
        is_breach != expected.was_in_alert, ""
    )
    assert list(actual.event.fillna("")) == list(expected_events)
    return expected


def test_forecast_and_notify_uses_saved_forest(spark, sample_dir):
    actual = (
        runs.forecast_and_notify(spark, sample_dir)
        .orderBy("location_id")
        .toArrow()
        .to_pandas()
    )
    expected = check_forest_run(actual, "SELECT * FROM daily_aggregates", sample_dir)
    assert list(actual.location_name) == list(expected.name)
    assert list(actual.roll3) == pytest.approx(list(expected.roll3), nan_ok=True)
    assert (
        list(actual.in_alert)
        == list(actual.forecast_aqi >= 100)
        == list(actual.alert_started_at.notna())
    )
    assert (actual.alert_started_at == expected.alert_started_at.fillna(RUN_AT))[
        actual.in_alert
    ].all()


def test_each_hourly_stage_reads_upstream_output(spark, sample_dir):
    actual = (
        runs.hourly_run(spark, sample_dir).orderBy("location_id").toArrow().to_pandas()
    )
    daily_query = daily_sql.refresh_daily_sql(
        daily_sql.append_readings_sql(feeds_sql.INGEST_CURRENT_FEED)
    )
    expected = check_forest_run(actual, daily_query, sample_dir)
    inserted_counts = (
        run_sql(feeds_sql.INGEST_CURRENT_FEED, sample_dir)
        .to_pandas()
        .location_id.value_counts()
    )
    assert list(actual.inserted) == [
        inserted_counts.get(location_id, 0) for location_id in actual.location_id
    ]
    assert list(actual.last_max_aqi) == list(expected.max_aqi)
    assert list(actual.roll7) == pytest.approx(list(expected.roll7), nan_ok=True)


def test_missing_model_fails_only_forecast_stage(awkward_store, polls, caplog):
    before = collect_store_tables(awkward_store)
    with caplog.at_level(logging.INFO, "airledger"), pytest.raises(FileNotFoundError):
        hourly.run_hourly(awkward_store, polls, RUN_AT)
    after = collect_store_tables(awkward_store)
    assert [name for name in before if before[name] != after[name]] == [
        OBSERVATIONS.name,
        DAILY.name,
    ]
    assert "stage forecast starts" in caplog.text and "finished" not in caplog.text


def test_restart_after_interruption_at_any_write_matches_uninterrupted_run(
    awkward_store, twin_store, polls
):
    hourly.run_hourly(twin_store, polls, RUN_AT, PERSISTENCE)
    initial_tables = collect_store_tables(awkward_store)
    expected_tables = collect_store_tables(twin_store)
    assert expected_tables[OUTBOX.name]

    for table in (OBSERVATIONS, DAILY, FORECASTS, ALERT_STATE):
        interrupting_store = InterruptingStore(
            polls.sparkSession, awkward_store.root, before=table
        )
        with pytest.raises(RunInterrupted):
            hourly.run_hourly(interrupting_store, polls, RUN_AT, PERSISTENCE)
        snapshot = collect_store_tables(awkward_store)
        assert [kind for _, kind, *_ in snapshot.pop(ALERT_LOG.name)] == ["started"]
        assert all(
            rows in (initial_tables.get(name), expected_tables[name])
            for name, rows in snapshot.items()
        )
        assert (
            snapshot[table.name] == initial_tables[table.name]
            and OUTBOX.name not in snapshot
        )

    for _ in range(2):
        hourly.run_hourly(awkward_store, polls, RUN_AT, PERSISTENCE)
        assert collect_store_tables(awkward_store) == expected_tables


def test_resume_skips_only_stages_completed_by_same_run(store, frame):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
    responses_df = frame(
        CURRENT_RESPONSES, [response(1, 1, [feed_record(at(16), 120)])]
    )
    with pytest.raises(FileNotFoundError):
        hourly.run_hourly(store, responses_df, RUN_AT)

    resumed = hourly.run_hourly(store, responses_df, RUN_AT, PERSISTENCE, resume=True)
    assert resumed.added is None and values(resumed.transitions, "event") == ["alert"]
    assert hourly.run_hourly(
        store, responses_df, RUN_AT, PERSISTENCE, resume=True
    ) == hourly.RunResult(None, None)
    with pytest.raises(RunInterrupted):
        hourly.run_hourly(
            InterruptingStore(store.spark, store.root, OBSERVATIONS),
            responses_df,
            at(17, 1),
            resume=True,
        )


def test_stale_data_logs_warning_and_locations_without_forecast_keep_alert_state(
    store, frame, caplog
):
    store.write_all(
        {
            LOCATIONS: frame(LOCATIONS, [place(1), place(2)]),
            DAILY: frame(DAILY, [daily_row(1, 1, 30), daily_row(2, 1, None)]),
            ALERT_STATE: frame(ALERT_STATE, [{"location_id": 2, "in_alert": True}]),
        }
    )
    for _ in range(2):
        notify.forecast_and_notify(store, at(4), PERSISTENCE)

    assert "72 hours old" in caplog.text
    expected_entries = [
        ("completed", None),
        ("stale", None),
        ("started", None),
        ("summary", 30),
    ]
    assert values(store.read(ALERT_LOG), "kind", "forecast_aqi") == expected_entries
    assert values(
        store.read(FORECASTS), "target_date", "forecast_aqi", "created_at"
    ) == [(day(2), 30, at(4))]
    assert values(store.read(ALERT_STATE), "location_id", "in_alert") == [
        (1, False),
        (2, True),
    ]


def test_run_history_distinguishes_empty_failed_and_completed_runs(store, frame):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1), place(2)]))
    notify.forecast_and_notify(store, at(2), PERSISTENCE)
    with pytest.raises(FileNotFoundError):
        notify.forecast_and_notify(store, at(2, 1))
    records = [feed_record(at(1), 30), feed_record(at(1, 1), 100)]
    responses_df = frame(
        CURRENT_RESPONSES, [response(1, 1, records), response(2, 2, records[:1])]
    )
    hourly.run_hourly(store, responses_df, at(3, 23), PERSISTENCE)
    notify.forecast_and_notify(store, at(4), PERSISTENCE)
    assert values(build_run_history(store.read(ALERT_LOG))) == [
        (at(2), "persistence", "no_daily_rows", 0, 0, None, None, 0, 0),
        (at(2, 1), None, "unfinished", 0, 0, None, None, 0, 0),
        (at(3, 23), "persistence", "completed", 3, 2, day(1), False, 2, 1),
        (at(4), "persistence", "completed", 0, 0, day(1), True, 2, 1),
    ]


def test_incremental_runs_read_only_changed_days_and_match_full_scan_features(
    store, frame, monkeypatch
):
    inactive_rows = make_daily_series(1, range(10, 100, 10), first_day=-100)
    active_rows = make_daily_series(2, range(20, 32))
    store.write_all(
        {
            LOCATIONS: frame(LOCATIONS, [place(1), place(2)]),
            DAILY: frame(DAILY, inactive_rows + active_rows),
        }
    )
    notify.forecast_and_notify(store, at(13), PERSISTENCE)

    late_rows = [daily_row(1, -94, 500), daily_row(1, -99, 7)]
    next_day_rows = [daily_row(2, 13, None)]
    for rows in (late_rows, next_day_rows, []):
        store.write(DAILY, frame(DAILY, rows))
        expected = values(build_latest_features(store.read(DAILY)))
        with monkeypatch.context() as patch:
            patch.setattr(store, "read", read_spy := Mock(wraps=store.read))
            notify.forecast_and_notify(store, at(14), PERSISTENCE)
        changed_ranges = build_covering_ranges(row["date"] for row in rows)
        assert [call.args for call in read_spy.mock_calls if DAILY in call.args] == [
            (DAILY, changed_ranges)
        ]
        assert (
            values(
                build_latest_features(
                    DAILY.read(store.spark, store.output_path(rollup.RECENT_DAYS))
                )
            )
            == expected
        )


def test_missing_model_raises_when_a_location_requires_forest(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {LOCATIONS: [place(1)], DAILY: make_daily_series(1, [50] * 7)}
    )
    with pytest.raises(NotFittedError):
        runs.forecast_and_notify(spark, data_dir)


def test_hourly_run_restart_raises_if_not_interrupted(spark, empty_dir, monkeypatch):
    monkeypatch.delattr(InterruptingStore, "write")
    with pytest.raises(RuntimeError, match="did not stop"):
        runs.hourly_run_restart(spark, empty_dir)


def test_catch_up_matches_running_each_missed_run(awkward_store, twin_store, frame):
    fetch_hours = [20, 20.9, 21.5, 23]
    rows = [
        {**row, "fetched_at": at(16, fetch_hours[row["ingest_seq"] % 4])}
        for row in generate_edge_case_tables()[CURRENT_RESPONSES]
    ]
    responses_df = frame(CURRENT_RESPONSES, rows)
    for run_at in (at(16, 21), at(16, 22), at(17)):
        notify.log_start(
            twin_store, notify.create_run_df(twin_store, run_at), [DayRange.of(run_at)]
        )
        readings_df = feeds.parse_current_readings(
            responses_df.where(hour_end("fetched_at") == run_at)
        )
        inserted_counts = values(
            rollup.load_and_repair(twin_store, readings_df), "inserted"
        )
        notify.complete_forecast_run(
            twin_store,
            run_at,
            PERSISTENCE,
            100,
            inserted=sum(inserted_counts),
            days_upserted=len(inserted_counts),
        )

    hourly.catch_up(awkward_store, responses_df)
    assert collect_store_tables(awkward_store) == collect_store_tables(twin_store)
