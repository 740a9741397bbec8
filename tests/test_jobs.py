"""Batch job outputs: reports, quarantined rows and idempotent reruns."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from airledger.jobs import backfill, notify, reports, rollup, serve, setup
from airledger.models.baseline import BaselineModel
from airledger.operators.calendar import DayRange
from airledger.operators.readings import find_candidate_duplicates
from airledger.plans import daily_sql, streams_sql
from airledger.plans.runs import InterruptingStore, RunInterrupted
from airledger.sources import feeds, tables
from airledger.sources.layout import TableLayout
from airledger.sources.store import Store
from airledger.sources.tables import DAILY, FORECASTS, LOCATIONS, OBSERVATIONS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    at,
    daily_row,
    day,
    place,
    reading,
    response,
    make_incoming_forecast,
    make_daily_series,
    values,
)


def output(store: Store, name: str):
    return store.spark.read.parquet(store.output_path(name))


def test_seed_locations_rejects_incomplete_rows_before_deduplicating(store, frame):
    new_locations = [{"line_no": 1, "id": 5}, {"line_no": 2, "name": "No id"}]
    new_locations += [
        {"line_no": 4, **place(5, "Second")},
        {"line_no": 3, **place(5, "First")},
    ]
    setup.seed_locations(store, frame(tables.NEW_LOCATIONS, new_locations))
    assert values(store.read(LOCATIONS), "id", "name") == [(5, "First")]
    rejected_df = store.read(tables.REJECTED_LOCATIONS)
    assert values(rejected_df, "line_no", "reject_reason") == [
        (1, "missing_name"),
        (2, "missing_id"),
    ]


@pytest.mark.parametrize(
    ("max_filtered", "ids"), [(0, [1, 2, 4, 5]), (1, [1, 4, 5]), (3, [1, 4])]
)
def test_duplicate_lookup_reads_dense_days_in_full_and_filters_sparse_days(
    store, frame, max_filtered, ids
):
    timestamps = {1: at(1), 2: at(1, 5), 3: at(8), 4: at(16), 5: at(16, 5)}
    store.write(
        OBSERVATIONS,
        frame(
            OBSERVATIONS,
            [reading(row_id, 1, ts, 40) for row_id, ts in timestamps.items()],
        ),
    )
    batch_df = frame(
        tables.INCOMING_READINGS,
        [reading(9, 1, ts, 55) for ts in (at(1), at(16), at(16, 9))],
    )
    candidates_df = find_candidate_duplicates(
        partial(store.read, OBSERVATIONS),
        batch_df,
        {day(1): 1, day(16): 2},
        max_filtered=max_filtered,
    )
    assert values(candidates_df, "id") == ids


def test_import_store_copies_all_rows_idempotently(store, awkward_dir):
    audits = [values(setup.import_store(store, awkward_dir)) for _ in range(2)]
    assert audits[0] == audits[1]
    for table in tables.CORE_TABLES:
        source_df = store.spark.read.parquet(table.path_in(awkward_dir))
        assert_same_rows(store.read(table).select(*source_df.columns), source_df)


def test_presence_matrix_is_published_with_location_names(store, frame):
    names = [f"Place {i:03}" for i in range(300)]
    store.write(
        LOCATIONS,
        frame(LOCATIONS, [place(299 - i, name) for i, name in enumerate(names)]),
    )
    store.write(DAILY, frame(DAILY, [daily_row(i, 1, 5) for i in range(0, 300, 7)]))
    matrix_df = reports.publish_presence(store, DayRange(day(1), day(1)))
    assert values(matrix_df, "has_data") == [
        [int((299 - i) % 7 == 0) for i in range(300)]
    ]
    assert values(
        store.spark.read.parquet(store.output_path("presence_names"))
    ) == list(enumerate(names, 1))


def test_location_with_only_estimates_is_reported_as_having_too_few_rows(store, frame):
    store.write(
        DAILY,
        frame(
            DAILY,
            [
                daily_row(1, 1, 10, estimate=True),
                daily_row(2, 1, 10),
                daily_row(2, 3, 30),
            ],
        ),
    )
    backfill.backfill_estimates(store)
    report_df = store.spark.read.parquet(
        store.output_path(backfill.INTERPOLATION_REPORT)
    ).filter("NOT is_total")
    assert values(report_df, "location_id", "real_rows", "inserted", "too_few") == [
        (1, 0, 0, True),
        (2, 2, 1, False),
    ]


def test_repair_recovers_from_interruption_before_daily_write(
    awkward_store, awkward_dir
):
    spark = awkward_store.spark
    readings_df = feeds.normalize_typed_readings(
        tables.INCOMING_READINGS.read_from(spark, awkward_dir)
    )
    with pytest.raises(RunInterrupted):
        rollup.load_and_repair(
            InterruptingStore(spark, awkward_store.root, before=DAILY), readings_df
        )

    repaired_df = rollup.load_and_repair(awkward_store, readings_df).select(
        *tables.DAY_METRICS, "inserted", "replaced"
    )
    assert_matches_sql(repaired_df, daily_sql.LATE_DATA_REPAIR, awkward_dir)
    assert_matches_sql(
        awkward_store.read(DAILY).drop("id", "readings"),
        streams_sql.STREAM_LATE_REPAIR,
        awkward_dir,
    )


def test_repair_counts_each_reading_once_without_rereading_its_writes(
    store, frame, monkeypatch
):
    def load_batch(*rows):
        inserted, upserted = rollup.load_readings_with_rollup(
            store, feeds.normalize_typed_readings(frame(tables.INCOMING_READINGS, rows))
        )
        return inserted.count, upserted.count

    monkeypatch.setattr(
        TableLayout, "rows_in", lambda *_: pytest.fail("a write was read back")
    )
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
    assert load_batch(reading(1, 1, at(1), 10), reading(2, 1, at(2), 70)) == (2, 2)
    assert load_batch(
        reading(3, 1, at(1, 1), 30),
        reading(4, 1, at(1, 1), 99),
        reading(5, 1, at(2), 99),
    ) == (1, 1)
    assert values(store.read(DAILY), "date", "mean_aqi", "readings") == [
        (day(1), 20, 2),
        (day(2), 70, 1),
    ]


def test_rebuild_preserves_daily_rows_without_source_readings(store, frame):
    daily_df = frame(DAILY, [daily_row(1, 1, 5), daily_row(1, 2, 5, estimate=True)])
    store.write_all(
        {DAILY: daily_df, OBSERVATIONS: frame(OBSERVATIONS, [reading(1, 1, at(2), 40)])}
    )
    rollup.rebuild_daily_rollup(store)
    assert values(store.read(DAILY), "max_aqi", "is_interpolated") == [
        (5, False),
        (40, False),
    ]


def test_interpolation_reports_filled_and_skipped_gaps(store, frame):
    daily_rows = [daily_row(1, day_number, 10) for day_number in (1, 5, 20)] + [
        daily_row(1, 2, 77, True),
        daily_row(2, 1, 10),
    ]
    store.write_all(
        {
            DAILY: frame(DAILY, daily_rows),
            LOCATIONS: frame(LOCATIONS, [place(1), place(2), place(3)]),
        }
    )

    assert backfill.backfill_estimates(store).count == 2
    assert values(
        output(store, backfill.SKIPPED_GAPS), "location_id", "gap_start", "gap_days"
    ) == [(1, day(6), 14)]
    assert values(
        output(store, backfill.INTERPOLATION_REPORT),
        "location_id",
        "inserted",
        "too_few",
    ) == [
        (None, 2, None),
        (1, 2, False),
        (2, 0, True),
        (3, 0, True),
    ]


def test_history_backfill_fills_only_requested_days_and_reports_missing_counts(
    store, frame
):
    def make_history_response(day_number: int) -> dict:
        sample = {
            "date_local": str(day(day_number)),
            "parameter_code": "88101",
            "sample_duration_code": "X",
            "aqi": 80,
        }
        return response(
            day_number,
            1,
            {"Data": [sample]},
            request_date=day(day_number),
            param_code="88101",
        )

    store.write_all(
        {
            LOCATIONS: frame(LOCATIONS, [place(1)]),
            OBSERVATIONS: frame(OBSERVATIONS, [reading(1, 1, at(2, 9), 20)]),
            DAILY: frame(DAILY, [daily_row(1, 1, 5)]),
        }
    )
    counties_df = frame(
        tables.COUNTIES, [{"location_id": 1, "state": "01", "county": "007"}]
    )
    responses_df = frame(
        tables.HISTORY_RESPONSES, [make_history_response(1), make_history_response(2)]
    )
    backfill.backfill_history(
        store, responses_df, counties_df, DayRange(day(1), day(3))
    )

    assert values(store.read(DAILY), "date", "max_aqi", "mean_aqi") == [
        (day(1), 5, None),
        (day(2), 80, 50.0),
    ]
    assert values(
        output(store, backfill.HISTORY_REPORT), "missing_before", "missing_after"
    ) == [(2, 1)]


def test_forecast_upsert_preserves_original_created_at(store, frame):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
    for batch in (
        [make_incoming_forecast(1, 1, 70)],
        [
            make_incoming_forecast(2, 1, 85),
            make_incoming_forecast(3, 1, None),
            make_incoming_forecast(4, 7, 20),
        ],
        [],
    ):
        notify.upsert_forecasts(store, frame(tables.INCOMING_FORECASTS, batch))
    assert values(store.read(FORECASTS), "forecast_aqi", "created_at") == [
        (85, at(1, 1))
    ]
    assert values(store.read(tables.REJECTED_FORECASTS), "reject_reason") == [
        "missing_forecast",
        "unknown_location",
    ]


def test_redelivered_forecast_does_not_overwrite_newer_forecast(store, frame):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
    for batch in (
        [make_incoming_forecast(1, 1, 70)],
        [make_incoming_forecast(2, 1, 85), make_incoming_forecast(3, 1, 70)],
        [make_incoming_forecast(2, 1, 85)],
    ):
        notify.upsert_forecasts(store, frame(tables.INCOMING_FORECASTS, batch))
    assert values(store.read(FORECASTS), "forecast_aqi") == [70]


def test_jobs_tolerate_extreme_timestamps(store, frame):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
    incoming_df = frame(
        tables.INCOMING_READINGS,
        [reading(factor, 1, at(1), 40) for factor in (-1000, 1, 1000)],
    )
    scaled_timestamp = timestamp_seconds(
        unix_seconds("timestamp_utc") * col("ingest_seq")
    )
    readings_df = feeds.normalize_typed_readings(
        incoming_df.withColumn("timestamp_utc", scaled_timestamp)
    )

    assert rollup.load_and_repair(store, readings_df).count() == 3
    setup.partition_tables_by_day(store)
    assert rollup.load_and_repair(store, readings_df).count() == 0
    assert rollup.refresh_recent_daily_rollup(store, at(2)) == 2
    assert notify.forecast_and_notify(store, at(2), BaselineModel()).count() == 1


def test_published_forecasts_are_complete_json_records_sorted_by_location(
    awkward_store,
):
    published_rows = serve.publish_latest_forecasts(awkward_store).collect()
    part_files = sorted(
        Path(awkward_store.output_path(serve.LATEST_FORECASTS)).glob("part-*")
    )
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert records == [
        {**row.asDict(), "target_date": str(row.target_date)} for row in published_rows
    ]
    assert [row.location_id for row in published_rows] == sorted(
        row.location_id for row in published_rows
    )
    assert any(record["model_name"] is None for record in records)


def test_single_location_dashboard_matches_filtered_full_dashboard(awkward_store):
    all_locations_df = serve.refresh_dashboard(awkward_store, days_back=14)
    [summary] = serve.refresh_dashboard(
        awkward_store, days_back=14, location_name="Varrowmere"
    ).collect()

    assert [summary] == all_locations_df.filter(col("name") == "Varrowmere").collect()
    assert values(output(awkward_store, "dashboard_cards"), "forecast_aqi") == [
        summary.forecast_aqi
    ]
    assert (
        output(awkward_store, "dashboard_trend").count()
        == summary.real_days + summary.estimated_days
    )
    assert (
        output(awkward_store, "dashboard_accuracy").dropna(subset=["abs_error"]).count()
        == summary.compared
    )
    assert values(output(awkward_store, "dashboard_mae")) == [
        (summary.compared, summary.mae)
    ]


def test_dashboard_prunes_old_date_partitions(store, frame):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
    store.write(
        DAILY,
        frame(
            DAILY,
            make_daily_series(1, range(1, 21))
            + make_daily_series(99, [500, 500], first_day=21),
        ),
    )
    for path in store.read(DAILY, [DayRange(day(1), day(10))]).inputFiles():
        # Deliberately corrupt the file so that any attempt to read it fails.
        Path(path.removeprefix("file://")).write_bytes(b"not Parquet")
    assert values(
        serve.refresh_dashboard(store, days_back=7), "real_days", "peak_aqi"
    ) == [(8, 20)]


def test_reprocess_history_rebuilds_all_days_and_rerun_is_noop(store, frame):
    daily_rows = [
        daily_row(1, 1, 99, id=1),
        daily_row(1, 2, 99, estimate=True, id=2),
        daily_row(1, 4, 99, id=3),
        daily_row(1, 4, 40, id=4),
        daily_row(1, 8, 99, estimate=True, id=5),
        daily_row(1, 13, None, id=6),
        daily_row(1, 14, 99, id=7),
        daily_row(1, 14, 99, estimate=True, id=8),
    ]
    store.append(DAILY, frame(DAILY, daily_rows))
    store.write(OBSERVATIONS, frame(OBSERVATIONS, [reading(1, 1, at(1), 10)]))
    rollup.update_recent_days(store)
    result_df = backfill.reprocess_history(store)
    assert values(result_df, "date", "max_aqi", "origin", "replaced") == [
        (day(1), 10, "readings", "real"),
        (day(2), 20, "estimate", "estimate"),
        (day(3), 30, "estimate", "nothing"),
        (day(4), 40, "kept", "real"),
        (day(13), None, "kept", "real"),
    ]
    assert values(store.read(DAILY)) == values(DAILY.conform(result_df))
    assert values(rollup.update_recent_days(store), "date") == [day(1), day(4), day(13)]

    layout_before_rerun = store.layout(DAILY)
    backfill.reprocess_history(store)
    assert store.layout(DAILY) == layout_before_rerun
