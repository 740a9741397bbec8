"""Tests for stateful streaming queries: state updates, state eviction and avoiding unnecessary reads."""

from __future__ import annotations

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from airledger.jobs.notify import apply_scoring_runs, forecast_and_notify
from airledger.jobs.rollup import load_and_repair
from airledger.models.baseline import BaselineModel
from airledger.sources.feeds import normalize_typed_readings
from airledger.sources.store import Store
from airledger.sources.tables import (
    ALERT_CHANGES,
    ALERT_STATE,
    ALERTED_FORECASTS,
    DAILY,
    INCOMING_FORECASTS,
    INCOMING_READINGS,
    LOCATIONS,
    OBSERVATIONS,
    OUTBOX,
    REJECTED_FORECASTS,
)
from airledger.streaming.alerts import start_alert_stream
from airledger.streaming.readings import ingest_readings, repair_continuously
from tests.probes import corrupt_input_files
from tests.rows import at, daily_row, place, reading, make_incoming_forecast, values


@pytest.fixture
def store(store, frame):
    store.write(LOCATIONS, frame(LOCATIONS, map(place, range(1, 5))))
    return store


@pytest.fixture
def land_forecasts(land):
    return partial(land, table=INCOMING_FORECASTS)


def count_state_rows(query) -> int:
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_alert_stream_updates_state_only_for_locations_in_batch(
    store, frame, land_forecasts
):
    store.write(
        ALERT_STATE,
        frame(
            ALERT_STATE,
            [{"location_id": loc_id, "in_alert": False} for loc_id in range(1, 5)],
        ),
    )
    layout_before = store.layout(ALERT_STATE)
    assert (
        count_state_rows(
            start_alert_stream(
                store,
                land_forecasts(
                    make_incoming_forecast(1, 1, 120), make_incoming_forecast(2, 2, 120)
                ),
            )
        )
        == 2
    )
    query = start_alert_stream(
        store,
        land_forecasts(
            make_incoming_forecast(3, 2, 130), make_incoming_forecast(4, 2, 140)
        ),
    )
    assert (
        count_state_rows(query) == 2
        and query.lastProgress.stateOperators[0].numRowsUpdated == 1
    )
    assert store.layout(ALERT_STATE) == layout_before
    assert values(
        store.read(ALERT_CHANGES),
        "location_id",
        "last_forecast_aqi",
        "alert_started_at",
    ) == [
        (1, 120, at(1, 1)),
        (2, 120, at(1, 2)),
        (2, 140, at(1, 2)),
    ]


def test_in_order_forecasts_do_not_scan_history(store, land_forecasts):
    start_alert_stream(
        store, land_forecasts(make_incoming_forecast(1, 1, 120))
    ).awaitTermination()
    corrupt_input_files(store.read(ALERTED_FORECASTS))
    start_alert_stream(
        store, land_forecasts(make_incoming_forecast(2, 1, 20))
    ).awaitTermination()
    assert values(store.read(OUTBOX), "event") == ["alert", "all_clear"]
    assert store.has(REJECTED_FORECASTS) and store.read(REJECTED_FORECASTS).isEmpty()


def test_duplicate_forecast_with_null_run_at_is_not_rejected_as_stale(
    store, land_forecasts
):
    forecast = {**make_incoming_forecast(2, 1, 20), "run_at": None}
    start_alert_stream(store, land_forecasts(forecast)).awaitTermination()
    start_alert_stream(
        store, land_forecasts(forecast, {**forecast, "ingest_seq": 1})
    ).awaitTermination()
    assert values(store.read(REJECTED_FORECASTS), "ingest_seq") == [1]


def test_alert_stream_and_batch_job_share_state(store, frame, land_forecasts):
    store.write(DAILY, frame(DAILY, [daily_row(1, 1, 20)]))
    query = start_alert_stream(
        store,
        land_forecasts(
            make_incoming_forecast(1, 1, 120), make_incoming_forecast(2, 2, 120)
        ),
        interval="100 milliseconds",
    )
    query.processAllAvailable()
    forecast_and_notify(Store(store.spark, store.root), at(1, 3), BaselineModel())
    stream_df = land_forecasts(
        make_incoming_forecast(4, 1, 120), make_incoming_forecast(5, 2, 120)
    )
    with pytest.raises(StreamingQueryException, match="start it again"):
        query.awaitTermination(60)

    start_alert_stream(store, stream_df).awaitTermination()
    events = [
        (loc_id, event)
        for _, loc_id, event in values(
            store.read(OUTBOX), "run_at", "location_id", "event"
        )
    ]
    assert events == [(1, "alert"), (2, "alert"), (1, "all_clear"), (1, "alert")]


def test_ingest_deduplicates_with_expiring_state_and_keeps_late_rows(store, land):
    ingest = partial(ingest_readings, store, memory=timedelta(milliseconds=1))
    rows = [reading(seq, 1, at(16, seq), seq) for seq in range(1, 6)]
    query = ingest(land(reading(9, 1, at(16, 1), 99), *rows, *rows))
    query.awaitTermination()
    state_metrics = query.recentProgress[0].stateOperators[0]
    assert (
        state_metrics.numRowsTotal,
        state_metrics.customMetrics["numDroppedDuplicateRows"],
    ) == (6, 5)

    late_reading = reading(10, 1, at(-2000), 6, received_at=at(-2000))
    assert count_state_rows(ingest(land(rows[0], late_reading))) <= 2
    assert values(store.read(OBSERVATIONS), "aqi") == [1, 2, 3, 4, 5, 6]


def make_four_day_readings() -> list[dict]:
    return [
        reading(seq, 1 + seq % 3, at(1 + seq % 4, seq / 10), seq) for seq in range(80)
    ]


def test_ingest_writes_one_file_per_small_partition_and_uses_rocksdb(
    spark, store, land
):
    query = ingest_readings(store, land(*make_four_day_readings()))
    query.awaitTermination()
    assert (
        store.read(OBSERVATIONS).count(),
        len(store.read(OBSERVATIONS).inputFiles()),
    ) == (80, 4)
    assert (
        "rocksdbSstFileSize" in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_repair_writes_one_file_per_small_partition_in_both_tables(store, land):
    repair_continuously(store, land(*make_four_day_readings())).awaitTermination()
    assert [store.read(table).count() for table in (OBSERVATIONS, DAILY)] == [80, 12]
    assert [len(store.read(table).inputFiles()) for table in (OBSERVATIONS, DAILY)] == [
        4,
        4,
    ]
