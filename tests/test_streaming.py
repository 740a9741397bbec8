"""Tests that streaming results match the batch jobs regardless of micro-batch boundaries or failures."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from airledger.jobs.rollup import repair_late_readings
from airledger.plans.runs import InterruptingStore
from airledger.sources.store import Store
from airledger.sources.tables import (
    ACCURACY,
    DAILY,
    FORECASTS,
    INCOMING_READINGS,
    LATE_READINGS,
    LOCATIONS,
    OBSERVATIONS,
    REJECTED_READINGS,
    SETTLED_DAYS,
    UNSETTLED_READINGS,
)
from airledger.streaming import forecasts, readings, settled
from airledger.streaming.micro_batches import apply_to_store, replay_backlog
from tests.compare import assert_matches_sql
from tests.named_queries import QUERIES, SQL
from tests.probes import FailingAfterCommit
from tests.rows import at, day, place, reading, make_incoming_forecast, values


@pytest.mark.parametrize("name", [name for name in SQL if name.startswith("stream_")])
def test_single_batch_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir, batches=1), SQL[name], awkward_dir
    )


def test_replay_backlog_delivers_all_rows_in_order(store, frame):
    backlog_df = frame(
        INCOMING_READINGS, [reading(seq * seq, 1, at(1), 5) for seq in range(40, 0, -1)]
    )
    batches = []

    def record_batch(batch_df):
        batches.append(values(batch_df, "ingest_seq"))

    replay_backlog(
        INCOMING_READINGS,
        backlog_df,
        partial(apply_to_store, store, "notes", apply=record_batch),
        batches=4,
    )
    assert len(batches) == 4 and sum(batches, []) == values(backlog_df, "ingest_seq")


def test_failed_batch_is_rolled_back_and_reprocessed(store, frame, land):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
    stream_df = land(reading(1, 1, at(1), 40))
    with pytest.raises(StreamingQueryException):
        readings.repair_continuously(
            InterruptingStore(store.spark, store.root, DAILY), stream_df
        ).awaitTermination()
    assert Store(store.spark, store.root).read(OBSERVATIONS).isEmpty()

    readings.repair_continuously(
        store, land(reading(2, 1, at(1), 99), reading(3, 1, at(2), 7))
    ).awaitTermination()
    assert values(store.read(DAILY), "date", "max_aqi", "readings") == [
        (day(1), 40, 1),
        (day(2), 7, 1),
    ]


def test_redelivered_batch_is_applied_exactly_once(store, land):
    def append_without_dedup(target: Store, stream_df):
        apply_to_store(
            target, "append", stream_df, partial(target.write, OBSERVATIONS)
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        append_without_dedup(
            FailingAfterCommit(store.spark, store.root), land(reading(1, 1, at(1), 40))
        )
    append_without_dedup(store, land(reading(2, 1, at(2), 50)))
    assert values(store.read(OBSERVATIONS), "aqi") == [40, 50]


def test_running_query_picks_up_new_files(store, frame, land):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
    query = readings.repair_continuously(
        store, land(reading(1, 1, at(1), 40)), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        land(reading(2, 1, at(1, 1), 60))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(DAILY), "mean_aqi") == [50.0]


def test_accuracy_is_updated_when_observed_max_increases(store, frame, land):
    store.write(
        FORECASTS,
        frame(
            FORECASTS,
            [make_incoming_forecast(0, 1, 50), make_incoming_forecast(0, 2, 50)],
        ),
    )
    steps = [
        (reading(1, 1, at(2), 20), (1, 30.0)),
        (reading(2, 1, at(2), 45), (1, 5.0)),
    ]
    steps += [
        (reading(3, 1, at(2), 10), (1, 5.0)),
        (reading(4, 2, at(2), 60), (2, 7.5)),
    ]
    for row, expected in steps:
        forecasts.track_accuracy(store, land(row)).awaitTermination()
        assert values(store.read(ACCURACY), "compared", "mae") == [expected]


def test_day_is_emitted_and_state_evicted_after_watermark_passes(store, frame, land):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))

    def process_batch(*rows):
        query = settled.settle_days(store, land(*rows))
        query.awaitTermination()
        return query.lastProgress, values(
            store.read(SETTLED_DAYS), "date", "max_aqi", "readings"
        )

    future_dated = reading(2, 1, at(90), 5, received_at=at(1))
    assert process_batch(reading(1, 1, at(1), 40), future_dated)[1] == []
    revision = reading(3, 1, at(1), 99, received_at=at(2))
    late = reading(4, 1, at(1, 23), 50, received_at=at(3))
    assert process_batch(revision, late)[1] == []
    progress, settled_days = process_batch(reading(5, 1, at(5), 7))
    assert settled_days == [(day(1), 50, 2)]
    assert sum(operator.numRowsTotal for operator in progress.stateOperators) == 1


def test_settle_days_accounts_for_every_reading_after_crash_recovery(
    store, frame, land
):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
    start_query = partial(
        settled.settle_days, horizon=timedelta(hours=6), lead=timedelta(hours=1)
    )
    on_time = [
        reading(1, 1, at(1), 40, received_at=at(1, 6)),
        reading(2, 1, at(1, 9), 60, received_at=at(1, 8)),
    ]
    duplicate = reading(3, 1, at(1, 9), 99)
    pending = reading(4, 1, at(2, 7), 7)
    late = reading(5, 1, at(1, 1), 5, received_at=at(1, 7.1))
    future_dated = reading(6, 1, at(1, 9.1), 5, received_at=at(1, 8))
    with pytest.raises(StreamingQueryException):
        start_query(
            FailingAfterCommit(store.spark, store.root),
            land(*on_time, late, late, future_dated),
        ).awaitTermination()
    start_query(
        store, land(duplicate, pending, late, reading(7, 9, at(1), 5))
    ).awaitTermination()
    query = start_query(store, land(reading(8, 1, at(1, 23), 500)))
    query.awaitTermination()

    assert values(
        store.read(SETTLED_DAYS), "location_id", "date", "max_aqi", "readings"
    ) == [(1, day(1), 60, 2)]
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 1
    )
    assert values(store.read(UNSETTLED_READINGS), "ingest_seq", "reason") == [
        (5, "late"),
        (6, "ahead"),
        (8, "closed"),
    ]
    assert values(store.read(REJECTED_READINGS), "ingest_seq") == [7]
