"""Scheduled hourly pipeline: ingest, roll up, forecast and alert."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from airledger.functions.aqi import ALERT_THRESHOLD
from airledger.functions.times import as_utc, epoch_hour, hour_end, utc_date
from airledger.jobs import notify
from airledger.jobs.alert_state import take_over_alert_state
from airledger.jobs.ingest import ingest_current_feed
from airledger.jobs.rollup import load_readings_with_rollup, refresh_recent_daily_rollup
from airledger.jobs.setup import compact_day_partitions
from airledger.models.baseline import PERSISTENCE, BaselineModel
from airledger.models.forecaster import Forecaster
from airledger.operators import alerts
from airledger.operators.calendar import DayRange, collect_day_ranges
from airledger.operators.forecasts import get_latest_days_by_run
from airledger.operators.locations import with_location_name
from airledger.operators.readings import ARRIVAL_ORDER
from airledger.operators.run_log import drop_finished_run_entries
from airledger.session import checkpoint_df
from airledger.sources import feeds
from airledger.sources.store import Store
from airledger.sources.tables import (
    ALERT_LOG,
    ALERT_STATE,
    DAILY,
    FORECASTS,
    LOCATIONS,
    OBSERVATIONS,
    OUTBOX,
)

log = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class RunResult:
    """The readings inserted by a run, and its forecasts with their alert state transitions.

    A field is ``None`` if its stage was skipped because a previous attempt had completed it.
    """

    added: DataFrame | None
    transitions: DataFrame | None


def run_hourly(
    store: Store,
    responses: DataFrame,
    run_at: datetime,
    model: Forecaster | None = None,
    threshold: int = ALERT_THRESHOLD,
    pollutants: Collection[str] | None = None,
    resume: bool = False,
) -> RunResult:
    """Run the ingest, refresh and forecast stages in order, using the store's active model by default.

    If a stage fails, the exception propagates and later stages do not run. Each stage is idempotent
    and commits in its own transaction, so an interrupted run is safe to retry. ``resume`` skips the
    stages already completed for ``run_at``; use it only if no responses have been added since.
    """
    run_id = int(as_utc(run_at).timestamp())

    def run_stage(name: str, stage_fn: Callable[[], T]) -> T | None:
        with store.transaction():
            if resume and store.progress(f"hourly_run/{name}") == run_id:
                log.info("run %s: stage %s is done already", run_at, name)
                return None
            log.info("run %s: stage %s starts", run_at, name)
            store.record_progress(f"hourly_run/{name}", run_id)
            return stage_fn()

    notify.log_start(store, notify.create_run_df(store, run_at), [DayRange.of(run_at)])
    is_restart = store.progress("hourly_run/ingest") == run_id
    inserted_before = store.progress("hourly_run/inserted") if is_restart else 0

    def ingest() -> DataFrame:
        write_stats = ingest_current_feed(store, responses, pollutants)
        store.record_progress(
            "hourly_run/inserted", inserted_before + write_stats.count
        )
        return write_stats.rows

    def refresh() -> None:
        store.record_progress(
            "hourly_run/days_upserted", refresh_recent_daily_rollup(store, run_at)
        )

    def forecast() -> DataFrame:
        counts = store.progress("hourly_run/inserted"), store.progress(
            "hourly_run/days_upserted"
        )
        return notify.complete_forecast_run(store, run_at, model, threshold, *counts)

    inserted_readings = run_stage("ingest", ingest)
    run_stage("refresh", refresh)
    transitions = run_stage("forecast", forecast)
    compact_day_partitions(store)
    log.info("run %s finished", run_at)
    return RunResult(inserted_readings, transitions)


def catch_up(
    store: Store, responses: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Backfill missed runs with the persistence model, one at the end of each hour that has a response.

    The resulting tables and log match those of sequential runs, but all runs are computed in one
    batch, so the number of Spark jobs does not grow with the length of the outage. Returns the
    queued notifications.
    """
    model = BaselineModel(PERSISTENCE)
    day = utc_date("timestamp_utc")
    runs = checkpoint_df(
        responses.select(hour_end("fetched_at").alias("run_at")).dropna().distinct()
    )
    run_days = collect_day_ranges(runs, utc_date("run_at"))
    notify.log_start(store, runs, run_days)
    with store.transaction():
        daily_before = store.read(DAILY)
        observations_before = store.layout(OBSERVATIONS)
        dedup_order = (epoch_hour("received_at"), *ARRIVAL_ORDER)
        write_stats, _ = load_readings_with_rollup(
            store, feeds.parse_current_readings(responses), dedup_order
        )

        inserted_readings = write_stats.rows.withColumn(
            "run_at", hour_end("received_at")
        )
        latest_days = checkpoint_df(
            get_latest_days_by_run(
                inserted_readings,
                runs,
                observations_before.rows_on(write_stats.days),
                daily_before,
            )
        )
        scored = with_location_name(
            model.transform(latest_days.dropna(subset=["max_aqi"])),
            store.read(LOCATIONS),
        )
        scored = scored.withColumn("hour", epoch_hour("run_at"))
        # Each location has at most one row per hour, so there is no need to split its rows into blocks.
        transitions = checkpoint_df(
            alerts.compute_transitions(
                scored, take_over_alert_state(store), threshold, "hour", blocks=1
            )
        )

        daily_counts = inserted_readings.groupBy("run_at", "location_id", day).count()
        run_counts = daily_counts.groupBy("run_at").agg(
            F.sum("count").alias("inserted"), count("*").alias("days_upserted")
        )
        log_entries = notify.build_run_log_entries(
            runs.join(run_counts, "run_at", "left"),
            latest_days,
            transitions,
            model,
            threshold,
        )
        log_entries = drop_finished_run_entries(
            log_entries, store.read(ALERT_LOG, run_days)
        )
        return store.write_all(
            {
                FORECASTS: notify.get_changed_forecasts(
                    store, transitions, collect_day_ranges(transitions, "target_date")
                ),
                ALERT_LOG: store.absent(ALERT_LOG, log_entries, run_days),
                OUTBOX: alerts.notifications(transitions, threshold),
                ALERT_STATE: alerts.to_alert_state(
                    alerts.get_latest_transitions(transitions, "run_at")
                ),
            }
        )[OUTBOX].rows
