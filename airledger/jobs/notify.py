"""Store forecasts and raise or clear alerts.

This module does not send notifications. Messages are appended to the ``outbox`` table in the same transaction
that saves the alert state, so each state transition is queued exactly once, even if a run fails partway.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit

from airledger.functions import messages
from airledger.functions.aqi import ALERT_THRESHOLD
from airledger.functions.times import as_utc, utc_date
from airledger.jobs.alert_state import take_over_alert_state
from airledger.jobs.rollup import update_recent_days
from airledger.jobs.train import load_active_model
from airledger.models.forecaster import Forecaster
from airledger.models.regression import FOREST
from airledger.operators import alerts, forecasts, run_log
from airledger.operators.calendar import (
    DayRange,
    clamp_to_python_date,
    build_covering_ranges,
    collect_day_ranges,
    collect_day_ranges_per_column,
)
from airledger.operators.daily import check_staleness
from airledger.operators.features import HISTORY_ROWS
from airledger.operators.locations import with_location_name
from airledger.operators.readings import accepted, rejected
from airledger.session import cached, run_concurrently, observe_metrics
from airledger.sources.layout import partition_day_column
from airledger.sources.store import Store, WriteStats
from airledger.sources.tables import (
    ALERT_LOG,
    ALERT_STATE,
    ALERTED_FORECASTS,
    DAILY,
    FORECASTS,
    INCOMING_FORECASTS,
    LOCATIONS,
    OUTBOX,
    REJECTED_FORECASTS,
    Table,
)

log = logging.getLogger(__name__)

LATEST_RUN = "latest_run"


def forecast_and_notify(
    store: Store,
    run_at: datetime,
    model: Forecaster | None = None,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Forecast the next day for each known location, store the forecasts, and update the alerts.

    Uses the store's active model unless one is given. Stale data causes a warning, not a failure. The
    alert log records the run, even if it has nothing to forecast or fails. Publishes and returns
    ``latest_run``: each forecast with its alert state transition.
    """
    log_start(store, create_run_df(store, run_at), [DayRange.of(run_at)])
    return complete_forecast_run(store, run_at, model, threshold)


def complete_forecast_run(
    store: Store,
    run_at: datetime,
    model: Forecaster | None,
    threshold: int,
    inserted: int = 0,
    days_upserted: int = 0,
) -> DataFrame:
    """Finish :func:`forecast_and_notify` once the run's start is logged, recording the row counts from earlier stages."""
    run_at_col = lit(as_utc(run_at))
    with store.transaction():
        model = model or load_active_model(store)
        use_recent_days = (
            model.history_rows is not None and model.history_rows <= HISTORY_ROWS
        )
        history_df = update_recent_days(store) if use_recent_days else store.read(DAILY)
        with cached(
            model.newest_rows(history_df).withColumn("run_at", run_at_col)
        ) as latest_days_df:
            scored_df = model.transform(
                with_location_name(latest_days_df, store.read(LOCATIONS))
            ).dropna(subset=["forecast_aqi"])
            transitions_df = alerts.step(
                scored_df, take_over_alert_state(store), threshold
            )
            transitions_df, metrics = observe_metrics(
                transitions_df,
                targets=collect_set(clamp_to_python_date("target_date").cast("string")),
            )
            run_df = store.publish(LATEST_RUN, transitions_df)

            def write_forecasts() -> None:
                target_ranges = build_covering_ranges(
                    map(date.fromisoformat, metrics.get["targets"])
                )
                store.write(
                    FORECASTS, get_changed_forecasts(store, run_df, target_ranges)
                )

            def log_outcome() -> None:
                counts = {
                    "inserted": lit(inserted),
                    "days_upserted": lit(days_upserted),
                }
                entries_df = build_run_log_entries(
                    create_run_df(store, run_at).withColumns(counts),
                    latest_days_df,
                    run_df,
                    model,
                    threshold,
                )
                store.insert(ALERT_LOG, entries_df, [DayRange.of(run_at)])

            def update_alerts() -> None:
                store.write(OUTBOX, alerts.notifications(run_df, threshold))
                store.write(ALERT_STATE, alerts.to_alert_state(run_df))

            warn_if_stale = partial(
                _warn_if_stale, latest_days_df, as_utc(run_at).date()
            )
            run_concurrently(
                store.spark,
                [write_forecasts, log_outcome, update_alerts, warn_if_stale],
            )
    return run_df


def create_run_df(store: Store, run_at: datetime) -> DataFrame:
    """Return a single-row DataFrame containing ``run_at``."""
    # Spark would constant-fold a plain literal into join conditions, leaving them without a join key.
    return store.spark.range(1, numPartitions=1).select(
        explode(lit([as_utc(run_at)])).alias("run_at")
    )


def log_start(store: Store, runs_df: DataFrame, day_ranges: Sequence[DayRange]) -> None:
    """Log the start of runs that fall within ``day_ranges``. Outside a transaction, the entries survive a failed run."""
    store.insert(
        ALERT_LOG, ALERT_LOG.conform(run_log.build_start_entries(runs_df)), day_ranges
    )


def build_run_log_entries(
    runs_df: DataFrame,
    latest_days_df: DataFrame,
    transitions_df: DataFrame,
    model: Forecaster,
    threshold: int,
) -> DataFrame:
    """Build the log entries for completed runs: outcomes, warnings, breaches or summaries, and events."""
    completion_df = run_log.build_completion_entries(
        runs_df, latest_days_df, transitions_df, model.model_name
    )
    return ALERT_LOG.conform(completion_df).union(
        ALERT_LOG.conform(
            alerts.build_log_entries(transitions_df, transitions_df, threshold)
        )
    )


def get_changed_forecasts(
    store: Store, scored_df: DataFrame, target_ranges: Sequence[DayRange]
) -> DataFrame:
    """Return the forecast rows to upsert for ``scored_df``, whose target dates fall within ``target_ranges``."""
    return forecasts.build_forecast_upserts(
        INCOMING_FORECASTS.conform(scored_df), store.read(FORECASTS, target_ranges)
    )


def upsert_forecasts(store: Store, incoming: DataFrame) -> WriteStats:
    """Upsert externally scored forecasts and return the rows that changed.

    Forecasts with a missing value or an unknown location go to the ``rejected_forecasts`` table.
    """
    with store.transaction():
        validated_df = forecasts.with_reject_reason(incoming, store.read(LOCATIONS))
        target_ranges, run_ranges = collect_day_ranges_per_column(
            incoming, "target_date", utc_date("run_at")
        )
        return store.write_all(
            {
                FORECASTS: forecasts.build_forecast_upserts(
                    accepted(validated_df), store.read(FORECASTS, target_ranges)
                ),
                REJECTED_FORECASTS: store.absent(
                    REJECTED_FORECASTS, rejected(validated_df), run_ranges
                ),
            }
        )[FORECASTS]


def apply_scoring_runs(
    store: Store,
    incoming: DataFrame,
    model_name: str = FOREST,
    threshold: int = ALERT_THRESHOLD,
    write_log: bool = True,
) -> None:
    """Apply one model's incoming forecasts to the alert state in arrival order.

    Queues the notifications, saves the state and appends to the alert log. Redelivered forecasts
    are skipped. A forecast that first arrives after a later one for the same location has been
    applied goes to ``rejected_forecasts`` as 'out_of_order'. The log summarizes whole runs, so
    disable ``write_log`` if a run may be split across several calls.
    """
    with store.transaction():
        locations_df = store.read(LOCATIONS)
        state_df = take_over_alert_state(store)
        candidates_df = alerts.with_pending_flag(
            alerts.get_deduplicated_alert_inputs(incoming, locations_df, model_name),
            state_df,
        )
        pending_df = candidates_df.filter("is_pending")
        with cached(candidates_df), cached(
            alerts.compute_transitions(pending_df, state_df, threshold)
        ) as transitions_df:
            alerts_df = with_location_name(
                transitions_df.filter(col("in_alert") | col("was_in_alert")),
                locations_df,
            )
            latest_df = alerts.get_latest_transitions(transitions_df).withColumn(
                "last_seq", col("ingest_seq")
            )
            changes = {
                ALERT_STATE: alerts.to_alert_state(latest_df),
                OUTBOX: alerts.notifications(alerts_df, threshold),
                **build_delivery_records(store, candidates_df, model_name),
            }
            if write_log:
                day_ranges = collect_day_ranges(candidates_df, utc_date("run_at"))
                changes[ALERT_LOG] = store.absent(
                    ALERT_LOG,
                    alerts.build_log_entries(alerts_df, pending_df, threshold),
                    day_ranges,
                )
            store.write_all(changes)


def build_delivery_records(
    store: Store, candidates_df: DataFrame, model_name: str
) -> dict[Table, DataFrame]:
    """Build the rows, keyed by table, that record each candidate forecast as applied or out of order.

    A non-pending forecast that was already applied is a duplicate and needs no record. Existing records
    are read only for the days of non-pending forecasts, so a batch that arrives in order reads none.
    """
    store.create(REJECTED_FORECASTS)
    records = {ALERTED_FORECASTS: candidates_df.filter("is_pending")}
    skipped_df = candidates_df.filter("NOT is_pending")
    if day_ranges := collect_day_ranges(
        skipped_df, partition_day_column(ALERTED_FORECASTS)
    ):
        out_of_order_df = store.absent(
            ALERTED_FORECASTS, skipped_df, day_ranges
        ).withColumns(
            {"model_name": lit(model_name), "reject_reason": lit("out_of_order")}
        )
        records[REJECTED_FORECASTS] = store.absent(
            REJECTED_FORECASTS, out_of_order_df, day_ranges
        )
    return records


def _warn_if_stale(real_days: DataFrame, today: date) -> None:
    staleness = (
        check_staleness(real_days, today)
        .withColumn("newest_date", clamp_to_python_date("newest_date"))
        .first()
    )
    if staleness.newest_date is None:
        log.warning("there are no real daily rows to forecast from")
    elif staleness.is_stale:
        log.warning(messages.RUN_END_TEMPLATES["stale"].format(**staleness.asDict()))
