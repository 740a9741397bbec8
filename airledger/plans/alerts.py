"""Queries that show how pending random forest scoring runs affect each location's alert state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs.notify import apply_scoring_runs
from airledger.models.evaluation import backtest_alerts
from airledger.models.regression import FOREST
from airledger.operators import alerts
from airledger.plans.workspace import create_working_store
from airledger.sources.store import Store
from airledger.sources.tables import (
    ALERT_LOG,
    ALERT_STATE,
    DAILY,
    INCOMING_FORECASTS,
    LOCATIONS,
    OUTBOX,
)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring run's maximum forecast and whether any location breaches the threshold."""
    return alerts.summarize_runs(_read_forest_forecasts(spark, data_dir))


def alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pending forecast with the alert state before and after it."""
    transitions = alerts.compute_transitions(
        _read_forest_forecasts(spark, data_dir), ALERT_STATE.read_from(spark, data_dir)
    )
    return transitions.select(
        "ingest_seq",
        "location_id",
        "run_at",
        "forecast_aqi",
        "was_in_alert",
        "in_alert",
        "event",
        "alert_started_at",
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode of consecutive forecasts at or above the threshold, with its start, end and peak."""
    return alerts.compute_episodes(_read_forest_forecasts(spark, data_dir))


def upsert_alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending scoring runs, and return the full alert state table."""
    return (
        _apply_pending_scoring_runs(spark, data_dir).read(ALERT_STATE).drop("last_seq")
    )


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending scoring runs, and return the queued notifications."""
    outbox = _apply_pending_scoring_runs(spark, data_dir).read(OUTBOX)
    return outbox.select(
        "ingest_seq", "location_id", "run_at", "event", "subject", "body"
    )


def alert_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending scoring runs, and return the log of breaches, breach-free runs and state transitions."""
    entries = _apply_pending_scoring_runs(spark, data_dir).read(ALERT_LOG)
    return entries.select(
        "run_at",
        "kind",
        "ingest_seq",
        "location_id",
        "forecast_aqi",
        "stamp",
        "message",
    )


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notifications each location would have received from persistence forecasts over all history."""
    return backtest_alerts(DAILY.read_from(spark, data_dir))


def _read_forest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    incoming = INCOMING_FORECASTS.read_from(spark, data_dir)
    return alerts.get_deduplicated_alert_inputs(
        incoming, LOCATIONS.read_from(spark, data_dir), FOREST
    )


def _apply_pending_scoring_runs(spark: SparkSession, data_dir: str) -> Store:
    store = create_working_store(spark, data_dir, LOCATIONS, ALERT_STATE)
    apply_scoring_runs(store, INCOMING_FORECASTS.read_from(spark, data_dir))
    return store
