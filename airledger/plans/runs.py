"""End-to-end hourly run scenarios: scheduled runs, restarts after failure, and backfills after an outage."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, max_by

from airledger.jobs import hourly, notify
from airledger.jobs.train import deploy_model, build_holdout_split
from airledger.models.baseline import PERSISTENCE, BaselineModel
from airledger.models.regression import fit_principal_components
from airledger.operators.daily import get_latest_real_days
from airledger.operators.features import build_training_examples
from airledger.operators.locations import (
    filter_known_locations,
    with_location_row_count,
)
from airledger.operators.run_log import build_run_history
from airledger.plans.modeling import train_and_reload_forest
from airledger.plans.workspace import RUN_AT, create_working_store
from airledger.session import new_scratch_path
from airledger.sources.store import Store, WriteStats
from airledger.sources.tables import (
    ALERT_LOG,
    ALERT_STATE,
    CORE_TABLES,
    CURRENT_RESPONSES,
    DAILY,
    FORECASTS,
    LOCATIONS,
    OBSERVATIONS,
    OUTBOX,
    Table,
)

_DEPLOYED_RUN = Table(
    "deployed_run",
    {
        "location_id": "bigint",
        "target_date": "date",
        "model_name": "string",
        "prediction": "double",
        "forecast_aqi": "int",
        "was_in_alert": "boolean",
        "event": "string",
    },
)


class RunInterrupted(RuntimeError):
    """Raised to simulate a failure when testing restart recovery."""


class InterruptingStore(Store):
    """A store that injects a failure before writing to a given table, for testing restart recovery."""

    def __init__(self, spark: SparkSession, root: str, before: Table):
        super().__init__(spark, root)
        self._before = before

    def write(self, table: Table, df: DataFrame) -> WriteStats:
        if table is self._before:
            raise RunInterrupted(f"stopped before writing {table.name}")
        return super().write(table, df)


def forecast_and_notify(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Forecast with the saved random forest, store the forecasts, and return the alert transitions."""
    store = create_working_store(
        spark, data_dir, LOCATIONS, DAILY, FORECASTS, ALERT_STATE
    )
    return notify.forecast_and_notify(
        store, run_at, train_and_reload_forest(store, build_holdout_split(store))
    ).select(
        "location_id",
        col("name").alias("location_name"),
        "target_date",
        "roll3",
        "model_name",
        "forecast_aqi",
        "was_in_alert",
        "in_alert",
        "event",
        "alert_started_at",
    )


def deploy_saved_model(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Forecast and alert with a pipeline fitted and saved outside the store, returning one row per forecast.

    The pipeline is a regression on two principal components, deployed as 'custom_v1'. The run does
    not depend on which stages it has. Return an empty DataFrame if there are no training examples.
    """
    store = create_working_store(
        spark, data_dir, LOCATIONS, DAILY, FORECASTS, ALERT_STATE
    )
    pipeline = fit_principal_components(build_training_examples(store.read(DAILY)))
    if pipeline is None:
        return _DEPLOYED_RUN.empty(spark)
    path = new_scratch_path(spark, "pipeline")
    pipeline.save(path)
    deploy_model(store, path, "custom_v1")
    return _DEPLOYED_RUN.conform(notify.forecast_and_notify(store, run_at))


def hourly_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Train a random forest, run the hourly job end to end, and return one row per forecast."""
    store = create_working_store(spark, data_dir, *CORE_TABLES)
    forest = train_and_reload_forest(store, build_holdout_split(store))
    result = hourly.run_hourly(
        store, CURRENT_RESPONSES.read_from(spark, data_dir), run_at, forest
    )
    return with_location_row_count(result.transitions, result.added, "inserted").select(
        "location_id",
        "inserted",
        col("max_aqi").alias("last_max_aqi"),
        "target_date",
        "roll7",
        "model_name",
        "forecast_aqi",
        "was_in_alert",
        "event",
    )


def hourly_run_counts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the hourly job with the persistence model and return its logged row counts, collected during the writes."""
    store = create_working_store(spark, data_dir, *CORE_TABLES)
    hourly.run_hourly(
        store,
        CURRENT_RESPONSES.read_from(spark, data_dir),
        run_at,
        BaselineModel(PERSISTENCE),
    )
    return build_run_history(store.read(ALERT_LOG)).select(
        "run_at", "inserted", "days_upserted", "forecasts_stored"
    )


def hourly_run_restart(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Interrupt a persistence-model run twice, resume it, and return the outcome read from the store.

    The first attempt fails after storing the readings, the second between queuing the
    notifications and saving the alert state. Each restart recovers from stored state only.
    """
    root = create_working_store(spark, data_dir, *CORE_TABLES).root
    responses = CURRENT_RESPONSES.read_from(spark, data_dir)
    model = BaselineModel(PERSISTENCE)
    run_attempt = partial(
        hourly.run_hourly, responses=responses, run_at=run_at, model=model, resume=True
    )
    for table in (DAILY, ALERT_STATE):
        with suppress(RunInterrupted):
            run_attempt(InterruptingStore(spark, root, before=table))
            raise RuntimeError(
                f"the drill failed: the run did not stop before writing {table.name}"
            )
    run_attempt(Store(spark, root))

    store = Store(spark, root)
    outcome = with_location_row_count(
        read_persistence_outcome(store), store.read(OBSERVATIONS), "stored_readings"
    )
    return outcome.select(
        "location_id",
        "stored_readings",
        "target_date",
        "forecast_aqi",
        "in_alert",
        "alert_started_at",
        "event",
        "notifications",
    )


def catch_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly runs missed during an outage and return each run's alert events."""
    store = create_working_store(spark, data_dir, *CORE_TABLES)
    events = hourly.catch_up(store, CURRENT_RESPONSES.read_from(spark, data_dir))
    return events.select(
        "location_id", "run_at", "target_date", "forecast_aqi", "event"
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missed runs and return their history from the stored log."""
    store = create_working_store(spark, data_dir, *CORE_TABLES)
    hourly.catch_up(store, CURRENT_RESPONSES.read_from(spark, data_dir))
    return build_run_history(store.read(ALERT_LOG))


def read_persistence_outcome(store: Store) -> DataFrame:
    """Return each location's current persistence forecast and alert state, using only stored tables.

    ``notifications`` counts the location's queued messages, and ``event`` comes from the latest one.
    """
    latest_days = get_latest_real_days(store.read(DAILY)).dropna(subset=["max_aqi"])
    forecast_keys = filter_known_locations(latest_days, store.read(LOCATIONS)).select(
        "location_id", date_add("date", 1).alias("target_date")
    )
    stored_forecasts = store.read(FORECASTS).filter(col("model_name") == PERSISTENCE)
    forecasts = (
        stored_forecasts.join(forecast_keys, forecast_keys.columns, "left_semi")
        .select(*forecast_keys.columns, "forecast_aqi")
        .distinct()
    )
    outbox_summary = (
        store.read(OUTBOX)
        .groupBy("location_id")
        .agg(
            count("*").alias("notifications"), max_by("event", "run_at").alias("event")
        )
    )
    forecasts_with_state = forecasts.join(store.read(ALERT_STATE), "location_id")
    return forecasts_with_state.join(outbox_summary, "location_id", "left").fillna(
        {"notifications": 0}
    )
