"""Plans for forecast storage, serving, dashboard data and accuracy metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.functions.aqi import is_breach
from airledger.jobs import notify, serve
from airledger.operators import accuracy
from airledger.operators.dashboard import DAYS_BACK, Dashboard, build_forecast_cards
from airledger.operators.locations import with_location_name
from airledger.plans.workspace import create_working_store
from airledger.sources.store import Store
from airledger.sources.tables import (
    DAILY,
    FORECAST_COLUMNS,
    FORECASTS,
    INCOMING_FORECASTS,
    LOCATIONS,
)


def upsert_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming forecasts (last write wins) and return the full forecast table."""
    store = create_working_store(spark, data_dir, LOCATIONS, FORECASTS)
    notify.upsert_forecasts(store, INCOMING_FORECASTS.read_from(spark, data_dir))
    return read_stored_forecasts(store)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each location's latest forecasts as JSON records and return them."""
    return serve.publish_latest_forecasts(
        create_working_store(spark, data_dir, LOCATIONS, FORECASTS)
    )


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored forecasts at or above the alert threshold."""
    breaches = FORECASTS.read_from(spark, data_dir).filter(is_breach())
    return with_location_name(breaches, LOCATIONS.read_from(spark, data_dir)).select(
        col("id").alias("forecast_id"),
        "location_id",
        "name",
        "target_date",
        "model_name",
        "forecast_aqi",
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    days_back: int = DAYS_BACK,
    location_name: str | None = None,
) -> DataFrame:
    """Publish all dashboard datasets and return one summary row per location name."""
    store = create_working_store(spark, data_dir, LOCATIONS, DAILY, FORECASTS)
    return serve.refresh_dashboard(store, days_back, location_name)


def forecast_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast per location name, with its severity label and alert flag."""
    return build_forecast_cards(
        FORECASTS.read_from(spark, data_dir), LOCATIONS.read_from(spark, data_dir)
    )


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily aggregates in the dashboard's date range, with location names and row numbers."""
    return _build_dashboard(spark, data_dir).history()


def location_trend(
    spark: SparkSession, data_dir: str, location_name: str = "Varrowmere"
) -> DataFrame:
    """Return the AQI trend for one location name, with observed and interpolated days as separate series."""
    return _build_dashboard(spark, data_dir, location_name).trend()


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast in the dashboard's date range to the actual daily maximum AQI."""
    return _build_dashboard(spark, data_dir).against_actuals(
        FORECASTS.read_from(spark, data_dir)
    )


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of all stored forecasts in the dashboard's date range."""
    return accuracy.mean_absolute_error(forecast_vs_actual(spark, data_dir))


def forecast_error_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and month against observed days."""
    return accuracy.error_by_model(
        FORECASTS.read_from(spark, data_dir), DAILY.read_from(spark, data_dir)
    )


def alert_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's alert confusion matrix, precision and recall against observed threshold breaches."""
    return accuracy.alert_skill(
        FORECASTS.read_from(spark, data_dir), DAILY.read_from(spark, data_dir)
    )


def read_stored_forecasts(store: Store) -> DataFrame:
    """Read the store's forecast table. ``stored_id`` is null for rows inserted by jobs."""
    return store.read(FORECASTS).select(
        col("id").alias("stored_id"), *FORECAST_COLUMNS, "created_at"
    )


def _build_dashboard(
    spark: SparkSession, data_dir: str, location_name: str | None = None
) -> Dashboard:
    locations = LOCATIONS.read_from(spark, data_dir)
    daily = DAILY.read_from(spark, data_dir)
    return Dashboard(locations, daily, location_name=location_name)
