"""Publish precomputed views for APIs and dashboards, so that neither has to query the large tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from airledger.jobs.train import load_active_model
from airledger.operators.accuracy import mean_absolute_error
from airledger.operators.calendar import DayRange
from airledger.operators.dashboard import DAYS_BACK, Dashboard, build_forecast_cards
from airledger.operators.forecasts import latest_forecasts
from airledger.operators.locations import filter_known_locations
from airledger.session import checkpoint_df
from airledger.sources.store import Store
from airledger.sources.tables import DAILY, FORECASTS, LOCATIONS

LATEST_FORECASTS = "latest_forecasts"


def publish_latest_forecasts(store: Store) -> DataFrame:
    """Publish ``latest_forecasts`` as JSON Lines, sorted by location across files, and return the forecasts."""
    with store.transaction():
        latest_df = checkpoint_df(
            latest_forecasts(store.read(FORECASTS), store.read(LOCATIONS))
        )
        store.save(
            LATEST_FORECASTS, latest_df.write.option("ignoreNullFields", False).json
        )
    return latest_df


def publish_outlook(store: Store, horizon_days: int) -> DataFrame:
    """Publish and return ``outlook``: the active model's forecasts for the next ``horizon_days`` days."""
    with store.transaction():
        return store.publish(
            "outlook",
            load_active_model(store).forecast_ahead(store.read(DAILY), horizon_days),
        )


def refresh_dashboard(
    store: Store, days_back: int = DAYS_BACK, location_name: str | None = None
) -> DataFrame:
    """Publish the dashboard views atomically and return a summary line per location name.

    The outputs are ``dashboard_cards``, ``dashboard_trend``, ``dashboard_accuracy`` and ``dashboard_mae``.
    """
    with store.transaction():
        day_ranges = _find_dashboard_date_ranges(store, days_back)
        dashboard = Dashboard(
            store.read(LOCATIONS),
            store.read(DAILY, day_ranges),
            days_back,
            location_name,
        )
        cards_df, trend_df, accuracy_df = store.publish_all(
            {
                "dashboard_cards": build_forecast_cards(
                    store.read(FORECASTS), dashboard.selected
                ),
                "dashboard_trend": dashboard.trend(),
                "dashboard_accuracy": dashboard.against_actuals(
                    store.read(FORECASTS, day_ranges)
                ),
            }
        )
        store.publish("dashboard_mae", mean_absolute_error(accuracy_df))
    return dashboard.summary(cards_df, trend_df, accuracy_df)


def _find_dashboard_date_ranges(store: Store, days_back: int) -> list[DayRange] | None:
    """Return ranges covering the dashboard period, or ``None`` for all days, without reading older partitions.

    Searches the latest day partitions, doubling their number until one has a row for a known location.
    """
    days, search_size = store.days(DAILY), 1
    while search_size <= len(days):
        start_date = days[search_size - 1]
        if not filter_known_locations(
            store.read(DAILY, [DayRange(start_date)]), store.read(LOCATIONS)
        ).isEmpty():
            return [
                DayRange(date.fromordinal(max(start_date.toordinal() - days_back, 1)))
            ]
        search_size *= 2
    return None
