"""Reports on a live store: data profiles, coverage gaps and forecast accuracy."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from airledger.models import autoregressive, evaluation
from airledger.operators import accuracy, coverage, daily, gaps, profile, run_log
from airledger.operators.calendar import DayRange
from airledger.operators.features import build_training_examples
from airledger.sources.store import Store
from airledger.sources.tables import (
    ALERT_LOG,
    DAILY,
    FORECASTS,
    LOCATIONS,
    OBSERVATIONS,
)


@dataclass(frozen=True)
class Snapshot:
    """Report inputs: one version of the store's tables, the expected date range and the current date."""

    locations: DataFrame
    observations: DataFrame
    daily: DataFrame
    forecasts: DataFrame
    alert_log: DataFrame
    expected_days: DayRange | None
    today: date

    @property
    def calendar(self) -> DayRange:
        """The expected date range. Never inferred from the data, where one bad timestamp could add decades."""
        if self.expected_days is None:
            raise ValueError(
                "this report needs the first day that the store should cover"
            )
        return self.expected_days


REPORTS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "overview": lambda s: profile.store_overview(s.locations, s.observations, s.daily),
    "readings_per_location": lambda s: profile.observation_counts(
        s.observations, s.locations
    ),
    "readings_per_pollutant": lambda s: profile.observation_counts(
        s.observations, s.locations, "pollutant"
    ),
    "aqi_percentiles": lambda s: profile.aqi_percentiles(s.observations),
    "category_audit": lambda s: profile.category_audit(s.observations),
    "leading_pollutants": lambda s: profile.leading_pollutants(s.observations),
    "category_days": lambda s: daily.category_days(s.daily),
    "unreconciled_days": lambda s: daily.reconcile(s.observations, s.daily),
    "stale_locations": lambda s: daily.stale_locations(s.daily, s.locations, s.today),
    "missing_dates": lambda s: coverage.missing_dates(s.locations, s.daily, s.calendar),
    "missing_days": lambda s: coverage.count_missing_days_by_name(
        s.locations, s.daily, s.calendar
    ),
    "presence_matrix": lambda s: coverage.presence_matrix(
        s.locations, s.daily, s.calendar
    ),
    "coverage_by_date": lambda s: coverage.coverage_by_date(
        s.locations, s.daily, s.calendar
    ),
    "gap_spans": lambda s: gaps.gap_spans(s.daily),
    "estimated_days": lambda s: gaps.interpolation_report(s.locations, s.daily),
    "outdated_estimates": lambda s: gaps.outdated_estimates(s.daily),
    "interpolation_backtest": lambda s: gaps.backtest_interpolation(s.daily),
    "runs": lambda s: run_log.build_run_history(s.alert_log),
    "error_by_model": lambda s: accuracy.error_by_model(s.forecasts, s.daily),
    "alert_skill": lambda s: accuracy.alert_skill(s.forecasts, s.daily),
    "baseline_backtest": lambda s: evaluation.backtest_baselines(s.daily),
    "alert_backtest": lambda s: evaluation.backtest_alerts(s.daily),
    "walk_forward": lambda s: evaluation.walk_forward(build_training_examples(s.daily)),
    "learning_curve": lambda s: evaluation.learning_curve(
        build_training_examples(s.daily)
    ),
    "autoregressive_outlook": lambda s: autoregressive.forecast_ahead(
        autoregressive.fit_per_location(s.daily), 3
    ),
}


def publish_report(
    store: Store, name: str, calendar: DayRange | None, today: date
) -> DataFrame:
    """Publish one of the :data:`REPORTS` under its name, and return it."""
    tables = (
        store.read(table)
        for table in (LOCATIONS, OBSERVATIONS, DAILY, FORECASTS, ALERT_LOG)
    )
    return store.publish(name, REPORTS[name](Snapshot(*tables, calendar, today)))


def publish_presence(store: Store, calendar: DayRange) -> DataFrame:
    """Publish and return the date-by-name matrix ``presence_by_name``. Also publishes its labels as ``presence_names``."""
    with store.transaction():
        locations_df = store.read(LOCATIONS)
        daily_df = store.read(DAILY, [calendar])
        labels_df = store.publish(
            "presence_names", coverage.index_location_names(locations_df)
        )
        return store.publish(
            "presence_by_name",
            coverage.presence_by_name(locations_df, daily_df, calendar, labels_df),
        )
