"""Dashboard views over a trailing date range, optionally filtered by location name."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    lit,
    unix_date,
    when,
)

from airledger.operators.accuracy import mean_absolute_error, with_actuals
from airledger.operators.forecasts import with_severity
from airledger.operators.keys import keep_last_per_key
from airledger.operators.locations import (
    filter_known_locations,
    filter_by_name,
    with_location_name,
)
from airledger.operators.ordering import number_rows

# Minimum, default and maximum dashboard lookback, in days.
MIN_DAYS_BACK = 7
DAYS_BACK = 60
MAX_DAYS_BACK = 180


def build_forecast_cards(forecasts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the latest forecast per location name, regardless of age, with its severity.

    Ties on target date are broken by the greatest model name, then by the most recently stored row.
    """
    sort_cols = ("target_date", "model_name", col("id").isNull(), "id", "location_id")
    latest_per_location = keep_last_per_key(
        forecasts.drop("created_at", "last_seq"), ["location_id"], *sort_cols
    )
    latest_per_name = keep_last_per_key(
        with_location_name(latest_per_location, locations), ["name"], *sort_cols
    )
    return with_severity(
        latest_per_name.select(
            "name", "location_id", "target_date", "forecast_aqi", "model_name"
        )
    )


@dataclass(frozen=True)
class Dashboard:
    """Filtered views of the stored tables. Locations that share a name are shown together.

    The period starts ``days_back`` days before the latest daily row of any known location,
    regardless of ``location_name``, so that all selections share one time axis.
    """

    locations: DataFrame
    daily: DataFrame
    days_back: int = DAYS_BACK
    location_name: str | None = None

    def __post_init__(self) -> None:
        if not MIN_DAYS_BACK <= self.days_back <= MAX_DAYS_BACK:
            raise ValueError(
                f"days_back must be from {MIN_DAYS_BACK} to {MAX_DAYS_BACK}"
            )

    @property
    def selected(self) -> DataFrame:
        """The locations matching ``location_name``, or all locations if it is not set."""
        return filter_by_name(self.locations, self.location_name)

    @cached_property
    def first_day(self) -> Column:
        """The period's start date, computed once and used as a literal so scans can skip older data."""
        latest = self.daily.groupBy("location_id").agg(F.max("date").alias("date"))
        (last_day,) = (
            filter_known_locations(latest, self.locations)
            .agg(unix_date(F.max("date")))
            .first()
        )
        return date_sub(date_from_unix_date(lit(last_day)), self.days_back)

    def history(self) -> DataFrame:
        """Return the period's daily rows, numbered by name and descending date for pagination."""
        recent = self._named(self._recent_days()).select(
            "name",
            "location_id",
            "date",
            "max_aqi",
            "mean_aqi",
            "min_aqi",
            "is_interpolated",
        )
        numbered, _ = number_rows(recent, "name", desc("date"), "location_id")
        return numbered

    def trend(self) -> DataFrame:
        """Return the period's daily max AQI, with real and estimated days as separate series."""
        is_estimate = col("is_interpolated")
        return self._named(self._recent_days()).select(
            "location_id",
            "date",
            "name",
            "is_interpolated",
            when(~is_estimate, col("max_aqi")).alias("real_aqi"),
            when(is_estimate, col("max_aqi")).alias("estimated_aqi"),
        )

    def against_actuals(
        self, forecasts: DataFrame, real_only: bool = False
    ) -> DataFrame:
        """Join the period's forecasts to the actual max AQI, including estimated days by default."""
        recent = forecasts.filter(col("target_date") >= self.first_day)
        return self._named(with_actuals(recent, self._recent_days(), real_only)).select(
            col("id").alias("forecast_id"),
            "location_id",
            "name",
            "target_date",
            "model_name",
            "forecast_aqi",
            "actual_aqi",
            "is_interpolated",
            F.abs(col("forecast_aqi").cast("long") - col("actual_aqi")).alias(
                "abs_error"
            ),
        )

    def summary(
        self,
        forecast_cards: DataFrame,
        trend: DataFrame,
        forecasts_with_actuals: DataFrame,
    ) -> DataFrame:
        """Return one row per selected name with its latest forecast, trend stats and forecast error."""
        trend_stats = trend.groupBy("name").agg(
            count_if(~col("is_interpolated")).alias("real_days"),
            count_if("is_interpolated").alias("estimated_days"),
            F.max(coalesce("real_aqi", "estimated_aqi")).alias("peak_aqi"),
        )
        return (
            self.selected.select("name")
            .distinct()
            .join(
                forecast_cards.select("name", "target_date", "forecast_aqi"),
                "name",
                "left",
            )
            .join(trend_stats, "name", "left")
            .join(mean_absolute_error(forecasts_with_actuals, "name"), "name", "left")
            .fillna(0, ["real_days", "estimated_days", "compared"])
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return with_location_name(df, self.selected)

    def _recent_days(self) -> DataFrame:
        return self.daily.filter(col("date") >= self.first_day)
