"""Air-quality index (AQI) categories, the alert threshold and pollutant code mappings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# A forecast at or above this AQI puts its location in the alert state.
ALERT_THRESHOLD = 100

# AQI health categories and their inclusive upper bounds. The scale starts at 0.
CATEGORY_LIMITS = (
    ("Good", 50),
    ("Moderate", 100),
    ("Unhealthy for Sensitive Groups", 150),
    ("Unhealthy", 200),
    ("Very Unhealthy", 300),
)
OFF_SCALE_CATEGORY = "Hazardous"

# Maps history feed parameter codes to pollutant names.
POLLUTANT_BY_CODE = {"88101": "PM2.5", "44201": "O3"}


def lookup(key: Column, table: Mapping) -> Column:
    """Look up ``key`` in a small static mapping, returning null if there is no match."""
    return coalesce(
        *(when(key == table_key, value) for table_key, value in table.items())
    )


def severity_label(aqi: Column) -> Column:
    """Return the severity label for a forecast card, clamping out-of-range values to the nearest category."""
    *lower_bands, (top_band, _) = CATEGORY_LIMITS
    cases = [when(aqi <= limit, name) for name, limit in lower_bands]
    return coalesce(*cases, when(aqi.isNotNull(), top_band))


def health_category(aqi: Column) -> Column:
    """Return the health category of a measured AQI. Out-of-range values, including negatives, are hazardous."""
    _, upper_bound = CATEGORY_LIMITS[-1]
    return when(~aqi.between(0, upper_bound), OFF_SCALE_CATEGORY).otherwise(
        severity_label(aqi)
    )


def is_breach(aqi: str = "forecast_aqi", threshold: int = ALERT_THRESHOLD) -> Column:
    """Return whether an AQI column is at or above the alert threshold."""
    return col(aqi) >= threshold


def pollutant_of_code(code: Column) -> Column:
    """Map a history feed parameter code to its pollutant name, or null if unknown."""
    return lookup(code, POLLUTANT_BY_CODE)


def code_of_pollutant(pollutant: Column) -> Column:
    """Map a pollutant name to its history feed parameter code, or null if it has none."""
    return lookup(pollutant, {name: code for code, name in POLLUTANT_BY_CODE.items()})
