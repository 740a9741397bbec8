"""Message templates for notifications and the alert log."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

# Recipient-facing subject and body templates for alert and all-clear notifications.
ALERT_SUBJECT = "⚠️ AQI Alert: {name} forecast {forecast_aqi}"
ALERT_BODY = (
    "Air quality alert for {name}.\n\n"
    "Forecast AQI: {forecast_aqi}\nTarget date: {target_date}\nThreshold: {threshold}\n"
)
ALL_CLEAR_SUBJECT = "✅ AQI All-Clear: {name}"
ALL_CLEAR_BODY = (
    "Air quality has returned to acceptable levels for {name}.\n\n"
    "Forecast AQI: {forecast_aqi}\nTarget date: {target_date}\n"
    "Now below threshold of {threshold}.\n"
)

# Single-line message template for each alert log entry type.
LOG_TEMPLATES = {
    "breach": "{name} is expected to reach AQI {forecast_aqi} on {target_date}",
    "alert": "{name} went into alert at AQI {forecast_aqi}",
    "all_clear": "{name} came out of alert at AQI {forecast_aqi}",
    "summary": "All forecasts are below {threshold}; the highest is {forecast_aqi}",
}
RUN_START_MESSAGE = "The run started"
RUN_END_TEMPLATES = {
    "completed": "The run used {model_name} and stored {forecasts_stored} forecasts",
    "no_daily_rows": "The run used {model_name}, but there were no daily rows",
    "stale": "The newest real day, {newest_date}, is {age_hours} hours old",
}


def render_template(template: str, **constants: object) -> Column:
    """Render a template, resolving each ``{field}`` from ``constants`` or else the column of the same name."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field in constants:
            parts.append(lit(str(constants[field])))
        elif field:
            parts.append(col(field).cast("string"))
    return concat(*parts)
