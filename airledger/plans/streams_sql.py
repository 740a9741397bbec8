"""DuckDB SQL queries that reproduce the final results of :mod:`airledger.plans.streams`."""

from __future__ import annotations

from airledger.plans.alerts_sql import TRANSITIONS, UPSERT_ALERT_STATE
from airledger.plans.daily_sql import (
    REBUILD_DAILY_AGGREGATES,
    upsert_daily_sql,
    recompute_days_sql,
    daily_rollup_sql,
)
from airledger.plans.feeds_sql import INGEST_CURRENT_FEED, deduplicate_readings_sql
from airledger.plans.forecasts_sql import UPSERT_FORECASTS
from airledger.plans.modeling_sql import persistence_forecasts_sql
from airledger.plans.readings_sql import ADDED_TYPED_READINGS, VALID_READINGS

STREAM_INGEST_FEED = INGEST_CURRENT_FEED

STREAM_DEDUP = f"SELECT location_id, timestamp_utc, pollutant, aqi, category, raw_json FROM ({ADDED_TYPED_READINGS})"

STREAM_DAILY_AGGREGATES = daily_rollup_sql(
    deduplicate_readings_sql(
        f"SELECT * FROM ({VALID_READINGS}) WHERE timestamp_utc >= received_at - INTERVAL 48 HOURS",
        "ingest_seq",
    )
)

_TIMELY_READINGS = """
SELECT * FROM incoming_readings
WHERE location_id IS NOT NULL AND aqi IS NOT NULL
  AND timestamp_utc BETWEEN received_at - INTERVAL 48 HOURS AND received_at + INTERVAL 24 HOURS"""

STREAM_SETTLED_DAYS = f"""
SELECT * FROM ({daily_rollup_sql(deduplicate_readings_sql(_TIMELY_READINGS, "ingest_seq"))})
WHERE location_id IN (SELECT id FROM locations)
  AND timezone('UTC', (date + 1)::TIMESTAMP)
      <= (SELECT max(timestamp_utc) - INTERVAL 72 HOURS FROM ({_TIMELY_READINGS}))"""

STREAM_LATE_REPAIR = upsert_daily_sql(recompute_days_sql(ADDED_TYPED_READINGS))

STREAM_UPSERT_FORECASTS = UPSERT_FORECASTS

STREAM_ALERTS = f"""
SELECT ingest_seq, location_id, run_at, target_date, forecast_aqi, event
FROM ({TRANSITIONS})
WHERE event IS NOT NULL"""

STREAM_ALERT_STATE = UPSERT_ALERT_STATE

STREAM_FORECAST_ACCURACY = f"""
SELECT model_name, target_date, count(*) AS compared,
       avg(abs(forecast_aqi::BIGINT - max_aqi)) AS mae
FROM forecasts f
JOIN ({REBUILD_DAILY_AGGREGATES}) d ON d.location_id = f.location_id AND d.date = f.target_date
GROUP BY model_name, target_date"""

# The continuous run's result, excluding the notification count, which depends on micro-batch boundaries.
CONTINUOUS_RUN_FORECASTS = f"""
WITH added AS MATERIALIZED ({INGEST_CURRENT_FEED})
SELECT location_id,
       (SELECT count(*) FROM added a WHERE a.location_id = f.location_id) AS inserted,
       target_date, forecast_aqi, coalesce(s.in_alert, false) AS was_in_alert,
       forecast_aqi >= 100 AS in_alert
FROM ({persistence_forecasts_sql(upsert_daily_sql(recompute_days_sql("SELECT * FROM added")))}) f
LEFT JOIN alert_state s USING (location_id)
WHERE location_id IN (SELECT id FROM locations)"""
