"""DuckDB SQL equivalents of the persistence-model runs in :mod:`airledger.plans.runs`."""

from __future__ import annotations

from airledger.plans.daily_sql import (
    READING_DATE,
    RUN_TIME,
    refresh_daily_sql,
    append_readings_sql,
)
from airledger.plans.feeds_sql import (
    CURRENT_READINGS,
    INGEST_CURRENT_FEED,
    new_readings_sql,
)
from airledger.plans.modeling_sql import persistence_forecasts_sql

_HOUR_END = (
    "timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at)) + INTERVAL 1 HOUR)"
)

HOURLY_RUN_RESTART = f"""
WITH readings AS MATERIALIZED ({append_readings_sql(INGEST_CURRENT_FEED)})
SELECT location_id,
       (SELECT count(*) FROM readings r WHERE r.location_id = f.location_id) AS stored_readings,
       target_date, forecast_aqi, forecast_aqi >= 100 AS in_alert,
       CASE WHEN forecast_aqi >= 100
            THEN coalesce(s.alert_started_at, {RUN_TIME}) END AS alert_started_at,
       CASE WHEN (forecast_aqi >= 100) <> coalesce(s.in_alert, false)
            THEN if(forecast_aqi >= 100, 'alert', 'all_clear') END AS event,
       (event IS NOT NULL)::BIGINT AS notifications
FROM ({persistence_forecasts_sql(refresh_daily_sql("SELECT * FROM readings"))}) f
LEFT JOIN alert_state s USING (location_id)
WHERE location_id IN (SELECT id FROM locations)"""

HOURLY_RUN_COUNTS = f"""
WITH readings AS MATERIALIZED ({append_readings_sql(INGEST_CURRENT_FEED)})
SELECT {RUN_TIME} AS run_at,
       (SELECT count(*) FROM readings) - (SELECT count(*) FROM observations) AS inserted,
       (SELECT count(DISTINCT (location_id, {READING_DATE})) FROM readings
        WHERE timestamp_utc >= {RUN_TIME} - INTERVAL 48 HOURS) AS days_upserted,
       (SELECT count(*) FROM ({persistence_forecasts_sql(refresh_daily_sql("SELECT * FROM readings"))})
        WHERE location_id IN (SELECT id FROM locations)) AS forecasts_stored"""

# Builds a snapshot of the daily table for every run, so it is only practical on small tables.
_MISSED_RUNS = f"""
WITH runs AS (SELECT DISTINCT {_HOUR_END} AS run_at FROM current_responses),
added AS MATERIALIZED (
    SELECT location_id, {READING_DATE} AS date, aqi, {_HOUR_END} AS since
    FROM ({new_readings_sql(CURRENT_READINGS, f"{_HOUR_END}, ingest_seq, record_index")})
), stored AS (
    SELECT location_id, {READING_DATE} AS date, max(aqi) AS aqi FROM observations GROUP BY ALL
), recomputed AS (
    SELECT run_at, location_id, date, greatest(max(added.aqi), max(stored.aqi)) AS max_aqi
    FROM runs JOIN added ON since <= run_at LEFT JOIN stored USING (location_id, date)
    GROUP BY ALL
), untouched AS (
    SELECT run_at, location_id, date, max_aqi FROM runs, daily_aggregates WHERE NOT is_interpolated
), seen AS (
    SELECT * FROM recomputed
    UNION ALL
    SELECT * FROM untouched ANTI JOIN recomputed USING (run_at, location_id, date)
), scored AS (
    SELECT location_id, run_at, date + 1 AS target_date, max_aqi AS forecast_aqi
    FROM seen
    WHERE location_id IN (SELECT id FROM locations)
    QUALIFY date = max(date) OVER (PARTITION BY run_at, location_id) AND max_aqi IS NOT NULL
)"""

CATCH_UP_RUNS = f"""{_MISSED_RUNS}
SELECT scored.*, if(forecast_aqi >= 100, 'alert', 'all_clear') AS event
FROM scored LEFT JOIN alert_state USING (location_id)
QUALIFY (forecast_aqi >= 100) <> coalesce(
    lag(forecast_aqi >= 100) OVER (PARTITION BY location_id ORDER BY run_at), in_alert, false)"""

RUN_LOG = f"""{_MISSED_RUNS}
SELECT run_at, 'persistence' AS model_name, if(newest_date IS NULL, 'no_daily_rows', 'completed') AS outcome,
       (SELECT count(*) FROM added WHERE since = run_at) AS inserted,
       (SELECT count(DISTINCT (location_id, date)) FROM added WHERE since = run_at) AS days_upserted,
       newest_date, timezone('UTC', run_at)::DATE - newest_date > 2 AS is_stale,
       (SELECT count(*) FROM scored WHERE scored.run_at = runs.run_at) AS forecasts_stored,
       (SELECT count(*) FROM scored WHERE scored.run_at = runs.run_at AND forecast_aqi >= 100) AS breaches
FROM runs LEFT JOIN (SELECT run_at, max(date) AS newest_date FROM seen GROUP BY run_at) USING (run_at)"""
