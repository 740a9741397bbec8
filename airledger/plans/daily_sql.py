"""DuckDB reference queries for :mod:`airledger.plans.daily`."""

from __future__ import annotations

from airledger.plans.feeds_sql import health_category_sql
from airledger.plans.readings_sql import ADDED_TYPED_READINGS
from airledger.plans.workspace import RUN_AT

RUN_TIME = f"TIMESTAMPTZ '{RUN_AT.isoformat()}'"
READING_DATE = "timezone('UTC', timestamp_utc)::DATE"
DAY_METRICS = "location_id, date, max_aqi, mean_aqi, min_aqi"


def daily_rollup_sql(readings_query: str) -> str:
    """Return SQL that aggregates ``readings_query`` into daily metrics."""
    return f"""
    SELECT location_id, {READING_DATE} AS date, max(aqi) AS max_aqi, avg(aqi) AS mean_aqi,
           min(aqi) AS min_aqi, count(*) AS readings
    FROM ({readings_query})
    GROUP BY ALL"""


def append_readings_sql(new_readings_query: str) -> str:
    """Return SQL for the observation table with the rows of ``new_readings_query`` appended."""
    return f"""
    SELECT location_id, timestamp_utc, aqi FROM observations
    UNION ALL SELECT location_id, timestamp_utc, aqi FROM ({new_readings_query})"""


def recompute_days_sql(new_readings_query: str) -> str:
    """Return SQL that recomputes the days affected by ``new_readings_query`` from stored and new readings."""
    return f"""
    SELECT day.*, gained.readings AS inserted
    FROM ({daily_rollup_sql(append_readings_sql(new_readings_query))}) day
    JOIN ({daily_rollup_sql(new_readings_query)}) gained USING (location_id, date)"""


def upsert_daily_sql(daily_query: str) -> str:
    """Return SQL for the daily table after upserting the rows of ``daily_query`` as non-interpolated."""
    return f"""
    WITH upserted AS ({daily_query})
    SELECT {DAY_METRICS}, false AS is_interpolated FROM upserted
    UNION ALL
    SELECT {DAY_METRICS}, is_interpolated
    FROM daily_aggregates ANTI JOIN upserted USING (location_id, date)"""


def refresh_daily_sql(readings_query: str) -> str:
    """Return SQL for the daily table after a scheduled run rolls up the last two days of ``readings_query``."""
    recent_query = f"SELECT * FROM ({readings_query}) WHERE timestamp_utc >= {RUN_TIME} - INTERVAL 48 HOURS"
    return upsert_daily_sql(daily_rollup_sql(recent_query))


def replaced_row_type_sql(daily_query: str) -> str:
    """Return SQL that adds ``replaced`` to ``daily_query``: the type of the existing daily row, if any."""
    return f"""
    SELECT day.*, CASE stored.is_interpolated
        WHEN true THEN 'estimate' WHEN false THEN 'real' ELSE 'nothing' END AS replaced
    FROM ({daily_query}) day LEFT JOIN daily_aggregates stored USING (location_id, date)"""


RECENT_OBSERVATIONS = f"""
SELECT id, {READING_DATE} AS day, location_id, timestamp_utc, pollutant, aqi, category, raw_json
FROM observations
WHERE timestamp_utc >= {RUN_TIME} - INTERVAL 48 HOURS"""

REFRESH_DAILY_AGGREGATES = refresh_daily_sql("SELECT * FROM observations")

REBUILD_DAILY_AGGREGATES = daily_rollup_sql("SELECT * FROM observations")

LATE_DATA_REPAIR = replaced_row_type_sql(
    f"SELECT {DAY_METRICS}, inserted FROM ({recompute_days_sql(ADDED_TYPED_READINGS)})"
)

ADD_INTERPOLATION_FLAG = f"""
SELECT {DAY_METRICS}, is_interpolated FROM daily_aggregates
UNION ALL
SELECT {DAY_METRICS}, false
FROM daily_legacy ANTI JOIN daily_aggregates USING (location_id, date)"""

RECONCILE_DAILY_AGGREGATES = f"""
SELECT location_id, date, CASE
           WHEN stored.id IS NULL THEN 'missing'
           WHEN stored.is_interpolated THEN 'estimate'
           WHEN stored.max_aqi IS DISTINCT FROM observed.max_aqi THEN 'differs' END AS problem,
       stored.max_aqi AS stored_max, observed.max_aqi AS observed_max, readings
FROM ({REBUILD_DAILY_AGGREGATES}) observed
LEFT JOIN daily_aggregates stored USING (location_id, date)
WHERE problem IS NOT NULL"""

CATEGORY_DAYS = f"""
WITH counted AS (
    SELECT location_id, date_trunc('month', date)::DATE AS month_start,
           {health_category_sql("max_aqi")} AS category, count(*) AS day_count
    FROM daily_aggregates
    WHERE NOT is_interpolated
    GROUP BY ALL
)
SELECT *, day_count / sum(day_count) OVER (PARTITION BY location_id, month_start) AS share
FROM counted"""

_AGE_HOURS = f"((DATE '{RUN_AT.date()}' - max(date)) * 24)::INTEGER"

STALENESS_CHECK = f"""
SELECT max(date) AS newest_date, {_AGE_HOURS} AS age_hours, {_AGE_HOURS} > 48 AS is_stale
FROM daily_aggregates
WHERE NOT is_interpolated"""

STALE_LOCATIONS = f"""
SELECT l.id AS location_id, l.name, max(date) AS newest_date, {_AGE_HOURS} AS age_hours
FROM locations l
LEFT JOIN daily_aggregates d ON d.location_id = l.id AND NOT d.is_interpolated
GROUP BY l.id, l.name
HAVING age_hours IS NULL OR age_hours > 48"""
