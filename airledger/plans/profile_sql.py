"""DuckDB SQL equivalents of the plans in :mod:`airledger.plans.profile` that produce exact results."""

from __future__ import annotations

from airledger.plans.daily_sql import READING_DATE
from airledger.plans.feeds_sql import health_category_sql

_NAMED_READINGS = "observations o JOIN locations l ON l.id = o.location_id"

INSPECT_STORE = """
SELECT 'locations' AS table_name, count(*) AS row_count,
       NULL::TIMESTAMPTZ AS earliest, NULL::TIMESTAMPTZ AS latest
FROM locations
UNION ALL
SELECT 'observations', count(*), min(timestamp_utc), max(timestamp_utc) FROM observations
UNION ALL
SELECT 'daily_aggregates', count(*),
       timezone('UTC', min(date)::TIMESTAMP), timezone('UTC', max(date)::TIMESTAMP)
FROM daily_aggregates"""

OBSERVATIONS_PER_LOCATION = f"""
SELECT name, count(*) AS observation_count FROM {_NAMED_READINGS}
GROUP BY name
ORDER BY observation_count DESC, name"""

OBSERVATIONS_PER_POLLUTANT = f"""
SELECT name, pollutant, count(*) AS observation_count FROM {_NAMED_READINGS}
GROUP BY name, pollutant"""

LOCATION_POLLUTANTS = (
    f"SELECT DISTINCT location_id, name, pollutant FROM {_NAMED_READINGS}"
)

LOCATION_PARAM_CODES = f"""
SELECT location_id, name,
       coalesce(list(pollutant ORDER BY pollutant) FILTER (pollutant IS NOT NULL), [])
           AS pollutants,
       coalesce(list(if(pollutant = 'O3', '44201', '88101') ORDER BY pollutant)
                    FILTER (pollutant IN ('O3', 'PM2.5')), []) AS param_codes
FROM ({LOCATION_POLLUTANTS})
GROUP BY location_id, name"""

CATEGORY_AUDIT = f"""
SELECT pollutant, category AS reported, computed, count(*) AS readings,
       count(DISTINCT location_id) AS location_count,
       category IS NOT DISTINCT FROM computed AS agrees
FROM (SELECT *, {health_category_sql("aqi")} AS computed FROM observations)
GROUP BY pollutant, category, computed"""

RECOVER_UTC_TIMES = f"""
WITH parsed AS (
    SELECT *, json_extract(CASE WHEN json_valid(raw_json) THEN raw_json END, '$.LocalTimeZone') AS z
    FROM observations
), zoned AS (
    SELECT id, location_id, timestamp_utc,
           CASE WHEN json_type(z) = 'VARCHAR' THEN z ->> '$' END AS local_time_zone
    FROM parsed
)
SELECT *,
       timestamp_utc + to_hours(CASE
           WHEN local_time_zone IS NULL THEN 0
           WHEN local_time_zone = 'EST' THEN 5 WHEN local_time_zone = 'CST' THEN 6
           WHEN local_time_zone = 'MST' THEN 7 WHEN local_time_zone = 'PST' THEN 8 END) AS true_utc,
       timezone('UTC', true_utc)::DATE <> {READING_DATE} AS changes_day
FROM zoned"""

IMPORT_STORE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {date_expr}::DATE AS day, count(*) AS row_count,
       count(*) - count(DISTINCT row({location_col}{extra_key_cols})) AS repeated_keys,
       count(*) FILTER ({location_col} NOT IN (SELECT id FROM locations)) AS orphan_rows, sum({aqi_expr})::BIGINT AS aqi_sum
FROM {table} GROUP BY 2"""
    for table, date_expr, location_col, extra_key_cols, aqi_expr in (
        ("locations", "NULL", "id", "", "NULL"),
        (
            "observations",
            "timezone('UTC', timestamp_utc)",
            "location_id",
            ", timestamp_utc, pollutant",
            "aqi",
        ),
        ("daily_aggregates", "date", "location_id", ", date", "max_aqi"),
        (
            "forecasts",
            "target_date",
            "location_id",
            ", target_date, model_name",
            "forecast_aqi",
        ),
        ("alert_state", "NULL", "location_id", "", "last_forecast_aqi"),
    )
)

LEADING_POLLUTANTS = """
WITH peaks AS (
    SELECT location_id, timezone('UTC', timestamp_utc)::DATE AS date, pollutant, max(aqi) AS peak
    FROM observations GROUP BY ALL
), ranked AS (
    SELECT *, peak = max(peak) OVER (PARTITION BY location_id, date) AS leads FROM peaks
)
SELECT location_id, date_trunc('month', date)::DATE AS month_start, pollutant, count(*) AS reported_days,
       count(*) FILTER (leads) AS leading_days, count(*) FILTER (leads AND peak >= 100) AS leading_breach_days,
       max(peak) AS peak_aqi
FROM ranked GROUP BY ALL"""
