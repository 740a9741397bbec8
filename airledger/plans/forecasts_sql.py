"""DuckDB SQL equivalents of the plans in :mod:`airledger.plans.forecasts`."""

from __future__ import annotations

from airledger.plans.modeling_sql import SEVERITY

_NAMED_FORECASTS = (
    "SELECT f.*, l.name FROM forecasts f JOIN locations l ON l.id = f.location_id"
)

_RECENT_DAYS = """
SELECT d.*, l.name FROM daily_aggregates d JOIN locations l ON l.id = d.location_id
QUALIFY date >= max(date) OVER () - 60"""

_MEASURED_PAIRS = """
SELECT f.*, d.max_aqi, f.forecast_aqi::DOUBLE - d.max_aqi AS error
FROM forecasts f
JOIN daily_aggregates d ON d.location_id = f.location_id AND d.date = f.target_date
WHERE NOT d.is_interpolated AND d.max_aqi IS NOT NULL"""

UPSERT_FORECASTS = """
WITH offers AS (
    SELECT location_id, target_date, model_name,
           arg_max(forecast_aqi, ingest_seq) AS forecast_aqi,
           arg_min(run_at, ingest_seq) AS created_at
    FROM incoming_forecasts
    WHERE forecast_aqi IS NOT NULL AND location_id IN (SELECT id FROM locations)
    GROUP BY ALL
)
SELECT f.id AS stored_id,
       coalesce(f.location_id, o.location_id) AS location_id,
       coalesce(f.target_date, o.target_date) AS target_date,
       coalesce(f.model_name, o.model_name) AS model_name,
       coalesce(o.forecast_aqi, f.forecast_aqi) AS forecast_aqi,
       coalesce(f.created_at, o.created_at) AS created_at
FROM forecasts f
FULL JOIN offers o
  ON o.location_id = f.location_id AND o.target_date = f.target_date
 AND o.model_name IS NOT DISTINCT FROM f.model_name"""

LATEST_FORECASTS = f"""
SELECT location_id, name AS location_name, target_date, forecast_aqi, model_name
FROM ({_NAMED_FORECASTS})
QUALIFY target_date = max(target_date) OVER (PARTITION BY location_id)
ORDER BY location_id"""

THRESHOLD_BREACHES = f"""
SELECT id AS forecast_id, location_id, name, target_date, model_name, forecast_aqi
FROM ({_NAMED_FORECASTS})
WHERE forecast_aqi >= 100"""

FORECAST_CARDS = f"""
SELECT name, location_id, target_date, forecast_aqi, model_name, {SEVERITY}
FROM ({_NAMED_FORECASTS})
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY target_date DESC, model_name DESC NULLS LAST, id DESC) = 1"""

DAILY_HISTORY = f"""
SELECT row_number() OVER (ORDER BY name, date DESC, location_id) AS row_no,
       name, location_id, date, max_aqi, mean_aqi, min_aqi, is_interpolated
FROM ({_RECENT_DAYS})"""

LOCATION_TREND = f"""
SELECT location_id, date, name, is_interpolated,
       CASE WHEN NOT is_interpolated THEN max_aqi END AS real_aqi,
       CASE WHEN is_interpolated THEN max_aqi END AS estimated_aqi
FROM ({_RECENT_DAYS})
WHERE name = 'Varrowmere'"""

FORECAST_VS_ACTUAL = f"""
SELECT f.id AS forecast_id, f.location_id, name, target_date, model_name, forecast_aqi,
       max_aqi AS actual_aqi, is_interpolated, abs(forecast_aqi::BIGINT - max_aqi) AS abs_error
FROM forecasts f
JOIN ({_RECENT_DAYS}) d ON d.location_id = f.location_id AND d.date = f.target_date"""

FORECAST_MAE = f"""
SELECT count(abs_error) AS compared, avg(abs_error) AS mae FROM ({FORECAST_VS_ACTUAL})"""

DASHBOARD_REFRESH = f"""
WITH days AS (
    SELECT name, count(*) FILTER (NOT is_interpolated) AS real_days,
           count(*) FILTER (is_interpolated) AS estimated_days, max(max_aqi) AS peak_aqi
    FROM ({_RECENT_DAYS})
    GROUP BY name
), errors AS (
    SELECT name, count(abs_error) AS compared, avg(abs_error) AS mae
    FROM ({FORECAST_VS_ACTUAL})
    GROUP BY name
)
SELECT name, target_date, forecast_aqi, coalesce(real_days, 0) AS real_days,
       coalesce(estimated_days, 0) AS estimated_days, peak_aqi,
       coalesce(compared, 0) AS compared, mae
FROM (SELECT DISTINCT name FROM locations)
LEFT JOIN ({FORECAST_CARDS}) USING (name)
LEFT JOIN days USING (name)
LEFT JOIN errors USING (name)"""

FORECAST_ERROR_BY_MODEL = f"""
SELECT model_name, date_trunc('month', target_date)::DATE AS month_start, count(*) AS compared,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM ({_MEASURED_PAIRS})
GROUP BY ALL"""

ALERT_SKILL = f"""
SELECT model_name,
       count(*) FILTER (forecast_aqi >= 100 AND max_aqi >= 100) AS hits,
       count(*) FILTER (forecast_aqi >= 100 AND max_aqi < 100) AS false_alarms,
       count(*) FILTER (forecast_aqi < 100 AND max_aqi >= 100) AS misses,
       count(*) FILTER (forecast_aqi < 100 AND max_aqi < 100) AS quiet,
       hits / nullif(hits + false_alarms, 0) AS hit_precision,
       hits / nullif(hits + misses, 0) AS hit_recall
FROM ({_MEASURED_PAIRS})
GROUP BY model_name"""
