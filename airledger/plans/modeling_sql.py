"""DuckDB SQL equivalents of the plans in :mod:`airledger.plans.modeling` that need no trained model."""

from __future__ import annotations

from airledger.plans.daily_sql import daily_rollup_sql
from airledger.plans.feeds_sql import deduplicate_readings_sql

SEVERITY = """
CASE WHEN forecast_aqi <= 50 THEN 'Good'
     WHEN forecast_aqi <= 100 THEN 'Moderate'
     WHEN forecast_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
     WHEN forecast_aqi <= 200 THEN 'Unhealthy'
     ELSE 'Very Unhealthy' END AS label,
forecast_aqi >= 100 AS is_alert"""


def persistence_forecasts_sql(daily_query: str) -> str:
    """Build a query that forecasts the next day from each location's latest non-interpolated daily row."""
    return f"""
    SELECT location_id, date + 1 AS target_date, max_aqi AS forecast_aqi,
           'persistence' AS model_name
    FROM ({daily_query})
    WHERE NOT is_interpolated
    QUALIFY date = max(date) OVER (PARTITION BY location_id) AND max_aqi IS NOT NULL"""


_FEATURES = """
SELECT location_id, date, max_aqi,
       lag(max_aqi::DOUBLE, 1) OVER w AS lag1,
       lag(max_aqi::DOUBLE, 2) OVER w AS lag2,
       lag(max_aqi::DOUBLE, 3) OVER w AS lag3,
       CASE WHEN count(max_aqi) OVER three = 3 THEN avg(max_aqi) OVER three END AS roll3,
       CASE WHEN count(max_aqi) OVER seven = 7 THEN avg(max_aqi) OVER seven END AS roll7,
       lead(max_aqi::DOUBLE) OVER w AS target
FROM daily_aggregates
WHERE NOT is_interpolated
WINDOW w AS (PARTITION BY location_id ORDER BY date),
       three AS (PARTITION BY location_id ORDER BY date ROWS 2 PRECEDING),
       seven AS (PARTITION BY location_id ORDER BY date ROWS 6 PRECEDING)"""

RECENT_ROWS_PER_LOCATION = """
SELECT location_id, date, max_aqi,
       row_number() OVER (PARTITION BY location_id ORDER BY date DESC)::INTEGER AS recency
FROM daily_aggregates
WHERE NOT is_interpolated
QUALIFY recency <= 10"""

TRAINING_SET = (
    f"SELECT * FROM ({_FEATURES}) WHERE roll7 IS NOT NULL AND target IS NOT NULL"
)

LATEST_FEATURES = f"""
SELECT * EXCLUDE (target) FROM ({_FEATURES})
QUALIFY date = max(date) OVER (PARTITION BY location_id)"""

_SPLIT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY location_id, date) AS row_no, count(*) OVER () AS n
    FROM ({TRAINING_SET})
)
SELECT *, n < 20 OR row_no * 5 <= n * 4 AS in_train, n < 20 OR row_no * 5 > n * 4 AS in_test
FROM numbered"""

TRAIN_TEST_SPLIT = (
    f"SELECT location_id, date, row_no, in_train, in_test FROM ({_SPLIT})"
)

HOLDOUT_BASELINE_MAE = f"""
SELECT count(*) AS n_test, avg(abs(target - lag1)) AS mae_lag1,
       avg(abs(target - max_aqi)) AS mae_persistence
FROM ({_SPLIT})
WHERE in_test"""

_OBSERVED_DAYS = f"""
SELECT *, false AS is_interpolated
FROM ({daily_rollup_sql(deduplicate_readings_sql("SELECT * FROM observations", "id"))})"""

READINGS_TO_FORECAST = f"""
SELECT location_id, name AS location_name, target_date, forecast_aqi, model_name, {SEVERITY}
FROM ({persistence_forecasts_sql(_OBSERVED_DAYS)}) JOIN locations ON id = location_id"""

TRAIN_BASELINE_MODEL = persistence_forecasts_sql("SELECT * FROM daily_aggregates")

MEAN_FORECAST = """
SELECT l.id AS location_id, max(date) + 1 AS target_date, avg(max_aqi) AS mean_max_aqi,
       round_even(avg(max_aqi), 0)::INTEGER AS forecast_aqi, 'mean' AS model_name
FROM locations l
LEFT JOIN daily_aggregates d ON d.location_id = l.id AND NOT d.is_interpolated
GROUP BY l.id"""

BASELINE_BACKTEST = """
WITH measured AS (
    SELECT *, avg(max_aqi) OVER (PARTITION BY location_id ORDER BY date) AS mean_so_far
    FROM daily_aggregates
    WHERE NOT is_interpolated AND max_aqi IS NOT NULL
), errors AS (
    SELECT today.location_id, unnest(['persistence', 'mean']) AS model_name,
           unnest([today.max_aqi::DOUBLE, today.mean_so_far]) - tomorrow.max_aqi AS error
    FROM measured today
    JOIN measured tomorrow
      ON tomorrow.location_id = today.location_id AND tomorrow.date = today.date + 1
)
SELECT location_id, model_name, count(*) AS scored_days, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY location_id, model_name"""
