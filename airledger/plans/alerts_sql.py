"""DuckDB reference queries for :mod:`airledger.plans.alerts`."""

from __future__ import annotations

# Valid random forest forecasts. Consecutive breaches share a ``quiet_so_far`` value (gaps and islands).
_FORECASTS = """
SELECT f.*, l.name, forecast_aqi >= 100 AS in_alert,
       lag(forecast_aqi >= 100) OVER w AS previous,
       lead(run_at) OVER w AS next_run_at,
       count(*) FILTER (forecast_aqi < 100) OVER w AS quiet_so_far
FROM (SELECT DISTINCT * FROM incoming_forecasts) f
JOIN locations l ON l.id = f.location_id
WHERE model_name = 'random_forest_v1' AND forecast_aqi IS NOT NULL
WINDOW w AS (PARTITION BY location_id ORDER BY ingest_seq)"""

TRANSITIONS = f"""
SELECT f.*, coalesce(f.previous, s.in_alert, false) AS was_in_alert,
       CASE WHEN f.in_alert <> was_in_alert THEN if(f.in_alert, 'alert', 'all_clear') END AS event,
       CASE WHEN f.in_alert THEN coalesce(
           CASE WHEN quiet_so_far = 0 THEN s.alert_started_at END,
           first(run_at) OVER (
               PARTITION BY location_id, quiet_so_far, f.in_alert ORDER BY ingest_seq)
       ) END AS alert_started_at
FROM ({_FORECASTS}) f LEFT JOIN alert_state s USING (location_id)"""

FORECAST_SUMMARY = f"""
SELECT run_at, count(*) AS forecast_count, count(*) FILTER (in_alert) AS breaches,
       bool_or(in_alert) AS any_breach, max(forecast_aqi) AS max_forecast_aqi
FROM ({_FORECASTS})
GROUP BY run_at"""

ALERT_TRANSITIONS = f"""
SELECT ingest_seq, location_id, run_at, forecast_aqi, was_in_alert, in_alert, event,
       alert_started_at
FROM ({TRANSITIONS})"""

ALERT_EPISODES = f"""
SELECT min(ingest_seq) AS first_seq, location_id, arg_min(run_at, ingest_seq) AS started_at,
       last(next_run_at ORDER BY ingest_seq) AS cleared_at, count(*) AS forecast_count,
       max(forecast_aqi) AS peak_aqi
FROM ({_FORECASTS})
WHERE in_alert
GROUP BY location_id, quiet_so_far"""

UPSERT_ALERT_STATE = f"""
WITH final AS (
    SELECT location_id, in_alert, alert_started_at, forecast_aqi AS last_forecast_aqi
    FROM ({TRANSITIONS})
    WHERE next_run_at IS NULL
)
SELECT * FROM final
UNION ALL BY NAME
SELECT * FROM alert_state ANTI JOIN final USING (location_id)"""

NOTIFICATION_OUTBOX = rf"""
SELECT ingest_seq, location_id, run_at, event,
       if(in_alert, printf('⚠️ AQI Alert: %s forecast %d', name, forecast_aqi),
                    printf('✅ AQI All-Clear: %s', name)) AS subject,
       printf(
           if(in_alert,
              E'Air quality alert for %s.\n\nForecast AQI: %d\nTarget date: %s\nThreshold: 100\n',
              E'Air quality has returned to acceptable levels for %s.\n\n'
                  || E'Forecast AQI: %d\nTarget date: %s\nNow below threshold of 100.\n'),
           name, forecast_aqi, target_date::VARCHAR) AS body
FROM ({TRANSITIONS})
WHERE event IS NOT NULL"""

ALERT_EVENT_LOG = f"""
WITH transitions AS ({TRANSITIONS}),
entries (run_at, kind, ingest_seq, location_id, forecast_aqi, message) AS (
    SELECT run_at, 'breach', ingest_seq, location_id, forecast_aqi,
           concat(name, ' is expected to reach AQI ', forecast_aqi, ' on ', target_date)
    FROM transitions WHERE in_alert
    UNION ALL
    SELECT run_at, event, ingest_seq, location_id, forecast_aqi,
           concat(name, if(in_alert, ' went into', ' came out of'), ' alert at AQI ', forecast_aqi)
    FROM transitions WHERE event IS NOT NULL
    UNION ALL
    SELECT run_at, 'summary', NULL, NULL, max(forecast_aqi),
           concat('All forecasts are below 100; the highest is ', max(forecast_aqi))
    FROM transitions GROUP BY run_at HAVING NOT bool_or(in_alert)
)
SELECT run_at, kind, ingest_seq, location_id, forecast_aqi,
       strftime(timezone('UTC', run_at), '%Y-%m-%dT%H:%M:%S') AS stamp, message
FROM entries"""

ALERT_BACKTEST = """
WITH days AS (
    SELECT location_id, date, max_aqi >= 100 AS breach,
           lag(max_aqi >= 100, 1, false) OVER w AS previous,
           count(*) FILTER (max_aqi < 100) OVER w AS quiet_so_far
    FROM daily_aggregates
    WHERE NOT is_interpolated AND max_aqi IS NOT NULL
    WINDOW w AS (PARTITION BY location_id ORDER BY date)
), streaks AS (
    SELECT *, count(*) FILTER (breach) OVER (PARTITION BY location_id, quiet_so_far) AS streak
    FROM days
)
SELECT location_id, count(*) AS forecast_count, count(*) FILTER (breach) AS breaches,
       count(*) FILTER (breach AND NOT previous) AS alerts,
       count(*) FILTER (previous AND NOT breach) AS all_clears,
       max(streak) AS longest_alert, arg_max(breach, date) AS in_alert
FROM streaks
GROUP BY location_id"""
