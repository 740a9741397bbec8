"""DuckDB reference queries for :mod:`airledger.plans.coverage`."""

from __future__ import annotations

from airledger.plans.daily_sql import (
    DAY_METRICS,
    upsert_daily_sql,
    daily_rollup_sql,
    replaced_row_type_sql,
    append_readings_sql,
)
from airledger.plans.feeds_sql import new_readings_sql, history_readings_sql
from airledger.plans.workspace import CALENDAR

_DATES = f"""unnest(generate_series(
    DATE '{CALENDAR.first}', DATE '{CALENDAR.last}', INTERVAL 1 DAY))::DATE"""


def _interpolated_daily_sql(daily_query: str) -> str:
    return f"""
    WITH stored AS ({daily_query}),
    pairs AS (
        SELECT *, lead(date) OVER w - date AS span, lead(max_aqi) OVER w AS next_max,
               lead(mean_aqi) OVER w AS next_mean, lead(min_aqi) OVER w AS next_min
        FROM stored
        WHERE NOT is_interpolated
        WINDOW w AS (PARTITION BY location_id ORDER BY date)
    ),
    steps AS (SELECT *, unnest(range(1, span))::INTEGER AS step FROM pairs WHERE span <= 8),
    estimates (location_id, date, max_aqi, mean_aqi, min_aqi) AS (
        SELECT location_id, date + step,
               round_even(max_aqi + (next_max::DOUBLE - max_aqi) * (step / span), 0)::INTEGER,
               mean_aqi + (next_mean - mean_aqi) * (step / span),
               round_even(min_aqi + (next_min::DOUBLE - min_aqi) * (step / span), 0)::INTEGER
        FROM steps
    )
    SELECT {DAY_METRICS}, is_interpolated FROM stored
    UNION ALL
    SELECT {DAY_METRICS}, true FROM estimates ANTI JOIN stored USING (location_id, date)"""


def _missing_day_count_sql(daily_table: str) -> str:
    return f"""(
        SELECT ({len(CALENDAR)} - count(*))::INTEGER FROM {daily_table} d
        WHERE d.location_id = l.id
          AND d.date BETWEEN DATE '{CALENDAR.first}' AND DATE '{CALENDAR.last}')"""


PRESENCE_FLAGS = f"""
SELECT location_id, name, date, (d.id IS NOT NULL)::INTEGER AS has_data
FROM (SELECT id AS location_id, name, {_DATES} AS date FROM locations)
LEFT JOIN daily_aggregates d USING (location_id, date)"""

MISSING_DATES = (
    f"SELECT location_id, name, date FROM ({PRESENCE_FLAGS}) WHERE has_data = 0"
)

MISSING_DAYS_PER_LOCATION = f"""
SELECT name, count(*) AS missing_days FROM ({MISSING_DATES})
GROUP BY name
ORDER BY missing_days DESC, name"""

PRESENCE_MATRIX = f"""
SELECT location_id, name, list(has_data ORDER BY date) AS has_data,
       sum(has_data)::INTEGER AS days_present
FROM ({PRESENCE_FLAGS})
GROUP BY location_id, name"""

PRESENCE_BY_NAME = f"""
WITH by_name AS (SELECT name, date, max(has_data) AS flag FROM ({PRESENCE_FLAGS}) GROUP BY name, date)
SELECT date, coalesce(list(flag ORDER BY name) FILTER (name IS NOT NULL), []) AS has_data,
       count(*) FILTER (flag = 1) AS names_present
FROM (SELECT DATE '2025-12-10' + range::INTEGER AS date FROM range(158)) LEFT JOIN by_name USING (date)
GROUP BY date"""

PRESENCE_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY name, date, location_id)::INTEGER AS row_no, *
FROM ({PRESENCE_FLAGS})
ORDER BY row_no
LIMIT 10"""

COVERAGE_BY_DATE = f"""
WITH known AS (SELECT * FROM daily_aggregates WHERE location_id IN (SELECT id FROM locations))
SELECT date,
       count(*) FILTER (NOT is_interpolated) AS real_locations,
       count(*) FILTER (is_interpolated) AS estimated_locations,
       (SELECT count(*) FROM locations) - count(known.id) AS missing_locations,
       count(known.id) / (SELECT nullif(count(*), 0) FROM locations) AS coverage
FROM (SELECT {_DATES} AS date) LEFT JOIN known USING (date)
GROUP BY date"""

BACKFILL_WORKLIST = f"""
WITH codes AS (
    SELECT DISTINCT location_id, if(pollutant = 'O3', '44201', '88101') AS param_code
    FROM observations
    WHERE pollutant IN ('PM2.5', 'O3')
)
SELECT location_id, date AS request_date, param_code, state, county,
       strftime(date, '%Y%m%d') AS compact_date
FROM ({MISSING_DATES}) JOIN counties USING (location_id) JOIN codes USING (location_id)"""

_BACKFILL_RESPONSES = f"""
SELECT * FROM history_responses
SEMI JOIN ({BACKFILL_WORKLIST}) USING (location_id, request_date, param_code)"""

BACKFILL_HISTORY = replaced_row_type_sql(
    f"""
    WITH samples AS MATERIALIZED ({history_readings_sql(_BACKFILL_RESPONSES)}),
    added AS ({new_readings_sql("SELECT * FROM samples", "aqi")})
    SELECT location_id, date, day.max_aqi, day.mean_aqi, day.min_aqi,
           coalesce(gained.readings, 0) AS inserted,
           offered.readings - coalesce(gained.readings, 0) AS skipped
    FROM ({daily_rollup_sql(append_readings_sql("SELECT * FROM added"))}) day
    JOIN ({daily_rollup_sql("SELECT * FROM samples")}) offered USING (location_id, date)
    LEFT JOIN ({daily_rollup_sql("SELECT * FROM added")}) gained USING (location_id, date)"""
)

GAP_SPANS = """
WITH gaps AS (
    SELECT location_id, date + 1 AS gap_start,
           lead(date) OVER (PARTITION BY location_id ORDER BY date) - 1 AS gap_end
    FROM daily_aggregates
    WHERE NOT is_interpolated
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS gap_days, gap_end - gap_start < 7 AS fillable,
       (SELECT count(*)::INTEGER FROM daily_aggregates d
        WHERE d.location_id = gaps.location_id
          AND d.date BETWEEN gap_start AND gap_end) AS estimated_days
FROM gaps
WHERE gap_end >= gap_start"""

BACKFILL_INTERPOLATION = _interpolated_daily_sql("SELECT * FROM daily_aggregates")

APPEND_INTERPOLATED = f"SELECT * FROM ({BACKFILL_INTERPOLATION}) ANTI JOIN daily_aggregates USING (location_id, date)"

REPROCESS_HISTORY = f"""
WITH held AS (
    SELECT * FROM daily_aggregates QUALIFY id = max(id) OVER (PARTITION BY location_id, date)
), computed AS ({daily_rollup_sql("SELECT * FROM observations")}
), real_days AS MATERIALIZED (
    SELECT {DAY_METRICS}, false AS is_interpolated, 'readings' AS origin FROM computed
    UNION ALL
    SELECT {DAY_METRICS}, false, 'kept' FROM held ANTI JOIN computed USING (location_id, date) WHERE NOT is_interpolated
)
SELECT day.*, coalesce(origin, 'estimate') AS origin,
       CASE held.is_interpolated WHEN true THEN 'estimate' WHEN false THEN 'real' ELSE 'nothing' END AS replaced
FROM ({_interpolated_daily_sql("SELECT * FROM real_days")}) day
LEFT JOIN real_days USING (location_id, date) LEFT JOIN held USING (location_id, date)"""

INTERPOLATION_REPORT = """
SELECT grouping(l.id) = 1 AS is_total, l.id AS location_id, l.name,
       count(*) FILTER (NOT is_interpolated) AS real_rows,
       count(*) FILTER (is_interpolated) AS estimated_rows,
       CASE WHEN NOT is_total THEN real_rows < 2 END AS too_few
FROM locations l LEFT JOIN daily_aggregates d ON d.location_id = l.id
GROUP BY GROUPING SETS ((l.id, l.name), ())"""

INTERPOLATION_BACKTEST = """
WITH series AS (
    SELECT location_id, date, max(max_aqi)::DOUBLE AS aqi FROM daily_aggregates
    WHERE NOT is_interpolated AND max_aqi IS NOT NULL GROUP BY ALL
), trials AS (
    SELECT (b.date - a.date - 1)::INTEGER AS gap_days, known.aqi AS actual,
           round_even(a.aqi + (b.aqi - a.aqi) * ((known.date - a.date) / (b.date - a.date)), 0) AS estimate
    FROM series a
    JOIN series b ON b.location_id = a.location_id AND b.date - a.date BETWEEN 2 AND 8
    JOIN series known ON known.location_id = a.location_id AND known.date > a.date AND known.date < b.date
)
SELECT gap_days, count(*) AS trials, avg(abs(estimate - actual)) AS mae,
       count(*) FILTER (actual >= 100) AS breaches,
       count(*) FILTER (actual >= 100 AND estimate < 100) AS missed_breaches,
       count(*) FILTER (actual < 100 AND estimate >= 100) AS false_breaches
FROM trials GROUP BY gap_days"""

OUTDATED_ESTIMATES = """
WITH measured AS (SELECT * FROM daily_aggregates WHERE NOT is_interpolated)
SELECT e.location_id, e.date, a.date AS before_date, b.date AS after_date, e.max_aqi AS stored_max,
       CASE WHEN b.date - a.date <= 8 THEN round_even(
           a.max_aqi + (b.max_aqi::DOUBLE - a.max_aqi) * ((e.date - a.date) / (b.date - a.date)), 0
       )::INTEGER END AS expected_max
FROM (SELECT * FROM daily_aggregates WHERE is_interpolated) e
ASOF LEFT JOIN measured a ON a.location_id = e.location_id AND a.date < e.date
ASOF LEFT JOIN measured b ON b.location_id = e.location_id AND b.date > e.date
WHERE (stored_max = expected_max) IS NOT TRUE"""

REPAIR_AND_VERIFY_COVERAGE = f"""
WITH with_history AS MATERIALIZED ({upsert_daily_sql(BACKFILL_HISTORY)}),
with_estimates AS ({_interpolated_daily_sql("SELECT * FROM with_history")})
SELECT l.id AS location_id, l.name,
       {_missing_day_count_sql("daily_aggregates")} AS missing_before,
       {_missing_day_count_sql("with_history")} AS missing_after_history,
       {_missing_day_count_sql("with_estimates")} AS missing_after_interpolation
FROM locations l"""
