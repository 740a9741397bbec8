"""DuckDB SQL equivalents of the plans in :mod:`airledger.plans.feeds`."""

from __future__ import annotations


def reading_key_match_sql(left: str, right: str) -> str:
    """Build a join condition on the observation key for two table aliases."""
    return f"""{left}.location_id = {right}.location_id
        AND {left}.timestamp_utc = {right}.timestamp_utc
        AND {left}.pollutant IS NOT DISTINCT FROM {right}.pollutant"""


def deduplicate_readings_sql(readings_query: str, order_by: str) -> str:
    """Build a query that keeps the first row per observation key, ordered by ``order_by``."""
    return f"""
    SELECT * FROM ({readings_query})
    QUALIFY row_number() OVER (
        PARTITION BY location_id, timestamp_utc, pollutant ORDER BY {order_by}) = 1"""


def new_readings_sql(readings_query: str, order_by: str) -> str:
    """Build a query for valid, deduplicated readings that are not yet in the observation table."""
    valid_query = f"""
    SELECT * FROM ({readings_query})
    WHERE aqi IS NOT NULL AND timestamp_utc IS NOT NULL
      AND location_id IN (SELECT id FROM locations)"""
    return f"""
    SELECT * FROM ({deduplicate_readings_sql(valid_query, order_by)}) r
    WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE {reading_key_match_sql("o", "r")})"""


def health_category_sql(aqi: str) -> str:
    """Build an expression that maps a measured AQI to its health category."""
    return f"""CASE
        WHEN {aqi} BETWEEN 0 AND 50 THEN 'Good'
        WHEN {aqi} BETWEEN 51 AND 100 THEN 'Moderate'
        WHEN {aqi} BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups'
        WHEN {aqi} BETWEEN 151 AND 200 THEN 'Unhealthy'
        WHEN {aqi} BETWEEN 201 AND 300 THEN 'Very Unhealthy'
        WHEN {aqi} IS NOT NULL THEN 'Hazardous' END"""


def _is_number_sql(field: str) -> str:
    return f"json_type(record, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def _parse_integer_sql(field: str) -> str:
    text_expr = f"(record ->> '$.{field}')"
    return f"""CASE
        WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+')
          OR ({_is_number_sql(field)} AND try_cast({text_expr} AS DOUBLE) % 1 = 0)
        THEN try_cast({text_expr} AS INTEGER) END"""


def _parse_midnight_sql(text_expr: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text_expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         AND NOT starts_with({text_expr}, '0000')
        THEN try_cast({text_expr} AS DATE)::TIMESTAMP END"""


_CURRENT_BODIES = """
SELECT DISTINCT ingest_seq, location_id, fetched_at,
       CASE WHEN json_valid(body) THEN body END AS document
FROM current_responses"""

_CURRENT_RECORDS = f"""
WITH listed AS (
    SELECT *, CASE json_type(document)
                  WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                  ELSE [json(document)] END AS items
    FROM ({_CURRENT_BODIES})
), records AS (
    SELECT ingest_seq, location_id, fetched_at, unnest(items) AS record,
           (generate_subscripts(items, 1) - 1)::INTEGER AS record_index
    FROM listed
), fields AS (
    SELECT *,
           record ->> '$.DateObserved' AS date_observed,
           CASE WHEN {_is_number_sql("HourObserved")}
                  OR regexp_full_match(record ->> '$.HourObserved', '[0-9]+')
                THEN trunc(try_cast(record ->> '$.HourObserved' AS DOUBLE)) END AS hour
    FROM records
    WHERE json_type(record) = 'OBJECT'
)
SELECT ingest_seq, record_index, location_id, fetched_at, date_observed,
       record ->> '$.LocalTimeZone' AS local_time_zone,
       CASE WHEN hour BETWEEN 0 AND 23
            THEN timezone('UTC', {_parse_midnight_sql("rtrim(date_observed, ' ')")} + to_hours(hour::BIGINT))
            END AS timestamp_utc,
       record ->> '$.ParameterName' AS pollutant,
       {_parse_integer_sql("AQI")} AS aqi,
       record ->> '$.Category.Name' AS category,
       record::VARCHAR AS raw_json
FROM fields"""

_READING = "location_id, timestamp_utc, pollutant, aqi, category, raw_json"

CURRENT_READINGS = f"SELECT * FROM ({_CURRENT_RECORDS}) WHERE timestamp_utc IS NOT NULL"


def history_records_sql(responses: str) -> str:
    """Build a query that extracts raw records from the history feed ``responses`` subquery."""
    return f"""
    WITH listed AS (
        SELECT ingest_seq, location_id,
               json_extract(CASE WHEN json_valid(body) THEN body END, '$.Data[*]') AS items
        FROM (SELECT DISTINCT * FROM ({responses}))
    ), records AS (
        SELECT ingest_seq, location_id, unnest(items) AS record,
               (generate_subscripts(items, 1) - 1)::INTEGER AS record_index
        FROM listed
    )
    SELECT ingest_seq, record_index, location_id,
           record ->> '$.date_local' AS date_local,
           record ->> '$.parameter_code' AS parameter_code,
           record ->> '$.parameter' AS parameter,
           record ->> '$.sample_duration_code' AS sample_duration_code,
           {_parse_integer_sql("aqi")} AS aqi,
           record::VARCHAR AS raw_json
    FROM records
    WHERE json_type(record) = 'OBJECT'"""


def history_readings_sql(responses: str) -> str:
    """Build a query for the first daily sample per observation key in the history feed ``responses`` subquery."""
    samples_query = f"""
    SELECT *, timezone('UTC', {_parse_midnight_sql("date_local")}) AS timestamp_utc,
           CASE parameter_code WHEN '88101' THEN 'PM2.5' WHEN '44201' THEN 'O3'
                ELSE parameter END AS pollutant,
           {health_category_sql("aqi")} AS category
    FROM ({history_records_sql(responses)})
    WHERE sample_duration_code = 'X' AND aqi IS NOT NULL AND timestamp_utc IS NOT NULL"""
    return f"SELECT {_READING} FROM ({deduplicate_readings_sql(samples_query, 'ingest_seq, record_index')})"


SCAN_CURRENT_FEED = f"""
SELECT ingest_seq, record_index, location_id, date_observed, local_time_zone,
       pollutant AS parameter_name, category AS category_name, raw_json
FROM ({_CURRENT_RECORDS})"""

SCAN_HISTORY_FEED = history_records_sql("SELECT * FROM history_responses")

NORMALIZE_CURRENT_FEED = (
    f"SELECT ingest_seq, record_index, {_READING} FROM ({CURRENT_READINGS})"
)

NORMALIZE_HISTORY_FEED = history_readings_sql("SELECT * FROM history_responses")

FILTER_POLLUTANTS = f"""
SELECT ingest_seq, record_index, location_id, pollutant, raw_json
FROM ({_CURRENT_RECORDS})
WHERE upper(pollutant) IN ('PM2.5', 'OZONE')"""

POLL_OUTCOMES = f"""
WITH polls AS (
    SELECT location_id, fetched_at, CASE
        WHEN document IS NULL THEN 'failed'
        WHEN json_type(document) = 'ARRAY' AND json_array_length(document) = 0 THEN 'empty'
        WHEN ingest_seq IN (SELECT ingest_seq FROM ({CURRENT_READINGS})) THEN 'usable'
        ELSE 'unusable' END AS outcome
    FROM ({_CURRENT_BODIES})
)
SELECT location_id, count(*) AS polls,
       count(*) FILTER (outcome = 'failed') AS failed_polls,
       count(*) FILTER (outcome = 'empty') AS empty_polls,
       count(*) FILTER (outcome = 'unusable') AS unusable_polls,
       count(*) FILTER (outcome = 'usable') AS usable_polls,
       max(fetched_at) FILTER (outcome = 'usable') AS last_usable_at
FROM polls
GROUP BY location_id"""

INGEST_CURRENT_FEED = f"""
SELECT {_READING} FROM ({new_readings_sql(CURRENT_READINGS, "ingest_seq, record_index")})"""

_BOTH_FEEDS = f"""
SELECT *, 'current' AS source FROM ({NORMALIZE_CURRENT_FEED})
UNION ALL BY NAME
SELECT *, 'history' AS source FROM ({NORMALIZE_HISTORY_FEED})"""

COMBINE_FEEDS = f"""
SELECT {_READING}, source
FROM ({new_readings_sql(_BOTH_FEEDS, "source = 'history', ingest_seq, record_index")})"""
