"""DuckDB SQL equivalents of the plans in :mod:`airledger.plans.readings`."""

from __future__ import annotations

from airledger.plans.feeds_sql import (
    new_readings_sql,
    deduplicate_readings_sql,
    reading_key_match_sql,
)

VALID_READINGS = """
SELECT DISTINCT * FROM incoming_readings
WHERE timestamp_utc IS NOT NULL AND aqi IS NOT NULL
  AND location_id IN (SELECT id FROM locations)"""

ADDED_TYPED_READINGS = new_readings_sql("SELECT * FROM incoming_readings", "ingest_seq")

SEED_LOCATIONS = """
SELECT id, name, latitude, longitude FROM locations
UNION ALL
SELECT id, name, latitude, longitude FROM new_locations
WHERE id IS NOT NULL AND name IS NOT NULL AND id NOT IN (SELECT id FROM locations)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1"""

VALIDATE_READINGS = """
WITH checked AS (
    SELECT DISTINCT *, CASE
        WHEN location_id IS NULL THEN 'missing_location'
        WHEN location_id NOT IN (SELECT id FROM locations) THEN 'unknown_location'
        WHEN timestamp_utc IS NULL THEN 'missing_timestamp'
        WHEN aqi IS NULL THEN 'missing_aqi' END AS reject_reason
    FROM incoming_readings
)
SELECT ingest_seq, location_id, timestamp_utc, pollutant, aqi,
       reject_reason IS NULL AS accepted, reject_reason
FROM checked"""

DEDUP_FIRST_WINS = deduplicate_readings_sql(
    """
    SELECT location_id, timestamp_utc, pollutant, aqi, category, raw_json, ingest_seq,
           count(*) OVER (PARTITION BY location_id, timestamp_utc, pollutant) AS arrivals
    FROM (SELECT DISTINCT * FROM incoming_readings)
    WHERE location_id IS NOT NULL AND timestamp_utc IS NOT NULL AND aqi IS NOT NULL""",
    "ingest_seq",
)

APPEND_NEW_OBSERVATIONS = f"""
SELECT id AS stored_id, location_id, timestamp_utc, pollutant, aqi, category, raw_json
FROM observations
UNION ALL
SELECT NULL, location_id, timestamp_utc, pollutant, aqi, category, raw_json
FROM ({ADDED_TYPED_READINGS})"""

REDELIVERED_OBSERVATIONS = f"""
SELECT o.id, o.location_id, o.timestamp_utc, o.pollutant, o.aqi, count(DISTINCT i.ingest_seq) AS offers
FROM observations o JOIN incoming_readings i ON {reading_key_match_sql("o", "i")} AND i.aqi IS NOT NULL
GROUP BY ALL"""

INGEST_ACCOUNTING = f"""
WITH fates AS (
    SELECT location_id, CASE
        WHEN NOT accepted THEN 'rejected'
        WHEN ingest_seq IN (SELECT ingest_seq FROM ({ADDED_TYPED_READINGS})) THEN 'inserted'
        ELSE 'skipped' END AS fate
    FROM ({VALIDATE_READINGS})
)
SELECT grouping(location_id) = 1 AS is_total, location_id, count(*) AS fetched,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'skipped') AS skipped
FROM fates
GROUP BY ROLLUP (location_id)"""

IGNORED_REVISIONS = f"""
WITH valid AS ({VALID_READINGS}),
kept AS ({
    deduplicate_readings_sql(
        "SELECT * FROM observations UNION ALL BY NAME SELECT * FROM valid",
        "id NULLS LAST, ingest_seq",
    )
})
SELECT k.location_id, k.timestamp_utc, k.pollutant, k.aqi AS kept_aqi,
       arg_max(v.aqi, v.ingest_seq) AS revised_aqi, count(*) AS revisions,
       (k.aqi >= 100) <> (arg_max(v.aqi, v.ingest_seq) >= 100) AS crosses_threshold
FROM kept k JOIN valid v ON {reading_key_match_sql("k", "v")} AND v.aqi <> k.aqi
GROUP BY k.location_id, k.timestamp_utc, k.pollutant, k.aqi"""
