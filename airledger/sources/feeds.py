"""Parse raw responses from the two JSON feeds into records and typed readings.

The hourly feed returns an array of records or a single record; the history feed nests its
records in the ``Data`` array. A body with invalid JSON yields no records, and a malformed record
never affects other records. Field names are case-sensitive.

Readings from all sources share one schema: the lineage columns ``source``, ``ingest_seq`` and
``record_index``, the arrival time ``received_at``, and then the observation columns.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    get,
    lit,
    posexplode,
    rtrim,
    sequence,
    upper,
    when,
)

from airledger.functions.aqi import health_category, pollutant_of_code
from airledger.functions.json_values import (
    as_integer,
    as_truncated_integer,
    with_parsed_json,
)
from airledger.functions.times import parse_day, utc_instant

CURRENT = "current"
HISTORY = "history"
TYPED = "typed"

# Read schemas for each feed's records. Numeric fields may arrive as strings, so they are read as
# variants until validated.
_CURRENT_RECORD = """struct<
    DateObserved: string, HourObserved: variant, LocalTimeZone: string,
    ParameterName: string, AQI: variant, Category: struct<Name: string>>"""
_HISTORY_RECORD = """struct<
    date_local: string, parameter_code: string, parameter: string,
    sample_duration_code: string, aqi: variant>"""

# The history feed's duration code for a 24-hour sample.
DAILY_SAMPLE = "X"

_LINEAGE_COLUMNS = (
    "source",
    "ingest_seq",
    "record_index",
    "received_at",
    "location_id",
)


def parse_current_records(responses: DataFrame) -> DataFrame:
    """Parse the hourly feed into one row per record. All extracted fields are nullable."""
    record = col("record")
    return _explode_records(
        responses, CURRENT, "$", _CURRENT_RECORD, _coerce_to_array
    ).select(
        *_LINEAGE_COLUMNS,
        record["DateObserved"].alias("date_observed"),
        record["LocalTimeZone"].alias("local_time_zone"),
        _parse_observation_time(record).alias("timestamp_utc"),
        record["ParameterName"].alias("pollutant"),
        as_integer(record["AQI"]).alias("aqi"),
        record["Category"]["Name"].alias("category"),
        "raw_json",
    )


def parse_history_records(responses: DataFrame) -> DataFrame:
    """Parse the history feed into one row per record. All extracted fields are nullable."""
    records = _explode_records(
        responses, HISTORY, "$.Data", _HISTORY_RECORD, _try_cast_array
    )
    return records.select(*_LINEAGE_COLUMNS, "record.*", "raw_json").withColumn(
        "aqi", as_integer(col("aqi"))
    )


def allow_pollutants(df: DataFrame, allowlist: Collection[str] | None) -> DataFrame:
    """Filter rows by a case-insensitive pollutant allowlist. Keep all rows if it is empty or None."""
    if not allowlist:
        return df
    return df.filter(upper("pollutant").isin([name.upper() for name in allowlist]))


def parse_current_readings(
    responses: DataFrame, pollutants: Collection[str] | None = None
) -> DataFrame:
    """Parse the hourly feed into readings, dropping records without a valid timestamp. The AQI may be null."""
    records = allow_pollutants(parse_current_records(responses), pollutants)
    return records.dropna(subset=["timestamp_utc"]).drop(
        "date_observed", "local_time_zone"
    )


def parse_history_readings(responses: DataFrame) -> DataFrame:
    """Parse the history feed's 24-hour samples that have a date and an AQI into readings at UTC midnight."""
    samples = parse_history_records(responses).filter(
        col("sample_duration_code") == DAILY_SAMPLE
    )
    readings = samples.select(
        *_LINEAGE_COLUMNS,
        utc_instant(parse_day(col("date_local"))).alias("timestamp_utc"),
        coalesce(pollutant_of_code(col("parameter_code")), "parameter").alias(
            "pollutant"
        ),
        "aqi",
        health_category(col("aqi")).alias("category"),
        "raw_json",
    )
    return readings.dropna(subset=["timestamp_utc", "aqi"])


def normalize_typed_readings(readings: DataFrame) -> DataFrame:
    """Add ``source`` and ``record_index`` to already typed readings, which arrive one per message."""
    return readings.withColumns({"source": lit(TYPED), "record_index": lit(0)})


def classify_polls(responses: DataFrame) -> DataFrame:
    """Classify each hourly response, replacing its body with an ``outcome`` column.

    The outcome is 'failed' for missing or invalid JSON, 'empty' for an empty array, 'usable' if any
    record has a valid timestamp, and 'unusable' otherwise.
    """
    document = col("document")
    records = _coerce_to_array(document, _CURRENT_RECORD)
    outcome = (
        when(document.isNull(), "failed")
        .when(
            exists(records, lambda record: _parse_observation_time(record).isNotNull()),
            "usable",
        )
        .when(array_size(records) == 0, "empty")
        .otherwise("unusable")
    )
    return (
        with_parsed_json(responses, "body", "document")
        .withColumn("outcome", outcome)
        .drop("body", "document")
    )


def _parse_observation_time(record: Column) -> Column:
    """Parse a record's date and hour into a timestamp. The feed's local time is stored as if it were UTC."""
    valid_hours = sequence(lit(0), lit(23))
    hour = get(valid_hours, as_truncated_integer(record["HourObserved"]))
    return utc_instant(parse_day(rtrim(record["DateObserved"])), hour)


def _try_cast_array(document: Column, element_type: str) -> Column:
    return document.try_cast(f"array<{element_type}>")


def _coerce_to_array(document: Column, element_type: str) -> Column:
    return coalesce(
        _try_cast_array(document, element_type), array(document.try_cast(element_type))
    )


def _explode_records(
    responses: DataFrame,
    source: str,
    json_path: str,
    record_schema: str,
    to_array: Callable[[Column, str], Column],
) -> DataFrame:
    """Explode the objects at ``json_path`` in each body into rows with a ``record`` struct and ``raw_json``.

    Casting all of a body's records at once is several times cheaper than extracting each field.
    Only JSON objects can be cast to a struct, so other elements become null and are dropped.
    """
    document = col("document")
    structs = to_array(document, record_schema)
    json_strings = to_array(document, "string")
    pairs = arrays_zip(structs.alias("record"), json_strings.alias("raw_json"))
    exploded = with_parsed_json(responses, "body", "document", json_path).select(
        lit(source).alias("source"),
        "ingest_seq",
        col("fetched_at").alias("received_at"),
        "location_id",
        posexplode(pairs).alias("record_index", "pair"),
    )
    return exploded.select(*_LINEAGE_COLUMNS, "pair.*").filter(
        col("record").isNotNull()
    )
