"""Queries that parse, normalize and ingest raw responses from the hourly and history feeds."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.jobs import ingest
from airledger.operators.keys import deduplicate_deliveries
from airledger.operators.profile import poll_counts
from airledger.operators.readings import deduplicate_readings
from airledger.plans.workspace import create_working_store
from airledger.sources import feeds
from airledger.sources.tables import (
    CURRENT_RESPONSES,
    HISTORY_RESPONSES,
    LOCATIONS,
    OBSERVATIONS,
    READING_COLUMNS,
)

_RECORD_LINEAGE_COLUMNS = ("ingest_seq", "record_index", "location_id")


def scan_current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw hourly feed record, regardless of which fields are present."""
    records = feeds.parse_current_records(
        deduplicate_deliveries(CURRENT_RESPONSES.read_from(spark, data_dir))
    )
    return records.select(
        *_RECORD_LINEAGE_COLUMNS,
        "date_observed",
        "local_time_zone",
        col("pollutant").alias("parameter_name"),
        col("category").alias("category_name"),
        "raw_json",
    )


def scan_history_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw history feed record, without filtering."""
    records = feeds.parse_history_records(
        deduplicate_deliveries(HISTORY_RESPONSES.read_from(spark, data_dir))
    )
    return records.drop("source", "received_at")


def normalize_current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hourly feed records into typed readings, dropping only those without a valid timestamp."""
    readings = feeds.parse_current_readings(
        deduplicate_deliveries(CURRENT_RESPONSES.read_from(spark, data_dir))
    )
    return readings.select("ingest_seq", "record_index", *READING_COLUMNS)


def normalize_history_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history feed's first 24-hour sample for each location, day and pollutant, as a reading."""
    readings = feeds.parse_history_readings(
        HISTORY_RESPONSES.read_from(spark, data_dir)
    )
    return deduplicate_readings(readings).select(*READING_COLUMNS)


def filter_pollutants(
    spark: SparkSession, data_dir: str, allowed: Collection[str] = ("PM2.5", "OZONE")
) -> DataFrame:
    """Filter hourly feed records to the ``allowed`` pollutants (case-insensitive). An empty list allows all."""
    records = feeds.allow_pollutants(
        feeds.parse_current_records(CURRENT_RESPONSES.read_from(spark, data_dir)),
        allowed,
    )
    return deduplicate_deliveries(
        records.select(*_RECORD_LINEAGE_COLUMNS, "pollutant", "raw_json")
    )


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, empty, unusable and usable polls per location."""
    return poll_counts(
        feeds.classify_polls(CURRENT_RESPONSES.read_from(spark, data_dir))
    )


def ingest_current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly feed into the observation table, and return the inserted readings."""
    store = create_working_store(spark, data_dir, LOCATIONS, OBSERVATIONS)
    inserted = ingest.ingest_current_feed(
        store, CURRENT_RESPONSES.read_from(spark, data_dir)
    )
    return inserted.rows.select(*READING_COLUMNS)


def combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into the observation table, and return the inserted readings with their source."""
    store = create_working_store(spark, data_dir, LOCATIONS, OBSERVATIONS)
    inserted = ingest.ingest_both_feeds(
        store,
        CURRENT_RESPONSES.read_from(spark, data_dir),
        HISTORY_RESPONSES.read_from(spark, data_dir),
    )
    return inserted.rows.select(*READING_COLUMNS, "source")
