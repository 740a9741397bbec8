"""Plans for loading locations and typed readings and auditing rejected or skipped records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.jobs import ingest, setup
from airledger.operators import readings
from airledger.operators.keys import READING_KEY
from airledger.operators.locations import filter_known_locations
from airledger.plans.workspace import create_working_store
from airledger.session import checkpoint_df
from airledger.sources.feeds import normalize_typed_readings
from airledger.sources.tables import (
    INCOMING_READINGS,
    LOCATIONS,
    NEW_LOCATIONS,
    OBSERVATIONS,
    READING_COLUMNS,
    REJECTED_READINGS,
)


def seed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store, insert new locations without duplicates and return the location table."""
    store = create_working_store(spark, data_dir)
    setup.create_tables(store, data_dir)
    setup.seed_locations(store, NEW_LOCATIONS.read_from(spark, data_dir))
    return store.read(LOCATIONS)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming readings as accepted or quarantined, and return each with its validation result."""
    store = create_working_store(spark, data_dir, LOCATIONS)
    valid_readings = ingest.screen_readings(
        store, INCOMING_READINGS.read_from(spark, data_dir)
    )
    return valid_readings.unionByName(
        store.read(REJECTED_READINGS), allowMissingColumns=True
    ).select(
        "ingest_seq",
        "location_id",
        "timestamp_utc",
        "pollutant",
        "aqi",
        col("reject_reason").isNull().alias("accepted"),
        "reject_reason",
    )


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming readings by location, timestamp and pollutant, keeping the first and counting arrivals."""
    return readings.deduplicate_with_arrival_counts(
        INCOMING_READINGS.read_from(spark, data_dir)
    )


def append_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming readings (first write wins) and return the full observation table."""
    store = create_working_store(spark, data_dir, LOCATIONS, OBSERVATIONS)
    ingest.load_readings(
        store, normalize_typed_readings(INCOMING_READINGS.read_from(spark, data_dir))
    )
    return store.read(OBSERVATIONS).select(
        col("id").alias("stored_id"), *READING_COLUMNS
    )


def redelivered_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings whose key appears in the incoming batch, with the redelivery count in ``offers``.

    Although the batch spans months, only observations that pass the Bloom filter are shuffled.
    """
    incoming = INCOMING_READINGS.read_from(spark, data_dir)
    observations = OBSERVATIONS.read_from(spark, data_dir)
    return readings.find_redelivered_readings(observations, incoming).select(
        "id", *READING_KEY, "aqi", "offers"
    )


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming readings a load would reject, insert and skip, per location and in total."""
    incoming = normalize_typed_readings(INCOMING_READINGS.read_from(spark, data_dir))
    validated = readings.with_reject_reason(
        incoming, LOCATIONS.read_from(spark, data_dir)
    )
    validated = checkpoint_df(
        validated.select(*readings.ARRIVAL_ORDER, *READING_KEY, "reject_reason")
    )
    new_keys = readings.find_new_keys(
        readings.accepted(validated), OBSERVATIONS.read_from(spark, data_dir)
    )
    return readings.summarize_ingestion(validated, new_keys)


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose later revisions are discarded because the first write wins."""
    incoming = INCOMING_READINGS.read_from(spark, data_dir)
    observations = OBSERVATIONS.read_from(spark, data_dir)
    return filter_known_locations(
        readings.ignored_revisions(incoming, observations),
        LOCATIONS.read_from(spark, data_dir),
    )
