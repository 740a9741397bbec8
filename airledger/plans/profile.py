"""Plans for profiling stored data and checking source data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from airledger.jobs import setup
from airledger.operators import profile
from airledger.plans.workspace import create_working_store
from airledger.session import repartition_across_cores
from airledger.sources.tables import DAILY, INCOMING_READINGS, LOCATIONS, OBSERVATIONS


def inspect_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and time ranges for the main tables."""
    tables = (LOCATIONS, OBSERVATIONS, DAILY)
    return profile.store_overview(
        *(table.read_from(spark, data_dir) for table in tables)
    )


def import_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the tables into a new store by day, and audit the copy for duplicate keys and orphaned rows."""
    return setup.import_store(create_working_store(spark, data_dir), data_dir)


def leading_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pollutants drive the daily maximum AQI and threshold breaches, per location and month."""
    return profile.leading_pollutants(OBSERVATIONS.read_from(spark, data_dir))


def observations_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per location name, in descending order, to check for data skew."""
    counts = profile.observation_counts(
        *_read_observations_and_locations(spark, data_dir)
    )
    return counts.orderBy(desc("observation_count"), "name")


def observations_per_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per location name and pollutant."""
    return profile.observation_counts(
        *_read_observations_and_locations(spark, data_dir), "pollutant"
    )


def location_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct location and reported pollutant."""
    return profile.location_pollutants(
        *_read_observations_and_locations(spark, data_dir)
    )


def location_param_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's pollutants and their history feed parameter codes as arrays."""
    return profile.location_param_codes(
        *_read_observations_and_locations(spark, data_dir)
    )


def aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate AQI percentiles per location and pollutant."""
    return profile.aqi_percentiles(OBSERVATIONS.read_from(spark, data_dir))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles to check whether the two-day lookback covers late-arriving readings."""
    return profile.arrival_delays(INCOMING_READINGS.read_from(spark, data_dir))


def coverage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reporting locations and location-hours per day and per month."""
    return profile.coverage_estimate(OBSERVATIONS.read_from(spark, data_dir))


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source-reported categories with those derived from the AQI values."""
    return profile.category_audit(OBSERVATIONS.read_from(spark, data_dir))


def recover_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's true UTC timestamp, since the hourly feed's local time is stored unconverted."""
    return profile.true_utc_times(
        repartition_across_cores(OBSERVATIONS.read_from(spark, data_dir))
    )


def _read_observations_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return OBSERVATIONS.read_from(spark, data_dir), LOCATIONS.read_from(spark, data_dir)
