"""Queries that build, repair and validate the daily table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.jobs import rollup, setup
from airledger.operators import daily
from airledger.plans.workspace import RUN_AT, create_working_store
from airledger.sources.feeds import normalize_typed_readings
from airledger.sources.tables import (
    DAILY,
    DAILY_LEGACY,
    DAY_COLUMNS,
    DAY_METRICS,
    INCOMING_READINGS,
    LOCATIONS,
    OBSERVATIONS,
    READING_COLUMNS,
)


def recent_observations(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Partition readings by day, and return those in the lookback window, filtering only on the partition column."""
    store = create_working_store(spark, data_dir, OBSERVATIONS)
    store.lay_out(OBSERVATIONS)
    recent = store.by_day(OBSERVATIONS).filter(
        col("day") >= daily.lookback_start(run_at).date()
    )
    return recent.select("id", "day", *READING_COLUMNS)


def refresh_daily_aggregates(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert aggregates of the last two days of readings into the daily table, and return the full table."""
    store = create_working_store(spark, data_dir, OBSERVATIONS, DAILY)
    rollup.refresh_recent_daily_rollup(store, run_at)
    return store.read(DAILY).select(*DAY_COLUMNS)


def rebuild_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table from scratch using all stored readings, and return it."""
    store = create_working_store(spark, data_dir, OBSERVATIONS)
    return rollup.rebuild_daily_rollup(store).rows.select(*DAY_METRICS, "readings")


def late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming readings regardless of lateness, and return the recomputed days."""
    store = create_working_store(spark, data_dir, LOCATIONS, OBSERVATIONS, DAILY)
    recomputed_days = rollup.load_and_repair(
        store, normalize_typed_readings(INCOMING_READINGS.read_from(spark, data_dir))
    )
    return recomputed_days.select(*DAY_METRICS, "inserted", "replaced")


def add_interpolation_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy daily rows that predate ``is_interpolated``, and return the full daily table."""
    store = create_working_store(spark, data_dir, DAILY)
    setup.migrate_legacy_days(store, DAILY_LEGACY.read_from(spark, data_dir))
    return store.read(DAILY).select(*DAY_COLUMNS)


def reconcile_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose stored maximum is missing, interpolated, or inconsistent with the stored readings."""
    return daily.reconcile(
        OBSERVATIONS.read_from(spark, data_dir), DAILY.read_from(spark, data_dir)
    )


def category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each health category, per location and month."""
    return daily.category_days(DAILY.read_from(spark, data_dir))


def staleness_check(
    spark: SparkSession, data_dir: str, today: date = RUN_AT.date()
) -> DataFrame:
    """Check whether the latest observed daily row across all locations is too stale to forecast from."""
    return daily.check_staleness(
        daily.real_rows(DAILY.read_from(spark, data_dir)), today
    )


def stale_locations(
    spark: SparkSession, data_dir: str, today: date = RUN_AT.date()
) -> DataFrame:
    """Return the locations whose forecasts would use stale data, which the global staleness check can miss."""
    return daily.stale_locations(
        DAILY.read_from(spark, data_dir), LOCATIONS.read_from(spark, data_dir), today
    )
