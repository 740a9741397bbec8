"""Queries that detect and backfill missing days in the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import backfill, reports
from airledger.operators import coverage, gaps
from airledger.operators.calendar import DayRange
from airledger.plans.workspace import CALENDAR, create_working_store
from airledger.sources.tables import (
    COUNTIES,
    DAILY,
    DAY_COLUMNS,
    DAY_METRICS,
    HISTORY_RESPONSES,
    LOCATIONS,
    OBSERVATIONS,
)


def missing_dates(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Return every location and calendar date that has no daily row."""
    return coverage.missing_dates(*_read_locations_and_daily(spark, data_dir), calendar)


def missing_days_per_location(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Rank location names by their number of missing days."""
    return coverage.count_missing_days_by_name(
        *_read_locations_and_daily(spark, data_dir), calendar
    )


def presence_matrix(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Return the location-by-date presence matrix for the coverage heat map, with one row per location."""
    return coverage.presence_matrix(
        *_read_locations_and_daily(spark, data_dir), calendar
    )


def presence_flags(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Return the presence matrix in long format: one row per location and date, flagged 0 or 1."""
    return coverage.build_presence_flags(
        *_read_locations_and_daily(spark, data_dir), calendar
    )


def presence_by_name(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Return one row per date with a presence flag per location name. The names are published alongside it."""
    return reports.publish_presence(
        create_working_store(spark, data_dir, LOCATIONS, DAILY), calendar
    )


def presence_preview(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Return the first ten rows of the long-format presence table, ordered by name and date."""
    return coverage.presence_preview(
        *_read_locations_and_daily(spark, data_dir), calendar
    )


def coverage_by_date(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Return the fraction of locations covered on each date, which reveals widespread outages."""
    return coverage.coverage_by_date(
        *_read_locations_and_daily(spark, data_dir), calendar
    )


def backfill_worklist(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Return the history feed requests needed to backfill the missing days."""
    locations, daily = _read_locations_and_daily(spark, data_dir)
    counties = COUNTIES.read_from(spark, data_dir)
    observations = OBSERVATIONS.read_from(spark, data_dir)
    return coverage.build_backfill_worklist(
        locations, counties, observations, daily, calendar
    )


def backfill_history(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Backfill missing days from history feed responses, and return the recomputed days."""
    store = create_working_store(spark, data_dir, LOCATIONS, OBSERVATIONS, DAILY)
    recomputed_days = backfill.backfill_history(
        store, *_read_responses_and_counties(spark, data_dir), calendar
    )
    return recomputed_days.select(*DAY_METRICS, "inserted", "skipped", "replaced")


def gap_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap between observed days, and whether it is short enough to interpolate."""
    return gaps.gap_spans(DAILY.read_from(spark, data_dir))


def backfill_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps by linear interpolation, flag the new rows, and return the full daily table."""
    store = create_working_store(spark, data_dir, DAILY)
    backfill.backfill_estimates(store)
    return store.read(DAILY).select(*DAY_COLUMNS)


def append_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps, and return the rows written to the daily table. Only new interpolated rows are written."""
    return backfill.backfill_estimates(
        create_working_store(spark, data_dir, DAILY)
    ).rows.select(*DAY_COLUMNS)


def reprocess_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the full daily table from the readings, recompute or delete every interpolated row, and return it."""
    daily = backfill.reprocess_history(
        create_working_store(spark, data_dir, OBSERVATIONS, DAILY)
    )
    return daily.select(*DAY_COLUMNS, "origin", "replaced")


def interpolation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed and interpolated days, per location and in total."""
    return gaps.interpolation_report(*_read_locations_and_daily(spark, data_dir))


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure linear interpolation error against observed values for each fillable gap length."""
    return gaps.backtest_interpolation(DAILY.read_from(spark, data_dir))


def outdated_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored interpolated rows that are no longer consistent with the surrounding observed days."""
    return gaps.outdated_estimates(DAILY.read_from(spark, data_dir))


def repair_and_verify_coverage(
    spark: SparkSession, data_dir: str, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Backfill gaps from the history feed and then by interpolation, counting missing days at each step."""
    store = create_working_store(spark, data_dir, LOCATIONS, OBSERVATIONS, DAILY)
    return backfill.repair_coverage(
        store, *_read_responses_and_counties(spark, data_dir), calendar
    )


def _read_locations_and_daily(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return LOCATIONS.read_from(spark, data_dir), DAILY.read_from(spark, data_dir)


def _read_responses_and_counties(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return HISTORY_RESPONSES.read_from(spark, data_dir), COUNTIES.read_from(
        spark, data_dir
    )
