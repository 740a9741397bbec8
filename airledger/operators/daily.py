"""Daily aggregates: one row per location and UTC day, either real (measured) or estimated."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lit,
    max_by,
    try_multiply,
    when,
)

from airledger.functions.aqi import health_category
from airledger.functions.times import as_utc, month_start, utc_date
from airledger.operators.keys import DAY_KEY, join_on_key, semi_join
from airledger.operators.locations import select_location_names

# How far back a scheduled run re-aggregates readings.
LOOKBACK = timedelta(days=2)

# If the latest real day is older than this, the data is too stale to forecast from.
STALE_AFTER_HOURS = 48


def real_rows(daily: DataFrame) -> DataFrame:
    """Return the measured (non-interpolated) daily rows."""
    return daily.filter(~col("is_interpolated"))


def estimated_rows(daily: DataFrame) -> DataFrame:
    """Return the interpolated daily rows."""
    return daily.filter(col("is_interpolated"))


def daily_metric_exprs() -> list[Column]:
    """Return the daily aggregate expressions. Readings are weighted equally across all pollutants."""
    return [
        F.max("aqi").alias("max_aqi"),
        avg("aqi").alias("mean_aqi"),
        F.min("aqi").alias("min_aqi"),
        count("*").alias("readings"),
    ]


def aggregate_daily(observations: DataFrame) -> DataFrame:
    """Aggregate readings into one real row per location and day."""
    per_day = observations.groupBy(
        "location_id", utc_date("timestamp_utc").alias("date")
    )
    return per_day.agg(*daily_metric_exprs()).withColumn("is_interpolated", lit(False))


def lookback_start(
    run_at: datetime, lookback: timedelta = LOOKBACK, truncate_to_day: bool = True
) -> datetime:
    """Return the start of the lookback window that a run aggregates.

    The cutoff is truncated to midnight, since a partial-day aggregate would overwrite a more
    complete row. Pass ``truncate_to_day=False`` to use the exact timestamp.
    """
    start = as_utc(run_at) - lookback
    return (
        datetime.combine(start.date(), time.min, start.tzinfo)
        if truncate_to_day
        else start
    )


def count_per_day(readings: DataFrame, output_col: str) -> DataFrame:
    """Count ``readings`` per location and day into ``output_col``."""
    per_day = readings.groupBy("location_id", utc_date("timestamp_utc").alias("date"))
    return per_day.agg(count("*").alias(output_col))


def recompute_days(observations: DataFrame, readings: DataFrame) -> DataFrame:
    """Recompute the daily rows affected by ``readings``, using all ``observations``.

    The semi-join follows the aggregation, so high-volume days are reduced before any shuffle. Spark
    pushes it below the aggregation when the affected keys are few enough to broadcast.
    """
    return semi_join(
        aggregate_daily(observations), count_per_day(readings, "gained"), DAY_KEY
    )


def with_replaced_row_type(upserts: DataFrame, daily_before: DataFrame) -> DataFrame:
    """Add ``replaced``, the type of row previously stored: 'nothing', 'estimate' or 'real'."""
    existing = semi_join(daily_before, upserts, DAY_KEY)
    row_type = when(col("is_interpolated"), "estimate").otherwise("real")
    joined = join_on_key(
        upserts, existing.select(*DAY_KEY, row_type.alias("replaced")), DAY_KEY, "left"
    )
    return joined.fillna({"replaced": "nothing"})


def with_estimate_flag(legacy: DataFrame) -> DataFrame:
    """Backfill ``is_interpolated`` as false. Rows that predate the column are all real."""
    return legacy.fillna({"is_interpolated": False})


def reconcile(observations: DataFrame, daily: DataFrame) -> DataFrame:
    """Return days with readings whose daily row is 'missing', an 'estimate', or 'differs' in max AQI."""
    observed = aggregate_daily(observations).select(
        *DAY_KEY, col("max_aqi").alias("observed_max"), "readings"
    )
    stored = daily.select(
        *DAY_KEY, col("max_aqi").alias("stored_max"), "is_interpolated"
    )
    mismatch_type = (
        when(col("is_interpolated").isNull(), "missing")
        .when(col("is_interpolated"), "estimate")
        .when(~col("stored_max").eqNullSafe(col("observed_max")), "differs")
    )
    mismatches = join_on_key(observed, stored, DAY_KEY, "left").filter(
        mismatch_type.isNotNull()
    )
    return mismatches.select(
        *DAY_KEY,
        mismatch_type.alias("problem"),
        "stored_max",
        "observed_max",
        "readings",
    )


def category_days(daily: DataFrame) -> DataFrame:
    """Count real days per location, month and health category, with their share of the monthly total."""
    counts = (
        real_rows(daily)
        .groupBy(
            "location_id",
            month_start("date").alias("month_start"),
            health_category(col("max_aqi")).alias("category"),
        )
        .agg(count("*").alias("day_count"))
    )
    month_window = Window.partitionBy("location_id", "month_start")
    return counts.withColumn(
        "share", col("day_count") / F.sum("day_count").over(month_window)
    )


def get_latest_real_days(daily: DataFrame) -> DataFrame:
    """Return the ``date`` and ``max_aqi`` of each location's latest real row."""
    return (
        real_rows(daily)
        .groupBy("location_id")
        .agg(F.max("date").alias("date"), max_by("max_aqi", "date").alias("max_aqi"))
    )


def check_staleness(
    real_days: DataFrame, today: date, max_age_hours: int = STALE_AFTER_HOURS
) -> DataFrame:
    """Return one row with the latest date in ``real_days``, its age, and whether it is stale."""
    latest = real_days.agg(F.max("date").alias("newest_date"))
    return latest.withColumns(
        {"age_hours": age_hours(today), "is_stale": age_hours(today) > max_age_hours}
    )


def stale_locations(
    daily: DataFrame,
    locations: DataFrame,
    today: date,
    max_age_hours: int = STALE_AFTER_HOURS,
) -> DataFrame:
    """Return locations that have no real day, or whose latest is older than ``max_age_hours``."""
    latest = get_latest_real_days(daily).select(
        "location_id", col("date").alias("newest_date")
    )
    freshness = (
        select_location_names(locations)
        .join(latest, "location_id", "left")
        .withColumn("age_hours", age_hours(today))
    )
    return freshness.filter(
        col("newest_date").isNull() | (col("age_hours") > max_age_hours)
    )


def age_hours(today: date | Column) -> Column:
    """Return the age of ``newest_date`` in hours, in steps of 24 as daily rows have no time of day."""
    return try_multiply(datediff(lit(today), "newest_date"), lit(24))
