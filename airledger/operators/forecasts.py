"""Convert predictions to forecast rows and build upserts for the forecast table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from airledger.functions.aqi import ALERT_THRESHOLD, is_breach, severity_label
from airledger.functions.numbers import round_half_even
from airledger.functions.times import utc_date
from airledger.operators.daily import get_latest_real_days, recompute_days
from airledger.operators.keys import (
    DAY_KEY,
    FORECAST_KEY,
    READING_KEY,
    Key,
    join_on_key,
    semi_join,
    filter_new_rows,
)
from airledger.operators.locations import (
    with_location_reject_reason,
    with_location_name,
)
from airledger.operators.readings import (
    first_stored_aqi,
    find_candidate_duplicates_in_table,
)
from airledger.session import checkpoint_df


def to_next_day_forecasts(predictions: DataFrame) -> DataFrame:
    """Add ``target_date``, the day after ``date``, and ``forecast_aqi``, the rounded prediction."""
    return predictions.withColumns(
        {
            "target_date": date_add("date", 1),
            "forecast_aqi": round_half_even("prediction"),
        }
    )


def with_severity(forecasts: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Add a severity ``label`` and an ``is_alert`` flag to each forecast."""
    return forecasts.withColumns(
        {
            "label": severity_label(col("forecast_aqi")),
            "is_alert": is_breach(threshold=threshold),
        }
    )


def with_reject_reason(incoming: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null if the location is known and ``forecast_aqi`` is set."""
    missing_forecast_reason = when(col("forecast_aqi").isNull(), "missing_forecast")
    validated = with_location_reject_reason(incoming, locations)
    return validated.withColumn(
        "reject_reason", coalesce("reject_reason", missing_forecast_reason)
    )


def build_forecast_upserts(scored: DataFrame, existing: DataFrame) -> DataFrame:
    """Build last-write-wins upserts that preserve each key's original ``created_at``.

    All existing rows with a matching key take the new value. Ingested forecasts are ordered by
    ``ingest_seq``, and the highest is stored in ``last_seq`` so that a redelivery cannot overwrite
    a newer value. Forecasts without a sequence number are ordered by ``run_at``.
    """
    sort_key = coalesce("ingest_seq", unix_micros("run_at"))
    incoming = scored.groupBy(*FORECAST_KEY).agg(
        max_by("forecast_aqi", sort_key).alias("offered_aqi"),
        F.max("ingest_seq").alias("offered_seq"),
        min_by("run_at", sort_key).alias("first_run_at"),
    )
    should_update = when(
        col("offered_seq").isNull(), col("offered_aqi") != col("forecast_aqi")
    ).otherwise(col("last_seq").isNull() | (col("offered_seq") > col("last_seq")))
    updates = join_on_key(existing, incoming, FORECAST_KEY).filter(should_update)
    inserts = filter_new_rows(incoming, existing, FORECAST_KEY).withColumnRenamed(
        "first_run_at", "created_at"
    )
    return updates.unionByName(inserts, allowMissingColumns=True).select(
        "id",
        *FORECAST_KEY,
        col("offered_aqi").alias("forecast_aqi"),
        "created_at",
        coalesce("offered_seq", "last_seq").alias("last_seq"),
    )


def filter_latest_target_date(forecasts: DataFrame) -> DataFrame:
    """Return each location's forecasts for its latest target date across all models."""
    latest = forecasts.groupBy("location_id").agg(
        F.max("target_date").alias("target_date")
    )
    return semi_join(forecasts, latest, Key(("location_id", "target_date")))


def latest_forecasts(forecasts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each known location's latest forecasts for serving, ordered by location."""
    latest = with_location_name(filter_latest_target_date(forecasts), locations)
    return latest.orderBy("location_id", "model_name", "id").select(
        "location_id",
        col("name").alias("location_name"),
        "target_date",
        "forecast_aqi",
        "model_name",
    )


def get_latest_observed_days(observations: DataFrame) -> DataFrame:
    """Compute the ``date`` and ``max_aqi`` of each location's latest day directly from its readings.

    Readings are deduplicated by key, keeping the lowest ``id``. One scan of two columns finds the
    latest dates, and a second scan reads only those dates.
    """
    reading_date = utc_date("timestamp_utc")
    latest_timestamps = observations.groupBy("location_id").agg(
        F.max("timestamp_utc").alias("timestamp_utc")
    )
    latest_dates = checkpoint_df(
        latest_timestamps.dropna().withColumn("date", reading_date)
    )
    deduplicated = (
        find_candidate_duplicates_in_table(observations, latest_dates, reading_date)
        .groupBy(*READING_KEY)
        .agg(first_stored_aqi().alias("aqi"))
    )
    daily_max = deduplicated.groupBy("location_id", reading_date.alias("date")).agg(
        F.max("aqi").alias("max_aqi")
    )
    return semi_join(daily_max, latest_dates, DAY_KEY)


def get_latest_days_by_run(
    new_readings: DataFrame, runs: DataFrame, observations: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return each location's latest real day as of each run, without executing the runs.

    ``new_readings`` holds the readings inserted by the runs, each with its ``run_at``.
    ``observations`` and ``daily`` are snapshots from before the first run. If a run has no readings
    for a location, the previous run's result is carried forward.

    Across runs, the latest day only advances: to a later date, from a stored row to a recomputed
    one, and then to a higher max AQI. The result is therefore a running maximum over
    ``(date, is_new, max_aqi)``, in exactly that order.
    """
    per_day_and_run = new_readings.groupBy(
        "location_id", utc_date("timestamp_utc").alias("date"), "run_at"
    )
    previous_max = recompute_days(observations, new_readings).select(
        *DAY_KEY, "max_aqi"
    )
    recomputed = join_on_key(
        per_day_and_run.agg(F.max("aqi").alias("gained")), previous_max, DAY_KEY, "left"
    ).select(
        *DAY_KEY,
        "run_at",
        greatest("max_aqi", "gained").alias("max_aqi"),
        lit(True).alias("is_new"),
    )
    stored = get_latest_real_days(daily).withColumns(
        {"run_at": runs.agg(F.min("run_at")).scalar(), "is_new": lit(False)}
    )
    candidates = stored.dropna(subset=["run_at"]).unionByName(recomputed)
    latest_day = F.max(struct("date", "is_new", "max_aqi")).alias("day")
    per_run = candidates.groupBy("location_id", "run_at").agg(latest_day)
    run_window = Window.partitionBy("location_id").orderBy("run_at")
    validity_intervals = per_run.withColumns(
        {
            "day": F.max("day").over(run_window),
            "next_news": lead("run_at").over(run_window),
            "runs": runs.agg(collect_set("run_at")).scalar(),
        }
    )

    def is_in_interval(run_at: Column) -> Column:
        return (run_at >= col("run_at")) & coalesce(
            run_at < col("next_news"), lit(True)
        )

    return validity_intervals.select(
        "location_id",
        explode(F.filter("runs", is_in_interval)).alias("run_at"),
        "day.date",
        "day.max_aqi",
    )
