"""Validate and deduplicate readings, keeping the first for each location, timestamp and pollutant."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from airledger.functions.aqi import ALERT_THRESHOLD, is_breach
from airledger.functions.times import utc_date
from airledger.operators import bloom
from airledger.operators.calendar import (
    DayRange,
    any_of,
    clamp_to_python_date,
    on_days,
    split_days_by_row_count,
)
from airledger.operators.keys import (
    READING_KEY,
    keep_first_per_key,
    join_on_key,
    filter_new_rows,
    deduplicate_deliveries,
)
from airledger.operators.locations import with_location_reject_reason, with_total_row

ARRIVAL_ORDER = ("ingest_seq", "record_index")


def with_reject_reason(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first store constraint that a reading violates, or null if it is valid."""
    reason = coalesce(
        "reject_reason",
        when(col("timestamp_utc").isNull(), "missing_timestamp"),
        when(col("aqi").isNull(), "missing_aqi"),
    )
    return with_location_reject_reason(readings, locations).withColumn(
        "reject_reason", reason
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows without a ``reject_reason``."""
    return validated.filter(col("reject_reason").isNull()).drop("reject_reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a ``reject_reason``, dropping duplicate deliveries."""
    return validated.filter(col("reject_reason").isNotNull()).distinct()


def deduplicate_readings(
    readings: DataFrame, order_by: Sequence[Column | str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first reading for each key."""
    return keep_first_per_key(readings, READING_KEY, *order_by)


def deduplicate_with_arrival_counts(incoming: DataFrame) -> DataFrame:
    """Return the first complete typed reading for each key, with the key's ``arrivals`` count."""
    complete = deduplicate_deliveries(_drop_incomplete_readings(incoming))
    first_reading = min_by(
        struct("aqi", "category", "raw_json", "ingest_seq"), "ingest_seq"
    )
    per_key = complete.groupBy(*READING_KEY).agg(
        first_reading.alias("first"), F.count("*").alias("arrivals")
    )
    return per_key.select(*READING_KEY, "first.*", "arrivals")


def is_on_time(horizon: timedelta) -> Column:
    """Return whether a reading arrived at most ``horizon`` after its event time. Negative delays are on time."""
    delay_micros = unix_micros("received_at") - unix_micros("timestamp_utc")
    return delay_micros <= horizon // timedelta(microseconds=1)


def summarize_ingestion(validated: DataFrame, inserted: DataFrame) -> DataFrame:
    """Count fetched, rejected, inserted and skipped readings, per location and in total."""
    deliveries = validated.select(
        *ARRIVAL_ORDER, "location_id", "reject_reason"
    ).distinct()
    events = deliveries.select(
        "location_id", "reject_reason", lit(False).alias("is_insert")
    )
    events = events.unionByName(
        inserted.select("location_id", lit(True).alias("is_insert")),
        allowMissingColumns=True,
    )
    per_location = events.groupBy("location_id").agg(
        count_if(~col("is_insert")).alias("fetched"),
        F.count("reject_reason").alias("rejected"),
        count_if("is_insert").alias("inserted"),
    )
    counts = with_total_row(per_location, "fetched", "rejected", "inserted")
    return counts.withColumn(
        "skipped", col("fetched") - col("rejected") - col("inserted")
    )


def find_candidate_duplicates(
    read_days: Callable[[Sequence[DayRange]], DataFrame],
    readings: DataFrame,
    rows_per_day: Mapping[date, int],
    time_col: Column | str = "timestamp_utc",
    max_filtered: int = bloom.CAPACITY,
) -> DataFrame:
    """Return a superset of the stored readings that match ``readings`` on location and ``time_col``.

    A late batch can span months, and shuffling all their rows would cost far more than the batch.
    A Bloom filter built from the batch therefore selects candidates during the scan. If
    ``rows_per_day`` totals more than ``max_filtered``, the days with the most rows are read unfiltered.
    """
    unfiltered_ranges, bloom_ranges = split_days_by_row_count(
        rows_per_day, max_filtered
    )
    uses_bloom = ~any_of(
        [span.holds_instant("timestamp_utc") for span in unfiltered_ranges]
    )
    num_items = sum(
        count
        for day, count in rows_per_day.items()
        if not any(day in span for span in unfiltered_ranges)
    )
    key_hash = xxhash64("location_id", time_col)
    candidates = bloom.bloom_semi_join(
        read_days(bloom_ranges).filter(uses_bloom),
        readings.filter(uses_bloom),
        key_hash,
        num_items,
    )
    return (
        read_days(unfiltered_ranges).unionByName(candidates)
        if unfiltered_ranges
        else candidates
    )


def find_candidate_duplicates_in_table(
    observations: DataFrame,
    readings: DataFrame,
    time_col: Column | str = "timestamp_utc",
) -> DataFrame:
    """Run :func:`find_candidate_duplicates` on a plain table. All ``readings`` must have a timestamp."""
    daily_counts = readings.groupBy(
        clamp_to_python_date(utc_date("timestamp_utc"))
    ).count()
    return find_candidate_duplicates(
        partial(on_days, observations), readings, dict(daily_counts.collect()), time_col
    )


def find_new_keys(valid: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the distinct keys of ``valid`` readings that are not stored yet."""
    return filter_new_rows(
        valid.select(*READING_KEY).distinct(),
        find_candidate_duplicates_in_table(observations, valid),
        READING_KEY,
        narrow=False,
    )


def find_redelivered_readings(
    observations: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return stored readings whose key matches a complete typed reading, with the delivery count in ``offers``."""
    complete = _drop_incomplete_readings(incoming)
    delivery_counts = complete.groupBy(*READING_KEY).agg(
        count_distinct("ingest_seq").alias("offers")
    )
    return join_on_key(
        find_candidate_duplicates_in_table(observations, complete),
        delivery_counts,
        READING_KEY,
    )


def ignored_revisions(
    incoming: DataFrame, observations: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the keys where a complete typed reading conflicts with the AQI retained by first-write-wins.

    A single aggregation over the incoming readings and their stored candidate duplicates finds the
    retained values and filters out the keys without a conflict, which are the vast majority.
    """
    complete = _drop_incomplete_readings(incoming).select(
        *READING_KEY, "ingest_seq", col("aqi").alias("offered_aqi")
    )
    stored = find_candidate_duplicates_in_table(observations, complete).select(
        *READING_KEY, "id", "aqi"
    )
    combined = complete.unionByName(stored, allowMissingColumns=True)
    aqi_stats = combined.groupBy(*READING_KEY).agg(
        coalesce(first_stored_aqi(), min_by("offered_aqi", "ingest_seq")).alias(
            "kept_aqi"
        ),
        F.min("offered_aqi").alias("lowest"),
        F.max("offered_aqi").alias("highest"),
    )
    conflicts = aqi_stats.filter("lowest != kept_aqi OR highest != kept_aqi")

    revisions = join_on_key(complete, conflicts, READING_KEY).filter(
        "offered_aqi != kept_aqi"
    )
    per_key = revisions.groupBy(*READING_KEY, "kept_aqi").agg(
        max_by("offered_aqi", "ingest_seq").alias("revised_aqi"),
        count_distinct("ingest_seq").alias("revisions"),
    )
    crosses_threshold = is_breach("kept_aqi", threshold) != is_breach(
        "revised_aqi", threshold
    )
    return per_key.withColumn("crosses_threshold", crosses_threshold)


def first_stored_aqi() -> Column:
    """Return an aggregate expression for the ``aqi`` of a key's stored row with the lowest ``id``.

    Only imported rows can have duplicate keys. A row inserted by a job has no ``id`` and no duplicate.
    """
    return coalesce(min_by("aqi", "id"), F.min("aqi"))


def _drop_incomplete_readings(incoming: DataFrame) -> DataFrame:
    return incoming.dropna(subset=["location_id", "timestamp_utc", "aqi"])
