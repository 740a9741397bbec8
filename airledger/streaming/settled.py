"""Final daily metrics from a stream of readings, for consumers that require append-only output.

Unlike the jobs that update the daily table, this needs no stored readings: deduplication and daily
aggregation run in Spark's state store, and a watermark limits that state to the open windows.
The trade-off is latency: a day is emitted only once no more on-time readings can arrive for it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import utc_date
from airledger.operators.calendar import collect_day_ranges
from airledger.operators.daily import LOOKBACK, daily_metric_exprs
from airledger.operators.keys import deduplicate_deliveries
from airledger.operators.locations import filter_known_locations
from airledger.operators.readings import (
    accepted,
    is_on_time,
    rejected,
    with_reject_reason,
)
from airledger.sources.feeds import normalize_typed_readings
from airledger.sources.store import Store
from airledger.sources.tables import (
    LOCATIONS,
    REJECTED_READINGS,
    SETTLED_DAYS,
    UNSETTLED_READINGS,
)
from airledger.streaming.micro_batches import apply_to_store

# How far a reading's event time may be ahead of its arrival time. Without this bound, one skewed
# clock would advance the watermark and close the daily windows of all locations.
MAX_CLOCK_LEAD = timedelta(days=1)

_WATERMARK_KEY = "settle_days/watermark"
_MICROSECOND = timedelta(microseconds=1)


def settle_days(
    store: Store,
    incoming: DataFrame,
    interval: str | None = None,
    horizon: timedelta = LOOKBACK,
    lead: timedelta = MAX_CLOCK_LEAD,
) -> StreamingQuery:
    """Append each known location's daily metrics to ``settled_days`` once, when the window closes.

    No reading is lost. Invalid readings go to ``rejected_readings``. Valid readings excluded from the
    metrics go to ``unsettled_readings`` with a ``reason``: 'late' if received more than ``horizon``
    after the event time, 'ahead' if received more than ``lead`` before it, and 'closed' if delivered
    so far out of ``received_at`` order that the daily window had already closed.
    """
    daily_df = settled_days(
        deduplicate_on_time_readings(incoming, horizon, lead)
    ).select(struct("*").alias("day"))
    combined_df = daily_df.unionByName(
        incoming.select(struct("*").alias("reading")), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame) -> None:
        readings = batch_df.filter("reading IS NOT NULL").select("reading.*")
        closed_days_df = batch_df.filter("day IS NOT NULL").select("day.*")
        (max_event_micros,) = (
            _filter_on_time_readings(readings, horizon, lead)
            .agg(unix_micros(F.max("timestamp_utc")))
            .first()
        )
        watermark = store.progress(_WATERMARK_KEY)
        locations = store.read(LOCATIONS)

        validated_df = with_reject_reason(normalize_typed_readings(readings), locations)
        is_closed = utc_date("timestamp_utc") < utc_date(
            timestamp_micros(lit(watermark).cast("bigint"))
        )
        reason = coalesce(
            _timing_violation_reason(horizon, lead), when(is_closed, "closed")
        )
        unsettled_df = deduplicate_deliveries(
            accepted(validated_df)
            .withColumn("reason", reason)
            .dropna(subset=["reason"])
        )
        received_date_ranges = collect_day_ranges(readings, utc_date("received_at"))
        store.write_all(
            {
                SETTLED_DAYS: filter_known_locations(closed_days_df, locations),
                UNSETTLED_READINGS: store.absent(
                    UNSETTLED_READINGS, unsettled_df, received_date_ranges
                ),
                REJECTED_READINGS: store.absent(
                    REJECTED_READINGS, rejected(validated_df), received_date_ranges
                ),
            }
        )
        if max_event_micros is not None:
            batch_watermark = max_event_micros - (horizon + lead) // _MICROSECOND
            store.record_progress(
                _WATERMARK_KEY,
                (
                    batch_watermark
                    if watermark is None
                    else max(watermark, batch_watermark)
                ),
            )

    return apply_to_store(
        store, "settle_days", combined_df, write_batch, interval, stateful=True
    )


def deduplicate_on_time_readings(
    incoming: DataFrame, horizon: timedelta = LOOKBACK, lead: timedelta = MAX_CLOCK_LEAD
) -> DataFrame:
    """Return the ``aqi`` of the first complete, on-time reading per key, with its day as ``window``.

    The watermark delay is ``horizon`` plus ``lead``. In a stream ordered by ``received_at``, no
    on-time reading can fall behind the watermark, so the result does not depend on batch boundaries.
    """
    return (
        _filter_on_time_readings(incoming, horizon, lead)
        .withWatermark(
            "timestamp_utc", f"{(horizon + lead) // _MICROSECOND} microseconds"
        )
        .groupBy(
            window("timestamp_utc", "1 day"),
            "location_id",
            unix_micros("timestamp_utc").alias("microsecond"),
            "pollutant",
        )
        .agg(min_by("aqi", "ingest_seq").alias("aqi"))
    )


def settled_days(deduplicated_df: DataFrame) -> DataFrame:
    """Aggregate :func:`deduplicate_on_time_readings` output into daily metrics, emitted as each window closes."""
    daily_df = deduplicated_df.groupBy("window", "location_id").agg(
        *daily_metric_exprs()
    )
    return daily_df.withColumn("date", utc_date("window.start")).select(
        *SETTLED_DAYS.types
    )


def _filter_on_time_readings(
    readings: DataFrame, horizon: timedelta, lead: timedelta
) -> DataFrame:
    complete_df = readings.dropna(subset=["location_id", "timestamp_utc", "aqi"])
    return complete_df.filter(_timing_violation_reason(horizon, lead).isNull())


def _timing_violation_reason(horizon: timedelta, lead: timedelta) -> Column:
    """Return 'ahead', 'late', or null for an on-time reading. A null ``received_at`` counts as late."""
    is_ahead = (
        unix_micros("timestamp_utc") - unix_micros("received_at") > lead // _MICROSECOND
    )
    return when(is_ahead, "ahead").when(
        ~coalesce(is_on_time(horizon), lit(False)), "late"
    )
