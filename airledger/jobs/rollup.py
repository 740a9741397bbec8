"""Keep the daily table in sync with the observation table. Real rows replace estimates."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, xxhash64

from airledger.functions.times import utc_date
from airledger.jobs.ingest import sifted
from airledger.operators import bloom
from airledger.operators.calendar import (
    DayRange,
    any_of,
    clamp_to_python_date,
    build_covering_ranges,
    prune_day_partitions,
)
from airledger.operators.daily import (
    LOOKBACK,
    count_per_day,
    lookback_start,
    recompute_days,
    aggregate_daily,
    with_replaced_row_type,
)
from airledger.operators.features import HISTORY_ROWS, with_recency_rank
from airledger.operators.keys import DAY_KEY, join_on_key
from airledger.operators.readings import ARRIVAL_ORDER
from airledger.session import cached
from airledger.sources.store import Store, WriteStats
from airledger.sources.tables import (
    DAILY,
    LATE_READINGS,
    OBSERVATIONS,
    REJECTED_READINGS,
)

log = logging.getLogger(__name__)

RECENT_DAYS = "recent_days"


def read_recent_readings(store: Store, start: datetime) -> DataFrame:
    """Return the stored readings at or after ``start``. Earlier day partitions are pruned without being listed."""
    return store.read(OBSERVATIONS, [DayRange(start.date())]).filter(
        col("timestamp_utc") >= start
    )


def refresh_recent_daily_rollup(
    store: Store,
    run_at: datetime,
    lookback: timedelta = LOOKBACK,
    whole_days: bool = True,
) -> int:
    """Upsert daily aggregates for all readings since the start of the lookback window and return the row count."""
    start = lookback_start(run_at, lookback, whole_days)
    with store.transaction():
        upserted_count = store.write(
            DAILY, aggregate_daily(read_recent_readings(store, start))
        ).count
    log.info("daily rows: %d upserted from readings since %s", upserted_count, start)
    return upserted_count


def rebuild_daily_rollup(store: Store) -> WriteStats:
    """Upsert and return the aggregates for every day that has readings. Other days are left unchanged."""
    with store.transaction():
        return store.write(DAILY, aggregate_daily(store.read(OBSERVATIONS)))


def compute_updated_daily_rows(
    store: Store,
    new_df: DataFrame,
    readings_df: DataFrame,
    days: Collection[date],
    reading_count: int | None = None,
) -> DataFrame:
    """Recompute the daily rows affected by ``readings_df``, including its not yet stored subset ``new_df``.

    The readings fall on ``days``, which may be of any age. The daily and observation tables can be written
    concurrently. Late readings span many days with few locations each, so if ``reading_count`` is given, a
    Bloom filter drops other locations' readings for those days before the aggregation and shuffle.
    """
    stored_df = store.layout(OBSERVATIONS).rows_on(days)
    if reading_count:
        day_key = xxhash64("location_id", utc_date("timestamp_utc"))
        stored_df = bloom.bloom_semi_join(
            stored_df, OBSERVATIONS.conform(readings_df), day_key, reading_count
        )
    return recompute_days(stored_df.union(OBSERVATIONS.conform(new_df)), readings_df)


def load_readings_with_rollup(
    store: Store,
    readings_df: DataFrame,
    order_by: Sequence[Column | str] = ARRIVAL_ORDER,
) -> tuple[WriteStats, WriteStats]:
    """Load readings as :func:`~airledger.jobs.ingest.load_readings` does, and concurrently upsert the affected days.

    Returns the inserted readings and the upserted daily rows.
    """
    with store.transaction(), sifted(store, readings_df, order_by) as batch, cached(
        batch.new
    ) as new_df:
        days, reading_count = new_df.agg(
            collect_set(clamp_to_python_date(utc_date("timestamp_utc"))), count("*")
        ).first()
        updated_daily_df = compute_updated_daily_rows(
            store, new_df, new_df, set(days), reading_count
        )
        write_stats = store.write_all(
            {
                DAILY: updated_daily_df,
                OBSERVATIONS: new_df,
                REJECTED_READINGS: batch.refused,
            }
        )
    return write_stats[OBSERVATIONS], write_stats[DAILY]


def load_and_repair(store: Store, readings_df: DataFrame) -> DataFrame:
    """Load readings of any age and recompute the days that have new readings.

    Both tables change in one transaction, so a restart never finds a stored reading with a stale daily
    row. Returns the daily rows, each with its ``inserted`` reading count and the type of row it ``replaced``.
    """
    with store.transaction():
        daily_before = store.by_day(DAILY)
        reading_stats, daily_stats = load_readings_with_rollup(store, readings_df)
    daily_df = with_replaced_row_type(
        daily_stats.rows, prune_day_partitions(daily_before, daily_stats.rows, "date")
    )
    return join_on_key(daily_df, count_per_day(reading_stats.rows, "inserted"), DAY_KEY)


def repair_late_readings(store: Store) -> DataFrame:
    """Run :func:`load_and_repair` on the ``late_readings`` table, then clear it."""
    with store.transaction():
        repaired_df = load_and_repair(store, store.read(LATE_READINGS))
        store.clear(LATE_READINGS)
    return repaired_df


def update_recent_days(store: Store) -> DataFrame:
    """Publish and return ``recent_days``: the latest real rows per location, as many as the features require.

    Only the first call scans the whole daily table. Unless real rows were deleted, later calls are incremental:
    they read the previous result and the days written since, however old a location's latest rows are.
    """
    with store.transaction():
        if (last_processed_write := store.progress(RECENT_DAYS)) is None:
            candidates_df = store.read(DAILY)
        else:
            changed_ranges = build_covering_ranges(
                store.days_written_after(DAILY, last_processed_write)
            )
            previous_df = DAILY.read(store.spark, store.output_path(RECENT_DAYS))
            unchanged_df = previous_df.filter(
                ~any_of([day_range.holds_day("date") for day_range in changed_ranges])
            )
            candidates_df = unchanged_df.union(store.read(DAILY, changed_ranges))
        store.record_progress(RECENT_DAYS, store.writes)
        return store.publish(
            RECENT_DAYS, with_recency_rank(candidates_df, HISTORY_ROWS).drop("recency")
        )


def invalidate_recent_days(store: Store) -> None:
    """Force a full refresh on the next :func:`update_recent_days`. Any job that may delete real rows must call this."""
    store.record_progress(RECENT_DAYS, None)
