"""Backfill gaps in the daily table with historical readings where available, otherwise with estimates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from airledger.functions.times import utc_date, utc_instant
from airledger.jobs.rollup import compute_updated_daily_rows, invalidate_recent_days
from airledger.operators import coverage, gaps
from airledger.operators.calendar import (
    DayRange,
    collect_distinct_days,
    prune_day_partitions,
)
from airledger.operators.daily import count_per_day, with_replaced_row_type
from airledger.operators.keys import (
    DAY_KEY,
    READING_KEY,
    Key,
    join_on_key,
    semi_join,
    filter_new_rows,
)
from airledger.operators.readings import deduplicate_readings
from airledger.session import cached, checkpoint_df, observe_metrics
from airledger.sources import feeds
from airledger.sources.store import Store, WriteStats
from airledger.sources.tables import DAILY, LOCATIONS, OBSERVATIONS

log = logging.getLogger(__name__)

HISTORY_REPORT = "history_backfill_report"
INTERPOLATION_REPORT = "interpolation_report"
SKIPPED_GAPS = "skipped_gaps"
REPROCESSED_DAYS = "reprocessed_days"

_REQUEST_KEY = Key(("location_id", "request_date", "param_code"))


def history_requests(
    store: Store, counties: DataFrame, date_range: DayRange
) -> DataFrame:
    """Build the history feed requests for the days in ``date_range`` that are missing from the store."""
    return coverage.build_backfill_worklist(
        store.read(LOCATIONS),
        counties,
        store.read(OBSERVATIONS),
        store.read(DAILY),
        date_range,
    )


def backfill_history(
    store: Store, responses: DataFrame, counties: DataFrame, date_range: DayRange
) -> DataFrame:
    """Load history feed responses that match pending requests and recompute the affected days.

    Returns the recomputed daily rows with counts of ``inserted`` and ``skipped`` readings and the
    type of row each one ``replaced``. Publishes ``history_backfill_report`` with the number of
    missing days per location before and after the backfill.
    """
    with store.transaction():
        daily_before = store.by_day(DAILY)
        matched_responses = semi_join(
            responses, history_requests(store, counties, date_range), _REQUEST_KEY
        )
        samples = checkpoint_df(
            deduplicate_readings(feeds.parse_history_readings(matched_responses))
        )
        day = utc_date("timestamp_utc")
        sample_days = collect_distinct_days(samples, day)
        # Daily samples are timestamped at midnight, so only midnight readings can have the same key.
        midnight_readings = (
            store.layout(OBSERVATIONS)
            .rows_on(sample_days)
            .filter(col("timestamp_utc") == utc_instant(day))
        )
        with cached(
            filter_new_rows(samples, midnight_readings, READING_KEY)
        ) as new_readings:
            write_stats = store.write_all(
                {
                    DAILY: compute_updated_daily_rows(
                        store, new_readings, samples, sample_days
                    ),
                    OBSERVATIONS: new_readings,
                }
            )
        inserted_readings = write_stats[OBSERVATIONS].rows
        updated_daily = write_stats[DAILY].rows
        missing_day_counts = coverage.count_missing_days_by_stage(
            store.read(LOCATIONS),
            date_range,
            missing_before=daily_before,
            missing_after=store.read(DAILY),
        )
        store.publish(HISTORY_REPORT, missing_day_counts)

    daily = with_replaced_row_type(
        updated_daily, prune_day_partitions(daily_before, updated_daily, "date")
    )
    daily = join_on_key(daily, count_per_day(samples, "samples"), DAY_KEY)
    daily = join_on_key(
        daily, count_per_day(inserted_readings, "inserted"), DAY_KEY, "left"
    ).fillna({"inserted": 0})
    return daily.withColumn("skipped", col("samples") - col("inserted")).drop("samples")


def backfill_estimates(
    store: Store, max_gap_days: int = gaps.MAX_GAP_DAYS
) -> WriteStats:
    """Append an interpolated estimate for each missing day in a short gap, leaving existing rows unchanged.

    Publishes ``skipped_gaps``, which lists gaps too long to fill, and ``interpolation_report``, which
    counts inserted estimates per location and in total and flags locations with too few observed rows.
    """
    with store.transaction():
        daily = store.read(DAILY)
        write_stats = store.append(DAILY, gaps.new_estimates(daily, max_gap_days))
        report = gaps.insertion_report(store.read(LOCATIONS), daily, write_stats.rows)
        report, metrics = observe_metrics(report, too_few=count_if("too_few"))
        skipped_gaps = gaps.gap_spans(daily, max_gap_days).filter(~col("fillable"))
        store.publish_all({INTERPOLATION_REPORT: report, SKIPPED_GAPS: skipped_gaps})
    log.info(
        "estimates: %d inserted; %d locations have too few real rows",
        write_stats.count,
        metrics.get["too_few"],
    )
    return write_stats


def reprocess_history(store: Store, max_gap_days: int = gaps.MAX_GAP_DAYS) -> DataFrame:
    """Atomically rebuild the daily table by recomputing, retaining or re-estimating each day.

    Unlike other jobs, this also deletes rows: estimates no longer backed by data, and duplicate days.
    Unchanged days are not rewritten. Publishes and returns ``reprocessed_days``, the rebuilt table
    with each row's ``origin`` and the type of row it ``replaced``.
    """
    with store.transaction():
        daily = gaps.reprocessed(
            store.read(OBSERVATIONS), store.read(DAILY), max_gap_days
        )
        daily = store.publish(REPROCESSED_DAYS, daily)
        if changed_days := store.overwrite(DAILY, daily):
            invalidate_recent_days(store)
    log.info("daily rows: reprocessed, with changes on %d days", len(changed_days))
    return daily


def repair_coverage(
    store: Store, responses: DataFrame, counties: DataFrame, date_range: DayRange
) -> DataFrame:
    """Backfill from history, then by interpolation, and count missing days per location at each stage.

    The history backfill runs first so that recovered days can serve as interpolation endpoints.
    """
    store.refresh()
    daily_before = store.read(DAILY)
    backfill_history(store, responses, counties, date_range)
    daily_after_history = store.read(DAILY)
    backfill_estimates(store)
    return coverage.count_missing_days_by_stage(
        store.read(LOCATIONS),
        date_range,
        missing_before=daily_before,
        missing_after_history=daily_after_history,
        missing_after_interpolation=store.read(DAILY),
    )
